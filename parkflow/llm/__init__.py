"""Preparing text corpora for language-model training.

Each module holds one operator over documents or web pages; ``jobs`` applies them to a
folder of tables. Functions that run inside Python workers travel with the task, so the
workers need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
