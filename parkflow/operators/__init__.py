"""``DataFrame -> DataFrame`` transforms. Each composes with ``df.transform``."""
