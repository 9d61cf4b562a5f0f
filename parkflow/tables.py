"""Loading the Parquet tables a job works on.

Each table lives at ``<tables_dir>/<name>.parquet``. Callers select the columns they
need so that the scan reads only those (the plan shows them in ``ReadSchema``).
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
