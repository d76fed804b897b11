"""Loading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``<tables_dir>/<name>.parquet``).

    The declared schema of known tables is applied, so a file with a missing column still
    yields the full column set and the scan only reads the columns a job selects.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy accessors for the raw tables below one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
