"""Parquet table access.

A data set is a folder holding one ``<name>.parquet`` per table.  Reads go
through ``spark.read.parquet`` so that column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Files that a job over a whole data set folder takes in one batch, as every batch writes the result anew.
FILES_PER_BATCH = 1000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data set folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of a data set folder, in the order given."""
    return [read_table(spark, base_dir, n) for n in names]


def stream_tables(spark: SparkSession, folder: str, name_glob: str, max_files_per_trigger: int, schema=None) -> DataFrame:
    """Stream the Parquet tables of ``folder`` whose names match; each is one file or a folder of files."""
    path = f"{folder.rstrip('/')}/{{{name_glob}}}"  # braces make a plain name a pattern: Spark streams a single file only by one
    schema = schema or spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
