"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import storage
from tillroll.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    it was running.
    """
    spark = df.sparkSession
    return storage.write_and_read(spark, df, storage.run_dir(spark, step))


def fold(doc_id: Column, parts: int) -> Column:
    """The part a document belongs to, from its id alone: crc32(id as text) mod parts."""
    return F.crc32(doc_id.cast("string")) % parts


def in_fold(doc_id: Column, parts: int, part: int = 2) -> Column:
    """True for documents of one part; a document without id is in none."""
    return F.coalesce(fold(doc_id, parts) == part, F.lit(False))
