"""Staging: the raw export lines, each file line exactly once.

A daily export file may be delivered more than once; its copies repeat every
(source_file, line_no) pair.  Staging keeps one row per pair and leaves every
value byte for byte as it arrived.  Lines repeated inside one file under other
line numbers are real lines and are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schema as S

LINE_KEY = ["source_file", "line_no"]


def repeated_files(export: DataFrame) -> DataFrame:
    """source_file of every file in which a line number occurs more than once.

    64 neighbouring line numbers share one group, whose bits tell which of them
    occur; a group with more lines than bits has a repeated one.  So the groups
    are far fewer than the lines and need little memory.
    """
    bit = F.expr("shiftleft(1L, cast(line_no & 63 as int))")
    groups = export.groupBy("source_file", F.shiftright("line_no", 6).alias("block")).agg(
        F.count(F.lit(1)).alias("lines"), F.bit_or(bit).alias("bits")
    )
    return groups.where(F.col("lines") > F.coalesce(F.bit_count("bits"), F.lit(1))).select("source_file").distinct()


def split_by_file(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of all other files, and those of `files`, a short list of file names."""
    named = F.broadcast(files.select(F.col("source_file").alias("_named")))
    same = F.col("source_file").eqNullSafe(F.col("_named"))
    return lines.join(named, same, "left_anti"), lines.join(named, same, "left_semi")


def to_staging(export: DataFrame) -> DataFrame:
    """One row per (source_file, line_no).

    Rows sharing that pair are full copies of one line (a file delivered
    again repeats its lines exactly), so any one of them is the line.  Only the
    lines of files that repeat a line number are dealt out and compared; all
    others stay where they are read.  Lines repeated inside a file under other
    line numbers differ in line_no and are kept.
    """
    once, repeated = split_by_file(export.select(*S.EXPORT.fieldNames()), repeated_files(export))
    return once.unionByName(repeated.dropDuplicates(LINE_KEY))


def shared_staging(export: DataFrame, columns) -> DataFrame:
    """Staging restricted to the line key and `columns`, for a query that
    reads it in several branches.

    As copies agree on every column, a whole-row distinct over these
    columns keeps each line of a repeated file once.  Its grouping columns cannot
    be pruned, so all branches plan the same exchange and Spark runs it once.
    """
    cols = list(dict.fromkeys([*LINE_KEY, *columns]))
    once, repeated = split_by_file(export.select(*cols), repeated_files(export))
    return once.unionByName(repeated.distinct())


def read_csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of comma-separated export files: eight text columns and the file each came from.

    A header line is skipped and columns bind by position.  Quoted fields may hold
    commas, line breaks and quotes, which are doubled; so a record can only be
    found from the start of its file, and each file is read by one task.  An
    empty field stays the empty string; only the literal \\N marks NULL.  (Spark's
    CSV reader returns NULL for an empty field, so NULL becomes '' first and \\N
    becomes NULL after.)
    """
    raw = (
        spark.read.schema(S.EXPORT_CSV)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    text = [
        F.when(F.col(c).isNull(), F.lit("")).when(F.col(c) == "\\N", F.lit(None)).otherwise(F.col(c)).alias(c)
        for c in S.EXPORT_TEXT_COLUMNS
    ]
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return raw.select(name.alias("source_file"), *text)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Export files as staging takes them: each record with its file and its number there, from 1.

    So copies of one file collapse in staging.
    """
    records = read_csv_records(spark, path).withColumn("_at", F.monotonically_increasing_id())
    in_file = F.row_number().over(Window.partitionBy("source_file").orderBy("_at"))
    return records.select(
        *S.EXPORT_TEXT_COLUMNS,
        "source_file",
        in_file.cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
