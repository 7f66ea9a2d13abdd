"""Where jobs write their tables, and how a written table is read back.

Written tables live under a shared folder: the session setting
`tillroll.output.dir` if given, else the cluster's `spark.checkpoint.dir`.
Only a local-mode session with neither set gets a private scratch folder;
a cluster session without a shared folder is refused, because a
machine-local folder would be lost with its executor.

Each run writes into a fresh folder of its own, so a job never overwrites
a table that another run (or its own input) still reads.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tillroll.output.dir"


def shared_dir(spark: SparkSession) -> str:
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
                spark.sparkContext.setCheckpointDir(value)
            return value.rstrip("/")
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or tillroll.output.dir) to a folder shared by the cluster"
        )
    path = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job."""
    return f"{shared_dir(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table and return it read back with the same schema.

    Reading back cuts the lineage: later steps start from the written files,
    not from a recomputation of everything before them.
    """
    schema = df.schema
    write_parquet(df, path, partition_by)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
