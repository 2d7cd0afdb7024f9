"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# sizes at run time, UTC keeps date arithmetic on instants stable, and the
# broadcast threshold is the size check behind every hash-join choice.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set in a local session, a fresh folder is made and
    registered, so later calls in the same session agree.  On a cluster each
    machine would write to a folder of its own, so there it is an error.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not found:
        found = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        spark.sparkContext.setCheckpointDir(found)
        spark.conf.set("spark.checkpoint.dir", found)
    return found.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared checkpoint root for one run; the
    writer that uses it creates it."""
    root = checkpoint_root(spark)
    return f"{root}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"


def job_store(spark: SparkSession, root: str, name: str) -> str:
    """The folder in which the jobs over the tables of ``root`` keep a stored
    table or model from one run to the next.  Other tables have others."""
    tables = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tidemark/stores/{tables}/{name}"


def stage(df):
    """Write ``df`` as a Parquet table in a new folder under the shared
    checkpoint root and return the table read back.

    Used where a plan reads one costly intermediate result several times: the
    result is computed once, its lineage is cut, it survives the loss of
    executors, and later joins see its real size.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing yet.  Any
    other failure to read it is raised, so a store is never taken for new.
    With a ``schema``, a table without files yet is read as an empty one."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
