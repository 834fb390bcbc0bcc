"""Where jobs write their intermediate and published files.

Jobs write only into folders they create under the shared checkpoint folder
the cluster names in ``spark.checkpoint.dir`` (or the one set on the
SparkContext), never into a machine-local temporary folder, so every executor
sees the same files and a restarted run finds them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises if none is configured."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"no shared folder for job output: set {CHECKPOINT_CONF} or call SparkContext.setCheckpointDir"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/linkweave/{name}-{uuid.uuid4().hex[:12]}"


def join_path(prefix: str, name: str) -> str:
    """Join an output prefix and a name whether or not the prefix ends in a slash."""
    return prefix.rstrip("/") + "/" + name


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file (a log entry) through the Hadoop file system of ``path``.

    Used for a few bytes of bookkeeping per step, where a distributed write
    job would cost far more than the data.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        jvm = None
    if jvm is None:
        # Sessions without access to the JVM (such as remote clients) write
        # the same text as a one-line text folder.
        spark.createDataFrame([(text.rstrip("\n"),)], "value STRING").coalesce(1).write.mode("overwrite").text(path)
        return
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(conf).create(target, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def saved_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, which cuts its plan there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
