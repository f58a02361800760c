"""Spark session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a table that may be broadcast to every task.
BROADCAST_ROWS = 2_000_000

# Settings the engine is designed around: adaptive execution re-plans joins from
# runtime sizes (turning a small shuffled side into a broadcast, splitting skewed
# partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cartlens",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings.

    On a cluster, leave ``checkpoint_dir`` unset and configure
    ``spark.checkpoint.dir`` to a folder every executor can reach.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and models below it so that
    the results outlive any executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir() returns <configured>/<application uuid>.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make RDD/DataFrame checkpoints land in the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def job_dir(spark: SparkSession, job: str) -> str:
    """Fixed output folder of one job; a rerun of the job replaces its contents."""
    return f"{shared_dir(spark)}/cartlens/{job}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{shared_dir(spark)}/cartlens-runs/{job}-{uuid.uuid4().hex}"


#: Folders staged within the current ``staging`` block; None outside of one.
_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the tables that ``materialize`` wrote in it.

    The block must write its results, since nothing can read the staged tables later.
    """
    folders: list[str] = []
    outer = _staged.set(folders)
    try:
        yield
    finally:
        _staged.reset(outer)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A folder without data files is what an interrupted write leaves behind.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` over the table at ``path`` and return what is stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a table in the shared folder.

    Used before a result feeds several jobs (for example one feature matrix
    training six models, or each round of an iterative search), so a lost
    executor recomputes nothing upstream.  Writing a table computes ``df``
    once, where a reliable ``checkpoint()`` of an unpersisted plan computes
    it twice.  Each call writes to a fresh folder of its own, which stays unless
    the call is made in a ``staging`` block.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "stage")
    if (folders := _staged.get()) is not None:
        folders.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a stored or quickly computed table, to be sent to every task of a join if it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def spread(df: DataFrame) -> DataFrame:
    """Give ``df`` at least one partition per core of the cluster.

    Small staged tables are often read back as a few files; iterative jobs
    (model fitting, neighbour search) then use only a few cores.  Larger
    inputs keep their own partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
