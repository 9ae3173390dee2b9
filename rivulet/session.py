"""Session settings and shared work folders.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must name a shared file
system; the library never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffles at run time, splits skewed join partitions and coalesces small ones;
# the runtime bloom filter lets a selective join side prune the large side's
# scan before the shuffle.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Plans with very long generated methods (wide parsing and formatting)
    # run faster split into smaller methods the JIT compiles.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rivulet",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as configured on the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(HDFS, S3, ABFS, ...) before running jobs that checkpoint")


_made: list[str] = []  # folders this process made under a checkpoint root
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)  # those of the current step


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark).rstrip('/')}/rivulet/{job}-{uuid.uuid4().hex}"
    passing = _passing.get()
    (_made if passing is None else passing).append(path)
    return path


def _remove(spark: SparkSession, paths: list[str]) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while paths:
        path = jvm.org.apache.hadoop.fs.Path(paths.pop())
        removed += bool(path.getFileSystem(conf).delete(path, True))
    return removed


def remove_work_dirs(spark: SparkSession) -> int:
    """Delete every folder that ``work_dir`` named in this process; returns how
    many there were. Call it once results that read from them are written."""
    return _remove(spark, _made)


def materialise_alone(spark: SparkSession, job: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``build`` returns like ``materialise``, then delete the work folders
    that it made on the way."""
    path = work_dir(spark, job)
    made: list[str] = []
    outer = _passing.set(made)
    try:
        df = build()
        df.write.parquet(path)
    finally:
        _passing.reset(outer)
        _remove(spark, made)
    return spark.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared work folder and read it back.

    Cuts lineage once for a table that several later steps read; the files
    survive lost executors.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
