"""Streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.sources.tables import LAYOUTS, REPLAY_LINES_SCHEMA, SOURCE_TABLES, ddl


def stream_parquet(spark: SparkSession, folder: str, file_glob: str, schema: str,
                   max_files: int | None = None, recursive: bool = False) -> DataFrame:
    """The Parquet tables of ``folder`` whose names match ``file_glob``, as a stream.

    A table is one file or a folder of part files. With ``recursive``, files of
    matching names in all subfolders are read instead, however deep. A table
    that is missing at the start is an error, not an empty stream.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if recursive:
        return (reader.option("recursiveFileLookup", "true")
                      .option("pathGlobFilter", file_glob).parquet(folder))
    # The pattern stands in the path, where it matches files and folders alike.
    pattern = f"{folder.rstrip('/')}/{file_glob}" + ("" if "*" in file_glob else "*")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path):
        raise FileNotFoundError(f"no table matches {pattern}")
    return reader.parquet(pattern)


def stream_replay_lines(spark: SparkSession, folder: str, file_glob: str = "replay_lines*.parquet",
                        max_files: int | None = None, recursive: bool = False) -> DataFrame:
    """Replay lines ``line_no, line`` as a stream."""
    return stream_parquet(spark, folder, file_glob, REPLAY_LINES_SCHEMA, max_files, recursive)


def stream_source(spark: SparkSession, folder: str, tag: str) -> DataFrame:
    """One source table as its own stream."""
    return stream_parquet(spark, folder, f"{SOURCE_TABLES[tag]}.parquet", ddl(LAYOUTS[tag]))


def state_partitions(spark: SparkSession) -> int:
    """Partitions of streaming state: the setting ``rivulet.streaming.statePartitions``,
    by default the cluster's parallelism.

    The checkpoint fixes the number when a query first starts, so set it for the
    data the query will come to hold.
    """
    return int(spark.conf.get("rivulet.streaming.statePartitions",
                              str(spark.sparkContext.defaultParallelism)))


class partitions_while_starting:
    """Use ``n`` shuffle partitions while a streaming query is planned and
    started, then restore the session setting."""

    def __init__(self, spark: SparkSession, n: int | None):
        self.spark, self.n, self.old = spark, n, None

    def __enter__(self):
        if self.n:
            self.old = self.spark.conf.get("spark.sql.shuffle.partitions")
            self.spark.conf.set("spark.sql.shuffle.partitions", str(self.n))
        return self

    def __exit__(self, *exc):
        if self.old is not None:
            self.spark.conf.set("spark.sql.shuffle.partitions", self.old)
        return False
