"""Tables with one row per key, kept up to date by streams.

Parquet files can't be changed in place, so each micro-batch writes a new version
of the table: the version before it with the batch's rows merged in. Versions are
named by their batch and start from the newest one of an earlier batch, so a batch
that runs again after a stop gives the same table again. A ``KeyedTable`` is written
whole by each batch, which suits totals; a ``BucketedTable`` only where it changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class KeyedTable:
    """The newest complete version among the folders of ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._made: list[str] = []

    def _hadoop(self, path: str):
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, before: int | None) -> list[str]:
        pattern, fs = self._hadoop(f"{self.path}/*/_SUCCESS")
        names = [s.getPath().getParent().getName() for s in fs.globStatus(pattern) or []]
        return [n for n in names if before is None or int(n.split("-")[0]) < before]

    def _new_version(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id:012d}-{uuid.uuid4().hex}"

    def _delete(self, made: str) -> None:
        path, fs = self._hadoop(made)
        fs.delete(path, True)

    def read(self, before: int | None = None, schema: StructType | None = None) -> DataFrame | None:
        """The newest version, or the newest of the batches earlier than ``before``;
        None when there is none. With ``schema``, files aren't read to find it."""
        names = self._versions(before)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.path}/{max(names)}") if names else None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the table's version of this batch. Of the versions that
        this object wrote, the newest two stay."""
        version = self._new_version(batch_id)
        rows.write.parquet(version)
        self._made.append(version)
        if len(self._made) > 2:
            self._delete(self._made.pop(0))


class BucketedTable(KeyedTable):
    """A keyed table cut into ``buckets`` by a hash of the key, for large tables of which
    a batch touches little: a version holds only the buckets that its batch changed, and
    the table is the newest version of every bucket. One task writes a
    bucket, so choose ``buckets`` by the size the table will reach; the number must not
    change during the life of a table."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        super().__init__(spark, path)
        self.buckets = buckets
        self._made_of: dict[int, list[str]] = {}

    def _newest(self, before: int | None) -> dict[int, str]:
        pattern, fs = self._hadoop(f"{self.path}/*/_bucket=*")
        complete, newest = set(self._versions(before)), {}
        for found in sorted(str(s.getPath()) for s in fs.globStatus(pattern) or []):
            version, bucket = found.split("/")[-2:]
            if version in complete:
                newest[int(bucket.split("=")[1])] = found
        return newest

    def read(self, before: int | None = None) -> DataFrame | None:
        newest = self._newest(before)
        # Without any bucket, a version is an empty table.
        return self.spark.read.parquet(*newest.values()) if newest else super().read(before)

    def upsert(self, rows: DataFrame, batch_id: int, key: list[str], newest: str) -> None:
        """Merge ``rows`` in; of the rows of a key (nulls equal), the one with the
        greatest ``newest`` stays. Only buckets that ``rows`` have keys in are read and
        written; of their versions that this object wrote, the newest two stay."""
        values = [c for c in rows.columns if c not in key]
        bucket = F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int").alias("_bucket")

        def latest(of: DataFrame) -> DataFrame:
            return of.groupBy("_bucket", *key).agg(
                F.max_by(F.struct(*values), newest).alias("_latest")).select("_bucket", *key, "_latest.*")

        # A key's rows of the batch are reduced before they meet the table.
        arrived = latest(rows.select(bucket, "*")).persist()
        try:
            touched = [r[0] for r in arrived.select("_bucket").distinct().collect()]
            before = self._newest(batch_id)
            if not touched:
                if not before:
                    self.write(rows.limit(0), batch_id)
                return
            held = [before[b] for b in touched if b in before]
            if held:
                arrived_and_held = arrived.unionByName(self.spark.read.parquet(*held).select(bucket, "*"))
                merged = latest(arrived_and_held.repartition("_bucket"))
            else:
                merged = arrived.repartition("_bucket")
            version = self._new_version(batch_id)
            merged.write.partitionBy("_bucket").parquet(version)
        finally:
            arrived.unpersist()
        for b in touched:
            made = self._made_of.setdefault(b, [])
            made.append(f"{version}/_bucket={b}")
            if len(made) > 2:
                self._delete(made.pop(0))
