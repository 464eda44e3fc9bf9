"""A stored table keyed by one or more columns, updated by micro-batches.

Rows are spread over a fixed number of hash buckets. A micro-batch writes new
files for the buckets that hold its keys, to
``<path>/v=<batch id>-of-<buckets>/_bucket=<n>``, and leaves the others alone.
A batch counts once Spark's job commit has written its ``_SUCCESS`` marker, and
readers take each bucket from the newest committed batch that wrote it. A batch
id replayed after a failure rewrites its own files from the state before it,
so replays are idempotent and a reader never sees half a batch.

Once a bucket has two newer versions, the files that this process wrote for it
are removed: who opened the table before the last batch can still finish
reading. Files of earlier processes stay until a retention job removes them.

With a table format that supports ``MERGE`` (Delta Lake, Iceberg) the same
upsert is one ``MERGE INTO`` statement.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.storage import known_keys

_VERSION = re.compile(r"^v=(\d+)-of-(\d+)$")
_BUCKET = re.compile(r"^_bucket=(\d+)$")

BUCKETS = 32


class KeyedTable:
    """Versioned Parquet table with upsert and delete by key.

    The number of ``buckets`` is fixed when the table is first written. Choose it so
    that one bucket is a small part of the table, and 1 for tables of a few hundred rows.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.buckets = buckets
        self._written: set[tuple[int, int]] = set()

    # ------------------------------------------------------------ file system
    def _hadoop_path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _names(self, path: str) -> list[str]:
        folder = self._hadoop_path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version}-of-{self.buckets}"

    def _bucket_path(self, version: int, bucket: int) -> str:
        return f"{self._version_path(version)}/_bucket={bucket}"

    def _versions(self) -> dict[int, list[int]]:
        """The buckets that each committed batch wrote, by ascending batch id."""
        found = {}
        for match in filter(None, map(_VERSION.match, self._names(self.path))):
            version, buckets = map(int, match.groups())
            if buckets != self.buckets:
                raise ValueError(f"{self.path} has {buckets} buckets, not {self.buckets}")
            names = self._names(self._version_path(version))
            if "_SUCCESS" in names:
                found[version] = [int(m.group(1)) for m in map(_BUCKET.match, names) if m]
        return dict(sorted(found.items()))

    def committed_versions(self) -> list[int]:
        """Batch ids whose write completed, ascending."""
        return list(self._versions())

    # ---------------------------------------------------------------- reading
    def read(self, before: int | None = None) -> DataFrame:
        """The table after the newest committed batch (older than ``before`` when given)."""
        return self._read(before, None)

    def matching(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """The stored rows whose keys are in ``keys``, read from their buckets only."""
        stored = self.near(keys, before)
        return stored.join(keys.select(*self.keys), self._key_match(stored, keys), "left_semi")

    def near(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """All stored rows of the buckets that hold ``keys``, whether their own keys are among them or not."""
        return self._read(before, self._buckets_of(keys))

    def _read(self, before: int | None, buckets: set[int] | None) -> DataFrame:
        newest = {bucket: version for version, written in self._versions().items()
                  if before is None or version < before for bucket in written}
        paths = [self._bucket_path(version, bucket) for bucket, version in sorted(newest.items())
                 if buckets is None or bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("_row", T.BooleanType())]))
        return stored.parquet(*paths).where("_row").drop("_row")

    # ---------------------------------------------------------------- writing
    def _key_match(self, left: DataFrame, right: DataFrame) -> Column:
        return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in self.keys])

    def _bucket(self) -> Column:
        keys = [F.col(k).cast(self.schema[k].dataType) for k in self.keys]
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, keys: DataFrame) -> set[int]:
        return {r[0] for r in keys.select(self._bucket()).distinct().collect()}

    def _write(self, rows: DataFrame, batch_id: int, buckets: set[int]) -> None:
        # A bucket that lost all its rows must hide its older versions, so each gets a row that says nothing.
        marks = self.spark.createDataFrame([(b,) for b in sorted(buckets)], "_bucket int").withColumn("_row", F.lit(False))
        stored = rows.select(*self.schema.fieldNames(), self._bucket().alias("_bucket"), F.lit(True).alias("_row"))
        (stored.unionByName(marks, allowMissingColumns=True).hint("rebalance", "_bucket")
         .write.mode("overwrite").partitionBy("_bucket").parquet(self._version_path(batch_id)))
        self._written |= {(batch_id, b) for b in buckets}
        self._remove_outdated()

    def _remove_outdated(self) -> None:
        versions = self._versions()
        for version, bucket in sorted(self._written):
            if sum(bucket in written for newer, written in versions.items() if newer > version) >= 2:
                outdated = self._hadoop_path(self._bucket_path(version, bucket))
                outdated.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(outdated, True)
                self._written.remove((version, bucket))

    def upsert(self, changed: DataFrame, batch_id: int, deleted_keys: DataFrame | None = None,
               added: DataFrame | None = None) -> None:
        """Replace the rows of ``changed`` keys (and drop ``deleted_keys``) as version ``batch_id``.

        ``added`` holds further rows whose keys are known to be new. They are stored without being compared with the
        table, so that with few other changes the stored rows are moved only once, to be written.
        """
        changed = changed.select(*self.schema.fieldNames()).persist()
        replaced = changed.select(*self.keys)
        if deleted_keys is not None:
            replaced = replaced.unionByName(deleted_keys.select(*self.keys))
        buckets = self._buckets_of(replaced)
        rows = changed
        if added is not None:
            replaced = known_keys(replaced)
            buckets |= self._buckets_of(added)
            rows = changed.unionByName(added.select(*self.schema.fieldNames()))
        base = self._read(batch_id, buckets)
        kept = base.join(replaced, self._key_match(base, replaced), "left_anti")
        self._write(kept.unionByName(rows), batch_id, buckets)
        changed.unpersist()

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as the whole table for version ``batch_id``."""
        self._write(rows, batch_id, set(range(self.buckets)))


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
