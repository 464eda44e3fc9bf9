"""The history of a table that arrives as complete extracts, one per reporting day.

Each extract is merged into a stored table of records with the days they were valid. Only records that
changed are written, so a merge costs one join with the records in force and a few buckets.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.streaming.store import BUCKETS, KeyedTable

VALID_FROM, VALID_TO = "Valid_From", "Valid_To"


class ExtractHistory:
    """Records of ``schema`` with ``Valid_From`` and ``Valid_To``, the first day they no longer held (null while they hold)."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType, buckets: int = BUCKETS):
        self.key = key
        self.columns = schema.fieldNames()
        periods = [T.StructField(VALID_FROM, T.DateType()), T.StructField(VALID_TO, T.DateType())]
        self._table = KeyedTable(spark, path, [key, VALID_FROM], T.StructType([*schema.fields, *periods]), buckets)

    def read(self) -> DataFrame:
        """The whole history."""
        return self._table.read()

    def valid_on(self, day: date) -> DataFrame:
        """The records that held on ``day``, without their periods."""
        held = (F.col(VALID_FROM) <= F.lit(day)) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.lit(day)))
        return self.read().where(held).select(*self.columns)

    def merge(self, extract: DataFrame, day: date) -> None:
        """Make ``extract`` the records in force from ``day`` on.

        A record ends when a value differs, null counting as a value, or when the extract no longer lists its key. The
        latest extract may be merged again, also in a corrected form, which takes its place. Earlier days and
        extracts that list a key twice raise ``ValueError`` and change nothing.
        """
        version = day.toordinal()
        if version < max(self._table.committed_versions(), default=0):
            raise ValueError(f"an extract later than {day} has been merged")
        if not extract.groupBy(self.key).count().where("count > 1").isEmpty():
            raise ValueError(f"the extract of {day} lists a {self.key} twice")
        held = self._table.read(before=version).where(F.col(VALID_TO).isNull())
        old, new = held.select(F.struct(*held.columns).alias("old")), extract.select(F.struct(*self.columns).alias("new"))
        pairs = old.join(new, F.col(f"old.{self.key}") == F.col(f"new.{self.key}"), "full")
        same: Column = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in self.columns])
        ended = F.when(F.col("old").isNotNull(), F.col("old").withField(VALID_TO, F.lit(day)))
        begun = F.when(F.col("new").isNotNull(), F.struct(
            "new.*", F.lit(day).alias(VALID_FROM), F.lit(None).cast("date").alias(VALID_TO)))
        changed = pairs.where(~same).select(F.explode(F.array_compact(F.array(ended, begun))).alias("record")).select("record.*")
        self._table.upsert(changed, version)
