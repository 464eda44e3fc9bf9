"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

The count of every document is stored by its id. A batch brings the counts of
new and revised documents and the ids of deleted ones. What is stored for these
ids is taken away from the totals and the new counts are added, so nobody needs
to know a document's old text. The totals are written last and make the batch count;
committing its id again changes nothing, and a batch that stopped half-way can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.shared import saved
from ledgerlens.llm.tokens import WordTokenizer
from ledgerlens.streaming.store import BUCKETS, KeyedTable

GROUP = ["source", "lang", "tokenizer"]
_GROUP_FIELDS = [T.StructField(c, T.StringType()) for c in GROUP]
COUNTS_SCHEMA = T.StructType([T.StructField("document", T.StringType()), *_GROUP_FIELDS, T.StructField("tokens", T.LongType())])
TOTALS_SCHEMA = T.StructType([*_GROUP_FIELDS, T.StructField("documents", T.LongType()), T.StructField("tokens", T.LongType())])


def count_tokens(docs: DataFrame, tokenizer: str, version: str, id_column: str = "doc_id") -> DataFrame:
    """Columns document (the id as text), source, lang, tokenizer (``version``) and tokens, a row per document.

    ``tokenizer`` is a definition as :class:`WordTokenizer` takes it. A null text has no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordTokenizer.of(tokenizer)
        for batch in batches:
            tokens = [len(known.ids(t.as_py() or b"")) // 4 for t in batch.column(3).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())],
                                             ["document", "source", "lang", "tokens"])

    return (docs.select(*[F.col(c).cast("string") for c in (id_column, "source", "lang", "text")])
            .mapInArrow(count, "document string, source string, lang string, tokens long").withColumn("tokenizer", F.lit(version)))


class TokenTotals:
    """The stored counts and totals in a folder that all executors share.

    Rows with the same id, null included, are parts of one document: they are counted one by one,
    and revised and deleted together.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self._counts = KeyedTable(spark, f"{folder}/counts", ["document"], COUNTS_SCHEMA, buckets)
        self._totals = KeyedTable(spark, f"{folder}/totals", GROUP, TOTALS_SCHEMA, buckets=1)

    def commit(self, batch_id: int, counted: DataFrame | None = None, deleted: DataFrame | None = None) -> None:
        """Store the counts of new and revised documents and forget ``deleted`` ones.

        ``counted`` is what :func:`count_tokens` gives, ``deleted`` has the column document. A document in
        both is revised. A known batch id is passed over; new ones must ascend.
        """
        committed = self._totals.committed_versions()
        if batch_id in committed:
            return
        if committed and batch_id < committed[-1]:
            raise ValueError(f"batch {batch_id} comes after batch {committed[-1]}")
        spark = self._counts.spark
        counted = saved(counted.select(*COUNTS_SCHEMA.fieldNames())) if counted is not None else spark.createDataFrame([], COUNTS_SCHEMA)
        touched = counted.select("document")
        if deleted is not None:
            deleted = deleted.select(F.col("document").cast("string"))
            touched = touched.unionByName(deleted)
        known = self._counts.matching(touched, before=batch_id)
        changes = _summed(
            counted.select(*GROUP, F.lit(1).alias("documents"), "tokens")
            .unionByName(known.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))))
        changes = saved(changes)
        self._counts.upsert(counted, batch_id, deleted)
        totals = _summed(changes.unionByName(self._totals.matching(changes, before=batch_id)))
        self._totals.upsert(totals.where("documents > 0"), batch_id, changes)

    def read(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; groups without documents are gone."""
        return self._totals.read()


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
