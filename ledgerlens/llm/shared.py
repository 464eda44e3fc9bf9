"""Cutting lineage on shared storage, and giving grouped values back to rows without skew."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of one key are spread over this many sub-keys when group values return to them.
SALTS = 64


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder; on a cluster
    a missing setting is an error, because executors would not see each
    other's files.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored on shared storage, so a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def give_back(rows: DataFrame, key: str, spread: Column, **values: Column) -> DataFrame:
    """Add aggregates over each ``key`` to all its rows; ``key`` must not be null.

    ``spread`` is any expression that differs among the rows of a key. The
    aggregates are combined map-side, and return through a join on the key
    and a salt, so that a key with a third of all rows still spreads over
    many tasks.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    groups = salted.groupBy(F.col(key).alias("_key")).agg(
        F.collect_set("_salt").alias("_salts"), *[v.alias(name) for name, v in values.items()])
    groups = groups.select("_key", F.explode("_salts").alias("_group_salt"), *values)
    return (salted.join(groups, (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_group_salt")))
            .drop("_key", "_salt", "_group_salt"))
