"""Where jobs write their tables, and how a stored table is replaced.

Stored tables live in a warehouse folder. It is ``spark.ledgerlens.warehouse``
when the session sets it, else a ``ledgerlens`` folder inside the shared
folder the cluster names in ``spark.checkpoint.dir``. Both must be on storage
every executor sees (HDFS, object store, shared volume); nothing is written to
a machine-local temporary folder.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.text_files import read_text, write_text

WAREHOUSE_CONF = "spark.ledgerlens.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Up to so many keys (some 200 MB) are sent to every executor; more are joined by a shuffle.
FEW_KEYS = 3_000_000


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def warehouse_root(spark: SparkSession, warehouse: str | None = None) -> str:
    """The folder under which stored tables are written."""
    if warehouse:
        return warehouse
    configured = _conf(spark, WAREHOUSE_CONF)
    if configured:
        return configured
    shared = _conf(spark, CHECKPOINT_CONF)
    if shared:
        return os.path.join(shared, "ledgerlens")
    raise RuntimeError(
        f"no warehouse: set {WAREHOUSE_CONF} or {CHECKPOINT_CONF} to a shared folder"
    )


def warehouse_path(spark: SparkSession, *parts: str, warehouse: str | None = None) -> str:
    return os.path.join(warehouse_root(spark, warehouse), *parts)


def known_keys(keys: DataFrame) -> DataFrame:
    """``keys``, computed at once, for a join that picks their rows from a much larger table.

    Spark plans a join before it knows how many keys an aggregation leaves, and would shuffle the whole rows of the
    larger table for a handful of them. Few keys are therefore sent to the tasks that read it.
    """
    context = keys.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(warehouse_path(keys.sparkSession, "checkpoints"))
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def replace_table(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` over whatever is stored at ``path`` and return the re-read table.

    Rewriting is repeatable: the same input gives the same stored rows. The
    returned DataFrame reads the files, so its lineage starts at storage. With ``fmt="csv"``
    the files are those of :mod:`ledgerlens.sources.text_files`.
    """
    if fmt == "csv":
        write_text(df, path)
        return read_text(df.sparkSession, path, df.schema)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    return (reader if fmt == "parquet" else reader.schema(df.schema)).load(path)


def replace_tables(outputs: dict[str, DataFrame], fmt: str = "parquet", parallel_jobs: int = 4) -> dict[str, DataFrame]:
    """Write several independent tables at once (one Spark job per table) and re-read them.

    Spark runs jobs submitted from different threads concurrently, so small
    outputs do not leave the cluster idle while they are written one by one.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        futures = {path: pool.submit(replace_table, df, path, fmt) for path, df in outputs.items()}
        return {path: future.result() for path, future in futures.items()}


_COMPLETE = "_COMPLETE"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and its class of paths."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A folder for the next version of the tables under ``root``.

    Readers see the version once the block ends, all its tables at once. If the block fails, its folder is
    removed and the version before stays current. Earlier versions are kept for jobs
    that still read them; remove them as your retention rules say.
    """
    folder = os.path.join(root, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    fs, hadoop_path = _file_system(spark, folder)
    try:
        yield folder
    except BaseException:
        fs.delete(hadoop_path(folder), True)
        raise
    fs.create(hadoop_path(folder, _COMPLETE), True).close()


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the latest complete version under ``root``."""
    fs, hadoop_path = _file_system(spark, root)
    found = fs.listStatus(hadoop_path(root)) if fs.exists(hadoop_path(root)) else []
    complete = [s.getPath().getName() for s in found if fs.exists(hadoop_path(s.getPath(), _COMPLETE))]
    if not complete:
        raise FileNotFoundError(f"nothing has been stored under {root}")
    return os.path.join(root, max(complete))
