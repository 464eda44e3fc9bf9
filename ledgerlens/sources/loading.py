"""Screening raw bank tables into loaded tables that honour keys, lengths and links.

A raw row is refused when, in this order:

1. ``too_long``: a text value is longer, in characters, than its declared length;
2. ``conflicting_key``: its table holds rows with the same key that differ in any
   column (every row of that key is refused);
3. ``missing_parent``: its non-null foreign key names no loaded parent row.

Identical copies of an accepted row load once. Values are stored as delivered.

Design for scale. Nearly all rows have a key of their own, fitting texts and a
parent, and load as they are. Finding the others takes keys only: those that
come more than once, and foreign keys without a parent. Both are few, so one
scan splits the table without a shuffle of whole rows. Only the doubtful rows
are then compared by key: its smallest and largest row (as structs, under
Spark's total order where nulls equal nulls) are equal exactly when all its
rows are identical, and the loaded row is then that struct.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import ACCOUNTS, CUSTOMERS, LOANS, SPECS, TABLE_ORDER, TRANSACTIONS, TableSpec
from ledgerlens.sources.raw import RawTables, read_raw_tables, table_path
from ledgerlens.sources.storage import current_version, known_keys, new_version, replace_table, warehouse_path
from ledgerlens.sources.text_files import read_text

# Part of every stored snapshot's id: raise it when the screening rules change,
# so snapshots built under earlier rules are not reused.
SCREENING_RULES_VERSION = 2

TOO_LONG = "too_long"
CONFLICTING_KEY = "conflicting_key"
MISSING_PARENT = "missing_parent"


def too_long(spec: TableSpec) -> Column:
    """True when any text column of the row exceeds its declared length."""
    checks = [F.coalesce(F.length(F.col(c)) > F.lit(n), F.lit(False))
              for c, n in spec.max_lengths.items()]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


@dataclass(frozen=True)
class ScreenedTable:
    """A raw table split into its loaded rows and its refused raw rows, whole with their ``reason``."""

    spec: TableSpec
    raw: DataFrame
    loaded: DataFrame
    refused: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """Table, key and reason of every refused row."""
        return describe_refused(self.refused, self.spec)


def key_aggregates(flagged: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key: copies, any copy too long, and the smallest and largest row.

    ``flagged`` holds the table's columns and ``_too_long``. Rows are compared
    as structs of all non-key columns under Spark's total order, in which nulls
    are equal to each other and smaller than any value; a key's rows are all
    identical exactly when its smallest and largest row are equal. The
    aggregates are mergeable: :func:`merge_key_aggregates` combines those of
    several batches into the aggregates of their union.
    """
    row = F.struct(*[c for c in spec.columns if c != spec.key])
    return flagged.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("_too_long").alias("_too_long"),
        F.min(row).alias("_lo"), F.max(row).alias("_hi"))


def merge_key_aggregates(aggregates: DataFrame, spec: TableSpec) -> DataFrame:
    """Combine several rows of :func:`key_aggregates` per key into one."""
    return aggregates.groupBy(spec.key).agg(
        F.sum("_copies").alias("_copies"), F.max("_too_long").alias("_too_long"),
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))


def key_verdict(stats: DataFrame, spec: TableSpec) -> DataFrame:
    """From key aggregates: copies, too-long flag, conflict flag and the row's values."""
    others = [c for c in spec.columns if c != spec.key]
    return stats.select(
        spec.key, "_copies", "_too_long", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"),
        *[F.col("_lo").getField(c).alias(c) for c in others],
    )


def _key_statistics(flagged: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key: copies, whether any copy is too long, and whether rows conflict."""
    return key_verdict(key_aggregates(flagged, spec), spec)


def flag_too_long(raw: DataFrame, spec: TableSpec) -> DataFrame:
    return raw.select(*spec.columns, too_long(spec).alias("_too_long"))


def missing_parents(child: DataFrame, spec: TableSpec, parent_keys: DataFrame) -> DataFrame:
    """The distinct foreign keys of ``child`` that name no row of ``parent_keys``."""
    named = child.select(F.col(spec.foreign_key).alias("_missing")).where(F.col("_missing").isNotNull()).distinct()
    parents = parent_keys.select(F.col(SPECS[spec.parent].key).alias("_parent_key"))
    return named.join(parents, F.col("_missing") == F.col("_parent_key"), "left_anti")


def set_apart(raw: DataFrame, spec: TableSpec, repeated: DataFrame, missing: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The rows that load as they are, and the doubtful ones, which break a rule or must be compared by key.

    ``repeated`` holds the keys that have other rows as ``_repeated``, ``missing`` the foreign keys without a
    parent as ``_missing``.
    """
    rows = flag_too_long(raw, spec).join(repeated, F.col(spec.key) == F.col("_repeated"), "left")
    doubt = F.col("_too_long") | F.col(spec.key).isNull() | F.col("_repeated").isNotNull()
    if missing is not None:
        rows = rows.join(missing, F.col(spec.foreign_key) == F.col("_missing"), "left")
        doubt = doubt | F.col("_missing").isNotNull()
    return rows.where(~doubt).select(*spec.columns), rows.where(doubt).select(*spec.columns)


def screen_table(raw: DataFrame, spec: TableSpec, parent_keys: DataFrame | None = None) -> ScreenedTable:
    """Apply the three rules to one raw table.

    ``parent_keys`` holds the loaded parent's key column (named as the parent's
    key); it is required when the table has a foreign key.
    """
    if spec.foreign_key is not None and parent_keys is None:
        raise ValueError(f"{spec.name} needs the loaded keys of {spec.parent}")
    repeated = known_keys(raw.groupBy(F.col(spec.key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
                          .where("_n > 1 and _repeated is not null").select("_repeated"))
    missing = known_keys(missing_parents(raw, spec, parent_keys)) if spec.foreign_key is not None else None
    plain, doubtful = set_apart(raw, spec, repeated, missing)
    accepted = (_key_statistics(flag_too_long(doubtful, spec), spec)
                .where(~F.col("_conflict") & ~F.col("_too_long")).select(*spec.columns))
    if missing is not None:
        accepted = accepted.join(missing, F.col(spec.foreign_key) == F.col("_missing"), "left_anti")
    return ScreenedTable(spec, raw, plain.unionByName(accepted), refused_records(doubtful, spec, accepted))


def describe_refused(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Refused records of one table in the columns that all tables share."""
    return records.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).cast("bigint").alias("record_key"), "reason")


def refused_records(raw: DataFrame, spec: TableSpec, loaded: DataFrame) -> DataFrame:
    """Every raw row whose key did not load, whole, with the first rule it breaks as ``reason``.

    A key loads exactly when all its rows are identical and pass, so the
    refused rows are the raw rows anti-joined with the loaded keys. Only those
    few rows need the exact per-key conflict check; a refused row that is
    neither too long nor in conflict was refused for its missing parent.
    """
    refused = flag_too_long(raw, spec).join(loaded.select(spec.key), spec.key, "left_anti")
    conflicts = (key_verdict(key_aggregates(refused, spec), spec)
                 .where(F.col("_conflict")).select(spec.key, F.lit(True).alias("_conflict")))
    return (
        refused.join(conflicts, spec.key, "left")
        .select(
            *spec.columns,
            F.when(F.col("_too_long"), F.lit(TOO_LONG))
            .when(F.col("_conflict"), F.lit(CONFLICTING_KEY))
            .otherwise(F.lit(MISSING_PARENT)).alias("reason"),
        )
    )


@dataclass(frozen=True)
class BankTables:
    """The four loaded tables: one row per key, raw values, valid links."""

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    loans: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {CUSTOMERS: self.customers, ACCOUNTS: self.accounts,
                TRANSACTIONS: self.transactions, LOANS: self.loans}


def screen_bank_tables(raw: RawTables) -> dict[str, ScreenedTable]:
    """Screen the four tables lazily, parents before children."""
    tables = raw.by_name()
    screened: dict[str, ScreenedTable] = {}
    for name in TABLE_ORDER:
        spec = SPECS[name]
        parent = screened[spec.parent].loaded.select(SPECS[spec.parent].key) if spec.parent else None
        screened[name] = screen_table(tables[name], spec, parent)
    return screened


def loaded_from_raw(raw: RawTables) -> BankTables:
    s = screen_bank_tables(raw)
    return BankTables(s[CUSTOMERS].loaded, s[ACCOUNTS].loaded, s[TRANSACTIONS].loaded, s[LOANS].loaded)


def load_bank_tables(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> BankTables:
    """The loaded tables derived lazily from the raw tables in ``raw_dir``.

    Gives the same rows as :func:`reload_bank_dataset` stores, without writing;
    reports that read "the loaded tables" start here.
    """
    return loaded_from_raw(read_raw_tables(spark, raw_dir, fmt))


def rejected_rows(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every raw row the load refuses, with the first rule it breaks."""
    screened = screen_bank_tables(read_raw_tables(spark, raw_dir, fmt))
    return reduce(DataFrame.unionByName, [screened[n].rejected for n in TABLE_ORDER])


def quarantine_path(spark: SparkSession, table: str, warehouse: str | None = None) -> str:
    return warehouse_path(spark, "quarantine", table, warehouse=warehouse)


def _bank_root(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse_path(spark, "bank", warehouse=warehouse)


def read_loaded_tables(spark: SparkSession, warehouse: str | None = None) -> BankTables:
    """The loaded tables as last stored by :func:`reload_bank_dataset` or :func:`load_text_files`."""
    folder = current_version(spark, _bank_root(spark, warehouse))
    read = {n: spark.read.schema(SPECS[n].schema).parquet(os.path.join(folder, "loaded", n)) for n in TABLE_ORDER}
    return BankTables(read[CUSTOMERS], read[ACCOUNTS], read[TRANSACTIONS], read[LOANS])


def read_quarantine(spark: SparkSession, table: str, warehouse: str | None = None) -> DataFrame:
    """The rows of one table that the last load refused, whole, with their ``reason``."""
    return spark.read.parquet(os.path.join(current_version(spark, _bank_root(spark, warehouse)), "quarantine", table))


def _load(raw: dict[str, DataFrame], folder: str) -> DataFrame:
    """Store the loaded tables and the quarantine in ``folder``; rows read, loaded and rejected per table."""
    stored: dict[str, DataFrame] = {}
    summaries = []
    for name in TABLE_ORDER:
        spec = SPECS[name]
        parent = stored[spec.parent].select(SPECS[spec.parent].key) if spec.parent else None
        screened = screen_table(raw[name], spec, parent)
        stored[name] = replace_table(screened.loaded, os.path.join(folder, "loaded", name))
        quarantine = replace_table(screened.refused, os.path.join(folder, "quarantine", name))
        counts = [
            raw[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit("rows_read").alias("measure"), "n"),
            stored[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit("rows_loaded").alias("measure"), "n"),
            quarantine.agg(F.count(F.lit(1)).alias("n")).select(F.lit("rows_rejected").alias("measure"), "n"),
        ]
        summaries.append(
            reduce(DataFrame.unionByName, counts)
            .groupBy(F.lit(name).alias("table_name"))
            .pivot("measure", ["rows_read", "rows_loaded", "rows_rejected"])
            .agg(F.sum("n"))
        )
    return reduce(DataFrame.unionByName, summaries)


def reload_bank_dataset(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Load the four raw tables into stored tables, replacing any earlier load.

    Parents are stored before children, and each child is checked against the
    stored parent, so the link check reads storage rather than recomputing the
    parent. Refused rows go to a quarantine beside the loaded tables
    with their reason. All tables change at once when the load is complete; a load that stops leaves
    the earlier ones. Returns one row per table: rows read, loaded and
    rejected. Rerunning on the same input stores the same tables.
    """
    with new_version(spark, _bank_root(spark, warehouse)) as folder:
        return _load(read_raw_tables(spark, raw_dir, fmt).by_name(), folder)


def load_text_files(spark: SparkSession, text_dir: str, warehouse: str | None = None) -> BankTables:
    """Load the four tables from text extracts ``<table>.csv``, files or folders, by the rules of :func:`reload_bank_dataset`.

    See :mod:`ledgerlens.sources.text_files` for the format. A header with a missing or unknown column, or a value
    that does not fit its type, stops the load and leaves the earlier tables as they were.
    """
    text = {name: read_text(spark, table_path(text_dir, name, "csv"), SPECS[name].schema) for name in TABLE_ORDER}
    with new_version(spark, _bank_root(spark, warehouse)) as folder:
        # Text is parsed once, which also checks every value before anything is loaded.
        parsed = {name: replace_table(rows, os.path.join(folder, "parsed", name)) for name, rows in text.items()}
        _load(parsed, folder)
    return read_loaded_tables(spark, warehouse)


def raw_snapshot_id(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> str:
    """A fingerprint of the raw files (path, size, modification time) and the rules version.

    Only file metadata is listed on the driver; no data is read.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in TABLE_ORDER:
        path = jvm.org.apache.hadoop.fs.Path(table_path(raw_dir, name, fmt))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    entries.append(f"rules|{SCREENING_RULES_VERSION}")
    digest = hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:24]
    return f"{fmt}-{digest}"


def _store_loaded(raw: dict[str, DataFrame], root: str, names: list[str]) -> dict[str, ScreenedTable]:
    """Screen and store the tables of ``names`` under ``root``, each child against its stored parent."""
    stored: dict[str, DataFrame] = {}
    screened: dict[str, ScreenedTable] = {}
    for name in names:
        spec = SPECS[name]
        parent = stored[spec.parent].select(SPECS[spec.parent].key) if spec.parent else None
        screened[name] = screen_table(raw[name], spec, parent)
        stored[name] = replace_table(screened[name].loaded, os.path.join(root, name))
    return screened


def stored_loaded_tables(spark: SparkSession, raw_dir: str, fmt: str = "parquet",
                         warehouse: str | None = None, transactions: bool = True) -> BankTables:
    """The loaded tables of this raw snapshot, stored once in the warehouse and then reused.

    Reports read the loaded tables many times; screening 4 raw tables on every
    report would repeat the key aggregations and link joins each time. The
    first call for a snapshot stores the loaded tables (parents first, as the
    reload does) in a staging folder and publishes it with one rename; later
    calls, also from other sessions, read the stored files. New or changed raw
    files give a new snapshot id, so a stale copy is never used. Reading stored files also cuts
    the lineage, so a lost executor recomputes from storage, not from raw data.

    With ``transactions=False`` the transactions, by far the largest table, are neither read nor stored, and the
    result has none: for jobs that get them as a stream.
    """
    names = [n for n in TABLE_ORDER if transactions or n != TRANSACTIONS]
    snapshot = raw_snapshot_id(spark, raw_dir, fmt) + ("" if transactions else "-without-transactions")
    root = warehouse_path(spark, "loaded-snapshots", snapshot, warehouse=warehouse)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    final = hadoop_path(root)
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    location = root
    if not fs.exists(hadoop_path(root, "_COMPLETE")):
        # Build in a private staging folder and publish it with one rename, so
        # concurrent first readers never see or overwrite a half-written copy.
        staging = f"{root}.staging-{uuid.uuid4().hex}"
        _store_loaded(read_raw_tables(spark, raw_dir, fmt).by_name(), staging, names)
        fs.create(hadoop_path(staging, "_COMPLETE"), True).close()
        published = not fs.exists(final) and fs.rename(hadoop_path(staging), final)
        if published or fs.exists(hadoop_path(root, "_COMPLETE")):
            if not published:
                fs.delete(hadoop_path(staging), True)
        else:
            location = staging
    read = {n: spark.read.schema(SPECS[n].schema).parquet(os.path.join(location, n)) for n in names}
    arrived = read[TRANSACTIONS] if transactions else spark.createDataFrame([], SPECS[TRANSACTIONS].schema)
    return BankTables(read[CUSTOMERS], read[ACCOUNTS], arrived, read[LOANS])
