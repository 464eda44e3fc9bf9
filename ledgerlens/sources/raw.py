"""Scans of the raw bank tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import ACCOUNTS, CUSTOMERS, LOANS, SPECS, TRANSACTIONS


def table_path(raw_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of one raw table inside a dataset folder: ``<dir>/<table>.<fmt>``."""
    return os.path.join(raw_dir, f"{table}.{fmt}")


def _flag(name: str) -> Column:
    """A flag from its text; anything but 0, 1, true, false and null is an error."""
    text = F.lower(F.col(name))
    wrong = F.raise_error(F.concat(F.lit(f"{name} is not a flag: "), F.col(name)))
    return (F.when(text.isNull(), F.lit(None).cast("boolean")).when(text.isin("1", "true"), True)
            .when(text.isin("0", "false"), False).otherwise(wrong.cast("boolean")).alias(name))


def read_raw(spark: SparkSession, raw_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table into its declared types.

    Parquet is read with the declared schema, so a file whose column types
    differ fails instead of being silently widened. CSV is parsed with the same
    schema in FAILFAST mode: a malformed date, number or flag stops the load, and
    so does a header whose columns differ in name or order. Flags may be
    written as 0 and 1 or as true and false.
    """
    spec = SPECS[table]
    reader = spark.read.schema(spec.schema)
    path = table_path(raw_dir, table, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # Spaces around values are data here (labels are trimmed by the cleaning).
        as_text = T.StructType([T.StructField(f.name, T.StringType()) if f.dataType == T.BooleanType() else f
                                for f in spec.schema])
        return (spark.read.schema(as_text).option("header", True).option("enforceSchema", False)
                .option("mode", "FAILFAST")
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(path).select(*[_flag(f.name) if f.dataType == T.BooleanType() else f.name for f in spec.schema]))
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported raw format: {fmt}")


@dataclass(frozen=True)
class RawTables:
    """The four raw tables as delivered."""

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    loans: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {CUSTOMERS: self.customers, ACCOUNTS: self.accounts,
                TRANSACTIONS: self.transactions, LOANS: self.loans}


def read_raw_tables(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> RawTables:
    return RawTables(
        read_raw(spark, raw_dir, CUSTOMERS, fmt),
        read_raw(spark, raw_dir, ACCOUNTS, fmt),
        read_raw(spark, raw_dir, TRANSACTIONS, fmt),
        read_raw(spark, raw_dir, LOANS, fmt),
    )
