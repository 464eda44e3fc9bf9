"""Data-quality checks. Each returns its offenders; none alters or gates a load.

Key and link checks read the raw tables, since the load already removes what
they find; the other checks read the loaded, cleaned tables.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import REPORTING_DAY
from ledgerlens.functions import direction_is
from ledgerlens.schemas import SPECS, TABLE_ORDER
from ledgerlens.sources.loading import missing_parents
from ledgerlens.sources.raw import RawTables
from ledgerlens.sources.storage import known_keys


def key_violations(raw: DataFrame, table: str) -> DataFrame:
    """Key values on two or more raw rows (or null), with row and version counts.

    Counting by key shuffles keys only. Whole rows are compared just for the
    repeated keys, identical ones collapsed with their multiplicity first.
    """
    spec = SPECS[table]
    repeated = known_keys(raw.groupBy(F.col(spec.key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
                          .where((F.col("_n") > 1) | F.col("_key").isNull()).select("_key"))
    versions = raw.join(repeated, F.col(spec.key).eqNullSafe(F.col("_key")), "left_semi").groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(spec.key)
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(
            F.lit(table).alias("table_name"),
            F.col(spec.key).cast("bigint").alias("key_value"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        )
    )


def primary_key_violations(raw: RawTables) -> DataFrame:
    """Key violations of all four raw tables."""
    tables = raw.by_name()
    return reduce(DataFrame.unionByName, [key_violations(tables[n], n) for n in TABLE_ORDER])


def link_violations(child: DataFrame, child_table: str, parent: DataFrame) -> DataFrame:
    """Child rows whose non-null foreign key names no parent row (raw tables).

    Only distinct keys are compared with the parent's, so rows of a busy parent
    are not shuffled.
    """
    spec = SPECS[child_table]
    return (
        child.join(known_keys(missing_parents(child, spec, parent)), F.col(spec.foreign_key) == F.col("_missing"), "left_semi")
        .select(
            F.lit(child_table).alias("child_table"),
            F.col(spec.key).cast("bigint").alias("child_key"),
            F.lit(spec.parent).alias("parent_table"),
            F.col(spec.foreign_key).cast("bigint").alias("missing_key"),
        )
    )


def foreign_key_violations(raw: RawTables) -> DataFrame:
    """Link violations of accounts, transactions and loans."""
    tables = raw.by_name()
    parts = [link_violations(tables[n], n, tables[SPECS[n].parent])
             for n in TABLE_ORDER if SPECS[n].parent]
    return reduce(DataFrame.unionByName, parts)


def future_join_dates(cust: DataFrame, as_of: date = REPORTING_DAY) -> DataFrame:
    """Cleaned customers who joined after the reporting day (the day itself passes)."""
    return cust.where(F.col("Join_Date") > F.lit(as_of))


def future_transactions(txn: DataFrame, as_of: date = REPORTING_DAY) -> DataFrame:
    """Cleaned transactions dated after the reporting day."""
    return txn.where(F.col("Transaction_Date") > F.lit(as_of))


def customers_without_accounts(cust: DataFrame, acct: DataFrame) -> DataFrame:
    """Customers who hold no account of any status."""
    owners = acct.select("Customer_ID").where(F.col("Customer_ID").isNotNull())
    return cust.join(owners, "Customer_ID", "left_anti")


def accounts_without_transactions(acct: DataFrame, txn: DataFrame) -> DataFrame:
    """Accounts that have no transaction at all.

    The transactions are reduced to their distinct account ids first (combined
    map-side), so a heavily used account adds one row per task, not all of its rows.
    """
    used = txn.select("Account_ID").where(F.col("Account_ID").isNotNull()).distinct()
    return acct.join(used, "Account_ID", "left_anti")


def duplicate_customers(cust: DataFrame) -> DataFrame:
    """Groups of customer rows with the same names (ignoring case) and birth date."""
    return (
        cust.groupBy(
            F.lower("First_Name").alias("_first"),
            F.lower("Last_Name").alias("_last"),
            "Birth_Date",
        )
        .agg(
            F.min("First_Name").alias("First_Name"),
            F.min("Last_Name").alias("Last_Name"),
            F.count(F.lit(1)).alias("duplicate_count"),
        )
        .where(F.col("duplicate_count") > 1)
        .select("First_Name", "Last_Name", "Birth_Date", "duplicate_count")
    )


TRANSACTION_CONTENT = [
    "Account_ID", "Transaction_Date", "Transaction_Type", "Amount", "Direction",
    "Merchant_Category", "Channel", "City", "Is_Fraud_Flag",
]


def repeated_transaction_content(transactions: DataFrame) -> DataFrame:
    """Loaded transactions that repeat an earlier one in every column but the id.

    Each repeated row is reported with the smallest id of its group. Counting
    by a hash of the content finds the few rows that may be repeated; only
    those are grouped by their whole content, and groups with repeats are joined
    back (null-safe), so a large group never has to be sorted or held by one task.
    """
    content = F.xxhash64(*TRANSACTION_CONTENT)
    candidates = known_keys(transactions.groupBy(content.alias("_content")).agg(F.count(F.lit(1)).alias("_n"))
                            .where("_n > 1").select("_content"))
    transactions = transactions.join(candidates, content == F.col("_content"), "left_semi")
    groups = (
        transactions.groupBy(*TRANSACTION_CONTENT)
        .agg(F.min("Transaction_ID").alias("Original_Transaction_ID"),
             F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .drop("_rows")
    )
    g = groups.alias("g")
    t = transactions.alias("t")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"t.{c}").eqNullSafe(F.col(f"g.{c}")) for c in TRANSACTION_CONTENT])
    return (
        t.join(g, cond, "inner")
        .where(F.col("t.Transaction_ID") != F.col("g.Original_Transaction_ID"))
        .select(
            F.col("t.Transaction_ID").alias("Transaction_ID"),
            F.col("g.Original_Transaction_ID").alias("Original_Transaction_ID"),
            F.col("t.Account_ID").alias("Account_ID"),
            F.col("t.Transaction_Date").alias("Transaction_Date"),
            F.col("t.Amount").alias("Amount"),
        )
    )


def transactions_before_account_open(txn: DataFrame, acct: DataFrame) -> DataFrame:
    """Transactions dated before their account was opened, with the gap in days."""
    opened = acct.select("Account_ID", "Open_Date")
    return (
        txn.select("Transaction_ID", "Account_ID", "Transaction_Date")
        .join(opened, "Account_ID")
        .where(F.col("Transaction_Date") < F.col("Open_Date"))
        .select(
            "Transaction_ID", "Account_ID", "Transaction_Date", "Open_Date",
            F.datediff("Open_Date", "Transaction_Date").alias("Days_Before_Open"),
        )
    )


def negative_outflow_amounts(txn: DataFrame) -> DataFrame:
    """Outgoing transactions with a negative amount (their signed amount is positive)."""
    return (
        txn.where(direction_is("Direction", "out") & (F.col("Amount") < 0))
        .select("Transaction_ID", "Account_ID", "Transaction_Date", "Amount", "Signed_Amount")
    )


def mixed_currency_customers(acct: DataFrame) -> DataFrame:
    """Customers whose accounts hold two or more currencies.

    The set of currencies per customer is bounded by the number of currency
    codes, so collecting it per group stays small.
    """
    return (
        acct.where(F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID")
        .agg(
            F.array_sort(F.collect_set("Currency_Code")).alias("Currencies"),
            F.count(F.lit(1)).alias("Accounts_Count"),
        )
        .where(F.size("Currencies") >= 2)
    )
