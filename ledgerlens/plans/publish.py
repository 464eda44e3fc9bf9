"""Jobs with side effects: loading, quarantine, views, export, snapshot and audit.

Every stored output is replaced as a whole on rerun, and the DataFrame a job
returns reads the stored files back, so its lineage starts at storage and
survives the loss of any executor that computed it.
"""

from __future__ import annotations

import secrets
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import REPORTING_DAY
from ledgerlens.operators import cleaning, marts, masking, people, quality, repayment, reports
from ledgerlens.plans.context import BankDataset
from ledgerlens.schemas import SPECS, TABLE_ORDER
from ledgerlens.sources import loading
from ledgerlens.sources.storage import new_version, replace_table, replace_tables, warehouse_path

VIEW_NAMES = [
    "vw_clean_customers", "vw_clean_accounts", "vw_clean_transactions", "vw_clean_loans",
    "vw_customer_360", "vw_monthly_customer_transactions", "vw_loan_risk_summary",
]
HIGH_VALUE_SNAPSHOT = "high_value_customers"


def reload_bank_dataset(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the loaded tables and their quarantine; one summary row per table."""
    return loading.reload_bank_dataset(spark, raw_dir, warehouse)


def load_text_files(spark: SparkSession, text_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the bank tables from text extracts; returns the loaded transactions."""
    return loading.load_text_files(spark, text_dir, warehouse).transactions


def rejected_rows(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write every refused raw row, with its reason, to the quarantine folders; read them back."""
    ds = BankDataset(spark, raw_dir)
    raw, loaded = ds.raw.by_name(), ds.loaded.by_name()
    paths = {name: loading.quarantine_path(spark, name, warehouse) for name in TABLE_ORDER}
    stored = replace_tables({path: loading.screen_table(raw[name], SPECS[name], loaded.get(SPECS[name].parent)).refused
                             for name, path in paths.items()})
    return reduce(DataFrame.unionByName,
                  [loading.describe_refused(stored[path], SPECS[name]) for name, path in paths.items()])


def register_views(ds: BankDataset) -> list[str]:
    """Publish the cleaned tables and the three marts as temporary views, replacing older ones."""
    frames = [ds.customers, ds.accounts, ds.transactions, ds.loans,
              ds.profile, ds.monthly_customer, ds.loan_risk]
    for name, df in zip(VIEW_NAMES, frames):
        df.createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def publish_clean_views(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    """Register the seven views and report how many rows each returns, through SQL."""
    names = register_views(BankDataset(spark, raw_dir, as_of))
    query = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in names)
    return spark.sql(query)


def customer_export(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY,
                    warehouse: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the 17-column profile export, ordered by customer, replacing the earlier export.

    The global sort range-partitions by Customer_ID, so file ``part-i`` holds the
    ids before those of ``part-i+1``.
    """
    export = reports.customer_export(BankDataset(spark, raw_dir, as_of).profile)
    path = warehouse_path(spark, "exports", "customer_export", warehouse=warehouse)
    return replace_table(export, path, fmt).orderBy("Customer_ID")


def export_dashboard_files(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY,
                           warehouse: str | None = None) -> DataFrame:
    """Write the profile, marts and cleaned tables as text files for BI tools, and measure the files read back.

    One row per dataset: its rows, null values and characters of text, to compare with the source. The
    profile's files keep the order of customers.
    """
    ds = BankDataset(spark, raw_dir, as_of)
    datasets = {
        "customer_export": reports.customer_export(ds.profile),
        "monthly_customer_transactions": ds.monthly_customer, "loan_risk_summary": ds.loan_risk,
        "clean_customers": ds.customers, "clean_accounts": ds.accounts, "clean_transactions": ds.transactions, "clean_loans": ds.loans,
    }
    paths = {name: warehouse_path(spark, "exports", "dashboard", name, warehouse=warehouse) for name in datasets}
    stored = replace_tables({paths[name]: rows for name, rows in datasets.items()}, "csv")

    def measured(name: str) -> DataFrame:
        rows = stored[paths[name]]
        nulls = [F.count_if(F.col(c).isNull()) for c in rows.columns]
        lengths = [F.coalesce(F.sum(F.char_length(c)), F.lit(0)) for c, kind in rows.dtypes if kind == "string"]
        return rows.agg(F.count(F.lit(1)).alias("row_count"), reduce(Column.__add__, nulls).alias("null_values"),
                        reduce(Column.__add__, lengths, F.lit(0).cast("long")).alias("text_length")).select(F.lit(name).alias("dataset"), "*")

    return reduce(DataFrame.unionByName, map(measured, datasets))


def high_value_customers(spark: SparkSession, raw_dir: str, min_inflows: float = 5000,
                         as_of: date = REPORTING_DAY, warehouse: str | None = None) -> DataFrame:
    """Store the high-value snapshot under its fixed name and return it read back, largest first."""
    snapshot = reports.high_value_customers(BankDataset(spark, raw_dir, as_of).profile, min_inflows)
    path = warehouse_path(spark, "snapshots", HIGH_VALUE_SNAPSHOT, warehouse=warehouse)
    stored = replace_table(snapshot, path)
    stored.createOrReplaceTempView(HIGH_VALUE_SNAPSHOT)
    return stored.orderBy(F.desc("Total_Inflows"))


def merged_customer_profiles(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY,
                             warehouse: str | None = None) -> DataFrame:
    """One profile per person; the table that maps customers to persons is stored for other reports."""
    ds = BankDataset(spark, raw_dir, as_of)
    persons = replace_table(people.identify_persons(ds.customers), warehouse_path(spark, "customer_persons", warehouse=warehouse))
    return people.merged_customer_profiles(ds.profile, persons, as_of)


def loan_repayment_schedule(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store every payment of the active loans, and beside it the loans without a schedule with the reason."""
    plans, without = repayment.repayment_plans(BankDataset(spark, raw_dir).loans)
    paths = [warehouse_path(spark, "loan_repayment", name, warehouse=warehouse) for name in ("schedules", "without_schedule")]
    return replace_tables(dict(zip(paths, (plans, without), strict=True)))[paths[0]]


def masked_test_dataset(spark: SparkSession, raw_dir: str, secret: str | None = None, as_of: date = REPORTING_DAY,
                        warehouse: str | None = None) -> DataFrame:
    """Store a copy of the loaded tables without real names and ids, and return the customer profile of the copy.

    The copy is a new version under ``masked`` in the warehouse. The same ``secret`` gives the same copy again; it
    is not stored. Without one, a random secret is drawn and forgotten, so nobody can find the old ids.
    """
    masked = masking.mask_tables(BankDataset(spark, raw_dir).loaded, secret or secrets.token_hex(32))
    with new_version(spark, warehouse_path(spark, "masked", warehouse=warehouse)) as folder:
        stored = replace_tables({f"{folder}/{name}": rows for name, rows in masked.by_name().items()})
    customers, accounts, transactions, loans = stored.values()
    return marts.customer_360(cleaning.clean_customers(customers, as_of), cleaning.clean_accounts(accounts, as_of),
                              cleaning.clean_transactions(transactions), cleaning.clean_loans(loans, as_of), as_of)


def quality_checks(ds: BankDataset) -> dict[str, DataFrame]:
    """Every data-quality check, by name; key and link checks read the raw tables."""
    return {
        "future_join_dates": quality.future_join_dates(ds.customers, ds.as_of),
        "future_transactions": quality.future_transactions(ds.transactions, ds.as_of),
        "customers_without_accounts": quality.customers_without_accounts(ds.customers, ds.accounts),
        "accounts_without_transactions": quality.accounts_without_transactions(ds.accounts, ds.transactions),
        "duplicate_customers": quality.duplicate_customers(ds.customers),
        "primary_key_violations": quality.primary_key_violations(ds.raw),
        "foreign_key_violations": quality.foreign_key_violations(ds.raw),
        "repeated_transaction_content": quality.repeated_transaction_content(ds.loaded.transactions),
        "transactions_before_account_open": quality.transactions_before_account_open(
            ds.transactions, ds.accounts),
        "negative_outflow_amounts": quality.negative_outflow_amounts(ds.transactions),
    }


def data_quality_audit(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY,
                       warehouse: str | None = None) -> DataFrame:
    """Run every check, write its offenders to its own folder, and count them.

    The audit only reports: nothing is filtered or stopped by its findings.
    """
    checks = quality_checks(BankDataset(spark, raw_dir, as_of))
    paths = {name: warehouse_path(spark, "audit", name, warehouse=warehouse) for name in checks}
    stored = replace_tables({paths[name]: offenders for name, offenders in checks.items()})
    counts = [stored[paths[name]].agg(F.count(F.lit(1)).alias("offenders"))
              .select(F.lit(name).alias("check_name"), "offenders") for name in checks]
    return reduce(DataFrame.unionByName, counts)
