"""The cleaned tables and the customer profile of one dataset, built lazily."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import REPORTING_DAY
from ledgerlens.operators import cleaning, marts
from ledgerlens.sources.loading import BankTables, stored_loaded_tables
from ledgerlens.sources.raw import RawTables, read_raw_tables


@dataclass
class BankDataset:
    """Lazy plans over one raw dataset folder for a reporting day.

    The loaded tables are stored once per raw snapshot and read back; the
    cleaned tables and marts are lazy plans over them, so nothing else runs
    until a report is collected or written.
    """

    spark: SparkSession
    raw_dir: str
    as_of: date = REPORTING_DAY
    fmt: str = "parquet"

    @cached_property
    def raw(self) -> RawTables:
        return read_raw_tables(self.spark, self.raw_dir, self.fmt)

    @cached_property
    def loaded(self) -> BankTables:
        """The loaded tables, stored once per raw snapshot (see ``stored_loaded_tables``)."""
        return stored_loaded_tables(self.spark, self.raw_dir, self.fmt)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.loaded.customers, self.as_of)

    @cached_property
    def accounts(self) -> DataFrame:
        return cleaning.clean_accounts(self.loaded.accounts, self.as_of)

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.loaded.transactions)

    @cached_property
    def loans(self) -> DataFrame:
        return cleaning.clean_loans(self.loaded.loans, self.as_of)

    @cached_property
    def profile(self) -> DataFrame:
        return marts.customer_360(self.customers, self.accounts, self.transactions, self.loans, self.as_of)

    @cached_property
    def monthly_customer(self) -> DataFrame:
        return marts.monthly_customer_transactions(self.transactions, self.accounts)

    @cached_property
    def loan_risk(self) -> DataFrame:
        return marts.loan_risk_summary(self.loans)
