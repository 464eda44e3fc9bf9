"""Declared schemas of the four raw bank tables and their constraints.

Keys are 64-bit integers so ids may pass 2^31. Money is exact decimal.
Text columns carry a declared maximum length in characters; the loader
refuses rows whose text is longer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

CUSTOMERS = "bank_customers"
ACCOUNTS = "bank_accounts"
TRANSACTIONS = "bank_transactions"
LOANS = "bank_loans"

#: Load order: parents before children.
TABLE_ORDER = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, LOANS)

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("Customer_ID", T.LongType(), False),
    T.StructField("First_Name", T.StringType()),
    T.StructField("Last_Name", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Birth_Date", T.DateType()),
    T.StructField("City", T.StringType()),
    T.StructField("Customer_Segment", T.StringType()),
    T.StructField("Join_Date", T.DateType()),
    T.StructField("Status", T.StringType()),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("Account_ID", T.LongType(), False),
    T.StructField("Customer_ID", T.LongType()),
    T.StructField("Account_Type", T.StringType()),
    T.StructField("Open_Date", T.DateType()),
    T.StructField("Close_Date", T.DateType()),
    T.StructField("Currency", T.StringType()),
    T.StructField("Account_Status", T.StringType()),
])

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("Transaction_ID", T.LongType(), False),
    T.StructField("Account_ID", T.LongType()),
    T.StructField("Transaction_Date", T.DateType()),
    T.StructField("Transaction_Type", T.StringType()),
    T.StructField("Amount", T.DecimalType(12, 2)),
    T.StructField("Direction", T.StringType()),
    T.StructField("Merchant_Category", T.StringType()),
    T.StructField("Channel", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Is_Fraud_Flag", T.BooleanType()),
])

LOANS_SCHEMA = T.StructType([
    T.StructField("Loan_ID", T.LongType(), False),
    T.StructField("Customer_ID", T.LongType()),
    T.StructField("Loan_Type", T.StringType()),
    T.StructField("Loan_Amount", T.DecimalType(14, 2)),
    T.StructField("Interest_Rate", T.DecimalType(5, 2)),
    T.StructField("Start_Date", T.DateType()),
    T.StructField("End_Date", T.DateType()),
    T.StructField("Loan_Status", T.StringType()),
    T.StructField("Monthly_Installment", T.DecimalType(12, 2)),
])


@dataclass(frozen=True)
class TableSpec:
    """A raw table: its schema, key, declared text lengths and parent link."""

    name: str
    schema: T.StructType
    key: str
    max_lengths: dict[str, int]
    foreign_key: str | None = None
    parent: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Declared maximum text lengths, in characters, per table and column.
SPECS: dict[str, TableSpec] = {
    CUSTOMERS: TableSpec(
        CUSTOMERS, CUSTOMERS_SCHEMA, "Customer_ID",
        {"First_Name": 50, "Last_Name": 50, "Gender": 1, "City": 50,
         "Customer_Segment": 20, "Status": 20},
    ),
    ACCOUNTS: TableSpec(
        ACCOUNTS, ACCOUNTS_SCHEMA, "Account_ID",
        {"Account_Type": 20, "Currency": 3, "Account_Status": 20},
        foreign_key="Customer_ID", parent=CUSTOMERS,
    ),
    TRANSACTIONS: TableSpec(
        TRANSACTIONS, TRANSACTIONS_SCHEMA, "Transaction_ID",
        {"Transaction_Type": 30, "Direction": 10, "Merchant_Category": 50,
         "Channel": 20, "City": 50},
        foreign_key="Account_ID", parent=ACCOUNTS,
    ),
    LOANS: TableSpec(
        LOANS, LOANS_SCHEMA, "Loan_ID",
        {"Loan_Type": 20, "Loan_Status": 20},
        foreign_key="Customer_ID", parent=CUSTOMERS,
    ),
}
