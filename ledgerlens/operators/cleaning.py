"""Cleaning of the four loaded tables: one output row per input row.

Labels are trimmed of ASCII spaces with their case kept, cities normalised,
and ages, tenures and month keys derived against a fixed reporting day so a
rerun gives the same figures. Every rule is a built-in expression, so the
cleaning fuses into the scan's whole-stage code.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import REPORTING_DAY
from ledgerlens.functions import (
    calendar_months_between,
    city_clean,
    signed_amount,
    trim_spaces,
    year_difference,
)

# Age bands: upper bound (exclusive) of the age and the band's label.
AGE_BANDS = [(25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54")]
OLDEST_AGE_BAND = "55+"


def age_group(age: Column) -> Column:
    """Band an age; minors fall in the youngest band, a null age in the oldest."""
    expr = None
    for bound, label in AGE_BANDS:
        cond = age < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_AGE_BAND))


def clean_customers(customers: DataFrame, as_of: date = REPORTING_DAY) -> DataFrame:
    """Customers with trimmed labels, a normalised city, age, tenure and age group."""
    day = F.lit(as_of)
    age = year_difference("Birth_Date", day).cast("int")
    return customers.select(
        F.col("Customer_ID").cast("bigint").alias("Customer_ID"),
        trim_spaces("First_Name").alias("First_Name"),
        trim_spaces("Last_Name").alias("Last_Name"),
        F.upper("Gender").alias("Gender"),
        "Birth_Date",
        city_clean("City").alias("City_Clean"),
        trim_spaces("Customer_Segment").alias("Customer_Segment"),
        "Join_Date",
        trim_spaces("Status").alias("Customer_Status"),
        age.alias("Age"),
        calendar_months_between("Join_Date", day).cast("int").alias("Tenure_Months"),
        age_group(age).alias("Age_Group"),
    )


def clean_accounts(accounts: DataFrame, as_of: date = REPORTING_DAY) -> DataFrame:
    """Accounts with trimmed labels, upper-case currency and age in calendar months."""
    end = F.coalesce(F.col("Close_Date"), F.lit(as_of))
    return accounts.select(
        F.col("Account_ID").cast("bigint").alias("Account_ID"),
        F.col("Customer_ID").cast("bigint").alias("Customer_ID"),
        trim_spaces("Account_Type").alias("Account_Type"),
        "Open_Date",
        "Close_Date",
        F.upper("Currency").alias("Currency_Code"),
        trim_spaces("Account_Status").alias("Account_Status"),
        calendar_months_between("Open_Date", end).cast("int").alias("Account_Age_Months"),
    )


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions with trimmed labels, city, month keys and absolute and signed amounts.

    No row is dropped or merged; payments booked twice under two ids stay.
    """
    d = F.col("Transaction_Date")
    amount = F.col("Amount").cast("decimal(12,2)")
    return transactions.select(
        F.col("Transaction_ID").cast("bigint").alias("Transaction_ID"),
        F.col("Account_ID").cast("bigint").alias("Account_ID"),
        d.alias("Transaction_Date"),
        F.trunc(d, "month").alias("Transaction_Month"),
        F.year(d).alias("Transaction_Year"),
        F.month(d).alias("Transaction_Month_Number"),
        trim_spaces("Transaction_Type").alias("Transaction_Type"),
        trim_spaces("Direction").alias("Direction"),
        trim_spaces("Merchant_Category").alias("Merchant_Category"),
        trim_spaces("Channel").alias("Channel"),
        city_clean("City").alias("City_Clean"),
        "Is_Fraud_Flag",
        amount.alias("Amount"),
        F.abs(amount).alias("Amount_Abs"),
        signed_amount("Direction", amount).alias("Signed_Amount"),
    )


def clean_loans(loans: DataFrame, as_of: date = REPORTING_DAY) -> DataFrame:
    """Loans with trimmed labels, exact money types and length in calendar months.

    With a future end date the length is the full term, not the time elapsed.
    """
    end = F.coalesce(F.col("End_Date"), F.lit(as_of))
    return loans.select(
        F.col("Loan_ID").cast("bigint").alias("Loan_ID"),
        F.col("Customer_ID").cast("bigint").alias("Customer_ID"),
        trim_spaces("Loan_Type").alias("Loan_Type"),
        F.col("Loan_Amount").cast("decimal(14,2)").alias("Loan_Amount"),
        F.col("Interest_Rate").cast("decimal(5,2)").alias("Interest_Rate"),
        "Start_Date",
        "End_Date",
        trim_spaces("Loan_Status").alias("Loan_Status"),
        F.col("Monthly_Installment").cast("decimal(12,2)").alias("Monthly_Installment"),
        calendar_months_between("Start_Date", end).cast("int").alias("Loan_Age_Months"),
    )
