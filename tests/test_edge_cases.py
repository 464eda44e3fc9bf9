"""Hand-built rows with literal expectations for the cleaning, profile and report rules.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, marts, quality, reports, windows
from ledgerlens.schemas import ACCOUNTS_SCHEMA, CUSTOMERS_SCHEMA, LOANS_SCHEMA, TRANSACTIONS_SCHEMA

AS_OF = date(2026, 4, 1)
D = Decimal


def customers(spark, rows):
    full = [(r + (None,) * 9)[:9] for r in rows]
    return spark.createDataFrame(full, CUSTOMERS_SCHEMA)


def accounts(spark, rows):
    full = [(r + (None,) * 7)[:7] for r in rows]
    return spark.createDataFrame(full, ACCOUNTS_SCHEMA)


def transactions(spark, rows):
    full = [(r + (None,) * 10)[:10] for r in rows]
    return spark.createDataFrame(full, TRANSACTIONS_SCHEMA)


def loans(spark, rows):
    full = [(r + (None,) * 9)[:9] for r in rows]
    return spark.createDataFrame(full, LOANS_SCHEMA)


def txn(tid, acct, day, amount, direction="Out", channel="Web", flag=False):
    return (tid, acct, day, "Transfer", amount, direction, "Groceries", channel, "Town", flag)


# --------------------------------------------------------------------- cleaning

def test_city_age_and_tenure_rules(spark):
    rows = [
        (1, " Ann ", "Lee ", "f", date(2001, 12, 31), " nOWY sACZ ", " Retail ", date(2026, 3, 31), " Active "),
        (2, "Bo", "Ek", "m", None, None, "Premium", date(2026, 5, 1), "Inactive"),
        (3, "Cy", "Ox", "X", date(2015, 6, 1), "  ", "Business", date(2020, 1, 15), "Active"),
        (4, "Di", "Ra", " ", date(1960, 1, 1), "\tTab ", "Retail", None, "Active"),
    ]
    out = {r.Customer_ID: r for r in cleaning.clean_customers(customers(spark, rows), AS_OF).collect()}
    assert out[1].City_Clean == "Nowy sacz"
    assert (out[1].Age, out[1].Age_Group, out[1].Tenure_Months) == (25, "25-34", 1)
    assert (out[1].First_Name, out[1].Last_Name, out[1].Gender) == ("Ann", "Lee", "F")
    assert (out[1].Customer_Segment, out[1].Customer_Status) == ("Retail", "Active")
    assert (out[2].City_Clean, out[2].Age, out[2].Age_Group, out[2].Tenure_Months) == ("Unknown", None, "55+", -1)
    assert (out[3].City_Clean, out[3].Age_Group) == ("Unknown", "18-24")
    assert out[4].City_Clean == "\ttab"
    assert out[4].Gender == " "
    assert out[4].Tenure_Months is None


def test_account_and_loan_ages_count_calendar_months(spark):
    acct = accounts(spark, [(10, 1, "Savings", date(2026, 1, 31), None, "pln", "Open"),
                            (11, 1, "Savings", date(2020, 12, 31), date(2021, 1, 1), "EUR", "Closed")])
    ages = {r.Account_ID: (r.Account_Age_Months, r.Currency_Code)
            for r in cleaning.clean_accounts(acct, AS_OF).collect()}
    assert ages == {10: (3, "PLN"), 11: (1, "EUR")}
    loan = loans(spark, [(7, 1, "Cash", D("1000.00"), D("5.00"), date(2025, 1, 15), date(2035, 1, 1), "Active")])
    assert cleaning.clean_loans(loan, AS_OF).first().Loan_Age_Months == 120


def test_signed_amount_negates_only_outflows(spark):
    t = transactions(spark, [txn(1, 1, date(2026, 1, 1), D("-10.00"), "Out"),
                             txn(2, 1, date(2026, 1, 1), D("10.00"), " out "),
                             txn(3, 1, date(2026, 1, 1), D("10.00"), None),
                             txn(4, 1, None, D("5.00"), "IN")])
    out = {r.Transaction_ID: r for r in cleaning.clean_transactions(t).collect()}
    assert [out[i].Signed_Amount for i in (1, 2, 3, 4)] == [D("10.00"), D("-10.00"), D("10.00"), D("5.00")]
    assert out[2].Direction == "out"
    assert out[4].Transaction_Month is None and out[4].Transaction_Year is None
    assert out[1].Transaction_Month == date(2026, 1, 1)


# ------------------------------------------------------------------ the profile

def profile(spark, cust_rows, acct_rows, txn_rows, loan_rows=()):
    c = cleaning.clean_customers(customers(spark, cust_rows), AS_OF)
    a = cleaning.clean_accounts(accounts(spark, acct_rows), AS_OF)
    t = cleaning.clean_transactions(transactions(spark, txn_rows))
    lo = cleaning.clean_loans(loans(spark, list(loan_rows)) if loan_rows else
                              spark.createDataFrame([], LOANS_SCHEMA), AS_OF)
    return {r.Customer_ID: r for r in marts.customer_360(c, a, t, lo, AS_OF).collect()}


def person(cid, status="Active"):
    return (cid, "N", "M", "F", date(1990, 1, 1), "Town", "Retail", date(2020, 1, 1), status)


def test_churn_tiers(spark):
    cust = [person(1, "Inactive"), person(2, " inactive "), person(3), person(4), person(5), person(6), person(7)]
    acct = [(100 + i, i, "Personal", date(2020, 1, 1), None, "PLN", "Open") for i in range(1, 8)]
    recent = date(2026, 3, 1)
    txns = [txn(1000 + k, 101, recent, D("5.00"), "Out") for k in range(3)]
    txns += [txn(2000 + k, 102, recent, D("100.00"), "In") for k in range(4)]
    txns += [txn(3000, 103, date(2026, 1, 1), D("50.00"), "In")]
    txns += [txn(4000, 104, date(2025, 12, 31), D("50.00"), "In")]
    txns += [txn(5000, 105, recent, D("20.00"), "In"), txn(5001, 105, recent, D("20.00"), "Out")]
    txns += [txn(6000, 106, recent, D("20.00"), "In"), txn(6001, 106, recent, D("20.01"), "Out")]
    out = profile(spark, cust, acct, txns)
    assert out[1].Churn_Risk == "High"
    assert out[2].Churn_Risk == "Low"
    assert (out[3].Days_Since_Last_Transaction, out[3].Churn_Risk) == (90, "Low")
    assert (out[4].Days_Since_Last_Transaction, out[4].Churn_Risk) == (91, "Medium")
    assert out[5].Churn_Risk == "Low"
    assert out[6].Churn_Risk == "Medium"
    seven = out[7]
    assert (seven.Transactions_Count, seven.Total_Inflows, seven.Last_Transaction_Date,
            seven.Days_Since_Last_Transaction, seven.Avg_Transaction_Amount, seven.Churn_Risk) == \
        (0, D("0.00"), None, None, D("0"), "Low")


def test_profile_counts_do_not_multiply(spark):
    cust = [person(1)]
    acct = [(10, 1, "Personal", date(2020, 1, 1)), (11, 1, "Savings", date(2020, 1, 1))]
    txns = [txn(1, 10, date(2026, 1, 1), D("1.00"), "In"), txn(2, 10, date(2026, 1, 2), D("2.00"), "In"),
            txn(3, 11, date(2026, 1, 3), D("4.00"), "Out")]
    lns = [(1, 1, "Cash", D("100.00"), D("7.00")), (2, 1, "Car", D("300.00"), None)]
    row = profile(spark, cust, acct, txns, lns)[1]
    assert (row.Transactions_Count, row.Loans_Count) == (3, 2)
    assert (row.Total_Inflows, row.Total_Outflows) == (D("3.00"), D("4.00"))
    assert row.Avg_Transaction_Amount == D("2.333333")
    assert (row.Total_Loan_Amount, row.Avg_Interest_Rate) == (D("400.00"), D("7.000000"))


def test_loan_risk_bands(spark):
    lns = [(1, 1, "Cash", D("1.00"), D("10.00")), (2, 2, "Cash", D("1.00"), D("7.00")),
           (3, 3, "Cash", D("1.00"), D("6.99")), (4, 4, "Cash", D("1.00"), None),
           (5, 5, "Cash", D("1.00"), D("6.99")), (6, 5, "Cash", D("1.00"), D("7.02"))]
    out = {r.Customer_ID: (r.Avg_Interest_Rate, r.Loan_Risk_Band)
           for r in marts.loan_risk_summary(cleaning.clean_loans(loans(spark, lns), AS_OF)).collect()}
    assert out == {1: (D("10.000000"), "High"), 2: (D("7.000000"), "Medium"), 3: (D("6.990000"), "Low"),
                   4: (None, "Low"), 5: (D("7.005000"), "Medium")}


# -------------------------------------------------------------------- reports

def test_fraud_rate_counts_null_as_not_fraud(spark):
    t = cleaning.clean_transactions(transactions(spark, [
        txn(1, 1, date(2026, 1, 1), D("1.00"), flag=True), txn(2, 1, date(2026, 1, 1), D("1.00"), flag=False),
        txn(3, 1, date(2026, 1, 1), D("1.00"), flag=None)]))
    row = reports.fraud_rate_by_channel(t).first()
    assert (row.Transactions_Count, row.Fraud_Count, row.Fraud_Rate_Pct) == (3, 1, D("33.33"))


def test_above_average_thresholds(spark):
    c360 = spark.createDataFrame([(1, D("0.00")), (2, D("0.00")), (3, D("20.00")), (4, D("30.00"))],
                                 "Customer_ID long, Total_Outflows decimal(22,2)")
    kept = sorted(r.Customer_ID for r in reports.above_average_outflow_customers(c360).collect())
    assert kept == [3, 4]
    acct = accounts(spark, [(1, 1), (2, 1), (3, 1), (4, 1)])
    t = transactions(spark, [txn(10, 3, date(2026, 1, 1), D("1")), txn(11, 3, date(2026, 1, 1), D("1")),
                             txn(12, 4, date(2026, 1, 1), D("1")), txn(13, 4, date(2026, 1, 1), D("1")),
                             txn(14, 4, date(2026, 1, 1), D("1"))])
    out = [(r.Account_ID, r.Txn_Count) for r in reports.above_average_activity_accounts(acct, t).collect()]
    assert out == [(4, 3)]


def test_high_value_threshold_is_strict(spark):
    c360 = spark.createDataFrame(
        [(1, "A", "B", D("5000.00"), D("0"), "Low"), (2, "C", "D", D("5000.01"), D("0"), "Low")],
        "Customer_ID long, First_Name string, Last_Name string, Total_Inflows decimal(22,2), "
        "Total_Outflows decimal(22,2), Churn_Risk string")
    assert [r.Customer_ID for r in reports.high_value_customers(c360).collect()] == [2]


def test_watchlist_order(spark):
    c360 = spark.createDataFrame(
        [(1, "Low", 5), (2, "High", None), (3, "High", 10), (4, "Medium", 1), (5, "High", 10)],
        "Customer_ID long, Churn_Risk string, Days_Since_Last_Transaction int")
    for col in ["First_Name", "Last_Name", "Customer_Status"]:
        c360 = c360.withColumn(col, F.lit("x"))
    for col in ["Transactions_Count"]:
        c360 = c360.withColumn(col, F.lit(1).cast("bigint"))
    for col in ["Total_Inflows", "Total_Outflows"]:
        c360 = c360.withColumn(col, F.lit(0).cast("decimal(22,2)"))
    assert [r.Customer_ID for r in reports.churn_watchlist(c360).collect()] == [3, 5, 2, 4, 1]


def test_duplicate_customers_ignore_case_and_group_nulls(spark):
    rows = [(1, "Anna", "NOWAK", "F", date(1990, 1, 1)), (2, "anna", "Nowak", "F", date(1990, 1, 1)),
            (3, "Jan", "Kos", "M", None), (4, "Jan", "Kos", "M", None), (5, "Ewa", "Lis", "F", date(1990, 1, 1))]
    c = cleaning.clean_customers(customers(spark, rows), AS_OF)
    out = sorted((r.First_Name, r.Last_Name, r.Birth_Date, r.duplicate_count)
                 for r in quality.duplicate_customers(c).collect())
    assert out == [("Anna", "NOWAK", date(1990, 1, 1), 2), ("Jan", "Kos", None, 2)]


def test_peak_month_uses_volume_and_earlier_month_on_ties(spark):
    t = cleaning.clean_transactions(transactions(spark, [
        txn(1, 1, date(2026, 2, 1), D("50.00")), txn(2, 1, date(2026, 2, 2), D("50.00")),
        txn(3, 1, date(2026, 1, 5), D("-100.00")), txn(4, 1, date(2026, 3, 5), D("99.00")),
        txn(5, 1, date(2026, 3, 6), D("0.50"))]))
    row = reports.peak_volume_month(t).collect()
    assert [(r.Transaction_Month, r.Transactions_Count, r.Total_Transaction_Volume) for r in row] == \
        [(date(2026, 1, 1), 1, D("100.00"))]


# -------------------------------------------------------------------- windows

def test_ranks_share_values(spark):
    c360 = spark.createDataFrame([(1, "a", "b", D("9.00")), (2, "a", "b", D("9.00")), (3, "a", "b", D("5.00"))],
                                 "Customer_ID long, First_Name string, Last_Name string, Total_Inflows decimal(22,2)")
    ranks = {r.Customer_ID: r.inflow_rank for r in windows.rank_by_inflows(c360).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3}
    outs = c360.withColumnRenamed("Total_Inflows", "Total_Outflows")
    dense = {r.Customer_ID: r.dense_outflow_rank for r in windows.dense_rank_by_outflows(outs).collect()}
    assert dense == {1: 1, 2: 1, 3: 2}


def test_window_rules_on_one_account(spark):
    t = cleaning.clean_transactions(transactions(spark, [
        txn(5, 1, date(2026, 4, 2), D("1.00"), "In"),
        txn(3, 1, date(2026, 1, 10), D("2.00"), "Out"),
        txn(4, 1, date(2026, 1, 10), D("-3.00"), "Out"),
        txn(9, 1, None, D("4.00"), "In"),
        txn(7, 2, date(2025, 12, 1), D("8.00"), "In"),
    ]))
    latest = {r.Account_ID: (r.Transaction_ID, r.rn) for r in windows.latest_transaction_per_account(t).collect()}
    assert latest == {1: (5, 1), 2: (7, 1)}
    nxt = {r.Transaction_ID: r.Next_Transaction_Date for r in windows.next_transaction_date(t).collect()}
    assert nxt == {9: date(2026, 1, 10), 3: date(2026, 1, 10), 4: date(2026, 4, 2), 5: None, 7: None}
    run = {r.Transaction_ID: r.Running_Balance_Change for r in windows.running_balance_change(t).collect()}
    assert run == {9: D("4.00"), 3: D("2.00"), 4: D("5.00"), 5: D("6.00"), 7: D("8.00")}
    first = {r.Transaction_ID: r.First_Transaction_Date for r in windows.first_transaction_date(t).collect()}
    assert first == {9: None, 3: None, 4: None, 5: None, 7: date(2025, 12, 1)}


def test_month_over_month_uses_previous_month_with_rows(spark):
    monthly = spark.createDataFrame([(date(2026, 1, 1), D("10.00")), (date(2026, 4, 1), D("4.00"))],
                                    "Transaction_Month date, Total_Inflows decimal(22,2)")
    out = [(r.Prev_Month_Inflows, r.MoM_Change) for r in windows.inflow_month_over_month(monthly).collect()]
    assert out == [(None, None), (D("10.00"), D("-6.00"))]


@pytest.mark.parametrize("share,expected_k", [(0.10, 2), (0.5, 6)])
def test_volume_concentration_top_share(spark, share, expected_k):
    cust = customers(spark, [person(i) for i in range(1, 12)])
    acct = accounts(spark, [(100 + i, i) for i in range(1, 12)])
    t = transactions(spark, [txn(1000 + i, 100 + i, date(2026, 1, 1), D(f"{i}.00")) for i in range(1, 11)])
    row = reports.inflow_volume_concentration(
        cleaning.clean_customers(cust, AS_OF), cleaning.clean_accounts(acct, AS_OF),
        cleaning.clean_transactions(t), share).first()
    top = sum(range(10, 10 - expected_k, -1))
    assert (row.Customers_Count, row.Top_Customers, row.Total_Volume) == (11, expected_k, D("55.00"))
    assert row.Top_Volume == D(top)
    assert row.Top_Share_Pct == (D(100 * top) / D(55)).quantize(D("0.01"), rounding="ROUND_HALF_UP")


def test_dormant_accounts_and_payment_burden(spark):
    from ledgerlens.operators import insights

    acct = cleaning.clean_accounts(accounts(spark, [
        (10, 1, "Personal", date(2020, 1, 1), None, "PLN", " open "),
        (11, 1, "Savings", date(2020, 1, 1), None, "PLN", "Open"),
        (12, 1, "Savings", date(2020, 1, 1), None, "PLN", "Open"),
        (13, 2, "Savings", date(2020, 1, 1), date(2021, 1, 1), "PLN", "Closed"),
    ]), AS_OF)
    t = cleaning.clean_transactions(transactions(spark, [
        txn(1, 10, date(2025, 10, 3), D("100.00"), "In"),    # 180 days before: not dormant
        txn(2, 11, date(2025, 10, 2), D("200.00"), "In"),    # 181 days before: dormant
        txn(3, 13, date(2020, 6, 1), D("5.00"), "In"),
    ]))
    dormant = {r.Account_ID: r.Days_Since_Last_Transaction
               for r in insights.dormant_accounts(acct, t, AS_OF).collect()}
    assert dormant == {11: 181, 12: None}

    lns = cleaning.clean_loans(loans(spark, [
        (1, 1, "Cash", D("1000.00"), D("5.00"), date(2024, 1, 1), None, "Active", D("50.00")),
        (2, 1, "Car", D("1000.00"), D("5.00"), date(2024, 1, 1), None, "Closed", D("70.00")),
        (3, 2, "Cash", D("1000.00"), D("5.00"), date(2024, 1, 1), None, "active", D("10.00")),
    ]), AS_OF)
    burden = {r.Customer_ID: (r.Active_Loans, r.Monthly_Instalments, r.Recent_Inflows, r.Burden_Pct)
              for r in insights.loan_payment_burden(acct, t, lns, AS_OF).collect()}
    # Customer 1: 300.00 of inflows over 12 months -> 25.00 a month; 50.00 / 25.00 = 200%.
    assert burden == {1: (1, D("50.00"), D("300.00"), D("200.00")), 2: (1, D("10.00"), D("0.00"), None)}
