"""One job per report: ``job(spark, raw_dir, ...) -> DataFrame``.

``raw_dir`` is a folder holding the four raw tables as ``<table>.parquet``.
Reports on "the loaded tables" screen the raw tables on the fly (see
:mod:`ledgerlens.sources.loading`); a deployment that has run
:func:`reload_bank_dataset` can apply the same operators to
:func:`ledgerlens.sources.read_loaded_tables` instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import REPORTING_DAY
from ledgerlens.operators import behaviour, fraud, history, insights, people, quality, reports, spending, windows
from ledgerlens.plans.context import BankDataset


def _ds(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> BankDataset:
    return BankDataset(spark, raw_dir, as_of)


# --------------------------------------------------------------- cleaned tables

def clean_customers(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return _ds(spark, raw_dir, as_of).customers


def clean_accounts(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return _ds(spark, raw_dir, as_of).accounts


def clean_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ds(spark, raw_dir).transactions


def clean_loans(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return _ds(spark, raw_dir, as_of).loans


# ------------------------------------------------------------------------ marts

def _published(mart: DataFrame, view: str) -> DataFrame:
    """The mart, after registering it as a temporary view for ad hoc SQL."""
    mart.createOrReplaceTempView(view)
    return mart


def customer_360(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return _published(_ds(spark, raw_dir, as_of).profile, "vw_customer_360")


def monthly_customer_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _published(_ds(spark, raw_dir).monthly_customer, "vw_monthly_customer_transactions")


def loan_risk_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _published(_ds(spark, raw_dir).loan_risk, "vw_loan_risk_summary")


# --------------------------------------------------------------- quality checks

def primary_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.primary_key_violations(_ds(spark, raw_dir).raw)


def foreign_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.foreign_key_violations(_ds(spark, raw_dir).raw)


def future_join_dates(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return quality.future_join_dates(_ds(spark, raw_dir, as_of).customers, as_of)


def future_transactions(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return quality.future_transactions(_ds(spark, raw_dir, as_of).transactions, as_of)


def customers_without_accounts(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    ds = _ds(spark, raw_dir, as_of)
    return quality.customers_without_accounts(ds.customers, ds.accounts)


def accounts_without_transactions(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    ds = _ds(spark, raw_dir, as_of)
    return quality.accounts_without_transactions(ds.accounts, ds.transactions)


def duplicate_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_customers(_ds(spark, raw_dir).customers)


def repeated_transaction_content(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.repeated_transaction_content(_ds(spark, raw_dir).loaded.transactions)


def transactions_before_account_open(spark: SparkSession, raw_dir: str) -> DataFrame:
    ds = _ds(spark, raw_dir)
    return quality.transactions_before_account_open(ds.transactions, ds.accounts)


def negative_outflow_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.negative_outflow_amounts(_ds(spark, raw_dir).transactions)


def mixed_currency_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.mixed_currency_customers(_ds(spark, raw_dir).accounts)


# ------------------------------------------------------------------------- KPIs

def customers_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customers_by_segment(_ds(spark, raw_dir).customers)


def customers_by_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customers_by_city(_ds(spark, raw_dir).customers)


def avg_amount_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.avg_amount_by_channel(_ds(spark, raw_dir).transactions)


def monthly_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_flows(_ds(spark, raw_dir).transactions)


def fraud_rate_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.fraud_rate_by_channel(_ds(spark, raw_dir).transactions)


def monthly_net_cashflow(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_net_cashflow(_ds(spark, raw_dir).transactions)


def monthly_cashflow_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_cashflow_trend(_ds(spark, raw_dir).transactions)


def peak_volume_month(spark: SparkSession, raw_dir: str, n: int = 1) -> DataFrame:
    return reports.peak_volume_month(_ds(spark, raw_dir).transactions, n)


def monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    ds = _ds(spark, raw_dir)
    return reports.monthly_active_customers(ds.transactions, ds.accounts)


def approx_monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    ds = _ds(spark, raw_dir)
    return reports.approx_monthly_active_customers(ds.transactions, ds.accounts)


def above_average_activity_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    ds = _ds(spark, raw_dir)
    return reports.above_average_activity_accounts(ds.accounts, ds.transactions)


def avg_loan_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    ds = _ds(spark, raw_dir)
    return reports.avg_loan_by_segment(ds.customers, ds.loans)


def city_loan_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    ds = _ds(spark, raw_dir)
    return reports.city_loan_totals(ds.customers, ds.loans)


def approx_city_customer_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    ds = _ds(spark, raw_dir)
    return reports.approx_city_customer_counts(ds.customers, ds.loans)


def loan_distribution_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.loan_distribution_by_type(_ds(spark, raw_dir).loans)


def inflow_volume_concentration(spark: SparkSession, raw_dir: str, share: float = 0.10) -> DataFrame:
    ds = _ds(spark, raw_dir)
    return reports.inflow_volume_concentration(ds.customers, ds.accounts, ds.transactions, share)


# --------------------------------------------------------- reports on profiles

def customers_at_risk(spark: SparkSession, raw_dir: str, tier: str = "High",
                      as_of: date = REPORTING_DAY) -> DataFrame:
    return reports.customers_at_risk(_ds(spark, raw_dir, as_of).profile, tier)


def above_average_outflow_customers(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return reports.above_average_outflow_customers(_ds(spark, raw_dir, as_of).profile)


def churn_watchlist(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return reports.churn_watchlist(_ds(spark, raw_dir, as_of).profile)


def outflows_by_city(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return reports.outflows_by_city(_ds(spark, raw_dir, as_of).profile)


def active_customers_without_loans(spark: SparkSession, raw_dir: str, min_transactions: int = 5,
                                   as_of: date = REPORTING_DAY) -> DataFrame:
    return reports.active_customers_without_loans(_ds(spark, raw_dir, as_of).profile, min_transactions)


def churn_tier_counts(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return reports.churn_tier_counts(_ds(spark, raw_dir, as_of).profile)


def inactive_rate_by_activity(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return reports.inactive_rate_by_activity(_ds(spark, raw_dir, as_of).profile)


# ---------------------------------------------------------------------- windows

def latest_transaction_per_account(spark: SparkSession, raw_dir: str) -> DataFrame:
    return windows.latest_transaction_per_account(_ds(spark, raw_dir).transactions).orderBy("Account_ID")


def next_transaction_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return windows.next_transaction_date(_ds(spark, raw_dir).transactions).orderBy(
        "Account_ID", "Transaction_Date", "Transaction_ID")


def running_balance_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    return windows.running_balance_change(_ds(spark, raw_dir).transactions).orderBy(
        "Account_ID", "Transaction_Date", "Transaction_ID")


def first_transaction_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return windows.first_transaction_date(_ds(spark, raw_dir).transactions).orderBy(
        "Account_ID", "Transaction_Date", "Transaction_ID")


def inflow_month_over_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    monthly = reports.monthly_flow_totals(_ds(spark, raw_dir).transactions)
    return windows.inflow_month_over_month(monthly).orderBy("Transaction_Month")


def customer_inflow_month_over_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return windows.customer_inflow_month_over_month(_ds(spark, raw_dir).monthly_customer).orderBy(
        "Customer_ID", "Transaction_Month")


def rank_by_inflows(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return windows.rank_by_inflows(_ds(spark, raw_dir, as_of).profile).orderBy("inflow_rank", "Customer_ID")


def dense_rank_by_outflows(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return windows.dense_rank_by_outflows(_ds(spark, raw_dir, as_of).profile).orderBy(
        "dense_outflow_rank", "Customer_ID")


def inflow_leaderboard(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return windows.inflow_leaderboard(_ds(spark, raw_dir, as_of).profile)


# ---------------------------------------------------------- further reports

def dormant_accounts(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY,
                     idle_days: int = insights.DORMANT_DAYS) -> DataFrame:
    ds = _ds(spark, raw_dir, as_of)
    return insights.dormant_accounts(ds.accounts, ds.transactions, as_of, idle_days)


def loan_payment_burden(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    ds = _ds(spark, raw_dir, as_of)
    return insights.loan_payment_burden(ds.accounts, ds.transactions, ds.loans, as_of)


def segment_churn_matrix(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return insights.segment_churn_matrix(_ds(spark, raw_dir, as_of).profile)


# ------------------------------------------------------------ months and currencies

def join_cohort_retention(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    ds = _ds(spark, raw_dir, as_of)
    return history.join_cohort_retention(ds.customers, ds.accounts, ds.transactions, as_of)


def month_end_account_balances(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    return history.month_end_account_balances(_ds(spark, raw_dir, as_of).transactions, as_of)


def customer_360_in_pln(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    ds = _ds(spark, raw_dir, as_of)
    rates = spark.read.parquet(f"{raw_dir}/bank_exchange_rates.parquet")
    return history.customer_360_in_pln(ds.profile, ds.accounts, ds.transactions, rates)


# ------------------------------------------------------------ behaviour over time

def churn_tier_migration(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    """Moves between churn tiers from month to month over the year up to ``as_of``, a first day of a month."""
    ds = _ds(spark, raw_dir, as_of)
    days = people.month_starts(as_of.replace(year=as_of.year - 1), as_of)
    return people.churn_tier_migration(people.churn_tiers_over_time(ds.customers, ds.accounts, ds.transactions, days))


def inactivity_forecast(spark: SparkSession, raw_dir: str, cutoff: date = behaviour.FORECAST_DAY,
                        horizon_days: int = behaviour.HORIZON_DAYS) -> DataFrame:
    ds = _ds(spark, raw_dir)
    return behaviour.inactivity_forecast(ds.accounts, ds.transactions, cutoff, horizon_days)


def behaviour_clusters(spark: SparkSession, raw_dir: str, k: int = behaviour.CLUSTERS) -> DataFrame:
    return behaviour.behaviour_clusters(_ds(spark, raw_dir).profile, k)


def fraud_scores(spark: SparkSession, raw_dir: str, cutoff: date = fraud.SCORES_FROM) -> DataFrame:
    return fraud.fraud_scores(_ds(spark, raw_dir).transactions, cutoff)


def activity_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    ds = _ds(spark, raw_dir)
    return spending.activity_cube(ds.customers, ds.accounts, ds.transactions)


def peer_spending_comparison(spark: SparkSession, raw_dir: str, as_of: date = REPORTING_DAY) -> DataFrame:
    ds = _ds(spark, raw_dir, as_of)
    return spending.peer_spending_comparison(ds.customers, ds.accounts, ds.transactions, as_of)
