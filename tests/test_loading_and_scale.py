"""Loader rules, and the skew-safe operators against brute-force versions.

Rows are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, quality, ranking, reports, windows
from ledgerlens.plans import jobs
from ledgerlens.plans.context import BankDataset
from ledgerlens.schemas import ACCOUNTS_SCHEMA, CUSTOMERS_SCHEMA, LOANS_SCHEMA, SPECS, TRANSACTIONS, TRANSACTIONS_SCHEMA
from ledgerlens.sources.loading import (
    load_bank_tables,
    read_loaded_tables,
    rejected_rows,
    reload_bank_dataset,
    screen_table,
    stored_loaded_tables,
)
from tests.conftest import rows_of

D = Decimal


def write_raw(spark, folder, cust, acct, txn, loan):
    for name, schema, rows in [("bank_customers", CUSTOMERS_SCHEMA, cust), ("bank_accounts", ACCOUNTS_SCHEMA, acct),
                               ("bank_transactions", TRANSACTIONS_SCHEMA, txn), ("bank_loans", LOANS_SCHEMA, loan)]:
        width = len(schema.fields)
        full = [(r + (None,) * width)[:width] for r in rows]
        spark.createDataFrame(full, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_load_rules_and_rejected_rows(spark, scratch):
    folder = os.path.join(scratch, "raw-rules")
    long_city = "X" * 51
    cust = [
        (1, "Ann", "Lee", "F", None, "Town"), (1, "Ann", "Lee", "F", None, "Town"),  # identical copy loads once
        (2, "Bo", "Ek", "M", None, long_city),                                      # too long
        (3, "Cy", "Ox", "M", None, "A"), (3, "Cy", "Ox", "M", None, "B"),            # conflicting key
        (4, "Di", None, None, None, None), (4, "Di", None, None, None, None),         # nulls equal
    ]
    acct = [(10, 1, "Personal"), (20, 2, "Personal"), (30, None, "Savings"), (40, 99, "Savings"),
            (50, 1, "Savings", None, None, "PLNX")]
    txn = [(100, 10), (200, 20), (200, 20), (300, 30), (400, None), (500, 40), (600, 10, None, "T" * 31)]
    loan = [(7, 2), (8, 1), (9, None)]
    write_raw(spark, folder, cust, acct, txn, loan)

    loaded = load_bank_tables(spark, folder)
    assert sorted(r.Customer_ID for r in loaded.customers.collect()) == [1, 4]
    assert sorted(r.Account_ID for r in loaded.accounts.collect()) == [10, 30]
    assert sorted(r.Transaction_ID for r in loaded.transactions.collect()) == [100, 300, 400]
    assert sorted(r.Loan_ID for r in loaded.loans.collect()) == [8, 9]

    got = sorted((r.table_name, r.record_key, r.reason) for r in rejected_rows(spark, folder).collect())
    assert got == sorted([
        ("bank_customers", 2, "too_long"), ("bank_customers", 3, "conflicting_key"),
        ("bank_customers", 3, "conflicting_key"),
        ("bank_accounts", 20, "missing_parent"), ("bank_accounts", 40, "missing_parent"),
        ("bank_accounts", 50, "too_long"),
        ("bank_transactions", 200, "missing_parent"), ("bank_transactions", 200, "missing_parent"),
        ("bank_transactions", 500, "missing_parent"), ("bank_transactions", 600, "too_long"),
        ("bank_loans", 7, "missing_parent"),
    ])

    warehouse = os.path.join(scratch, "warehouse-rules")
    summary = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected)
               for r in reload_bank_dataset(spark, folder, warehouse).collect()}
    assert summary == {"bank_customers": (7, 2, 3), "bank_accounts": (5, 2, 3),
                       "bank_transactions": (7, 3, 4), "bank_loans": (3, 2, 1)}
    again = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected)
             for r in reload_bank_dataset(spark, folder, warehouse).collect()}
    assert again == summary
    stored = read_loaded_tables(spark, warehouse)
    assert rows_of(stored.transactions.collect()) == rows_of(loaded.transactions.collect())


def random_transactions(spark, seed=7, rows=4000):
    """A hot account holding a third of the rows, undated rows and same-day ties (made up)."""
    rnd = random.Random(seed)
    data = []
    for i in range(rows):
        acct = 1 if rnd.random() < 0.34 else rnd.choice([2, 3, 4, 5, None])
        day = None if rnd.random() < 0.03 else date(2024, 1, 1) + timedelta(days=rnd.randrange(400))
        amount = D(rnd.randrange(-5000, 50000)) / 100
        direction = rnd.choice(["In", "Out", " out ", None])
        data.append((10_000 + i * 7 % rows + i * rows, acct, day, "Transfer", amount, direction, "G", "Web", "T", False))
    return cleaning.clean_transactions(spark.createDataFrame(data, TRANSACTIONS_SCHEMA))


@pytest.mark.parametrize("crowded_rows", [windows.CROWDED_ROWS, 20])
def test_chunked_windows_equal_plain_windows(spark, crowded_rows):
    t = random_transactions(spark)
    w = Window.partitionBy("Account_ID").orderBy(F.col("Transaction_Date").asc_nulls_first(), "Transaction_ID")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    plain = t.select(
        "Transaction_ID",
        F.lead("Transaction_Date").over(w).alias("next"),
        F.sum("Signed_Amount").over(running).cast("decimal(22,2)").alias("run"),
        F.first("Transaction_Date").over(running).alias("first"),
    )
    expected = {r.Transaction_ID: (r.next, r.run, r.first) for r in plain.collect()}
    nxt = {r.Transaction_ID: r.Next_Transaction_Date for r in windows.next_transaction_date(t, crowded_rows).collect()}
    run = {r.Transaction_ID: r.Running_Balance_Change for r in windows.running_balance_change(t, crowded_rows).collect()}
    first = {r.Transaction_ID: r.First_Transaction_Date for r in windows.first_transaction_date(t, crowded_rows).collect()}
    assert {k: (nxt[k], run[k], first[k]) for k in expected} == expected
    assert len(nxt) == len(run) == len(first) == len(expected)


def test_a_crowded_month_spreads_over_many_even_chunks(spark):
    """An account has a third of all rows in one month, most of them on one day (made up)."""
    data = [(i, 1 if i % 3 == 0 else 10 + i, date(2024, 5, 3 if i % 5 else 1 + i % 28), "Transfer", D(i % 7), "In", "G", "Web", "T",
             False) for i in range(30_000)]
    t = cleaning.clean_transactions(spark.createDataFrame(data, TRANSACTIONS_SCHEMA))
    chunks = windows._in_slices(t, 1000).groupBy("Account_ID", "Transaction_Month", windows.SLICE).count()
    sizes = [r["count"] for r in chunks.where("Account_ID = 1").collect()]
    assert len(sizes) > 200 and max(sizes) < 100 and sum(sizes) == 10_000
    assert chunks.where("Account_ID <> 1").agg(F.max(windows.SLICE)).first()[0] == 0
    run = windows.running_balance_change(t, 1000).where("Account_ID = 1").orderBy("Transaction_Date", "Transaction_ID").collect()
    total = D(0)
    for r in run:
        total += r.Signed_Amount
        assert r.Running_Balance_Change == total


def test_distributed_ranks_equal_builtin_ranks(spark):
    rnd = random.Random(3)
    values = [(i, D(rnd.choice([0, 0, 0, 5, 10, 10, 15]) * 100 + rnd.randrange(3)) / 100) for i in range(3000)]
    df = spark.createDataFrame(values, "id long, v decimal(22,2)")
    w = Window.orderBy(F.desc("v"))
    expected = {r.id: (r.r, r.d) for r in df.select("id", F.rank().over(w).alias("r"),
                                                     F.dense_rank().over(w).alias("d")).collect()}
    got_rank = {r.id: r.rank for r in ranking.rank_desc(df, "v", buckets=8).collect()}
    got_dense = {r.id: r.dense_rank for r in ranking.dense_rank_desc(df, "v", buckets=8).collect()}
    assert {k: (got_rank[k], got_dense[k]) for k in expected} == expected

    k = 123
    top = ranking.top_sum(df, "v", F.lit(k), buckets=8).first()._top
    assert top == sum(sorted((v for _, v in values), reverse=True)[:k])


def test_approximate_counts_within_bounds(spark, data_root):
    ds = BankDataset(spark, os.path.join(data_root, "sf0.01"))
    exact = {r.Transaction_Month: (r.Active_Customers, r.Active_Accounts)
             for r in reports.monthly_active_customers(ds.transactions, ds.accounts).collect()}
    approx = {r.Transaction_Month: (r.Active_Customers_Estimate, r.Active_Accounts_Estimate)
              for r in reports.approx_monthly_active_customers(ds.transactions, ds.accounts).collect()}
    assert set(approx) == set(exact)
    errors = [abs(a - e) / e for m in exact for a, e in zip(approx[m], exact[m]) if e]
    assert max(errors) <= 0.15
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)

    cities = {r.City_Clean: r.Customers_Count for r in reports.city_loan_totals(ds.customers, ds.loans).collect()}
    estimated = reports.approx_city_customer_counts(ds.customers, ds.loans).collect()
    assert {r.City_Clean for r in estimated} == set(cities)
    borrowers = {r.City_Clean: r.n for r in ds.customers.join(ds.loans.select("Customer_ID").distinct(), "Customer_ID")
                 .groupBy("City_Clean").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in estimated:
        assert abs(r.Customers_Estimate - cities[r.City_Clean]) <= 0.15 * cities[r.City_Clean]
        b = borrowers.get(r.City_Clean, 0)
        assert abs(r.Borrowers_Estimate - b) <= max(0.15 * b, 0)


def test_plans_stay_in_the_jvm_and_use_the_intended_operators(spark, data_root):
    ds = BankDataset(spark, os.path.join(data_root, "sf0.001"))

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    for df in [ds.profile, reports.monthly_flows(ds.transactions), windows.running_balance_change(ds.transactions)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    from ledgerlens.operators import quality
    assert "LeftAnti" in plan(quality.customers_without_accounts(ds.customers, ds.accounts))
    assert "WindowGroupLimit" in plan(windows.latest_transaction_per_account(ds.transactions))


def test_global_ranks_have_no_customer_sized_single_partition_window(spark, data_root):
    ds = BankDataset(spark, os.path.join(data_root, "sf0.001"))
    for df in [windows.rank_by_inflows(ds.profile), windows.dense_rank_by_outflows(ds.profile)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        window_nodes = [line for line in plan.splitlines() if "Window [" in line]

        def unpartitioned(line: str) -> bool:
            first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
            return " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe")

        single = [line for line in window_nodes if unpartitioned(line)]
        # The only unpartitioned window runs over the bounded table of bucket totals.
        assert single and all("_bucket_rows" in line or "_bucket_values" in line for line in single)
        assert any("windowspecdefinition(_bucket" in line and not unpartitioned(line) for line in window_nodes)


def test_activity_cube_forms_subsets_from_sums_not_from_customers_rows(spark, data_root):
    plan = jobs.activity_cube(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if re.search(r"Expand|Window ", line)]
    assert sum("Expand" in line for line in steps) == 1
    assert "Expand" in steps[0], "rows are multiplied before customers are marked"


def test_csv_source_round_trip_and_failfast(spark, scratch, data_root):
    from ledgerlens.sources.raw import read_raw

    parquet_dir = os.path.join(data_root, "sf0.001")
    csv_dir = os.path.join(scratch, "csv-raw")
    original = read_raw(spark, parquet_dir, "bank_loans")
    (original.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(os.path.join(csv_dir, "bank_loans.csv")))
    again = read_raw(spark, csv_dir, "bank_loans", fmt="csv")
    assert again.schema == original.schema
    assert rows_of(again.collect()) == rows_of(original.collect())

    # A made-up file with a malformed date must stop the load.
    bad_dir = os.path.join(scratch, "csv-bad")
    os.makedirs(os.path.join(bad_dir, "bank_loans.csv"), exist_ok=True)
    with open(os.path.join(bad_dir, "bank_loans.csv", "part-0.csv"), "w") as f:
        f.write("Loan_ID,Customer_ID,Loan_Type,Loan_Amount,Interest_Rate,Start_Date,End_Date,Loan_Status,"
                "Monthly_Installment\n1,1,Cash,100.00,5.00,not-a-date,,Active,1.00\n")
    import pytest
    with pytest.raises(Exception):
        read_raw(spark, bad_dir, "bank_loans", fmt="csv").collect()


@pytest.fixture
def large_tables(spark):
    """Transactions of which few are doubtful, in a session that takes every table for a large one."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(i, i % 7) + (None,) * 8 for i in (*range(50), 49)]
    yield spark.createDataFrame(rows, TRANSACTIONS_SCHEMA), spark.createDataFrame([(i,) for i in range(6)], "Account_ID long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles_both_sides(df) -> bool:
    return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_screening_shuffles_no_whole_rows_for_a_few_doubtful_ones(large_tables):
    transactions, accounts = large_tables
    loaded = screen_table(transactions, SPECS[TRANSACTIONS], accounts).loaded
    assert not shuffles_both_sides(loaded)
    assert sorted(r.Transaction_ID for r in loaded.collect()) == [i for i in range(50) if i % 7 < 6]


def test_key_checks_shuffle_no_whole_rows_for_a_few_repeated_keys(large_tables):
    violations = quality.key_violations(large_tables[0], TRANSACTIONS)
    assert not shuffles_both_sides(violations)
    assert rows_of(violations.collect()) == [(TRANSACTIONS, 49, 2, 1)]


def test_repeated_content_shuffles_no_whole_rows_to_find_it(large_tables):
    transactions = large_tables[0].distinct()
    again = transactions.where("Transaction_ID = 3").withColumn("Transaction_ID", F.lit(100).cast("long"))
    dated = transactions.withColumn("Transaction_Date", F.date_add(F.lit(date(2026, 1, 1)), F.col("Transaction_ID").cast("int")))
    repeats = quality.repeated_transaction_content(
        dated.unionByName(again.withColumn("Transaction_Date", F.lit(date(2026, 1, 4)))))
    semi_joins = [line for line in repeats._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftSemi" in line]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)
    assert [(r.Transaction_ID, r.Original_Transaction_ID) for r in repeats.collect()] == [(100, 3)]


def test_tables_for_a_stream_are_stored_without_transactions(spark, tmp_path):
    rows = {
        "bank_customers": (CUSTOMERS_SCHEMA, [(1, "Ann", "Lee", "F", None, "Town", "Retail", None, "Active")]),
        "bank_accounts": (ACCOUNTS_SCHEMA, [(10, 1, "Personal", None, None, "PLN", "Open"), (20, 9, "Personal", None, None, "PLN", "Open")]),
        "bank_transactions": (TRANSACTIONS_SCHEMA, [(1, 10, None, "Transfer", Decimal(1), "In", None, "Web", None, False)]),
        "bank_loans": (SPECS["bank_loans"].schema, [(7, 1, "Cash", Decimal(100), Decimal(8), None, None, "Active", Decimal(1))]),
    }
    for name, (schema, values) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(str(tmp_path / f"raw/{name}.parquet"))
    before = stored_loaded_tables(spark, str(tmp_path / "raw"), warehouse=str(tmp_path / "stored"), transactions=False)
    assert [rows.count() for rows in before.by_name().values()] == [1, 1, 0, 1]
    assert not list(tmp_path.glob("stored/**/bank_transactions"))
    assert stored_loaded_tables(spark, str(tmp_path / "raw"), warehouse=str(tmp_path / "stored")).transactions.count() == 1
