"""Text sources, the quarantine, published views and text exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import rank_desc
from ledgerlens.plans import jobs, publish
from ledgerlens.schemas import SPECS, TRANSACTIONS
from ledgerlens.sources import loading
from ledgerlens.sources.raw import read_raw

# Rows made up for these tests.
COLUMNS = SPECS[TRANSACTIONS].columns
ROW = ["1", "10", "2024-01-05", "Transfer", "12.50", "In", "", "Web", "Gdynia", "1"]


def write_csv(folder, columns, rows) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{TRANSACTIONS}.csv"), "w", encoding="utf-8") as file:
        file.write("\n".join(",".join(r) for r in [columns, *rows]) + "\n")
    return str(folder)


def test_csv_flags_may_be_digits_or_words(spark, tmp_path):
    rows = [[*ROW[:-1], flag] for flag in ("1", "0", "true", "FALSE", "")]
    folder = write_csv(tmp_path / "flags", COLUMNS, rows)
    flags = [r.Is_Fraud_Flag for r in read_raw(spark, folder, TRANSACTIONS, "csv").collect()]
    assert sorted(flags, key=str) == [False, False, None, True, True]


def test_csv_flag_that_is_no_flag_stops_the_load(spark, tmp_path):
    folder = write_csv(tmp_path / "bad", COLUMNS, [[*ROW[:-1], "2"]])
    with pytest.raises(Exception, match="not a flag"):
        read_raw(spark, folder, TRANSACTIONS, "csv").collect()


def test_csv_with_columns_in_another_order_stops_the_load(spark, tmp_path):
    columns = [COLUMNS[1], COLUMNS[0], *COLUMNS[2:]]
    folder = write_csv(tmp_path / "order", columns, [ROW])
    with pytest.raises(Exception):
        read_raw(spark, folder, TRANSACTIONS, "csv").collect()


def test_quarantine_keeps_whole_rows(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    counted = publish.rejected_rows(spark, folder, warehouse=str(tmp_path)).count()
    stored = [spark.read.parquet(loading.quarantine_path(spark, name, str(tmp_path))) for name in SPECS]
    for spec, rows in zip(SPECS.values(), stored, strict=True):
        assert rows.columns == [*spec.columns, "reason"]
    assert sum(rows.count() for rows in stored) == counted > 0


def test_marts_are_published_by_their_own_jobs(spark, data_root):
    fresh = spark.newSession()
    for job, view in ((jobs.customer_360, "vw_customer_360"), (jobs.loan_risk_summary, "vw_loan_risk_summary"),
                      (jobs.monthly_customer_transactions, "vw_monthly_customer_transactions")):
        rows = job(fresh, f"{data_root}/sf0.001").count()
        assert fresh.table(view).count() == rows > 0


def test_export_as_csv_reads_back_in_order_with_its_types(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    as_csv = publish.customer_export(spark, folder, warehouse=str(tmp_path / "csv"), fmt="csv")
    as_parquet = publish.customer_export(spark, folder, warehouse=str(tmp_path / "parquet"))
    assert as_csv.dtypes == as_parquet.dtypes
    ids = [r.Customer_ID for r in as_csv.collect()]
    assert ids == sorted(ids) and len(ids) == as_parquet.count()


def test_rank_plans_do_not_grow_with_the_buckets(spark):
    values = spark.range(300).select((F.col("id") % 97).alias("v"))
    plans = [len(rank_desc(values, "v", buckets=n)._jdf.queryExecution().analyzed().toString()) for n in (64, 1024)]
    # Only the list of quantiles is longer.
    assert plans[1] - plans[0] < 60 * (1024 - 64)
    ranked = {(r.v, r["rank"]) for r in rank_desc(values, "v", buckets=1024).collect()}
    above = {v: sum(1 for i in range(300) if i % 97 > v) for v in range(97)}
    assert ranked == {(v, n + 1) for v, n in above.items()}
