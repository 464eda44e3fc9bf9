"""Text files lose nothing, bad ones stop a load, and a stopped load changes nothing. All rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import jobs, publish
from ledgerlens.schemas import ACCOUNTS, CUSTOMERS, LOANS, SPECS, TABLE_ORDER, TRANSACTIONS
from ledgerlens.sources import loading, storage
from ledgerlens.sources.raw import read_raw_tables
from ledgerlens.sources.text_files import TextFileError, read_text, write_text
from tests.conftest import rows_of

ODD = ["", None, " ", "\t", " a\t", '"', '""', "a,b", "a\nb", "\r\n", "\r", "\\", '\\"', "#", "null", "łóżko 😀", " x"]


def test_awkward_text_survives(spark, tmp_path):
    rows = [(i, a, b, Decimal("-1.50"), date(2024, 2, 29), [True, False, None][i % 3]) for i, (a, b) in enumerate(product(ODD, ODD))]
    table = spark.createDataFrame(rows, "id long, a string, b string, amount decimal(12,2), day date, flag boolean")
    write_text(table.select("flag", "b", "a", "day", "id", "amount"), str(tmp_path / "t"))
    back = read_text(spark, str(tmp_path / "t"), table.schema)
    assert back.dtypes == table.dtypes
    assert sorted(map(tuple, back.collect())) == rows


def deliver(spark, folder, source) -> str:
    """The raw tables of ``source`` as text with the columns in reverse."""
    for name, rows in read_raw_tables(spark, source).by_name().items():
        flags = [F.col(c).cast("int").alias(c) if kind == "boolean" else c for c, kind in reversed(rows.dtypes)]
        write_text(rows.select(*flags), os.path.join(folder, f"{name}.csv"))
    return str(folder)


@pytest.fixture(scope="module")
def delivered(spark, data_root, tmp_path_factory) -> str:
    return deliver(spark, tmp_path_factory.mktemp("delivered"), f"{data_root}/odd")


def test_text_loads_like_the_original_tables(spark, data_root, delivered, tmp_path):
    loaded = loading.load_text_files(spark, delivered, str(tmp_path)).by_name()
    wanted = loading.load_bank_tables(spark, f"{data_root}/odd").by_name()
    for name in TABLE_ORDER:
        assert loaded[name].dtypes == wanted[name].dtypes
        assert rows_of(loaded[name].collect()) == rows_of(wanted[name].collect())
    refused = sum(loading.read_quarantine(spark, name, str(tmp_path)).count() for name in TABLE_ORDER)
    assert refused == loading.rejected_rows(spark, f"{data_root}/odd").count() > 0


def write_file(folder, name: str, line: str, columns: list[str]) -> str:
    """Extracts with only a header, but for one table with one line."""
    for table in TABLE_ORDER:
        with open(folder / f"{table}.csv", "w", encoding="utf-8") as file:
            file.write(",".join(columns if table == name else SPECS[table].columns) + "\n" + (line + "\n" if table == name else ""))
    return str(folder)


LOAN = ["1", "", "Cash", "100", "1.5", "2024-01-05", "", "Active", "9.99"]


@pytest.mark.parametrize("place, value", [(0, "x"), (0, "1.0"), (3, "1.005"), (3, "1e3"), (4, "1234.5"), (5, "5.1.2024"), (5, "2024-02-30"), (5, "2024")])
def test_a_value_of_another_type_stops_the_load(spark, delivered, tmp_path, place, value):
    (tmp_path / "bad").mkdir()
    folder = write_file(tmp_path / "bad", LOANS, ",".join([*LOAN[:place], value, *LOAN[place + 1:]]), SPECS[LOANS].columns)
    with pytest.raises(Exception, match=f"{SPECS[LOANS].columns[place]} is no"):
        loading.load_text_files(spark, folder, str(tmp_path / "w"))
    with pytest.raises(FileNotFoundError):
        loading.read_loaded_tables(spark, str(tmp_path / "w"))


def test_a_stopped_load_leaves_the_earlier_tables(spark, data_root, tmp_path, monkeypatch):
    warehouse = str(tmp_path / "w")
    loading.reload_bank_dataset(spark, f"{data_root}/sf0.001", warehouse)
    before = {name: rows_of(rows.collect()) for name, rows in loading.read_loaded_tables(spark, warehouse).by_name().items()}
    (tmp_path / "bad").mkdir()
    columns = SPECS[CUSTOMERS].columns
    for header in (columns[1:], [*columns, "Extra"], [*columns[:-1], "State"]):
        with pytest.raises(TextFileError):
            loading.load_text_files(spark, write_file(tmp_path / "bad", CUSTOMERS, ",".join("1" * len(header)), header), warehouse)

    whole = storage.replace_table

    def fails_half_way(rows, path, *args):
        if path.endswith(os.path.join("loaded", TRANSACTIONS)):
            raise OSError("disk full")
        return whole(rows, path, *args)

    monkeypatch.setattr(loading, "replace_table", fails_half_way)
    with pytest.raises(OSError, match="disk full"):
        loading.reload_bank_dataset(spark, f"{data_root}/odd", warehouse)
    after = {name: rows_of(rows.collect()) for name, rows in loading.read_loaded_tables(spark, warehouse).by_name().items()}
    assert after == before and len(after[ACCOUNTS]) > 0
    assert len(os.listdir(tmp_path / "w" / "bank")) == 1


def test_dashboard_files_hold_what_the_reports_hold(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    found = {r.dataset: tuple(r)[1:] for r in publish.export_dashboard_files(spark, folder, warehouse=str(tmp_path)).collect()}
    queries = [jobs.monthly_customer_transactions, jobs.loan_risk_summary, jobs.clean_customers, jobs.clean_accounts, jobs.clean_transactions, jobs.clean_loans]
    wanted = {job.__name__: job(spark, folder) for job in queries}
    wanted["customer_export"] = publish.customer_export(spark, folder, warehouse=str(tmp_path / "parquet"))
    for name, rows in wanted.items():
        values = [v for r in rows.collect() for v in r]
        assert found.pop(name) == (rows.count(), values.count(None), sum(len(v) for v in values if isinstance(v, str))), name
    assert not found
    files = sorted((tmp_path / "exports" / "dashboard" / "customer_export").glob("part-*.csv"))
    ids = []
    for file in files:
        header, *lines = file.read_text(encoding="utf-8").splitlines()
        assert header.startswith("Customer_ID,First_Name")
        ids += [int(line.split(",")[0]) for line in lines]
    assert ids == sorted(ids) and len(ids) == wanted["customer_export"].count()
