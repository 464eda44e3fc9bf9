"""Complete extracts merge into one history of records."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerlens.streaming.extracts import ExtractHistory
from tests.conftest import rows_of

JAN, FEB, MAR, APR = (date(2024, m, 1) for m in (1, 2, 3, 4))


@pytest.fixture
def history(spark, tmp_path):
    schema = spark.createDataFrame([], "id long, status string").schema
    return ExtractHistory(spark, str(tmp_path / "history"), "id", schema, buckets=4)


def extract(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, status string")


def test_records_end_when_they_change_or_disappear(spark, history):
    extracts = {JAN: [(1, "Open"), (2, None), (3, "Open")], FEB: [(1, "Open"), (2, ""), (3, "Open")],
                MAR: [(1, "open")], APR: [(1, "open"), (3, "Open")]}
    for day, rows in extracts.items():
        history.merge(extract(spark, *rows), day)
    expected = [(1, "Open", JAN, MAR), (1, "open", MAR, None), (2, None, JAN, FEB), (2, "", FEB, MAR),
                (3, "Open", JAN, MAR), (3, "Open", APR, None)]
    assert rows_of(history.read().collect()) == rows_of(expected)
    for day, rows in extracts.items():
        assert rows_of(history.valid_on(day).collect()) == rows_of(rows)
    history.merge(extract(spark, *extracts[APR]), APR)
    assert rows_of(history.read().collect()) == rows_of(expected)


def test_a_corrected_extract_takes_the_place_of_the_latest(spark, history):
    history.merge(extract(spark, (1, "Open"), (2, "Open")), JAN)
    history.merge(extract(spark, (1, "Closed")), FEB)
    history.merge(extract(spark, (1, "Open"), (2, "Open")), FEB)
    assert rows_of(history.read().collect()) == [(1, "Open", JAN, None), (2, "Open", JAN, None)]


def test_an_empty_extract_ends_all_records(spark, history):
    history.merge(extract(spark), JAN)
    assert history.read().count() == 0
    history.merge(extract(spark, (1, "Open")), FEB)
    history.merge(extract(spark), MAR)
    assert rows_of(history.read().collect()) == [(1, "Open", FEB, MAR)]


def test_earlier_days_and_repeated_keys_are_refused(spark, history):
    history.merge(extract(spark, (1, "Open")), FEB)
    with pytest.raises(ValueError, match="later"):
        history.merge(extract(spark, (1, "Closed")), JAN)
    with pytest.raises(ValueError, match="twice"):
        history.merge(extract(spark, (1, "Open"), (1, "Open")), MAR)
    assert rows_of(history.read().collect()) == [(1, "Open", FEB, None)]
