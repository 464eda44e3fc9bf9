"""Masked copies keep every report and no identity; fraud scores rank well and look back only."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import fraud, masking
from ledgerlens.plans import jobs, publish
from ledgerlens.plans.context import BankDataset
from ledgerlens.schemas import SPECS
from ledgerlens.sources.storage import current_version
from tests.conftest import rows_of

HIDDEN = ["Customer_ID", "First_Name", "Last_Name"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_masked_copy_gives_the_same_profiles_without_identities(spark, data_root, tmp_path, dataset):
    folder = f"{data_root}/{dataset}"
    masked = publish.masked_test_dataset(spark, folder, "made up for this test", warehouse=str(tmp_path))
    profile = jobs.customer_360(spark, folder)
    assert masked.schema.simpleString() == profile.schema.simpleString()
    assert rows_of(masked.drop(*HIDDEN).collect()) == rows_of(profile.drop(*HIDDEN).collect())
    root = current_version(spark, str(tmp_path / "masked"))
    loaded = BankDataset(spark, folder).loaded.by_name()
    for name, spec in SPECS.items():
        copy = spark.read.parquet(f"{root}/{name}")
        assert copy.dtypes == loaded[name].dtypes
        old = {r[0] for r in loaded[name].select(spec.key).collect()}
        new = [r[0] for r in copy.select(spec.key).collect()]
        assert len(set(new)) == len(new) == len(old) and not old & set(new)
    names = F.explode(F.array(*[F.lower(F.trim(c)) for c in HIDDEN[1:]]))
    old = {r[0] for r in loaded["bank_customers"].select(names).collect()}
    new = {r[0] for r in spark.read.parquet(f"{root}/bank_customers").select(names).collect()}
    assert old & new <= {None, ""}


def test_the_secret_decides_the_copy(spark, data_root):
    tables = BankDataset(spark, f"{data_root}/sf0.001").loaded
    first, again, other = (rows_of(masking.mask_tables(tables, secret).customers.collect()) for secret in ("a", "a", "b"))
    assert first == again
    assert not {r[0] for r in first} & {r[0] for r in other}


@pytest.mark.parametrize("ids", [[0], [0, 1, 2, 3], [-5, 7], [1 << 33, 3], [0, (1 << 63) - 1], [(1 << 62) - 1, 1], [-(1 << 60), 1 << 60]])
def test_new_ids_are_distinct_and_outside_the_old_range(spark, ids):
    rows = spark.createDataFrame([(i,) for i in [*ids, None]], "id long")
    new = [r[0] for r in rows.select(masking.masked_id("s", "id", F.col("id"), min(ids), max(ids))).collect()]
    assert new.count(None) == 1 and len(set(new)) == len(new)
    assert not any(min(ids) <= i <= max(ids) for i in new if i is not None)


def test_a_dense_range_is_permuted_one_to_one(spark):
    ids = spark.range(50_000)
    assert ids.select(masking.masked_id("s", "id", F.col("id"), 0, 49_999).alias("new")).distinct().count() == 50_000


def test_ids_that_fill_all_numbers_are_refused():
    with pytest.raises(ValueError, match="no room"):
        masking.masked_id("s", "id", None, -(1 << 63), (1 << 63) - 1)


def test_invented_names_avoid_customers(spark):
    # Names made up for this test: two that would be invented, in other spellings.
    customers = spark.createDataFrame([(" BABABA ", "babado"), (None, " ")], "First_Name string, Last_Name string")
    names = masking.free_names(customers)
    assert "Bababa" not in names and "Babado" not in names and "Babafe" in names
    assert len(set(names)) == len(names) >= masking.FEWEST_NAMES


def ranking_quality(scores) -> float:
    flagged, rank = scores.Is_Fraud.to_numpy(bool), scores.Fraud_Score.rank().to_numpy()
    return (rank[flagged].sum() - flagged.sum() * (flagged.sum() + 1) / 2) / (flagged.sum() * (~flagged).sum())


def test_fraud_scores_rank_well_and_ignore_what_came_later(spark, data_root):
    txn = BankDataset(spark, f"{data_root}/sf0.01").transactions
    found = fraud.fraud_scores(txn).toPandas().sort_values("Transaction_ID")
    assert len(found) == txn.where(F.col("Transaction_Date") >= F.lit(fraud.SCORES_FROM)).count()
    assert found.Fraud_Score.between(0, 1).all()
    assert ranking_quality(found) >= 0.55
    later = F.lit(date(2025, 7, 1))
    changed = txn.where(F.col("Transaction_Date") <= later).withColumn(
        "Is_Fraud_Flag", F.when(F.col("Transaction_Date") < F.lit(fraud.SCORES_FROM), F.col("Is_Fraud_Flag"))).repartition(5)
    again = fraud.fraud_scores(changed).toPandas().set_index("Transaction_ID").Fraud_Score
    assert len(again) and (found.set_index("Transaction_ID").Fraud_Score[again.index] == again).all()


def test_fraud_scores_without_a_past(spark, data_root):
    txn = BankDataset(spark, f"{data_root}/sf0.001").transactions
    scores = fraud.fraud_scores(txn.where(F.col("Transaction_Date") >= F.lit(fraud.SCORES_FROM)))
    assert {r.Fraud_Score for r in scores.collect()} == {0.5}
    assert fraud.fraud_scores(txn.limit(0)).count() == 0
