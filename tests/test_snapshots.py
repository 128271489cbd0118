import numpy as np
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from gale.functions.features import FEATURES
from gale.plans import snapshots as sn
from gale.plans.gold import feature_table, write_gold
from gale.sources.capacity import load_checkpoints


@pytest.fixture(scope="module")
def frozen(spark, tmp_path_factory):
    root, store = data_root("sf0.001"), str(tmp_path_factory.mktemp("store"))
    gold, checkpoints = feature_table(spark, root).cache(), load_checkpoints(spark, root)
    sn.freeze(gold, checkpoints, store, "one", "2026-10-15 00:00:00")
    return gold, checkpoints, store


def test_snapshot_comes_back_whole(spark, frozen):
    gold, _, store = frozen
    rows, manifest = sn.thaw(spark, store, "one")
    kept = gold.join(rows.select("area_code").distinct(), "area_code", "left_semi")
    assert sum(m["rows"] for m in manifest["months"].values()) == rows.count() == kept.count() > 0
    assert rows.select(*gold.columns).exceptAll(kept).count() == 0


def test_bad_snapshots_are_refused(spark, frozen):
    gold, checkpoints, store = frozen
    for name in ("", " ", "/", ".", "absent"):  # "." is the folder of several snapshots
        with pytest.raises(ValueError):
            sn.thaw(spark, store, name)
    with pytest.raises(ValueError):
        sn.freeze(gold, checkpoints, store, "a/b", "")
    sn.freeze(gold.limit(0), checkpoints, store, "nothing", "")
    sn.freeze(gold, checkpoints, store, "changed", "")
    one = spark.createDataFrame(gold.limit(1).collect(), gold.schema)
    write_gold(one.withColumn("capacity_mw", F.lit(1.0)), f"{store}/changed/gold")
    for name, why in (("nothing", "complete|empty"), ("changed", "changed")):
        with pytest.raises(ValueError, match=why):
            sn.thaw(spark, store, name)


def test_training_again_gives_the_same_and_fits_ridge(spark, frozen, scratch_dir):
    _, checkpoints, store = frozen
    one, two = (sorted(map(tuple, sn.train_from_snapshot(spark, store, "one", checkpoints, f"{scratch_dir}/{n}").collect())) for n in "ab")
    assert one == two and one
    rows = sn.split_rows(sn.thaw(spark, store, "one")[0]).toPandas()
    for area, _, train_rows, oot_rows, mae, *_ in one:
        train, oot = (rows[(rows.area_code == area) & (rows.split == side)] for side in ("TRAIN", "OOT"))
        x = np.column_stack([train[FEATURES].to_numpy(float), np.ones(len(train))])
        w = np.linalg.solve(x.T @ x + np.diag([1.0] * 9 + [0.0]), x.T @ train.target_fc.to_numpy(float))
        p = oot[FEATURES].to_numpy(float) @ w[:9] + w[9]
        assert (train_rows, oot_rows) == (len(train), len(oot))
        assert mae == pytest.approx(np.abs(oot.wind_generation_mw - p * oot.capacity_mw).mean(), rel=1e-6)


def test_what_lands_later_changes_nothing(spark):
    root = data_root("sf0.001")
    early, late = (sn.gold_as_of(spark, root, at) for at in ("2026-10-05 00:00:00", "2027-01-01 00:00:00"))
    assert late.exceptAll(feature_table(spark, root)).count() == 0
    assert 0 < early.count() < late.count()
