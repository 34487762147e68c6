"""The boosted trees against a plain computation over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffmetrics.ml.boosting import BINS, BoostedTrees, _errors_of_levels, _level_rows, _pair_rows, feature_cuts, fit_boosted_trees, nodes_of

FEATURES = ("months", "score", "same")


def plain_boosting(x: np.ndarray, y: np.ndarray, trees: int, depth: int, step: float) -> np.ndarray:
    """Probabilities of label 1 when every distinct value may split a node."""
    def grown(rows: np.ndarray, error: np.ndarray, levels: int, out: np.ndarray) -> None:
        best = (1e-9, None)
        for f in range(x.shape[1]) if levels else ():
            for cut in np.unique(x[rows, f])[:-1]:
                left, right = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                saved = (error[left].sum()**2 / len(left) + error[right].sum()**2 / len(right)
                         - error[rows].sum()**2 / len(rows))
                if saved > best[0] + 1e-9:
                    best = (saved, (left, right))
        if best[1] is None:
            out[rows] = error[rows].mean()
        else:
            for side in best[1]:
                grown(side, error, levels - 1, out)

    sign, margin = 2.0 * y - 1, np.zeros(len(y))
    for n in range(trees):
        error = sign if n == 0 else 4 * sign / (1 + np.exp(2 * sign * margin))
        said = np.zeros(len(y))
        grown(np.arange(len(y)), error, depth, said)
        margin = margin + said * (1.0 if n == 0 else step)
    return 1 / (1 + np.exp(-2 * margin))


def test_trees_match_a_plain_computation(spark, tmp_path):
    random = np.random.default_rng(5)
    x = np.column_stack([random.integers(0, 30, 600), random.integers(0, 9, 600) / 2, np.full(600, 3)]).astype(float)
    y = (random.random(600) < 1 / (1 + np.exp(3 - x[:, 0] / 8 - (x[:, 1] > 2)))).astype(int)
    rows = spark.createDataFrame([(i, *map(float, v), int(l)) for i, (v, l) in enumerate(zip(x, y))],
                                 "id int, months double, score double, same double, y int").repartition(5)
    model = fit_boosted_trees(rows, FEATURES, "y", feature_cuts(rows, FEATURES), 10, 3, 0.3)
    got = {r["id"]: r["p"] for r in model.with_probability(rows, "p").collect()}
    assert [got[i] for i in range(600)] == pytest.approx(plain_boosting(x, y, 10, 3, 0.3).tolist())
    assert model.importances()[2] == 0 and (model.importances()[:2] > 0).all()
    model.save(spark, f"{tmp_path}/model")
    again = BoostedTrees.load(spark, f"{tmp_path}/model").with_probability(rows, "p")
    assert {r["id"]: r["p"] for r in again.collect()} == got


def test_bins_are_few_and_keep_all_of_few_values(spark):
    rows = spark.range(5000).select(F.col("id").cast("double").alias("many"), (F.col("id") % 7).cast("double").alias("few"),
                                    F.when(F.col("id") < 25, 1.0).otherwise(0.0).alias("rare"))
    many, few, rare = feature_cuts(rows, ["many", "few", "rare"])
    assert len(many) == 31 and np.abs(np.diff(many) - 5000 / 32).max() < 10
    assert few.tolist() == [0, 1, 2, 3, 4, 5] and rare.tolist() == [0]


def test_first_levels_take_their_rows_from_pairs_of_features(spark):
    random = np.random.default_rng(3)
    parts = [random.integers(0, BINS, (3, n), dtype=np.uint8) for n in (500, 70, 1)]
    pairs = _pair_rows(spark.sparkContext.parallelize([(bins, None, None) for bins in parts], 2))
    bins = np.concatenate(parts, axis=1)
    for feature, cut in ((2, 11), (0, 0), (1, BINS)):
        split = np.array([feature]), np.array([cut])
        for level in (0, 1):
            node = nodes_of(bins, *split, level)
            want = [[np.bincount(own[node == i], minlength=BINS).tolist() for i in range(2**level)] for own in bins]
            assert _level_rows(pairs, *split, level).tolist() == want


def test_all_levels_below_splits_on_one_feature_are_added_up_at_once(spark):
    random = np.random.default_rng(4)
    parts = [(random.integers(0, BINS, (3, n), dtype=np.uint8), random.choice(np.array([-1, 1], dtype=np.int8), n), np.zeros(n))
             for n in (400, 90)]
    blocks = spark.sparkContext.parallelize(parts, 2)
    bins, labels = np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts])
    # The last node stays whole, which is written as a cut of feature 0 beyond all bins.
    feature, cut = np.array([1, 1, 0]), np.array([17, 4, BINS])
    pairs, errors = _pair_rows(blocks), _errors_of_levels(blocks, [], feature, cut, 3)
    for level in (0, 1, 2):
        node = nodes_of(bins, feature, cut, level)
        # Without trees so far, an error is twice the label.
        for got, weights in ((_level_rows(pairs, feature, cut, level), np.ones(len(labels))), (errors[level], 2 * labels)):
            want = [[np.bincount(own[node == i], weights[node == i], BINS).tolist() for i in range(2**level)] for own in bins]
            assert got.tolist() == want


def test_trees_that_split_one_feature_read_the_rows_twice_each(spark):
    rows = spark.range(2000).selectExpr("cast(id % 20 as double) months", "1D score", "2D same",
                                        "cast(id % 20 > 8 and id % 3 > 0 or id % 20 = 4 as int) y").coalesce(2)
    cuts, jobs = feature_cuts(rows, FEATURES), {}
    for trees in (1, 7):
        spark.sparkContext.setJobGroup(f"trees {trees}", "")
        fit_boosted_trees(rows, FEATURES, "y", cuts, trees, 3, 0.1)
        jobs[trees] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trees {trees}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[7] - jobs[1] == 12
