"""Preparation, splits, ridge closed form, network scoring, ranking and the registry."""

from __future__ import annotations

import numpy as np
import pytest

from smogline.operators import models, prepare, registry
from smogline.plans import features
from smogline.sources import tables


def test_label_codes_and_unseen(spark):
    df = spark.createDataFrame([("winter",), ("fall",), (None,), ("summer",), ("spring",)], "season string")
    df = df.selectExpr("season", "'night' AS time_of_day")
    prep = prepare.Preparation(means={}, labels={"season": ["Unknown", "fall", "spring", "summer", "winter"],
                                                "time_of_day": ["night"]})
    rows = df.select(prep.code("season").alias("c")).collect()
    assert [r["c"] for r in rows] == [4, 1, 0, 3, 2]
    other = spark.createDataFrame([("monsoon",)], "season string")
    assert other.select(prep.code("season").alias("c")).first()["c"] == 5


def test_split_is_stable_and_exactly_a_fifth(spark, small_dir):
    rows = features.feature_rows(spark, small_dir).select(*prepare.KEYS).cache()
    a = {(r[0], r[1]): r[2] for r in prepare.train_test_split(rows).collect()}
    b = {(r[0], r[1]): r[2] for r in prepare.train_test_split(rows.repartition(3)).collect()}
    assert a == b
    n = len(a)
    n_test = sum(1 for v in a.values() if v == "test")
    assert n_test == -(-n // 5)
    for size in (0, 1, 5, 6):
        few = prepare.with_split(rows.limit(size)).where("split = 'test'").count()
        assert few == -(-size // 5)


def test_chronological_split_takes_latest_fifth(spark):
    import math

    df = spark.createDataFrame([(i % 3, i, 1000 + (i * 7919) % 500) for i in range(101)],
                               "station_id bigint, request_id bigint, timestamp bigint")
    out = prepare.chronological_split(df).join(df, ["station_id", "request_id"]).toPandas()
    out = out.sort_values(["timestamp", "station_id", "request_id"])
    n_test = math.ceil(0.2 * 101)
    assert list(out["split"]) == ["train"] * (101 - n_test) + ["test"] * n_test


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(7)
    n = 60
    x = rng.normal(size=(n, len(prepare.MODEL_FEATURES))) * 3
    y = np.round(x[:, 10] * 0.5 + 2 + rng.normal(size=n) * 0.1)
    cols = {f: x[:, i].tolist() for i, f in enumerate(prepare.MODEL_FEATURES)}
    import pandas as pd

    pdf = pd.DataFrame(cols)
    pdf["aqi"] = y.astype(int)
    pdf["station_id"], pdf["request_id"] = 1, range(n)
    df = spark.createDataFrame(pdf)
    got = dict(models.fit_ridge(df, 1.0))
    xc = x - x.mean(axis=0)
    yc = y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ yc)
    b = y.mean() - x.mean(axis=0) @ w
    for i, f in enumerate(prepare.MODEL_FEATURES):
        assert got[f] == pytest.approx(w[i], abs=1e-6)
    assert got["intercept"] == pytest.approx(b, abs=1e-6)


def test_ridge_is_the_minimum_on_features_that_repeat_each_other(spark, small_dir):
    mm = prepare.model_matrix(features.feature_rows(spark, small_dir)).where("aqi IS NOT NULL").cache()
    got = dict(models.fit_ridge(mm, 1.0))
    pdf = mm.toPandas()
    names = list(prepare.MODEL_FEATURES)
    x = pdf[names].to_numpy(dtype=float)
    a = np.vstack([np.hstack([x, np.ones((len(x), 1))]), np.hstack([np.eye(len(names)), np.zeros((len(names), 1))])])
    y = np.concatenate([pdf["aqi"].to_numpy(dtype=float), np.zeros(len(names))])
    want = np.linalg.lstsq(a, y, rcond=None)[0]
    assert [got[n] for n in [*names, "intercept"]] == pytest.approx(want.tolist(), abs=1e-6)
    for pollutant in ("pm2_5", "pm10"):
        assert got[f"cumulative_{pollutant}"] == pytest.approx(24 * got[f"{pollutant}_rolling_avg"], abs=1e-9)


def test_network_matches_numpy(spark, small_dir):
    net = models.read_network(tables.network_weights(spark, small_dir))
    mats = models.network_matrices(net)
    rows = prepare.model_matrix(features.feature_rows(spark, small_dir)).limit(50).cache()
    got = {r["request_id"]: r["prediction"] for r in models.score_network(rows, net, keep=[]).collect()}
    pdf = rows.toPandas()
    x = pdf[prepare.MODEL_FEATURES].to_numpy(dtype=float)
    h = x
    for i, (w, b) in enumerate(mats):
        h = h @ w + b
        h = np.maximum(h, 0) if i < len(mats) - 1 else h
    for rid, want in zip(pdf["request_id"], h[:, 0]):
        if np.isnan(want):
            assert got[rid] is None
        else:
            assert got[rid] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_best_model_ties_and_nulls(spark):
    board = spark.createDataFrame(
        [("a", 1, 0.5), ("b", 2, 0.5), ("c", 3, None), ("d", 4, 0.25)], "name string, declared_order int, r2 double")
    assert [r["name"] for r in models.best_model(board).collect()] == ["a"]
    nulls = spark.createDataFrame([("a", 1, None)], "name string, declared_order int, r2 double")
    assert models.best_model(nulls).count() == 0


def test_metrics_on_constant_label(spark):
    df = spark.createDataFrame([(2, 2.0), (2, 2.5)], "aqi int, prediction double")
    r = prepare.regression_metrics(df).first()
    assert r["n"] == 2 and r["r2"] is None and r["mae"] == pytest.approx(0.25)


@pytest.mark.parametrize("name", ["feature_target_split", "impute_mean", "fill_unknown", "label_encode",
                                  "model_matrix", "recombine_splits", "regression_metrics"])
def test_preparation_matches_duckdb_statement(spark, small_dir, name):
    from conftest import assert_same_bag

    from smogline.operators import prepare_sql
    from smogline.plans import training

    assert_same_bag(getattr(training, name)(spark, small_dir), getattr(prepare_sql, name.upper() + "_SQL"), small_dir)
