"""Training, registry and forecast jobs on the small tables; one model selection serves all tests."""

from __future__ import annotations

import pytest

from smogline.operators import models, prepare
from smogline.plans import profiling, training
from smogline.sources import tables

TREES = ["random_forest", "gbt_depthwise", "gbt_leafwise"]


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return training.written_feature_rows(spark, small_dir)


@pytest.fixture(scope="module")
def board(spark, small_dir):
    return training.model_selection(spark, small_dir).toPandas().set_index("name")


def _by_key(df, value="prediction"):
    return {(r.station_id, r.request_id): r[value] for r in df.collect()}


def test_leaderboard_ranks_every_candidate(spark, small_dir, board):
    names = {c.name for c in models.read_candidates(tables.model_specs(spark, small_dir))}
    assert set(board.index) == names and board.is_best.sum() == 1
    assert board.r2[board.is_best].item() == board.r2.max() >= 0.9
    assert (board.r2[TREES] >= 0.8).all()


def test_forest_predicts_the_test_side(spark, small_dir, rows):
    scored = training.random_forest(spark, small_dir)
    labelled = prepare.with_split(rows).where("aqi IS NOT NULL")
    assert set(_by_key(scored)) == set(_by_key(labelled.where("split = 'test'"), "aqi"))
    assert prepare.regression_metrics(scored).first().r2 >= 0.8


def test_top_features_are_the_largest_importances(spark, small_dir):
    top = training.top_features(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11)) and top[0].r2 >= 0.8
    values = [r.importance for r in top]
    assert values == sorted(values, reverse=True) and 0.9 < sum(values) <= 1 + 1e-9
    assert top[0].feature in prepare.MODEL_FEATURES


def test_saved_models_predict_the_same(spark, small_dir, board, rows):
    loaded = _by_key(training.load_model(spark, small_dir))
    assert len(loaded) == rows.count()
    refit = _by_key(training.refit_best(spark, small_dir))
    assert set(refit) == set(_by_key(rows.where("aqi IS NOT NULL"), "aqi"))
    assert all(loaded[k] == pytest.approx(v, abs=1e-9) for k, v in refit.items())


def test_ridge_is_exact_wherever_it_is_fitted(spark, small_dir, rows, tmp_path):
    _, prepared = training.store_refit(spark, small_dir, str(tmp_path), training.RIDGE, rows)
    stored = training.registry.load_model(spark, str(tmp_path), training.RIDGE)
    want = _by_key(training.predict(spark, small_dir), "predicted_aqi")
    got = _by_key(stored.score(rows, keep=["aqi"]))
    assert prepared.count() == len(want) and all(got[k] == pytest.approx(v, abs=1e-6) for k, v in want.items() if v is not None)


def test_retraining_replaces_the_stored_model(spark, small_dir, board):
    again = _by_key(training.retrain_model(spark, small_dir))
    loaded = _by_key(training.load_model(spark, small_dir))
    assert again and all(loaded[k] == pytest.approx(v, abs=1e-9) for k, v in again.items())


def test_profile_report_joins_its_parts(spark, small_dir):
    report = profiling.eda_profile(spark, small_dir)
    assert report.count() > 0 and len(set(report.columns)) == len(report.columns)
