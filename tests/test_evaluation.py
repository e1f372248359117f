"""Backtest and per-station models against plain refits with the ordinary preparation and solver."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from smogline.operators import models, prepare, registry, ridge_states
from smogline.plans import evaluation, training
from smogline.sources import tables


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return training.written_feature_rows(spark, small_dir)


def _plain(train, rows, **keep):
    """Predictions of an ordinary ridge fit on ``train`` for ``rows``."""
    prep = prepare.fit_preparation(train)
    coefficients = models.fit_ridge(prep.apply(train, keep=["aqi"]), 1.0)
    ready = prep.apply(rows, keep=list(keep)).na.fill(0.0, subset=list(prepare.MODEL_FEATURES))
    return ready.select(*keep, models.linear_score(coefficients).alias("value"))


def test_station_models_equal_plain_refits(spark, small_dir, rows, tmp_path):
    got = evaluation.station_models(spark, small_dir, str(tmp_path)).toPandas().set_index("station_id")
    known = rows.where("aqi IS NOT NULL").toPandas().sort_values(["station_id", "timestamp", "request_id"])
    assert set(got.index) == set(known.station_id)
    tests = {s: g.tail(math.ceil(len(g) / 5)) for s, g in known.groupby("station_id")}
    is_test = F.col("request_id").isin([int(r) for g in tests.values() for r in g.request_id])
    labelled = rows.where("aqi IS NOT NULL")
    for station, g in tests.items():
        mine = labelled.where(F.col("station_id") == int(station))
        assert (got.n_test[station], got.n_train[station]) == (len(g), mine.count() - len(g))
        for name, train in (("own", mine), ("shared", labelled)):
            p = _plain(train.where(~is_test), mine.where(is_test), aqi=1).toPandas()
            miss = p.value - p.aqi
            assert got[f"{name}_rmse"][station] == pytest.approx((miss**2).mean() ** 0.5, rel=1e-5)
            assert got[f"{name}_mae"][station] == pytest.approx(miss.abs().mean(), rel=1e-5)
    assert spark.read.parquet(f"{tmp_path}/station_models").count() == len(tests)
    assert spark.read.parquet(f"{tmp_path}/shared_model").count() == 1


def test_next_days_forecast_equals_plain_refits(spark, small_dir, rows, tmp_path):
    got = evaluation.next_days_forecast(spark, small_dir, str(tmp_path), str(tmp_path / "accuracy")).toPandas()
    read = rows.toPandas().sort_values(["timestamp", "request_id"])
    read["date"] = pd.to_datetime(read.timestamp, unit="s").dt.date
    dates = sorted(read.date.unique())
    first_test = dates[-math.ceil(len(dates) / 5)]
    means = read.groupby(["station_id", "date"]).aqi.mean()
    last = read.groupby(["station_id", "date"]).request_id.last()
    assert len(got) == 3 * sum(d >= first_test for _, d in last.index) and not got.duplicated(["station_id", "date", "lead"]).any()

    for lead, mine in got.groupby("lead"):
        later = {k: means.get((k[0], k[1] + pd.Timedelta(days=lead))) for k in last.index}
        assert all(t == d + pd.Timedelta(days=lead) for t, d in zip(mine.target_date, mine.date))
        for name, want in (("naive_aqi", means), ("observed_aqi", later)):
            for r in mine.itertuples():
                value, known = getattr(r, name), want[r.station_id, r.date]
                assert (pd.isna(value) and pd.isna(known)) or value == pytest.approx(known)
        known = [(int(last[k]), float(v)) for k, v in later.items()
                 if v is not None and not math.isnan(v) and k[1] + pd.Timedelta(days=lead) < first_test]
        labels = spark.createDataFrame(known, "request_id long, label double")
        train = rows.join(labels, "request_id").withColumn("aqi", F.col("label"))
        ids = {int(last[r.station_id, r.date]): r.predicted_aqi for r in mine.itertuples()}
        want = _plain(train, rows.where(F.col("request_id").isin(list(ids))), request_id=1).select("request_id", "value").toPandas()
        assert [ids[r] for r in want.request_id] == pytest.approx(list(want.value), rel=1e-5, abs=1e-5)
    assert spark.read.parquet(f"{tmp_path}/next_days_models").count() == 3
    assert spark.read.parquet(f"{tmp_path}/accuracy").agg(F.sum("n")).first()[0] == len(got.dropna())


def test_later_readings_leave_earlier_predictions_alone(spark, rows):
    """States of earlier months, and so their models, do not change when later readings do."""
    month = F.col("month").alias("m")
    other = rows.withColumn("aqi", F.when(F.col("month") > 6, 5).otherwise(F.col("aqi")))
    fits = []
    for table in (rows, other.where("month < 11")):
        states = ridge_states.group_states(table.withColumn("m", month), ["m"]).where("m <= 6").withColumn("m", F.lit(7))
        fits.append(ridge_states.fit_models(states, ["m"], 1.0).first().weights)
    assert fits[0] == pytest.approx(fits[1], rel=1e-6, abs=1e-8)


def test_odd_groups(spark, rows):
    """Groups without labels have no model; text that a model has not seen takes the next free code."""
    few = rows.where("aqi IS NOT NULL").limit(5)
    empty = few.withColumn("station_id", F.lit(-1).cast("long")).withColumn("aqi", F.lit(None).cast("int"))
    states = ridge_states.group_states(few.withColumn("station_id", F.lit(1).cast("long")).union(empty), ["station_id"])
    fitted = ridge_states.fit_models(states, ["station_id"], 1.0).collect()
    assert [r.station_id for r in fitted] == [1]
    assert ridge_states.fit_models(states.limit(0), ["station_id"], 1.0).count() == 0
    model = {"weights": [0.0] * 54 + [1.0], "means": [0.0] * 52, "codes": [["fall", "spring"], ["night"]]}
    model["weights"][prepare.MODEL_FEATURES.index("season")] = 10.0
    got = few.withColumn("season", F.lit("winter")).select(ridge_states.prediction(model).alias("p")).first().p
    assert got == 21.0
