"""Boosted trees: they follow the labels, take few rows in one task, and give the same trees in passes over blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from smogline.operators import models, prepare, registry

BOOSTED = models.Candidate(1, "boosted", "boosted", 1, {"rounds": 12, "max_depth": 3, "learning_rate": 0.3})


@pytest.fixture(scope="module")
def noisy(spark):
    """Rows whose label follows one feature, but for every tenth row."""
    rng = np.random.default_rng(5)
    n = 500
    pdf = pd.DataFrame({f: rng.normal(size=n).round(2) for f in prepare.MODEL_FEATURES})
    pdf["aqi"] = np.where(rng.random(n) < 0.1, rng.integers(1, 6, n), 1 + (pdf["pm2_5"] > 0) * 2)
    pdf["station_id"], pdf["request_id"] = 1, range(n)
    return spark.createDataFrame(pdf).cache()


def _predicted(model, rows):
    return {r.request_id: r.prediction for r in models.predict(model, rows).collect()}


def _jobs(spark, group, work):
    spark.sparkContext.setJobGroup(group, group)
    found = work()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return found, jobs


def test_first_tree_fits_labels_and_later_ones_lower_the_error(noisy):
    labels = {r.request_id: r.aqi for r in noisy.collect()}
    errors = []
    for rounds in (1, 12):
        few = models.Candidate(1, "boosted", "boosted", 1, BOOSTED.params | {"rounds": rounds})
        found = _predicted(models.fit_candidate(few, noisy)[1], noisy)
        errors.append(np.mean([(found[k] - y) ** 2 for k, y in labels.items()]))
        assert np.mean(list(found.values())) == pytest.approx(np.mean(list(labels.values())), abs=1e-5)
    assert errors[1] < errors[0] < 0.5


def test_leaves_hold_the_least_number_of_rows(noisy):
    wide = models.Candidate(1, "boosted", "boosted", 1, BOOSTED.params | {"rounds": 1, "min_rows_per_leaf": 100})
    found = pd.Series(_predicted(models.fit_candidate(wide, noisy)[1], noisy))
    assert found.nunique() > 1 and found.value_counts().min() >= 100
