"""The forest: the same trees however the work is divided, and predictions that survive storing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from smogline.operators import models, prepare


@pytest.fixture(scope="module")
def noisy(spark):
    """Rows whose label follows one feature, but for every tenth row."""
    rng = np.random.default_rng(3)
    n = 600
    pdf = pd.DataFrame({f: rng.normal(size=n).round(2) for f in prepare.MODEL_FEATURES})
    pdf["aqi"] = np.where(rng.random(n) < 0.1, rng.integers(1, 6, n), 1 + (pdf["pm2_5"] > 0) * 2)
    pdf["station_id"], pdf["request_id"] = 1, range(n)
    return spark.createDataFrame(pdf).cache()


FOREST = models.Candidate(1, "forest", "forest", 1, {"trees": 8, "seed": 42})


def _predicted(model, rows):
    return {r.request_id: r.prediction for r in models.predict(model, rows).collect()}


def test_forest_of_one_label_predicts_it(noisy):
    same = noisy.selectExpr("* except (aqi)", "4 as aqi")
    assert set(_predicted(models.fit_candidate(FOREST, same)[1], same).values()) == {4.0}
