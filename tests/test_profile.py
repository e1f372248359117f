"""Profile of the feature table against DuckDB, and the rank guarantee of the approximate quartiles."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from conftest import assert_same_bag

from smogline.operators import profile
from smogline.operators import profile_sql as S
from smogline.plans import features
from smogline.plans import profiling as P

CASES = ["select_by_type", "column_profile", "describe_numeric", "histogram", "kernel_density",
         "bivariate_counts", "correlation_matrix"]


@pytest.mark.parametrize("name", CASES)
def test_matches_duckdb_statement(spark, small_dir, name):
    assert_same_bag(getattr(P, name)(spark, small_dir), getattr(S, name.upper() + "_SQL"), small_dir)


def test_quartiles_over_many_ranges(spark):
    """Repeated values, columns of one value and empty columns, with each column spread over several tasks."""
    # Made-up columns.
    table = pd.DataFrame({
        "skewed": [7.0] * 300 + [float(i * i % 101) for i in range(700)], "even": [float(i) for i in range(1000)],
        "single": [3.5] + [None] * 999, "pair": [1.0, 2.0] + [None] * 998, "none": [None] * 1000,
    })
    df = spark.createDataFrame(table.astype(object).where(table.notna(), None), ", ".join(f"{c} double" for c in table))
    got = {r["column"]: r for r in profile.describe_numeric(df.repartition(7)).collect()}
    want = table.astype("float64").describe()
    assert set(got) == set(table)
    for c, r in got.items():
        assert r["count"] == want[c]["count"]
        for name, known in (("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"), ("p50", "50%"), ("p75", "75%"), ("max", "max")):
            value = want[c][known]
            assert (r[name] is None and math.isnan(value)) or r[name] == pytest.approx(value)


def test_approx_quartiles_within_rank_error(spark, small_dir):
    rows = features.feature_rows(spark, small_dir).cache()
    approx = {r["column"]: r for r in profile.approx_quartiles(rows).collect()}
    data = rows.select(*approx.keys()).toPandas()
    for col, r in approx.items():
        values = sorted(v for v in data[col].tolist() if v is not None and not math.isnan(v))
        assert r["count"] == len(values)
        if not values:
            continue
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = r[key]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1, (col, key)


def test_constant_and_sparse_columns_give_null_correlation(spark):
    # Made-up columns: one constant, one with a single shared value.
    df = spark.createDataFrame(
        [(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 5.0, 1.0), (4.0, 5.0, None)], "a double, c double, s double"
    )
    out = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(df).collect()}
    assert out[("a", "a")] == pytest.approx(1.0)
    assert out[("a", "c")] is None and out[("c", "c")] is None
    assert out[("a", "s")] is None


def test_extremes_are_sought_until_a_column_varies():
    nan = math.nan
    parts = [
        pd.DataFrame({"a": [1.0, 2.0, nan], "b": [7.0, 7.0, 7.0], "c": [nan, 4.0, 5.0]}),
        pd.DataFrame({"a": [0.0, 9.0, 3.0], "b": [7.0, nan, 8.0], "c": [6.0, nan, nan]}),
    ]
    found = pd.concat(profile._pair_moments(["a", "b", "c"])(iter(parts))).set_index(["a", "b"])
    extremes = {pair: (row.mina, row.maxa) for pair, row in found.iterrows()}
    # b varies only in the second part; a varies beside b in the first, which is enough to know.
    assert extremes[1, 0] == extremes[1, 1] == (7.0, 8.0) and extremes[1, 2] == (7.0, 7.0)
    assert extremes[0, 1] == (1.0, 2.0) and extremes[0, 2] == (0.0, 2.0)


def test_histogram_single_value_widens(spark):
    df = spark.createDataFrame([(3,), (3,), (None,)], "aqi int")
    rows = sorted(profile.histogram(df, "aqi", 20).collect(), key=lambda r: r["bin"])
    assert len(rows) == 20 and sum(r["n"] for r in rows) == 2
    assert rows[0]["lower"] == pytest.approx(2.5) and rows[-1]["upper"] == pytest.approx(3.5)
