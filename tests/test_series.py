"""Series windows: split-series buckets equal plain per-station windows, and the rolling edge cases."""

from __future__ import annotations

from conftest import assert_same_bag

from smogline.operators import features as feat
from smogline.operators import features_sql as S
from smogline.operators import series
from smogline.plans import features as P
from smogline.plans.observations import observations


def test_feature_table_matches_duckdb_statement(spark, small_dir):
    assert_same_bag(P.feature_rows(spark, small_dir), S.FEATURE_TABLE_SQL, small_dir)


def test_tiny_buckets_change_nothing(spark, small_dir):
    obs = observations(spark, small_dir)
    assert_same_bag(feat.feature_table(obs, rows_per_bucket=5), S.FEATURE_TABLE_SQL, small_dir)


def test_family_queries(spark, small_dir):
    for name in ("lag_features", "change_rates", "rolling_mean", "rolling_std", "rolling_min",
                 "rolling_max", "rolling_sum"):
        assert_same_bag(getattr(P, name)(spark, small_dir), getattr(S, name.upper() + "_SQL"), small_dir)


def r(v):
    return None if v is None else round(v, 6)


def test_rolling_edge_example(spark):
    xs = [1.0, 2.0, 4.0, None, 5.0, 7.0, 9.0]
    df = spark.createDataFrame([(1, i, i, x) for i, x in enumerate(xs)],
                               "station_id bigint, request_id bigint, timestamp bigint, co double")

    def cols(w, frame):
        from pyspark.sql import functions as F

        return {
            "lag": F.lag("co").over(w),
            "diff": F.col("co") - F.lag("co").over(w),
            "mean": series.guarded(F.avg, "co", frame, 3),
            "std": series.guarded(F.stddev_samp, "co", frame, 3),
            "min": series.guarded(F.min, "co", frame, 3),
            "max": series.guarded(F.max, "co", frame, 3),
            "sum": series.guarded(F.sum, "co", frame, 3),
        }

    for split in (True, False):
        out = series.apply_series_windows(df, cols, 3, split_long_series=split, rows_per_bucket=2)
        rows = sorted(out.collect(), key=lambda r: r["request_id"])
        assert [r(x["lag"]) for x in rows] == [None, 1, 2, 4, None, 5, 7]
        assert [r(x["diff"]) for x in rows] == [None, 1, 2, None, None, 2, 2]
        assert [r(x["mean"]) for x in rows] == [None, None, 2.333333, None, None, None, 7]
        assert [r(x["std"]) for x in rows] == [None, None, 1.527525, None, None, None, 2]
        assert [r(x["min"]) for x in rows] == [None, None, 1, None, None, None, 5]
        assert [r(x["max"]) for x in rows] == [None, None, 4, None, None, None, 9]
        assert [r(x["sum"]) for x in rows] == [None, None, 7, None, None, None, 21]


def test_series_shorter_than_window_stays_null(spark):
    df = spark.createDataFrame([(1, i, i, float(i), 1.0, 2.0, 3.0) for i in range(5)],
                               "station_id bigint, request_id bigint, timestamp bigint, co double, "
                               "no2 double, pm2_5 double, pm10 double")
    out = series.series_family(df, series.rolling_mean_columns, 24, out_keys=("request_id",))
    assert all(r["co_rolling_avg"] is None for r in out.collect())
