"""Jobs that build the per-station series features and the written feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators import features as feat
from smogline.operators import series, upkeep
from smogline.plans.observations import flatten_observations
from smogline.session import use_utc, work_area
from smogline.sources import tables


def feature_rows(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    """The feature table as a lazy DataFrame over the written observations table, so no step parses the log again."""
    return feat.feature_table(flatten_observations(spark, data_dir), n=n)


def feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the 58-column feature table, write it partitioned by date, and read it back."""
    path = out_path or work_area(spark, "feature_table")
    feat.write_feature_table(feature_rows(spark, data_dir), path)
    return feat.read_feature_table(spark, path)


def feature_table_refresh(
    spark: SparkSession, data_dir: str, store_path: str | None = None, cutoff: str = "2024-11-01 00:00:00"
) -> DataFrame:
    """Take responses landed since ``cutoff`` into the stored tables; returns the feature rows written anew.

    Without a store yet, one is first built from what landed before.
    """
    use_utc(spark)
    path = store_path or work_area(spark, "feature-store")
    log = tables.fetch_log(spark, data_dir)
    late = F.col("landed_at") >= F.lit(cutoff).cast("timestamp")
    if upkeep.stored(spark, path, upkeep.OBSERVATIONS) is None:
        upkeep.refresh(log.where(~late), path)
    return upkeep.refresh(log.where(late), path)


def _family(spark, data_dir, fn, n=24):
    return series.series_family(flatten_observations(spark, data_dir), fn, n)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, series.lag_columns)


def change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, series.change_columns)


def rolling_mean(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    return _family(spark, data_dir, series.rolling_mean_columns, n)


def rolling_std(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    return _family(spark, data_dir, series.rolling_std_columns, n)


def rolling_min(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    return _family(spark, data_dir, series.rolling_min_columns, n)


def rolling_max(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    return _family(spark, data_dir, series.rolling_max_columns, n)


def rolling_sum(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    return _family(spark, data_dir, series.rolling_sum_columns, n)
