"""Exploratory profile jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.operators import profile
from smogline.plans.features import feature_rows, feature_table


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.select_by_type(feature_rows(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(feature_rows(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(feature_rows(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quartiles(feature_rows(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(feature_rows(spark, data_dir), "aqi", 20)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.kernel_density(feature_rows(spark, data_dir), "aqi", 200)


def bivariate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.bivariate_counts(feature_rows(spark, data_dir), "temperature", "aqi")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(feature_rows(spark, data_dir))


def eda_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory step over the written feature table, as one long report."""
    return profile.eda_report(feature_table(spark, data_dir))
