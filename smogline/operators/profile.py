"""Exploratory profile of a feature table: types, counts, summaries, histogram, density, scatter, correlation.

Summaries are aggregates with partial (map-side) aggregation.  Per-column
statistics run on the long form (column, value), grouped by column, so each
column's final merge is its own task rather than one task for all columns.
Only small summaries (a few numbers per column) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.operators.ranking import in_ranges, values_at

QUARTILES = (0.25, 0.5, 0.75)
KEY_COLUMNS = ("station_id", "request_id")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = KEY_COLUMNS) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def select_by_type(df: DataFrame) -> DataFrame:
    """One row per column: name, SQL type name and whether it is numeric."""
    rows = [(f.name, f.dataType.simpleString(), isinstance(f.dataType, T.NumericType)) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column string, data_type string, is_numeric boolean")


def _type_of(df: DataFrame):
    pairs = []
    for f in df.schema.fields:
        pairs += [F.lit(f.name), F.lit(f.dataType.simpleString())]
    return F.create_map(*pairs)


def column_profile(df: DataFrame) -> DataFrame:
    """Non-null count of every column and the row count, in one aggregate."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns], F.count(F.lit(1)).alias("_rows"))
    long = counts.unpivot("_rows", df.columns, "column", "non_null")
    return long.select(
        "column", _type_of(df)[F.col("column")].alias("data_type"),
        F.col("non_null").cast("bigint"), F.col("_rows").cast("bigint").alias("rows"),
    )


def long_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) rows for the given numeric columns, values as double, nulls kept."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column.

    Everything comes from each column's distinct values and their counts,
    which are written once.  No task holds the values of a whole column.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    counted = in_ranges(long_form(df, cols).where("value IS NOT NULL"))
    v, n = F.col("value"), F.col("n")
    sums = counted.groupBy("column").agg(
        F.sum(n).alias("count"), (F.sum(v * n) / F.sum(n)).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    # One row per column of the table from here on.
    spread = counted.join(F.broadcast(sums.select("column", "mean")), "column").groupBy("column").agg(
        F.sum(n * (v - F.col("mean")) * (v - F.col("mean"))).alias("squares")
    )

    place = {q: (F.col("count") - 1) * F.lit(q) for q in QUARTILES}
    ends = F.array_distinct(F.array(*[f(p).cast("long") for p in place.values() for f in (F.floor, F.ceil)]))
    found = values_at(counted, sums.select("column", ends.alias("wanted")))
    found = found.groupBy("column").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def quartile(q: float):
        p = place[q]
        low, high = F.floor(p).cast("long"), F.ceil(p).cast("long")
        between = (high - p) * F.col("at")[low] + (p - low) * F.col("at")[high]
        return F.when(low == high, F.col("at")[low]).otherwise(between)

    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    whole = names.join(sums, "column", "left").join(spread, "column", "left").join(found, "column", "left")
    return whole.select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("std"), "min",
        *[quartile(q).alias(f"p{round(100 * q)}") for q in QUARTILES], "max",
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 1000) -> DataFrame:
    """Quartiles within a rank error of count/accuracy (bounded memory), with an exact count."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    v = F.col("value")
    stats = long_form(df, cols).groupBy("column").agg(
        F.count(v).alias("count"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return stats.select(
        "column", F.col("count").cast("bigint"),
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def _range_summary(df: DataFrame, column: str) -> tuple[int, float | None, float | None, float | None]:
    v = F.col(column).cast("double")
    row = df.agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"), F.stddev_samp(v).alias("s")).first()
    return row["n"], row["lo"], row["hi"], row["s"]


def histogram_edges(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def histogram(df: DataFrame, column: str = "aqi", bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), all bins present with their counts."""
    spark = df.sparkSession
    n, lo, hi, _ = _range_summary(df, column)
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if not n:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"))
    lo, hi, width = histogram_edges(lo, hi, bins)
    x = F.col(column).cast("double")
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = df.where(x.isNotNull()).select(b.alias("bin")).groupBy("bin").count()
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n"),
    )


def kernel_density(df: DataFrame, column: str = "aqi", points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density on an even grid, scaled to histogram counts (Scott's bandwidth).

    Values are first counted per distinct value, so the work per grid point
    is proportional to the number of distinct values; the grid is a fixed
    array expanded per distinct value, not a join.
    """
    n, lo, hi, s = _range_summary(df, column)
    schema = "k int, x double, density double"
    if not n or s is None or s == 0 or (isinstance(s, float) and math.isnan(s)):
        return df.sparkSession.createDataFrame([], schema)
    h = s * n ** (-1 / 5)
    step = (hi - lo) / (points - 1)
    width = (hi - lo) / bins
    x = F.col(column).cast("double")
    values = df.where(x.isNotNull()).groupBy(x.alias("v")).count()
    grid = F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i", "k")
    contrib = values.select("v", "count", grid)
    xk = F.lit(lo) + F.col("k") * F.lit(step)
    z = (xk - F.col("v")) / F.lit(h)
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = contrib.groupBy("k").agg(F.sum(F.col("count") * phi).alias("s"))
    return dens.select(
        F.col("k").cast("int"),
        (F.lit(lo) + F.col("k") * F.lit(step)).alias("x"),
        (F.lit(width / h) * F.col("s")).alias("density"),
    )


def bivariate_counts(df: DataFrame, x: str = "temperature", y: str = "aqi") -> DataFrame:
    """How many rows have each (x, y) value pair, both non-null."""
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(x, y).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- correlation

_PAIR_SCHEMA = "a int, b int, n double, ma double, mb double, m2a double, m2b double, c double, " \
               "mina double, maxa double, minb double, maxb double"


def _pair_moments(columns: list[str]):
    """Per partition: pairwise-complete count, means, second moments and co-moment of every column pair.

    Values are shifted by the first value of their own column, so the sums
    stay small and the moments keep their precision.  Sums are added up batch
    by batch; no more than one batch of rows is held.
    """
    k = len(columns)

    def fn(batches):
        n, s, ss, sab = np.zeros((4, k, k))
        mins, maxs = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        shift, seen = np.zeros(k), np.zeros(k, dtype=bool)
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            for j in np.flatnonzero(m.any(axis=0) & ~seen):
                shift[j], seen[j] = x[m[:, j], j][0], True
            xs = np.where(m, x - shift, 0.0)
            mf = m.astype("float64")
            n += mf.T @ mf
            s += xs.T @ mf                  # sum of a over rows where b is present
            ss += (xs * xs).T @ mf          # sum of a^2 over rows where b is present
            sab += xs.T @ xs
            # Extremes only tell whether a varies where b is present, so they are not sought again once it does.
            level = mins >= maxs
            for j in np.flatnonzero(m.any(axis=0) & level.any(axis=0)):
                a = np.flatnonzero(level[:, j])
                values = x[np.ix_(m[:, j], a)]
                mins[a, j] = np.fmin(mins[a, j], np.fmin.reduce(values, axis=0))
                maxs[a, j] = np.fmax(maxs[a, j], np.fmax.reduce(values, axis=0))
        if not n.any():
            return
        with np.errstate(invalid="ignore", divide="ignore"):
            mean_a = np.where(n > 0, s / n, 0.0)
            m2 = np.where(n > 0, ss - s * mean_a, 0.0)
            c = np.where(n > 0, sab - s * mean_a.T, 0.0)
        ma = mean_a + shift[:, None]
        a_idx, b_idx = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "a": a_idx.ravel().astype("int32"), "b": b_idx.ravel().astype("int32"),
            "n": n.ravel(), "ma": ma.ravel(), "mb": ma.T.ravel(),
            "m2a": m2.ravel(), "m2b": m2.T.ravel(), "c": c.ravel(),
            "mina": mins.ravel(), "maxa": maxs.ravel(), "minb": mins.T.ravel(), "maxb": maxs.T.ravel(),
        })

    return fn


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r of every ordered column pair over rows where both are non-null.

    One pass: each partition reduces its rows to pairwise moments (k-by-k
    matrices, vectorised); the per-partition moments are merged exactly
    (parallel-variance formulas) on a table of partitions x k^2 rows.  r is
    null for fewer than two shared rows or when either column is constant on
    them.
    """
    from pyspark.sql import Window

    cols = list(columns) if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    part = data.mapInPandas(_pair_moments(cols), _PAIR_SCHEMA).where(F.col("n") > 0)
    pair = Window.partitionBy("a", "b")
    part = part.withColumn("ga", F.sum(F.col("n") * F.col("ma")).over(pair) / F.sum("n").over(pair)).withColumn(
        "gb", F.sum(F.col("n") * F.col("mb")).over(pair) / F.sum("n").over(pair)
    )
    da, db = F.col("ma") - F.col("ga"), F.col("mb") - F.col("gb")
    sums = part.groupBy("a", "b").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("m2a") + F.col("n") * da * da).alias("va"),
        F.sum(F.col("m2b") + F.col("n") * db * db).alias("vb"),
        F.sum(F.col("c") + F.col("n") * da * db).alias("cov"),
        F.min("mina").alias("mina"), F.max("maxa").alias("maxa"),
        F.min("minb").alias("minb"), F.max("maxb").alias("maxb"),
    )
    valid = (F.col("n") >= 2) & (F.col("mina") < F.col("maxa")) & (F.col("minb") < F.col("maxb"))
    r = F.when(valid, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cov") / F.sqrt(F.col("va") * F.col("vb")))))
    names = spark.createDataFrame(list(enumerate(cols)), "i int, name string")
    out = sums.select("a", "b", r.alias("r"))
    full = spark.createDataFrame([(i, j) for i in range(len(cols)) for j in range(len(cols))], "a int, b int")
    out = full.join(out, ["a", "b"], "left")
    out = out.join(F.broadcast(names.withColumnRenamed("i", "a").withColumnRenamed("name", "col_a")), "a")
    out = out.join(F.broadcast(names.withColumnRenamed("i", "b").withColumnRenamed("name", "col_b")), "b")
    return out.select("col_a", "col_b", "r")


def eda_report(df: DataFrame, column: str = "aqi", x: str = "temperature") -> DataFrame:
    """The exploratory step as one long table: section, item, measure, value.

    Sections: overview (row and non-null counts), summary (describe_numeric),
    histogram and density of ``column``, scatter counts of ``x`` against it,
    and the correlation heat map.
    """
    prof = column_profile(df)
    overview = prof.select(F.lit("overview").alias("section"), "column", F.lit("non_null").alias("measure"),
                           F.col("non_null").cast("double").alias("value"))
    summary = describe_numeric(df).unpivot(
        ["column"], ["count", "mean", "std", "min", "p25", "p50", "p75", "max"], "measure", "value"
    ).select(F.lit("summary").alias("section"), "column", "measure", F.col("value").cast("double"))
    hist = histogram(df, column).select(
        F.lit("histogram").alias("section"), F.col("bin").cast("string").alias("column"),
        F.lit("n").alias("measure"), F.col("n").cast("double").alias("value"))
    dens = kernel_density(df, column).select(
        F.lit("density").alias("section"), F.col("k").cast("string").alias("column"),
        F.lit("density").alias("measure"), F.col("density").alias("value"))
    scatter = bivariate_counts(df, x, column).select(
        F.lit("scatter").alias("section"), F.col(x).cast("string").alias("column"),
        F.col(column).cast("string").alias("measure"), F.col("n").cast("double").alias("value"))
    corr = correlation_matrix(df).select(
        F.lit("correlation").alias("section"), F.col("col_a").alias("column"),
        F.col("col_b").alias("measure"), F.col("r").alias("value"))
    return overview.unionByName(summary).unionByName(hist).unionByName(dens).unionByName(scatter).unionByName(corr)
