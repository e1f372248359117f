"""Model preparation: label/feature split, mean imputation, text coding, splits and metrics.

Fitting a preparation needs one aggregate (column means and the distinct text
values); the fitted values are a few numbers and short label lists, so they
come back to the driver and are applied as plain column expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.operators.features import FEATURE_TABLE_COLUMNS, TEXT_FEATURES
from smogline.operators.ranking import in_ranges, values_at
from smogline.operators.series import series_positions

KEYS = ["station_id", "request_id"]
LABEL = "aqi"

# The 54 model features: every feature-table column but the keys, timestamp and the label.
MODEL_FEATURES = [c for c in FEATURE_TABLE_COLUMNS if c not in (*KEYS, "timestamp", LABEL)]
NUMERIC_FEATURES = [c for c in MODEL_FEATURES if c not in TEXT_FEATURES]
UNKNOWN = "Unknown"


def feature_target_split(features: DataFrame) -> DataFrame:
    """Keys, the 54 features unchanged and ``label`` = aqi."""
    return features.select(*KEYS, *MODEL_FEATURES, F.col(LABEL).alias("label"))


@dataclass
class Preparation:
    """Fitted preparation: numeric means and, per text column, its sorted labels."""

    means: dict[str, float | None]
    labels: dict[str, list[str]] = field(default_factory=dict)

    def numeric(self, column: str) -> Column:
        mean = self.means.get(column)
        c = F.col(column).cast("double")
        return c if mean is None else F.coalesce(c, F.lit(float(mean)))

    def code(self, column: str) -> Column:
        """Position among the fitted labels; unseen values get the next free code."""
        filled = F.coalesce(F.col(column), F.lit(UNKNOWN))
        labels = self.labels.get(column, [])
        expr = F.lit(len(labels))
        for i, label in reversed(list(enumerate(labels))):
            expr = F.when(filled == F.lit(label), F.lit(i)).otherwise(expr)
        return expr.cast("int")

    def feature_columns(self) -> list[Column]:
        return [
            (self.code(c) if c in TEXT_FEATURES else self.numeric(c)).alias(c)
            for c in MODEL_FEATURES
        ]

    def apply(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Keys, the 54 prepared features, then ``keep`` columns (such as aqi)."""
        keys = [k for k in KEYS if k in df.columns]
        return df.select(*keys, *self.feature_columns(), *keep)

    def to_json(self) -> str:
        return json.dumps({"means": self.means, "labels": self.labels})

    @staticmethod
    def from_json(text: str) -> "Preparation":
        d = json.loads(text)
        return Preparation(d["means"], d["labels"])


def fit_preparation(features: DataFrame) -> Preparation:
    """Column means of the numeric features and sorted distinct text values (after filling)."""
    aggs = [F.avg(F.col(c).cast("double")).alias(c) for c in NUMERIC_FEATURES]
    aggs += [F.sort_array(F.collect_set(F.coalesce(F.col(c), F.lit(UNKNOWN)))).alias(c) for c in TEXT_FEATURES]
    row = features.agg(*aggs).first()
    means = {c: (None if row[c] is None or math.isnan(row[c]) else row[c]) for c in NUMERIC_FEATURES}
    labels = {c: list(row[c]) for c in TEXT_FEATURES}
    return Preparation(means, labels)


def impute_mean(split: DataFrame) -> DataFrame:
    """Numeric features as doubles with nulls replaced by the column mean; text and label pass through."""
    prep = fit_preparation(split)
    return split.select(
        *KEYS, *[prep.numeric(c).alias(c) for c in NUMERIC_FEATURES], *TEXT_FEATURES, "label"
    )


def fill_unknown(split: DataFrame) -> DataFrame:
    return split.select(*KEYS, *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in TEXT_FEATURES])


def label_encode(filled: DataFrame) -> DataFrame:
    """Code each text column by its value's rank among that column's sorted distinct values.

    The codes come from a dense rank over each column's distinct values (a
    small table), joined back to the rows by value.
    """
    out = filled.select(*KEYS, *TEXT_FEATURES)
    for c in TEXT_FEATURES:
        ranks = filled.select(F.col(c).alias("_v")).distinct()
        ranks = ranks.select("_v", (F.dense_rank().over(_by_value()) - 1).cast("int").alias(f"{c}_code"))
        out = out.join(F.broadcast(ranks), out[c].eqNullSafe(ranks["_v"]), "left").drop("_v")
    return out.select(*KEYS, *[f"{c}_code" for c in TEXT_FEATURES])


def _by_value():
    from pyspark.sql import Window

    return Window.orderBy("_v")


def model_matrix(features: DataFrame, preparation: Preparation | None = None) -> DataFrame:
    """Keys, 54 prepared features, then aqi (unchanged, nulls allowed)."""
    prep = preparation or fit_preparation(features)
    return prep.apply(features, keep=[LABEL])


# ---------------------------------------------------------------- splits

def with_split(rows: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """``rows`` with ``split``: exactly ceil(fraction * n) of them are 'test', the others 'train'.

    The test rows are those with the smallest hashes of the seed and the row
    keys.  So the split is the same on every run and in any partitioning, and
    unrelated to time or station.  Rows that repeat a key stay on one side,
    which can then exceed its size by the repeats.
    """
    place = F.xxhash64(F.lit(seed), *[F.col(k) for k in KEYS])
    counted = in_ranges(rows.select(F.lit("hash").alias("column"), place.alias("value")))
    last = F.ceil(F.sum("n") * F.lit(str(test_fraction)).cast("decimal(10,9)")).cast("long") - 1
    found = values_at(counted, counted.groupBy("column").agg(F.array(last).alias("wanted"))).first()
    is_test = place <= F.lit(found.value) if found else F.lit(False)
    return rows.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def train_test_split(rows: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    return with_split(rows, seed, test_fraction).select(*KEYS, "split")


def chronological_split(rows: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """The latest ceil(fraction * n) rows by (timestamp, station_id, request_id) are 'test'.

    Row positions in the global order come from per-hour counts and row
    numbers within each hour, so no single task sorts the whole table.
    """
    n = rows.count()
    n_test = math.ceil(test_fraction * n)
    pos = series_positions(
        rows.select(*KEYS, "timestamp"), keys=[], order=("timestamp", "station_id", "request_id"),
        range_seconds=3600,
    )
    return pos.select(
        *KEYS, F.when(F.col("_pos") >= F.lit(n - n_test), F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def recombine_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    return train.unionByName(test)


# ---------------------------------------------------------------- metrics

def regression_metrics(df: DataFrame, label: str = "aqi", prediction: str = "prediction") -> DataFrame:
    """n, RMSE, MAE and R squared over rows where both label and prediction are present."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    rows = df.where(y.isNotNull() & p.isNotNull()).select(y.alias("y"), p.alias("p"))
    e = F.col("y") - F.col("p")
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop("y").alias("vy"),
    )
    return agg.select(
        F.col("n").cast("bigint"),
        F.sqrt("mse").alias("rmse"),
        F.col("mae"),
        F.when(F.col("vy") > 0, F.lit(1.0) - F.col("mse") / F.col("vy")).alias("r2"),
    )
