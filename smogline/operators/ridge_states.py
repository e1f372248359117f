"""Ridge models for many groups of rows, from small states that can be merged.

A model per month or per station would read the same rows again for every
group it takes part in.  Instead each group is read once and kept as a state:
the triangular factor of its rows, at most as many rows as it has columns, and
the column sums.  States of several groups are merged by factoring them
together, which gives exactly the state of all their rows.

Columns of a state are the numeric features with null as 0, a flag for each
null, a flag for each text value, a one and the label.  Filling nulls with a
mean and coding text are then linear maps of the factor, so means and codes
can come from the very rows that a model is fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.operators.features import TEXT_FEATURES
from smogline.operators.prepare import LABEL, MODEL_FEATURES, NUMERIC_FEATURES, UNKNOWN

# Values of the text features, in the order of their codes.
TEXT_VALUES = {
    "season": (UNKNOWN, "fall", "spring", "summer", "winter"),
    "time_of_day": (UNKNOWN, "afternoon", "evening", "morning", "night"),
}
_FLAGS = [(c, v) for c in TEXT_FEATURES for v in TEXT_VALUES[c]]
_N = len(NUMERIC_FEATURES)
_ONE = 2 * _N + len(_FLAGS)
WIDTH = _ONE + 2
# States that a task holds before it passes them on.
MOST_OPEN = 64
# Tasks that merge the states of one busy group first.
SPREAD = 16
STATE = "is_sum boolean, state array<double>"
MODEL = "weights array<double>, means array<double>, codes array<array<string>>"

_Part = tuple[tuple, np.ndarray, np.ndarray]


def _reduced(parts: Iterator[_Part], group: Sequence[str]) -> Iterator[pd.DataFrame]:
    """One state for each group that arrives in one stretch; a few for one that is scattered."""
    open_: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}

    def table() -> pd.DataFrame:
        rows = [(*key, False, r.tolist()) for key, (top, _) in open_.items() for r in top]
        rows += [(*key, True, sums.tolist()) for key, (_, sums) in open_.items()]
        return pd.DataFrame(rows, columns=[*group, "is_sum", "state"])

    for key, rows, sums in parts:
        if key not in open_ and len(open_) == MOST_OPEN:
            yield table()
            open_.clear()
        top, total = open_.get(key, (np.zeros((0, WIDTH)), np.zeros(WIDTH)))
        open_[key] = (np.linalg.qr(np.vstack([top, rows]), mode="r") if len(rows) else top, total + sums)
    yield table()


def _schema(df: DataFrame, group: Sequence[str], rest: str) -> str:
    return ", ".join([*[f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group], rest])


def group_states(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """States of feature rows by ``group``; rows without a label count towards means and codes only."""
    group = list(group)

    def parts(batches) -> Iterator[_Part]:
        for pdf in batches:
            for key, part in pdf.groupby(group, dropna=False):
                x = part[NUMERIC_FEATURES].to_numpy("float64")
                missing = np.isnan(x)
                flags = np.column_stack([part[c].to_numpy() == v for c, v in _FLAGS])
                label = part[LABEL].to_numpy("float64")
                z = np.column_stack([np.where(missing, 0.0, x), missing, flags, np.ones(len(part)), label])
                yield key, z[~np.isnan(label)], np.append(z[:, :-1].sum(0), 0.0)

    narrow = rows.select(
        *group, *[F.col(c).cast("double").alias(c) for c in [*NUMERIC_FEATURES, LABEL]],
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in TEXT_FEATURES],
    )
    found = narrow.sortWithinPartitions(*group).mapInPandas(lambda b: _reduced(parts(b), group), _schema(rows, group, STATE))
    return merged_states(found, group)


def merged_states(states: DataFrame, group: Sequence[str]) -> DataFrame:
    """One state per group; a busy group is merged by several tasks before one."""
    group = list(group)

    def parts(batches) -> Iterator[_Part]:
        for pdf in batches:
            for key, part in pdf.groupby(group, dropna=False):
                values, sums = np.vstack(part["state"]), part["is_sum"].to_numpy(bool)
                yield key, values[~sums], values[sums].sum(0)

    schema = _schema(states, group, STATE)
    for dealt in ([*group, F.pmod(F.hash("state"), F.lit(SPREAD))], group):
        states = states.repartition(*dealt).sortWithinPartitions(*group).mapInPandas(lambda b: _reduced(parts(b), group), schema)
    return states


def _feature_map(means: Sequence[float], codes: Sequence[Sequence[str]]) -> np.ndarray:
    """The linear map from the columns of a state to the filled and coded model features and a one."""
    features = np.zeros((WIDTH - 1, len(MODEL_FEATURES) + 1))
    features[_ONE, -1] = 1.0
    for j, name in enumerate(MODEL_FEATURES):
        if name in TEXT_FEATURES:
            seen = list(codes[TEXT_FEATURES.index(name)])
            for i, (d, v) in enumerate(_FLAGS):
                if d == name:
                    features[2 * _N + i, j] = seen.index(v) if v in seen else len(seen)
        else:
            i = NUMERIC_FEATURES.index(name)
            features[i, j], features[_N + i, j] = 1.0, means[i]
    return features


def solve(rows: np.ndarray, sums: np.ndarray, alpha: float) -> tuple[list[float], list[float], list[list[str]]]:
    """Weights of the model features and the intercept, means of the numeric features, and coded text values."""
    known = sums[_ONE] - sums[_N : 2 * _N]
    means = np.divide(sums[:_N], known, out=np.zeros(_N), where=known > 0)
    codes = [[v for i, (d, v) in enumerate(_FLAGS) if d == c and sums[2 * _N + i] > 0] for c in TEXT_FEATURES]
    # A feature without any value has a column of zeros here, so the penalty leaves it out.
    penalty = np.sqrt(alpha) * np.eye(len(MODEL_FEATURES), len(MODEL_FEATURES) + 1)
    a = np.vstack([rows[:, :-1] @ _feature_map(means, codes), penalty])
    y = np.append(rows[:, -1], np.zeros(len(penalty)))
    return np.linalg.lstsq(a, y, rcond=None)[0].tolist(), means.tolist(), codes


def fit_models(states: DataFrame, group: Sequence[str], alpha: float) -> DataFrame:
    """One ridge model (``MODEL``) per group with a labelled row; ``states`` holds a few states of each group."""
    group = list(group)

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        values, sums = np.vstack(pdf["state"]), pdf["is_sum"].to_numpy(bool)
        found = [(*key, *solve(values[~sums], values[sums].sum(0), alpha))] if (~sums).any() else []
        return pd.DataFrame(found, columns=[*group, "weights", "means", "codes"])

    return states.groupBy(*group).applyInPandas(fit, _schema(states, group, MODEL))


def model_errors(fitted: DataFrame, states: DataFrame, group: str) -> DataFrame:
    """Root mean squared error of models on whole groups of rows, without reading the rows again.

    ``fitted`` pairs each model (``MODEL`` and a ``model`` number) with a group
    to judge it by; ``states`` holds the states of groups in which every row
    has a label.  Returns ``group``, ``model``, ``n`` and ``rmse``.
    """

    def judge(pairs: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(pairs) and len(pdf):
            values, sums = np.vstack(pdf["state"]), pdf["is_sum"].to_numpy(bool)
            rows, n = values[~sums], int(values[sums].sum(0)[_ONE])
            for m in pairs.itertuples():
                miss = rows[:, :-1] @ (_feature_map(m.means, m.codes) @ m.weights) - rows[:, -1]
                found.append((getattr(m, group), m.model, n, float(np.sqrt(miss @ miss / n))))
        return pd.DataFrame(found, columns=[group, "model", "n", "rmse"])

    schema = _schema(states, [group], "model int, n bigint, rmse double")
    return fitted.groupBy(group).cogroup(states.groupBy(group)).applyInPandas(judge, schema)


def prediction(model) -> Column:
    """The model's value for a row of unprepared features.

    ``model`` gives ``weights``, ``means`` and ``codes`` by name: columns of
    the row itself, or a fitted model's values.  Text that the model has not
    seen gets the next free code; without a model the value is null.
    """
    terms = [F.lit(model["weights"][len(MODEL_FEATURES)])]
    for j, name in enumerate(MODEL_FEATURES):
        if name in TEXT_FEATURES:
            seen = F.lit(model["codes"][TEXT_FEATURES.index(name)])
            at = F.array_position(seen, F.coalesce(F.col(name), F.lit(UNKNOWN)))
            value = F.when(at > 0, at - 1).otherwise(F.size(seen))
        else:
            value = F.coalesce(F.col(name).cast("double"), F.lit(model["means"][NUMERIC_FEATURES.index(name)]))
        terms.append(value * F.lit(model["weights"][j]))
    return reduce(Column.__add__, terms)
