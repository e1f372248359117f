"""Candidate regressors for AQI: forest, ridge, two boosted-tree ensembles and a supplied dense network.

Candidates are declared in the ``model_specs`` table (name, family,
declared order and JSON settings).  The forest is grown by ``operators.trees``,
boosted trees by ``operators.boosting``, and ridge has an exact solver; all use
distributed sums.  The network has no trainer here: it is scored from the
supplied weights, by matrix products over Arrow batches.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.operators import boosting, trees
from smogline.operators.prepare import KEYS, LABEL, MODEL_FEATURES

# Deepest tree that is grown; "no depth limit" settings use it.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class Candidate:
    spec_id: int
    name: str
    family: str
    declared_order: int
    params: dict

    @property
    def trainable(self) -> bool:
        return self.family != "network"

    def to_json(self) -> str:
        return json.dumps({"spec_id": self.spec_id, "name": self.name, "family": self.family,
                           "declared_order": self.declared_order, "params": self.params})

    @staticmethod
    def from_json(text: str) -> "Candidate":
        d = json.loads(text)
        return Candidate(d["spec_id"], d["name"], d["family"], d["declared_order"], d["params"])


def read_candidates(model_specs: DataFrame) -> list[Candidate]:
    """The declared candidates in declared order (a fixed table of a handful of rows)."""
    rows = model_specs.select("spec_id", "name", "family", "declared_order", "params").distinct().collect()
    out = [Candidate(r["spec_id"], r["name"], r["family"], r["declared_order"], json.loads(r["params"]))
           for r in rows]
    return sorted(out, key=lambda c: (c.declared_order, c.spec_id))


def candidate_named(model_specs: DataFrame, name: str) -> Candidate:
    for c in read_candidates(model_specs):
        if c.name == name:
            return c
    raise KeyError(f"no candidate named {name!r} in model_specs")


def _leaves_to_depth(max_leaves: int) -> int:
    """Deepest full binary tree with at most ``max_leaves`` leaves (boosted trees grow by levels)."""
    return max(1, int(math.floor(math.log2(max(max_leaves, 2)))))


def _features_tried(setting, n: int) -> int:
    """How many of ``n`` features a forest compares at each split: a name, a number or a share."""
    named = {"all": n, "auto": n / 3, "onethird": n / 3, "sqrt": math.sqrt(n), "log2": math.log2(n)}
    value = named.get(str(setting))
    if value is None:
        value = float(setting) * n if "." in str(setting) else float(setting)
    return min(n, max(1, math.ceil(value)))


def fit_forest(candidate: Candidate, rows: DataFrame) -> trees.Forest:
    """The forest that the candidate's settings describe."""
    p = candidate.params
    return trees.fit_forest(
        rows, list(MODEL_FEATURES), KEYS, LABEL,
        trees=int(p.get("trees", 100)),
        depth=min(int(p.get("max_depth") or MAX_TREE_DEPTH), MAX_TREE_DEPTH),
        seed=int(p.get("seed", 42)),
        tried=_features_tried(p.get("features", "all"), len(MODEL_FEATURES)),
    )


def fit_boosted(candidate: Candidate, rows: DataFrame) -> boosting.Boosted:
    """The boosted trees that the candidate's settings describe."""
    p = candidate.params
    return boosting.fit_boosted(
        rows, list(MODEL_FEATURES), KEYS, LABEL,
        rounds=int(p.get("rounds", 100)),
        depth=_leaves_to_depth(int(p["max_leaves"])) if "max_leaves" in p else int(p.get("max_depth", 6)),
        rate=float(p.get("learning_rate", 0.1)),
        least=int(p.get("min_rows_per_leaf", 1)),
    )


def estimator_for(candidate: Candidate, label_std: float = 0.0, n_rows: int = 1) -> LinearRegression:
    """The MLlib estimator for a ridge candidate.

    MLlib minimises (1/2n)·RSS + (regParam/(2·σy))·‖w‖² with unscaled features,
    so regParam = alpha·σy/n gives RSS + alpha·‖w‖² exactly, with a free intercept.
    """
    p = candidate.params
    if candidate.family != "linear":
        raise ValueError(f"candidate {candidate.name!r} of family {candidate.family!r} has no MLlib estimator")
    return LinearRegression(
        regParam=float(p.get("alpha", 1.0)) * label_std / max(n_rows, 1),
        elasticNetParam=0.0,
        standardization=bool(p.get("standardize", False)),
        fitIntercept=bool(p.get("fit_intercept", True)),
        solver="normal",
        featuresCol="features",
        labelCol=LABEL,
        predictionCol="prediction",
    )


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features", handleInvalid="keep")


def unfitted_pipeline(candidate: Candidate, label_std: float = 0.0, n_rows: int = 1) -> Pipeline:
    return Pipeline(stages=[assembler(), estimator_for(candidate, label_std, n_rows)])


def training_rows(prepared: DataFrame) -> DataFrame:
    """Rows usable for fitting: a label present; features with no value anywhere become 0."""
    return prepared.where(F.col(LABEL).isNotNull()).na.fill(0.0, subset=list(MODEL_FEATURES))


def linear_model(coefficients: list[tuple[str, float]]) -> PipelineModel:
    """A storable model that writes out the linear formula; without coefficients it predicts null."""
    terms = [f"{w!r}D" if name == "intercept" else f"{w!r}D * `{name}`" for name, w in coefficients]
    formula = " + ".join(terms) or "CAST(NULL AS DOUBLE)"
    return PipelineModel([SQLTransformer(statement=f"SELECT *, {formula} AS prediction FROM __THIS__")])


Model = PipelineModel | trees.Forest | boosting.Boosted


def fit_candidate(candidate: Candidate, prepared: DataFrame) -> tuple[Pipeline | None, Model]:
    """Fit one trainable candidate on prepared rows with a label; tree models have no unfitted pipeline.

    Ridge has its own exact solver; its model is a stage that writes out the
    linear formula.
    """
    rows = training_rows(prepared)
    if candidate.family == "forest":
        return None, fit_forest(candidate, rows)
    if candidate.family == "boosted":
        return None, fit_boosted(candidate, rows)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(F.col(LABEL).cast("double")).alias("s")).first()
    pipeline = unfitted_pipeline(candidate, stats["s"] or 0.0, stats["n"] or 1)
    return pipeline, linear_model(fit_ridge(prepared, float(candidate.params.get("alpha", 1.0))))


def predict(model: Model, prepared: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keys, ``keep`` columns and ``prediction`` for every prepared row."""
    keep = keep if keep is not None else [LABEL]
    rows = prepared.na.fill(0.0, subset=list(MODEL_FEATURES))
    keys = [k for k in KEYS if k in prepared.columns]
    if not isinstance(model, PipelineModel):
        return model.predict(rows, [*keys, *keep])
    return model.transform(rows).select(*keys, *keep, "prediction")


def feature_importances(forest: trees.Forest) -> list[tuple[str, float]]:
    """(feature, importance) of a fitted forest, normalised to sum to 1."""
    total = sum(forest.importances) or 1.0
    return [(name, value / total) for name, value in zip(forest.features, forest.importances)]


def _triangles(columns: list[str]):
    import numpy as np
    import pandas as pd

    def fn(batches):
        top = np.zeros((0, len(columns)))
        for pdf in batches:
            rows = pdf[columns].to_numpy(dtype="float64")
            top = np.linalg.qr(np.vstack([top, rows]), mode="r")
        yield pd.DataFrame(top, columns=columns)

    return fn


def fit_ridge(prepared: DataFrame, alpha: float) -> list[tuple[str, float]]:
    """The exact minimum of RSS + alpha * |w|^2 with a free intercept, as (feature, coefficient) and ('intercept', b).

    Some features are multiples of others, so the squared matrix would lose
    the penalty.  Each partition is reduced to a triangular factor of at most
    56 rows instead; the factors are merged in stages and solved with the
    penalty as extra rows.
    """
    import numpy as np

    names = list(MODEL_FEATURES)
    columns = [*names, "_one", "_label"]
    rows = training_rows(prepared).select(
        *[F.col(c).cast("double").alias(c) for c in names], F.lit(1.0).alias("_one"), F.col(LABEL).cast("double").alias("_label")
    )
    factors = rows.mapInPandas(_triangles(columns), rows.schema)
    merged = factors.repartition(16).mapInPandas(_triangles(columns), rows.schema)
    top = np.array([tuple(r) for r in merged.collect()], dtype="float64").reshape(-1, len(columns))
    if not len(top):
        return []
    penalty = np.hstack([np.sqrt(alpha) * np.eye(len(names)), np.zeros((len(names), 1))])
    a = np.vstack([top[:, :-1], penalty])
    y = np.concatenate([top[:, -1], np.zeros(len(names))])
    solution = np.linalg.lstsq(a, y, rcond=None)[0]
    return list(zip([*names, "intercept"], solution.tolist()))


def linear_score(coefficients: list[tuple[str, float]]) -> Column:
    """intercept + sum of coefficient * feature, matched by name; a null feature gives null."""
    intercept = dict(coefficients).get("intercept", 0.0)
    terms = [F.col(name).cast("double") * F.lit(w) for name, w in coefficients if name != "intercept"]
    return reduce(lambda a, b: a + b, terms, F.lit(intercept))


# ---------------------------------------------------------------- supplied network

def read_network(weights: DataFrame) -> dict:
    """Weights of the 64-32-1 network keyed by (layer, unit, input); a fixed 5,633 values."""
    rows = (
        weights.groupBy("layer", "unit", "input").agg(F.max("weight").alias("weight")).collect()
    )
    net: dict = {}
    for r in rows:
        net[(int(r["layer"]), int(r["unit"]), str(r["input"]))] = float(r["weight"])
    return net


def network_matrices(net: dict, features: list[str] | None = None) -> list[tuple]:
    """(W, b) per layer as NumPy arrays, inputs ordered as the features, h1_k and h2_k."""
    import numpy as np

    features = list(features or MODEL_FEATURES)
    layers: dict[int, dict[int, dict[str, float]]] = {}
    for (layer, unit, inp), w in net.items():
        layers.setdefault(layer, {}).setdefault(unit, {})[inp] = w
    out = []
    inputs = features
    for layer in sorted(layers):
        units = sorted(layers[layer])
        w = np.array([[layers[layer][u].get(i, 0.0) for u in units] for i in inputs], dtype="float64")
        b = np.array([layers[layer][u].get("bias", 0.0) for u in units], dtype="float64")
        out.append((w, b))
        inputs = [f"h{layer}_{u}" for u in units]
    return out


def _network_batches(mats: list[tuple], features: list[str], passthrough: list[str]):
    import numpy as np

    def fn(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64", na_value=np.nan)
            h = x
            for i, (w, b) in enumerate(mats):
                h = h @ w + b
                if i < len(mats) - 1:
                    h = np.maximum(h, 0.0)
            pred = h[:, 0]
            pred[np.isnan(x).any(axis=1)] = np.nan
            out = pdf[passthrough].copy()
            out["prediction"] = pred
            yield out

    return fn


def score_network(df: DataFrame, net: dict, keep: list[str]) -> DataFrame:
    """Keys, ``keep`` columns and the network's prediction; any null feature gives null.

    The forward pass is three dense matrix products per Arrow batch; the
    weights are a fixed 5,633 numbers shipped with the function.
    """
    feats = list(MODEL_FEATURES)
    keys = [k for k in KEYS if k in df.columns]
    passthrough = keys + list(keep)
    base = df.select(*passthrough, *[F.col(f).cast("double").alias(f) for f in feats])
    schema = T.StructType(
        [base.schema[c] for c in passthrough] + [T.StructField("prediction", T.DoubleType(), True)]
    )
    scored = base.mapInPandas(_network_batches(network_matrices(net, feats), feats, passthrough), schema)
    return scored.select(*passthrough, F.nanvl("prediction", F.lit(None).cast("double")).alias("prediction"))


def best_model(leaderboard: DataFrame) -> DataFrame:
    """The row with the largest non-null r2; ties to the smaller declared_order; none if all null."""
    return (
        leaderboard.where(F.col("r2").isNotNull())
        .orderBy(F.col("r2").desc(), F.col("declared_order").asc(), F.col("name").asc())
        .limit(1)
    )
