"""Model registry: fitted models stored by name, with their settings and preparation.

Layout under the registry folder (any Hadoop-compatible path)::

    <name>/model        the fitted PipelineModel, or tree model, with its
                        feature columns in order
    <name>/pipeline     the unfitted Pipeline (none for a tree model)
    <name>/preparation  fitted means and text codes (JSON)
    <name>/spec         the candidate's model_specs row (JSON), the settings a refit starts from
    <name>/weights      for the supplied network: its weight table
    _winner             name of the model the last selection stored

Everything is written with Spark's own writers in overwrite mode, so saving
again under a name replaces that model and leaves the others alone.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from smogline.operators import models
from smogline.operators.prepare import Preparation


class ModelNotFound(FileNotFoundError):
    pass


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


@dataclass
class StoredModel:
    candidate: models.Candidate
    preparation: Preparation
    model: models.Model | None = None
    network: dict | None = None

    def score(self, features: DataFrame, keep: list[str]) -> DataFrame:
        """Prepare raw feature rows with the stored means and codes, then predict."""
        prepared = self.preparation.apply(features, keep=keep)
        if self.network is not None:
            return models.score_network(prepared, self.network, keep)
        return models.predict(self.model, prepared, keep)


def save_model(
    spark: SparkSession,
    registry: str,
    candidate: models.Candidate,
    preparation: Preparation,
    model: models.Model | None = None,
    pipeline: Pipeline | None = None,
    weights: DataFrame | None = None,
) -> str:
    """Store a model under its candidate name, replacing any earlier one; returns its folder."""
    base = posixpath.join(registry, candidate.name)
    if isinstance(model, PipelineModel):
        model.write().overwrite().save(posixpath.join(base, "model"))
    elif model is not None:
        model.save(posixpath.join(base, "model"), spark)
    if pipeline is not None:
        pipeline.write().overwrite().save(posixpath.join(base, "pipeline"))
    if weights is not None:
        weights.write.mode("overwrite").parquet(posixpath.join(base, "weights"))
    _write_text(spark, posixpath.join(base, "preparation"), preparation.to_json())
    _write_text(spark, posixpath.join(base, "spec"), candidate.to_json())
    return base


def record_winner(spark: SparkSession, registry: str, name: str) -> None:
    _write_text(spark, posixpath.join(registry, "_winner"), name)


def recorded_winner(spark: SparkSession, registry: str) -> str:
    path = posixpath.join(registry, "_winner")
    try:
        return _read_text(spark, path).strip()
    except AnalysisException as e:
        raise ModelNotFound(f"model registry {registry} is missing or empty: no recorded winner at {path}") from e


def stored_names(spark: SparkSession, registry: str) -> list[str]:
    """Names of the models in the registry; an error when it is missing or empty."""
    try:
        specs = spark.read.text(posixpath.join(registry, "*", "spec")).collect()
    except AnalysisException as e:
        raise ModelNotFound(f"model registry {registry} is missing or empty") from e
    names = sorted({models.Candidate.from_json(r["value"]).name for r in specs})
    if not names:
        raise ModelNotFound(f"model registry {registry} is empty")
    return names
