"""Training jobs: preparation, splits, candidate fits, leaderboard, refit and the model registry.

The training matrix is written to the shared work area and read back before
any model is fitted, so the iterative fits read a short lineage and an
executor loss re-reads a table instead of re-parsing the raw responses.
"""

from __future__ import annotations

import hashlib
import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators import models, prepare, registry, upkeep
from smogline.operators.prepare import KEYS, LABEL
from smogline.plans.features import feature_rows
from smogline.session import checkpoint_root, work_area
from smogline.sources import tables

FOREST = "random_forest"
RIDGE = "ridge_regression"
GBT_DEPTHWISE = "gbt_depthwise"
GBT_LEAFWISE = "gbt_leafwise"


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_area(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def written_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows written once to the work area, for jobs that read them several times."""
    return _written(spark, feature_rows(spark, data_dir), "feature_rows")


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model matrix (means and codes over all rows) written as the training table.

    The feature rows are written first, since the means need them once and the matrix once more.
    """
    return _written(spark, prepare.model_matrix(written_feature_rows(spark, data_dir)), "model_matrix")


def _matrix_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    mm = training_matrix(spark, data_dir)
    return prepare.with_split(mm)


# ---------------------------------------------------------------- preparation queries

def feature_target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.feature_target_split(feature_rows(spark, data_dir))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.impute_mean(feature_target_split(spark, data_dir))


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.fill_unknown(feature_target_split(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.label_encode(prepare.fill_unknown(feature_target_split(spark, data_dir)))


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """54 imputed and coded features with aqi last, written as the training table."""
    return training_matrix(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.train_test_split(feature_rows(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.chronological_split(feature_rows(spark, data_dir).select(*KEYS, "timestamp"))


def recombine_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    mm = _matrix_with_split(spark, data_dir)
    train = mm.where(F.col("split") == "train").drop("split")
    test = mm.where(F.col("split") == "test").drop("split")
    return prepare.recombine_splits(train, test)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the persistence guess (previous AQI) against the AQI, as a stand-in model."""
    mm = prepare.model_matrix(feature_rows(spark, data_dir))
    return prepare.regression_metrics(mm, label=LABEL, prediction="aqi_lag_1")


# ---------------------------------------------------------------- single candidates

def _fit_and_score_test(spark: SparkSession, data_dir: str, name: str):
    mm = _matrix_with_split(spark, data_dir)
    candidate = models.candidate_named(tables.model_specs(spark, data_dir), name)
    train = mm.where((F.col("split") == "train") & F.col(LABEL).isNotNull())
    test = mm.where((F.col("split") == "test") & F.col(LABEL).isNotNull())
    _, model = models.fit_candidate(candidate, train)
    return model, models.predict(model, test, keep=[LABEL])


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest fitted on the train side; predictions for the test side."""
    return _fit_and_score_test(spark, data_dir, FOREST)[1]


def boosted_trees_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_score_test(spark, data_dir, GBT_DEPTHWISE)[1]


def boosted_trees_leaf_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_score_test(spark, data_dir, GBT_LEAFWISE)[1]


def _ridge_fit(spark: SparkSession, data_dir: str):
    mm = training_matrix(spark, data_dir)
    candidate = models.candidate_named(tables.model_specs(spark, data_dir), RIDGE)
    return mm, models.fit_ridge(mm, float(candidate.params.get("alpha", 1.0)))


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients on all rows with an AQI, plus the intercept."""
    _, coefficients = _ridge_fit(spark, data_dir)
    return spark.createDataFrame(coefficients, "feature string, coefficient double")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """predicted_aqi of the ridge fit for every model-matrix row, features matched by name."""
    mm, coefficients = _ridge_fit(spark, data_dir)
    score = models.linear_score(coefficients)
    return mm.select(*KEYS, score.alias("predicted_aqi"))


def dense_network_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction of the supplied 64-32-1 network for every model-matrix row."""
    mm = prepare.model_matrix(feature_rows(spark, data_dir))
    net = models.read_network(tables.network_weights(spark, data_dir))
    return models.score_network(mm, net, keep=[LABEL])


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = _fit_and_score_test(spark, data_dir, FOREST)
    return spark.createDataFrame(models.feature_importances(model), "feature string, importance double")


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Split, fit the forest, and report its test metrics beside the k most important features."""
    model, scored = _fit_and_score_test(spark, data_dir, FOREST)
    metrics = prepare.regression_metrics(scored).first()
    imp = spark.createDataFrame(models.feature_importances(model), "feature string, importance double")
    ranked = imp.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)
    ranked = ranked.withColumn(
        "rank", F.row_number().over(_rank_order()).cast("int")
    )
    return ranked.select(
        "rank", "feature", "importance",
        F.lit(metrics["rmse"]).cast("double").alias("rmse"),
        F.lit(metrics["mae"]).cast("double").alias("mae"),
        F.lit(metrics["r2"]).cast("double").alias("r2"),
    )


def _rank_order():
    from pyspark.sql import Window

    return Window.orderBy(F.col("importance").desc(), F.col("feature").asc())


# ---------------------------------------------------------------- selection and registry

LEADERBOARD_SCHEMA = "name string, declared_order int, rmse double, mae double, r2 double"


def leaderboard_winner(rows: list[tuple]) -> str | None:
    """Highest r2, nulls last, ties to the smaller declared order."""
    scored = [r for r in rows if r[4] is not None]
    if not scored:
        return None
    return sorted(scored, key=lambda r: (-r[4], r[1], r[0]))[0][0]


def select_models(spark: SparkSession, data_dir: str, registry_path: str, features: DataFrame) -> DataFrame:
    """Fit every candidate on one split of ``features``, rank by test R², refit the winner on all rows and store it.

    Preparation (means, codes) is fitted on the train side only for the
    comparison, and on all rows for the stored refit.
    """
    features = prepare.with_split(features).persist(StorageLevel.MEMORY_AND_DISK)
    prep_train = prepare.fit_preparation(features.where(F.col("split") == "train"))
    prepared = prep_train.apply(features, keep=[LABEL, "split"]).persist(StorageLevel.MEMORY_AND_DISK)
    train = prepared.where((F.col("split") == "train") & F.col(LABEL).isNotNull())
    test = prepared.where((F.col("split") == "test") & F.col(LABEL).isNotNull())
    specs = tables.model_specs(spark, data_dir)
    weights = tables.network_weights(spark, data_dir)

    def measured(candidate: models.Candidate) -> tuple:
        if candidate.trainable:
            _, model = models.fit_candidate(candidate, train)
            scored = models.predict(model, test, keep=[LABEL])
        else:
            scored = models.score_network(test, models.read_network(weights), keep=[LABEL])
        m = prepare.regression_metrics(scored).first()
        return candidate.name, candidate.declared_order, m["rmse"], m["mae"], m["r2"]

    # Side by side, since one candidate's many short jobs leave most of a cluster idle.
    with ThreadPoolExecutor() as pool:
        rows = list(pool.map(measured, models.read_candidates(specs)))
    winner = leaderboard_winner(rows)
    board = spark.createDataFrame(rows, LEADERBOARD_SCHEMA).withColumn("is_best", F.col("name") == F.lit(winner))
    if winner is not None:
        store_refit(spark, data_dir, registry_path, winner, features.drop("split"))
        registry.record_winner(spark, registry_path, winner)
    board.write.mode("overwrite").parquet(posixpath.join(registry_path, "_leaderboard"))
    prepared.unpersist()
    features.unpersist()
    return spark.read.parquet(posixpath.join(registry_path, "_leaderboard"))


def store_refit(spark: SparkSession, data_dir: str, registry_path: str, name: str, features: DataFrame):
    """Refit the named candidate on every row (preparation refitted too) and store it under its name."""
    specs = tables.model_specs(spark, data_dir)
    candidate = models.candidate_named(specs, name)
    prep = prepare.fit_preparation(features)
    prepared = prep.apply(features, keep=[LABEL])
    if candidate.trainable:
        pipeline, model = models.fit_candidate(candidate, prepared)
        registry.save_model(spark, registry_path, candidate, prep, model=model, pipeline=pipeline)
        return registry.StoredModel(candidate, prep, model=model), prepared
    weights = tables.network_weights(spark, data_dir)
    registry.save_model(spark, registry_path, candidate, prep, weights=weights)
    return registry.StoredModel(candidate, prep, network=models.read_network(weights)), prepared


def session_registry(spark: SparkSession, data_dir: str) -> str:
    """This session's registry for a data folder, under the shared checkpoint folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(checkpoint_root(spark), "smogline-registry", key)


def ensure_selected(
    spark: SparkSession, data_dir: str, registry_path: str | None = None
) -> tuple[str, str, DataFrame | None]:
    """The registry to use, its winner, and the written feature rows if a selection was made just now.

    A given ``registry_path`` must hold a winner already, else this is an
    error that names the path.  Without one, the session's own registry is
    used and filled by a selection if it is empty.
    """
    if registry_path:
        return registry_path, registry.recorded_winner(spark, registry_path), None
    path = session_registry(spark, data_dir)
    try:
        return path, registry.recorded_winner(spark, path), None
    except registry.ModelNotFound:
        features = written_feature_rows(spark, data_dir)
        select_models(spark, data_dir, path, features)
        return path, registry.recorded_winner(spark, path), features


def model_selection(spark: SparkSession, data_dir: str, registry_path: str | None = None) -> DataFrame:
    """The whole training job; returns the leaderboard and stores the winner where the forecast jobs look for it.

    Give ``registry_path`` to keep the model beyond this session.
    """
    features = written_feature_rows(spark, data_dir)
    return select_models(spark, data_dir, registry_path or session_registry(spark, data_dir), features)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner of a stand-in leaderboard built from model_specs (fixed r2 values per name)."""
    specs = tables.model_specs(spark, data_dir)
    r2 = (
        F.when(F.col("name").isin(FOREST, GBT_DEPTHWISE), F.lit(0.5))
        .when(F.col("name") == "dense_network", F.lit(None).cast("double"))
        .otherwise(F.lit(0.25))
    )
    board = specs.select("name", F.col("declared_order").cast("int"), r2.alias("r2"))
    return models.best_model(board)


def refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winner refitted on every row with an AQI; its prediction for each of those rows."""
    _, winner, features = ensure_selected(spark, data_dir)
    features = features or written_feature_rows(spark, data_dir)
    stored, prepared = store_refit(spark, data_dir, work_area(spark, "refit"), winner, features)
    rows = prepared.where(F.col(LABEL).isNotNull())
    if stored.network is not None:
        return models.score_network(rows, stored.network, keep=[LABEL])
    return models.predict(stored.model, rows, keep=[LABEL])


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the winner, save it under its name in a registry, reload it and score every row."""
    _, winner, features = ensure_selected(spark, data_dir)
    features = features or written_feature_rows(spark, data_dir)
    target = work_area(spark, "registry")
    store_refit(spark, data_dir, target, winner, features)
    reloaded = registry.load_model(spark, target, winner)
    return reloaded.score(features, keep=[LABEL])


def load_model(spark: SparkSession, data_dir: str, registry_path: str | None = None) -> DataFrame:
    """Load the stored winner by its recorded name and score every model-matrix row."""
    path, winner, features = ensure_selected(spark, data_dir, registry_path)
    stored = registry.load_model(spark, path, winner)
    return stored.score(features or feature_rows(spark, data_dir), keep=[LABEL])


def retrain_model(
    spark: SparkSession, data_dir: str, registry_path: str | None = None, store_path: str | None = None
) -> DataFrame:
    """Scheduled retraining: refit the stored model's settings on the whole store and overwrite it.

    ``store_path`` names a store kept by ``feature_table_refresh``; without it
    the features are built from the fetch log.  Means and codes come from all
    rows; rows without an AQI are left out of the fit and the result only.
    """
    path, winner, features = ensure_selected(spark, data_dir, registry_path)
    stored = registry.load_model(spark, path, winner)
    if store_path:
        features = upkeep.stored_features(spark, store_path)
    features = features or written_feature_rows(spark, data_dir)
    refit, prepared = store_refit(spark, data_dir, path, stored.candidate.name, features)
    prepared = prepared.where(F.col(LABEL).isNotNull())
    if refit.network is not None:
        return models.score_network(prepared, refit.network, keep=[LABEL])
    return models.predict(refit.model, prepared, keep=[LABEL])
