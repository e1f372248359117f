"""Jobs that judge models by rows they have not seen.

They are the forecast backtest, one model per station, forecasts of the next
days from today's readings, and retraining that keeps a new model only if it
is better.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.operators import forecast, models, registry, ridge_states, series
from smogline.operators.features import TEXT_FEATURES
from smogline.operators.prepare import LABEL, MODEL_FEATURES, NUMERIC_FEATURES, Preparation
from smogline.operators.trend import daily_mean
from smogline.plans.training import RIDGE, session_registry, written_feature_rows
from smogline.session import use_utc, work_area
from smogline.sources import tables


def _alpha(spark: SparkSession, data_dir: str) -> float:
    return float(models.candidate_named(tables.model_specs(spark, data_dir), RIDGE).params.get("alpha", 1.0))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _errors(name: str) -> list:
    miss = F.col(name) - F.col("observed")
    return [F.sqrt(F.avg(miss * miss)).alias(f"{name}_rmse"), F.avg(F.abs(miss)).alias(f"{name}_mae")]


def _write_accuracy(forecasts: DataFrame, path: str) -> None:
    """Errors of the forecast and the naive guess by lead, over rows where both and the outcome are known."""
    known = forecasts.dropna().select(
        "lead", F.col("predicted_aqi").alias("predicted"), F.col("naive_aqi").alias("naive"), F.col("observed_aqi").alias("observed")
    )
    accuracy = known.groupBy("lead").agg(F.count("*").alias("n"), *_errors("predicted"), *_errors("naive"))
    accuracy.coalesce(1).write.mode("overwrite").parquet(path)


def forecast_backtest(spark: SparkSession, data_dir: str, accuracy_path: str | None = None) -> DataFrame:
    """Every logged forecast made again by a model that saw only earlier months, beside what came later.

    ``naive_aqi`` repeats the station's last reading at the request and
    ``observed_aqi`` is the mean of the forecast's day.  The errors of both
    guesses by lead (1, 2, 3 days) are written to ``accuracy_path``.

    Each month of readings is read once and kept as a mergeable state; the
    model of a month comes from the states of all months before it.
    """
    use_utc(spark)
    rows = written_feature_rows(spark, data_dir)
    month = F.col("year") * 12 + F.col("month")
    states = _stored(ridge_states.group_states(rows.withColumn("read_in", month), ["read_in"]), work_area(spark, "month-states"))

    days = forecast.forecast_day_features(tables.forecast_log(spark, data_dir), rows)
    asked = cal.utc_date(F.col("timestamp") - 86_400 * F.col("day_index"))
    days = _stored(days.withColumn("asked_in", F.year(asked) * 12 + F.month(asked)), work_area(spark, "forecast-days"))
    months = days.agg(F.min("asked_in"), F.max("asked_in")).first()
    later = F.sequence(F.greatest(F.col("read_in") + 1, F.lit(months[0])), F.lit(months[1]))
    past = states.where(F.col("read_in") < F.lit(months[1])).withColumn("asked_in", F.explode(later))
    fitted = ridge_states.fit_models(past, ["asked_in"], _alpha(spark, data_dir))

    means = daily_mean(rows).select(F.col("station_id").alias("s"), F.col("date").alias("d"), F.col("avg_aqi").alias("observed_aqi"))
    # One model per month, so the broadcast side stays small however many readings there are.
    scored = days.join(F.broadcast(fitted), "asked_in", "left").select(
        "request_id", "station_id", F.date_add(cal.utc_date("timestamp"), 1).alias("date"),
        (F.col("day_index") + 1).cast("int").alias("lead"),
        ridge_states.prediction({c: F.col(c) for c in ("weights", "means", "codes")}).alias("predicted_aqi"),
        F.col(LABEL).cast("double").alias("naive_aqi"),
    )
    scored = scored.join(means, (F.col("station_id") == F.col("s")) & (F.col("date") == F.col("d")), "left").drop("s", "d")
    out = _stored(scored, work_area(spark, "forecast-backtest"))
    _write_accuracy(out, accuracy_path or work_area(spark, "forecast-accuracy"))
    return out


def station_models(spark: SparkSession, data_dir: str, registry_path: str | None = None) -> DataFrame:
    """One ridge model per station beside one shared by all, judged on each station's latest fifth of readings.

    Both are stored in the registry: ``station_models`` keyed by station, and
    ``shared_model``.  A busy station's rows are read by many tasks, which
    pass on only their states.
    """
    use_utc(spark)
    store = registry_path or session_registry(spark, data_dir)
    rows = written_feature_rows(spark, data_dir).where(F.col(LABEL).isNotNull())
    sizes = rows.groupBy("station_id").agg(F.count("*").alias("n"))
    placed = series.series_positions(rows).join(sizes, "station_id")
    n_test = F.floor((F.col("n") + 4) / 5)
    split = _stored(placed.withColumn("is_test", F.col("_pos") >= F.col("n") - n_test).drop("_pos"), work_area(spark, "station-split"))

    alpha = _alpha(spark, data_dir)
    states = _stored(ridge_states.group_states(split.where("NOT is_test"), ["station_id"]), work_area(spark, "station-states"))
    own = _stored(ridge_states.fit_models(states, ["station_id"], alpha), posixpath.join(store, "station_models"))
    every = ridge_states.merged_states(states.withColumn("station_id", F.lit(0).cast("long")), ["station_id"])
    shared = _stored(ridge_states.fit_models(every, ["station_id"], alpha).drop("station_id"), posixpath.join(store, "shared_model"))

    model = shared.first()
    judged = split.where("is_test").join(own, "station_id", "left").select(
        "station_id", "n", F.col(LABEL).cast("double").alias("observed"),
        ridge_states.prediction({c: F.col(c) for c in ("weights", "means", "codes")}).alias("own"),
        (ridge_states.prediction(model) if model else F.lit(None).cast("double")).alias("shared"),
    )
    return judged.groupBy("station_id", "n").agg(F.count("*").alias("n_test"), *_errors("own"), *_errors("shared")).select(
        "station_id", (F.col("n") - F.col("n_test")).alias("n_train"), "n_test", "own_rmse", "own_mae", "shared_rmse", "shared_mae"
    )


def next_days_forecast(
    spark: SparkSession, data_dir: str, registry_path: str | None = None, accuracy_path: str | None = None
) -> DataFrame:
    """The mean AQI one, two and three days ahead, predicted from each station day's last reading.

    The latest fifth of all dates is for testing; models learn only from days
    whose outcome was known before it.  ``naive_aqi`` repeats the day's own
    mean.  The models are stored in the registry as ``next_days_models``,
    keyed by lead, and the errors by lead are written to ``accuracy_path``.
    """
    use_utc(spark)
    rows = written_feature_rows(spark, data_dir).withColumn("date", cal.utc_date("timestamp"))
    last = F.max(F.struct("timestamp", "request_id", *MODEL_FEATURES)).alias("last")
    days = rows.groupBy("station_id", "date").agg(last, F.avg(LABEL).alias("naive_aqi"))
    days = _stored(days.select("station_id", "date", "naive_aqi", *[f"last.{c}" for c in MODEL_FEATURES]), work_area(spark, "station-days"))

    # One row per calendar date, however many readings there are.
    dates = sorted(r.date for r in days.select("date").distinct().collect())
    first_test = F.lit(dates[len(dates) - (len(dates) + 4) // 5] if dates else None).cast("date")
    ahead = days.withColumn("lead", F.explode(F.array(*[F.lit(k) for k in (1, 2, 3)])))
    ahead = ahead.withColumn("target_date", F.date_add("date", F.col("lead")))
    outcome = days.select("station_id", F.col("date").alias("target_date"), F.col("naive_aqi").alias("observed_aqi"))
    ahead = _stored(ahead.join(outcome, ["station_id", "target_date"], "left"), work_area(spark, "days-ahead"))

    train = ahead.where(F.col("observed_aqi").isNotNull() & (F.col("target_date") < first_test))
    states = ridge_states.group_states(train.withColumn(LABEL, F.col("observed_aqi")), ["lead"])
    store = registry_path or session_registry(spark, data_dir)
    fitted = _stored(ridge_states.fit_models(states, ["lead"], _alpha(spark, data_dir)), posixpath.join(store, "next_days_models"))
    # Three models at most, so the broadcast side stays small.
    scored = ahead.where(F.col("date") >= first_test).join(F.broadcast(fitted), "lead", "left").select(
        "station_id", "date", "lead", "target_date",
        ridge_states.prediction({c: F.col(c) for c in ("weights", "means", "codes")}).alias("predicted_aqi"),
        "naive_aqi", "observed_aqi",
    )
    out = _stored(scored, work_area(spark, "next-days-forecast"))
    _write_accuracy(out, accuracy_path or work_area(spark, "next-days-accuracy"))
    return out


GATE = "month date, n bigint, stored_from date, stored_rmse double, challenger_rmse double, replaced boolean"


def retrain_gate(spark: SparkSession, data_dir: str, registry_path: str | None = None) -> DataFrame:
    """Monthly retraining that replaces the stored ridge model only by one that predicts the month better.

    Each month's challenger learns from all earlier months.  Readings are read
    once, as one state per month: fitting and judging both need only these.
    The model that holds at the end is stored in the registry, where
    ``load_model`` finds it.
    """
    use_utc(spark)
    rows = written_feature_rows(spark, data_dir).where(F.col(LABEL).isNotNull())
    of_month = (F.col("year") * 12 + F.col("month") - 1).cast("int")
    states = _stored(ridge_states.group_states(rows.withColumn("read_in", of_month), ["read_in"]), work_area(spark, "month-states"))
    months = sorted(r.read_in for r in states.select("read_in").distinct().collect())
    every = F.array(*[F.lit(m) for m in months]).cast("array<int>")

    past = states.withColumn("model", F.explode(F.filter(every, lambda m: m > F.col("read_in")))).drop("read_in")
    candidate = models.candidate_named(tables.model_specs(spark, data_dir), RIDGE)
    alpha = float(candidate.params.get("alpha", 1.0))
    fitted = _stored(ridge_states.fit_models(past, ["model"], alpha), work_area(spark, "challengers"))
    pairs = fitted.withColumn("read_in", F.explode(F.filter(every, lambda m: m >= F.col("model"))))
    # A few numbers for each pair of calendar months.
    errors = {(r.read_in, r.model): r for r in ridge_states.model_errors(pairs, states, "read_in").collect()}

    def first_day(month: int | None) -> dt.date | None:
        return None if month is None else dt.date(month // 12, month % 12 + 1, 1)

    decisions, holder = [], None
    for month in months[1:]:
        challenger = errors[month, month]
        held = None if holder is None else errors[month, holder].rmse
        better = held is None or challenger.rmse < held
        decisions.append((first_day(month), challenger.n, first_day(holder), held, challenger.rmse, better))
        holder = month if better else holder
    if holder is not None:
        model = fitted.where(F.col("model") == holder).first()
        preparation = Preparation(dict(zip(NUMERIC_FEATURES, model.means)), dict(zip(TEXT_FEATURES, model.codes)))
        registry.save_model(
            spark, registry_path or work_area(spark, "gated-registry"), candidate, preparation,
            model=models.linear_model(list(zip([*MODEL_FEATURES, "intercept"], model.weights))),
            pipeline=models.unfitted_pipeline(candidate),
        )
    return spark.createDataFrame(decisions, GATE)
