"""The model registry and the training metrics log.

The registry holds one row per saved model version: ``(model_id, symbol,
model_type, version, saved_at, feature_names, scaler_mean, scaler_std,
coefficients, intercept, artifact_path)``. The metrics log holds one row per
training run in two layouts: the forest layout (``model_type`` NULL; ``mse,
r2, prediction_accuracy``) and the sequence layout (``train_/test_`` metrics,
``features``, ``sequence_length``, ``epochs``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.numeric import minutes_between, nan_to_null

REGISTRY_FIELDS = ["model_id", "version", "saved_at", "feature_names", "scaler_mean",
                   "scaler_std", "coefficients", "intercept"]


def model_is_valid() -> Column:
    """Usable: names and scaler lists present, non-empty and of equal length;
    a linear model also needs that many coefficients and an intercept."""
    n = F.size("feature_names")
    lists_ok = (F.col("feature_names").isNotNull() & F.col("scaler_mean").isNotNull()
                & F.col("scaler_std").isNotNull() & (n > 0)
                & (F.size("scaler_mean") == n) & (F.size("scaler_std") == n))
    linear_ok = (F.col("coefficients").isNotNull() & (F.size("coefficients") == n)
                 & F.col("intercept").isNotNull())
    return F.coalesce(lists_ok & F.when(F.col("model_type") == "linear", linear_ok)
                      .otherwise(F.lit(True)), F.lit(False))


def latest_models(registry: DataFrame) -> DataFrame:
    """Newest row per ``(symbol, model_type)`` with its validity.

    Newest is the highest version, then the latest save, then the highest id.
    An invalid newest row is reported as such; older versions do not stand in.
    """
    order = F.struct("version", "saved_at", "model_id")
    newest = (registry.groupBy("symbol", "model_type")
              .agg(F.max_by(F.struct(*REGISTRY_FIELDS), order).alias("_m")))
    out = newest.select("symbol", "model_type",
                        *[F.col("_m")[c].alias(c) for c in REGISTRY_FIELDS])
    return out.withColumn("valid", model_is_valid())


def usable_models(registry: DataFrame, model_type: str) -> DataFrame:
    """Each symbol's newest model of ``model_type`` when it is valid."""
    return (latest_models(registry)
            .filter((F.col("model_type") == model_type) & F.col("valid")))


#: Trees of a whole forest.
FOREST_TREES = 100


def store_audit(registry: DataFrame, trees: DataFrame, weights: DataFrame) -> DataFrame:
    """What keeps each saved model version from serving, if anything.

    Versions are looked up among the stored trees and weights, whose ids may also
    belong to no registered version.
    """
    artifacts = (trees.groupBy("model_id").agg(F.count("*").alias("_trees"))
                 .join(weights.select("model_id", F.lit(True).alias("_weights")).distinct(), "model_id", "full"))
    newest = latest_models(registry).select("model_id", F.lit(True).alias("_newest"))
    rows = (registry.withColumn("_valid", model_is_valid()).withColumn("_known", F.lit(True))
            .join(newest, "model_id", "left").join(artifacts, "model_id", "full"))
    forest, sequence = F.col("model_type") == "forest", F.col("model_type") == "lstm"
    problem = (F.when(F.col("_known").isNull(), "unregistered").when(~F.col("_valid"), "invalid")
               .when((forest & F.col("_trees").isNull()) | (sequence & F.col("_weights").isNull()), "missing_artifact")
               .when(forest & (F.col("_trees") < FOREST_TREES), "incomplete_forest"))
    return rows.select("model_id", "symbol", "model_type", "version", problem.alias("problem"),
                       F.coalesce("_newest", F.lit(False)).alias("newest")).withColumn(
        "serves", F.col("newest") & F.col("problem").isNull())


#: Every column of the metrics log with its type; a log written by one trainer
#: only may lack the other layout's columns.
RUN_LOG_TYPES = {"run_id": "bigint", "symbol": "string", "logged_at": "timestamp_ntz",
                 "model_type": "string", "mse": "double", "r2": "double", "samples": "bigint",
                 "prediction_accuracy": "double", "train_mse": "double", "test_mse": "double",
                 "train_r2": "double", "test_r2": "double", "train_direction_accuracy": "double",
                 "test_direction_accuracy": "double", "features": "string",
                 "sequence_length": "int", "epochs": "int"}


def full_run_log(runs: DataFrame) -> DataFrame:
    """The metrics log with every column of both layouts (missing ones NULL)."""
    return runs.select(*[F.col(c).cast(t) if c in runs.columns else F.lit(None).cast(t).alias(c)
                         for c, t in RUN_LOG_TYPES.items()])


def unified_runs(runs: DataFrame) -> DataFrame:
    """Both log layouts as one: forest rows become model_type ``forest``."""
    runs = full_run_log(runs)
    forest = F.col("model_type").isNull()

    def pick(forest_col: str | None, seq_col: str) -> Column:
        seq = nan_to_null(F.col(seq_col))
        if forest_col is None:
            return F.when(~forest, seq)
        return F.when(forest, nan_to_null(F.col(forest_col))).otherwise(seq)

    return runs.select(
        "run_id", "symbol", "logged_at",
        F.coalesce(F.col("model_type"), F.lit("forest")).alias("model_type"),
        "samples",
        pick("mse", "test_mse").alias("test_mse"),
        pick("r2", "test_r2").alias("test_r2"),
        pick("prediction_accuracy", "test_direction_accuracy").alias("test_direction_accuracy"),
        pick(None, "train_mse").alias("train_mse"),
        pick(None, "train_r2").alias("train_r2"),
        pick(None, "train_direction_accuracy").alias("train_direction_accuracy"),
        F.when(~forest, F.split("features", ",")).alias("features"),
        F.when(~forest, F.col("sequence_length")).alias("sequence_length"),
        F.when(~forest, F.col("epochs")).alias("epochs"))


def metrics_history(runs: DataFrame) -> DataFrame:
    """The unified log with ``run_no``, each symbol's runs numbered in time order.

    The numbering window runs over one symbol's training runs, a log that
    grows by one row per training run.
    """
    w = Window.partitionBy("symbol").orderBy("logged_at", "run_id")
    return unified_runs(runs).withColumn("run_no", F.row_number().over(w).cast("int"))


def latest_run(runs: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each symbol's newest run (latest ``logged_at``, then highest ``run_id``)."""
    if as_of is not None:
        runs = runs.filter(F.col("logged_at") <= as_of)
    u = unified_runs(runs)
    fields = ["run_id", "logged_at", "model_type", "test_mse", "test_r2",
              "test_direction_accuracy", "samples"]
    newest = (u.groupBy("symbol")
              .agg(F.max_by(F.struct(*fields), F.struct("logged_at", "run_id")).alias("_r")))
    return newest.select(
        "symbol", F.col("_r.run_id").alias("run_id"), F.col("_r.logged_at").alias("logged_at"),
        F.col("_r.model_type").alias("model_type"), F.col("_r.test_mse").alias("mse"),
        F.col("_r.test_r2").alias("r2"),
        F.col("_r.test_direction_accuracy").alias("accuracy"),
        F.col("_r.samples").alias("samples"))


#: Retraining rules: new rows, minimum accuracy and maximum model age.
RETRAIN_NEW_ROWS = 30
RETRAIN_MIN_ACCURACY = 0.95
RETRAIN_MAX_MINUTES = 120


def retrain_due(ticks: DataFrame, runs: DataFrame, as_of: Column) -> DataFrame:
    """Whether each quoted symbol's model is due for retraining, and why.

    New rows are counted by a join of the ticks to one row per symbol (the
    last run) and a conditional count, combined map-side.
    """
    last = latest_run(runs, as_of).select("symbol", "run_id", "logged_at", "accuracy")
    t = ticks.select("symbol", "received_at").join(last, "symbol", "left")
    by_as_of = F.col("received_at") <= as_of
    is_new = by_as_of & (F.col("logged_at").isNull() | (F.col("received_at") > F.col("logged_at")))
    counts = (t.groupBy("symbol")
              .agg(F.count(F.when(is_new, 1)).alias("new_rows")))
    out = counts.join(last, "symbol", "left")
    minutes = minutes_between(F.col("logged_at"), as_of)
    no_run = F.col("run_id").isNull()
    by_rows = F.col("new_rows") >= RETRAIN_NEW_ROWS
    by_acc = F.coalesce(F.col("accuracy") < RETRAIN_MIN_ACCURACY, F.lit(True))
    by_age = minutes >= RETRAIN_MAX_MINUTES
    reason = (F.when(no_run, F.lit("no_model")).when(by_rows, F.lit("new_rows"))
              .when(by_acc, F.lit("accuracy")).when(by_age, F.lit("age")))
    return out.select("symbol", "run_id", F.col("new_rows").cast("long"),
                      "accuracy", F.when(~no_run, minutes).alias("minutes_since"),
                      reason.isNotNull().alias("due"), reason.alias("reason"))
