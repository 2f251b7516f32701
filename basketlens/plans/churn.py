"""Churn jobs: fit, evaluate, save and publish customers at risk.

Labels and features come from :func:`basketlens.operators.churn.churn_labels`,
which reads no sale at or after the cutoff as a feature.  The model (scaler
and logistic regression) is saved as a ``PipelineModel``; the area under the
ROC curve is written beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import timestamp_lit
from basketlens.operators.churn import area_under_roc, churn_labels, churn_scores, fit_churn_model, with_churn_probability
from basketlens.session import commit_version, current_version, materialize, new_version_dir
from basketlens.sinks.bulk import write_documents
from basketlens.sinks.documents import daily_index, stable_id

CHURN_INDEX = "idx-churn-process-output"


def _save(spark: SparkSession, model, auc: float, location: str, kind: str) -> None:
    version = new_version_dir(location)
    model.write().save(f"{version}/model")
    spark.createDataFrame([(kind, auc)], "evaluated_on string, area_under_roc double").coalesce(1).write.parquet(
        f"{version}/evaluation"
    )
    commit_version(spark, location, version)


def churn_prediction(spark: SparkSession, labels: DataFrame, model_location: str, seed: int = 42) -> DataFrame:
    """Fit on every eligible customer and score them all (probability, flag)."""
    labels = materialize(labels)
    model = fit_churn_model(labels, seed=seed)
    scores = materialize(churn_scores(model, labels))
    _save(spark, model, area_under_roc(scores), model_location, "training")
    return scores


def holdout_side(customer_id, seed: int = 42, test_share: float = 0.2):
    """True for about ``test_share`` of customers, from a hash of id and seed."""
    return F.pmod(F.xxhash64(F.lit(seed), customer_id), F.lit(1000)) < F.lit(int(round(test_share * 1000)))


def publish_at_risk(risky: DataFrame, sink_options: dict, write_time: str) -> None:
    """Send (customer_id, probability) to the day's churn index; a rerun replaces the customers' documents."""
    docs = risky.select(
        daily_index(CHURN_INDEX, timestamp_lit(write_time)).alias("index"),
        stable_id("churn", F.col("customer_id")).alias("doc_id"),
        F.to_json(
            F.struct(
                F.col("customer_id").cast("string").alias("customerId"),
                F.format_number(F.col("probability"), 6).alias("probability"),
            )
        ).alias("doc"),
    )
    write_documents(docs, batch_size=10, **sink_options)


def train_churn_model(
    spark: SparkSession,
    labels: DataFrame,
    model_location: str,
    seed: int = 42,
    sink_options: dict | None = None,
    at_risk: float = 0.5,
    write_time: str = "2021-01-01 23:59:59",
) -> DataFrame:
    """Fit on 80% of customers, evaluate on the rest, score everyone.

    Customers with a churn probability of at least ``at_risk`` are published
    to the churn index when ``sink_options`` are given.
    """
    labels = materialize(labels.withColumn("_holdout", holdout_side(F.col("customer_id"), seed)))
    model = fit_churn_model(labels.where(~F.col("_holdout")), seed=seed)
    scores = materialize(churn_scores(model, labels.drop("_holdout")))
    held = scores.join(labels.where("_holdout").select("customer_id"), "customer_id", "left_semi")
    _save(spark, model, area_under_roc(held), model_location, "holdout")
    if sink_options:
        publish_at_risk(scores.where(F.col("probability") >= F.lit(at_risk)), sink_options, write_time)
    return scores.select("customer_id", "label", "probability")


def evaluate_churn_model(labels: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Quality of a churn model fitted on most customers, on both sides of the split.

    One row per side ('training', 'holdout'): customers, churn share, area under
    the ROC curve and mean log-loss of the churn probability.
    """
    labels = materialize(labels.withColumn("_holdout", holdout_side(F.col("customer_id"), seed, test_share)))
    model = fit_churn_model(labels.where(~F.col("_holdout")), seed=seed)
    scored = materialize(
        churn_scores(model, labels.drop("_holdout")).join(labels.select("customer_id", "_holdout"), "customer_id")
    )
    rows = []
    for side, flag in (("training", False), ("holdout", True)):
        part = scored.where(F.col("_holdout") == F.lit(flag))
        p = F.least(F.greatest(F.col("probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
        loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
        stats = part.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share"), F.avg(loss).alias("loss")).first()
        auc = area_under_roc(part.drop("_holdout")) if stats["n"] else None
        rows.append((side, int(stats["n"]), stats["share"], auc, stats["loss"]))
    spark = labels.sparkSession
    return spark.createDataFrame(
        rows, "evaluated_on string, customers bigint, churn_share double, area_under_roc double, log_loss double"
    )


def load_churn_model(spark: SparkSession, model_location: str):
    """The model saved last at a location."""
    from pyspark.ml import PipelineModel

    version = current_version(spark, model_location)
    if version is None:
        raise FileNotFoundError(f"no churn model at {model_location}")
    return PipelineModel.load(f"{version}/model")


def score_churn_risk(
    spark: SparkSession,
    sales: DataFrame,
    model_location: str | None,
    as_of: str,
    labels: DataFrame | None = None,
    retrain: bool = False,
    at_risk: float = 0.5,
    sink_options: dict | None = None,
) -> DataFrame:
    """Churn probability of every customer with a sale before ``as_of``, by the saved model.

    ``retrain`` first fits a new model on all of ``labels``; it replaces the
    saved one only once it is complete.  Customers with a probability of
    ``at_risk`` or more are published when ``sink_options`` are given.
    """
    if not model_location:
        raise ValueError("a model location is required")
    if retrain:
        if labels is None:
            raise ValueError("retraining needs churn labels")
        churn_prediction(spark, labels, model_location)
    profiles = churn_labels(sales, as_of, horizon_days=0)  # no sale after as_of is read; the labels mean nothing yet
    scored = with_churn_probability(load_churn_model(spark, model_location), profiles)
    scored = materialize(scored.withColumn("at_risk", F.col("probability") >= at_risk))
    if sink_options:
        publish_at_risk(scored.filter("at_risk"), sink_options, as_of)
    return scored
