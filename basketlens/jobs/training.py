"""Model training reports: K-Means, ALS and churn, on the stored tables.

Models and side outputs go to a fresh folder below the session's shared
folder (``spark.checkpoint.dir``), so repeated runs never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import rfm as rfm_ops
from basketlens.operators.als import factor_rows, fit_als
from basketlens.operators.churn import DEFAULT_CUTOFF, DEFAULT_HORIZON_DAYS, churn_labels
from basketlens.operators.kmeans import feature_vectors, fit_kmeans, segment_model_of, sweep, sweep_table
from basketlens.plans import churn as churn_plan
from basketlens.plans import recommendation as rec_plan
from basketlens.plans import segmentation as seg_plan
from basketlens.session import ensure_utc, run_dir
from basketlens.sources.tables import read_purchases, read_table

AS_OF = rfm_ops.DEFAULT_AS_OF


def _kept_features(spark: SparkSession, tables_dir: str, as_of: str):
    ensure_utc(spark)
    _, kept, scaler = seg_plan.standardized_training_set(read_purchases(spark, tables_dir), as_of)
    return kept, scaler, feature_vectors(scaler.standardize(kept))


def kmeans_train(spark: SparkSession, tables_dir: str, k: int = 5, as_of: str = AS_OF, seed: int = 42) -> DataFrame:
    """k centres fitted to the kept customers' standardized profiles, with sizes."""
    kept, scaler, feats = _kept_features(spark, tables_dir, as_of)
    model = segment_model_of(fit_kmeans(feats, k, 20, seed), scaler)
    sizes = model.assign(kept, keep=["customer_id"]).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    centers = spark.createDataFrame(
        [(c, list(ctr)) for c, ctr in zip(model.clusters, model.centers)], "cluster int, center array<double>"
    )
    return centers.join(sizes, "cluster", "left").select(
        "cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )


def kmeans_select_k(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, seed: int = 42,
                    select: str = "elbow") -> DataFrame:
    """Cost of k = 2..12 over the kept customers and the chosen k."""
    _, _, feats = _kept_features(spark, tables_dir, as_of)
    return sweep_table(sweep(feats, range(2, 13), 20, seed, select), spark)


def train_segments(spark: SparkSession, tables_dir: str, model_location: str | None = None) -> DataFrame:
    """Whole segmentation training on the landed KMeans/Training lines."""
    ensure_utc(spark)
    where = model_location or run_dir(spark, "segment-model")
    lines = read_table(spark, tables_dir, "landed_lines")
    return seg_plan.train_segments(
        spark, lines, where, on_error="quarantine", rejects_path=run_dir(spark, "segment-rejects")
    )


def segments_train_or_load(spark: SparkSession, tables_dir: str, model_location: str | None = None,
                           retrain: bool = True) -> DataFrame:
    """Train-or-load entry point; retrains into a fresh location by default."""
    ensure_utc(spark)
    where = model_location or run_dir(spark, "segment-model")
    lines = read_table(spark, tables_dir, "landed_lines")
    return seg_plan.segments_train_or_load(
        spark, lines, where, retrain=retrain, on_error="quarantine", rejects_path=run_dir(spark, "segment-rejects")
    )


def als_train(spark: SparkSession, tables_dir: str, seed: int = 42, implicit: bool = True) -> DataFrame:
    """Factors fitted on the training side of the implicit ratings."""
    from basketlens.jobs.landing import ratings_split

    train = ratings_split(spark, tables_dir, seed=seed).where(F.col("side") == "train")
    return factor_rows(fit_als(train, implicit=implicit, seed=seed))


def train_recommender(spark: SparkSession, tables_dir: str, model_location: str | None = None) -> DataFrame:
    """Whole recommender training on the landed Recommendations/Training lines."""
    where = model_location or run_dir(spark, "factor-model")
    lines = read_table(spark, tables_dir, "landed_lines")
    return rec_plan.train_recommender(spark, lines, where, rejects_path=run_dir(spark, "rating-rejects"))


def recommender_train_or_load(spark: SparkSession, tables_dir: str, model_location: str | None = None,
                              retrain: bool = True) -> DataFrame:
    """Train-or-load entry point of the factor model; retrains into a fresh location by default."""
    where = model_location or run_dir(spark, "factor-model")
    lines = read_table(spark, tables_dir, "landed_lines")
    return rec_plan.recommender_train_or_load(
        spark, lines, where, retrain=retrain, rejects_path=run_dir(spark, "rating-rejects")
    )


def _labels(spark: SparkSession, tables_dir: str, cutoff: str, horizon_days: int) -> DataFrame:
    ensure_utc(spark)
    return churn_labels(read_purchases(spark, tables_dir), cutoff, horizon_days)


def churn_prediction(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF,
                     horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Churn probability and flag of every eligible customer."""
    labels = _labels(spark, tables_dir, cutoff, horizon_days)
    return churn_plan.churn_prediction(spark, labels, run_dir(spark, "churn-model"))


def train_churn_model(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF,
                      horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Churn model fitted on 80% of customers; at-risk customers go to the churn index."""
    labels = _labels(spark, tables_dir, cutoff, horizon_days)
    sink = {"transport": "file", "path": run_dir(spark, "churn-index")}
    return churn_plan.train_churn_model(spark, labels, run_dir(spark, "churn-model"), sink_options=sink)


def churn_holdout_evaluation(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF,
                             horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Area under the ROC curve and log-loss of the churn model, on its training and held-out customers."""
    return churn_plan.evaluate_churn_model(_labels(spark, tables_dir, cutoff, horizon_days))


def segment_model_drift(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, seed: int = 42) -> DataFrame:
    """How far a model retrained on today's sales moved from the saved segment model.

    Per retrained cluster: the nearest saved cluster, the distance between the
    two centres in original units, its customers and the share of them the
    saved model places elsewhere; a basis to decide whether to publish a retrain.
    """
    from basketlens.jobs.segments import saved_segment_model
    from basketlens.operators.centroids import drift

    ensure_utc(spark)
    saved = saved_segment_model(spark, tables_dir)
    sales = read_purchases(spark, tables_dir)
    fresh, _, _ = seg_plan.train_segment_model(sales, as_of, seed)
    return drift(saved, fresh, rfm_ops.customer_rfm(sales, as_of))


def refresh_segment_model(spark: SparkSession, tables_dir: str, model_location: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """The saved segment model retrained on today's sales from its own centres, so that every segment keeps its number.

    Without a location, the exported model is first saved to a new one.
    """
    from basketlens.jobs.segments import saved_segment_model

    if not model_location:
        model_location = run_dir(spark, "segment-model")
        seg_plan.save_centers(spark, saved_segment_model(spark, tables_dir), model_location)
    return seg_plan.refresh_segments(spark, read_purchases(spark, tables_dir), model_location, as_of)


def train_hashed_segments(spark: SparkSession, tables_dir: str, model_location: str | None = None) -> DataFrame:
    """Whole legacy segmentation training on the landed KMeans/Training lines: hashed features, lowest cost."""
    where = model_location or run_dir(spark, "hashed-model")
    lines = read_table(spark, tables_dir, "landed_lines")
    return seg_plan.train_hashed_segments(spark, lines, where, on_error="quarantine", rejects_path=run_dir(spark, "segment-rejects"))


def score_churn_risk(spark: SparkSession, tables_dir: str, model_location: str | None = None, retrain: bool = True,
                     as_of: str = AS_OF, cutoff: str = DEFAULT_CUTOFF, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Every customer's churn risk as of today; those at risk go to the churn index.

    By default a model is first trained at a new location.
    """
    sink = {"transport": "file", "path": run_dir(spark, "churn-index")}
    labels = _labels(spark, tables_dir, cutoff, horizon_days) if retrain else None
    where = model_location or run_dir(spark, "churn-model")
    return churn_plan.score_churn_risk(spark, read_purchases(spark, tables_dir), where, as_of, labels, retrain, sink_options=sink)


def tune_recommender(spark: SparkSession, tables_dir: str, model_location: str | None = None) -> DataFrame:
    """Held-out purchases found by the recommender under six settings; the best model is saved."""
    where = model_location or run_dir(spark, "factor-model")
    return rec_plan.tune_recommender(spark, read_table(spark, tables_dir, "landed_lines"), where, rejects_path=run_dir(spark, "rating-rejects"))
