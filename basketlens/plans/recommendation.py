"""Recommender jobs: train, train-or-load and publishing top products.

Training reads the Recommendations/Training ``::`` lines, sums quantities
into implicit ratings, splits pairs 80/20 by a hash of the pair, fits
implicit ALS on the training side and measures the hold-out side.  Each fit is
saved as a new version folder holding the MLlib model (``als/``) and the
hold-out metrics (``holdout/``), made current by a pointer only after the
fit and the write succeeded.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.als import customer_factor_table, factor_rows, fit_als, product_factor_table
from basketlens.operators.factors import holdout_metrics, top_n_products
from basketlens.operators.ratings import implicit_ratings, split_ratings
from basketlens.session import commit_version, current_version, materialize, new_version_dir
from basketlens.sinks.bulk import write_documents
from basketlens.sinks.documents import RATING_INDEX, daily_index, rating_document, stable_id
from basketlens.sources.formats import enforce, parse_rating_lines
from basketlens.sources.landing import DEFAULT_BUCKET, task_lines

DEFAULT_WRITE_TIME = "2021-01-01 23:59:59"
CAMPAIGN_INDEX = "idx-campaign-messages"
#: Settings of the recommender tried at a time: one fit alone leaves cores idle between its many short steps.
FITS_AT_ONCE = 3


def interactions_from_lines(lines: DataFrame, on_error: str = "quarantine", rejects_path: str | None = None) -> DataFrame:
    """(customer_id, sku, quantity) of valid rating lines; bad lines fail or are set aside."""
    return enforce(parse_rating_lines(lines), on_error, rejects_path, ["customer_id", "sku", "quantity"])


def train_factor_model(ratings: DataFrame, seed: int = 42, implicit: bool = True, rank: int = 10,
                       max_iter: int = 10, reg: float = 0.01):
    """Split, fit on the training side; returns (model, split ratings)."""
    split = materialize(split_ratings(ratings, seed=seed))
    train = split.where(F.col("side") == "train")
    model = fit_als(train, rank=rank, max_iter=max_iter, reg=reg, implicit=implicit, seed=seed)
    return model, split


def _ratings(lines: DataFrame, model_location: str, rating: str, on_error: str, rejects_path: str | None, bucket: str) -> DataFrame:
    """Implicit ratings of the training lines; bad lines are kept beside the model unless a path is given."""
    if not model_location:
        raise ValueError("a model location is required")
    folder = task_lines(lines, "Recommendations", "Training", bucket).select("path", "value")
    rejects_path = rejects_path or f"{model_location.rstrip('/')}/rejects"
    return implicit_ratings(interactions_from_lines(folder, on_error, rejects_path), rating=rating)


def train_recommender(
    spark: SparkSession,
    lines: DataFrame,
    model_location: str,
    seed: int = 42,
    implicit: bool = True,
    rating: str = "quantity",
    on_error: str = "quarantine",
    rejects_path: str | None = None,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Whole training; returns the factor rows (kind, id, features).

    ``bucket`` is the root the lines' paths start with.
    """
    ratings = _ratings(lines, model_location, rating, on_error, rejects_path, bucket)
    model, split = train_factor_model(ratings, seed=seed, implicit=implicit)
    test = split.where(F.col("side") == "test").select("customer_id", "sku", "rating")
    metrics = holdout_metrics(test, customer_factor_table(model), product_factor_table(model))
    version = new_version_dir(model_location)
    model.write().save(f"{version}/als")
    metrics.coalesce(1).write.parquet(f"{version}/holdout")
    commit_version(spark, model_location, version)
    return factor_rows(model)


def tune_recommender(
    spark: SparkSession,
    lines: DataFrame,
    model_location: str,
    ranks: tuple[int, ...] = (5, 10, 20),
    regularizations: tuple[float, ...] = (0.01, 0.1),
    n: int = 10,
    seed: int = 42,
    on_error: str = "quarantine",
    rejects_path: str | None = None,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Fits a model per setting and saves the one whose top ``n`` finds the most held-out purchases.

    One row per setting.  ``customers`` have training pairs and held-out pairs
    with a positive rating; ``hits`` are such pairs among their ``n`` best
    products outside their own training pairs; ``precision`` is the share of hits
    in all products recommended.  Ties go to the smaller rank, then to the
    smaller regularization.  The saved model is replaced once all fits are done.
    """
    split = materialize(split_ratings(_ratings(lines, model_location, "quantity", on_error, rejects_path, bucket), seed=seed))
    train = split.where("side = 'train'").select("customer_id", "sku", "rating")
    wanted = split.where("side = 'test' AND rating > 0").select("customer_id", "sku")
    wanted = materialize(wanted.join(train, "customer_id", "left_semi"))
    customers = materialize(wanted.select("customer_id").distinct())
    n_customers = customers.count()
    bought = materialize(train.select("customer_id", "sku").join(customers, "customer_id", "left_semi"))

    def fit(setting: tuple[int, float]):
        rank, reg = setting
        model = fit_als(train, rank=rank, reg=reg, seed=seed)
        factors = customer_factor_table(model).join(customers, "customer_id", "left_semi")
        top = top_n_products(factors, product_factor_table(model), n, without=bought)
        return rank, reg, model, top.join(wanted, ["customer_id", "sku"], "left_semi").count()

    rows, best = [], None
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        for rank, reg, model, hits in pool.map(fit, [(k, g) for k in sorted(ranks) for g in sorted(regularizations)]):
            rows.append((rank, reg, n_customers, hits, hits / (n * n_customers) if n_customers else 0.0))
            if best is None or hits > best[0]:
                best = (hits, len(rows) - 1, model)
    result = spark.createDataFrame(
        [(*row, i == best[1]) for i, row in enumerate(rows)],
        "rank int, regularization double, customers bigint, hits bigint, precision double, selected boolean",
    )
    version = new_version_dir(model_location)
    best[2].write().save(f"{version}/als")
    result.coalesce(1).write.parquet(f"{version}/settings")
    commit_version(spark, model_location, version)
    return result


def load_factor_model(spark: SparkSession, model_location: str):
    from pyspark.ml.recommendation import ALSModel

    version = current_version(spark, model_location)
    if version is None:
        raise FileNotFoundError(f"no factor model at {model_location}")
    return ALSModel.load(f"{version}/als")


def recommender_train_or_load(
    spark: SparkSession, lines: DataFrame | None, model_location: str | None, retrain: bool = False, **options
) -> DataFrame:
    """Retrain and replace the factor model when asked, else load it; factor rows of the model in use."""
    if not model_location:
        raise ValueError("a model location is required")
    if retrain:
        if lines is None:
            raise ValueError("retraining needs the landed lines")
        train_recommender(spark, lines, model_location, **options).count()
    return factor_rows(load_factor_model(spark, model_location))


def recommendation_documents(
    customer_factors: DataFrame,
    product_factors: DataFrame,
    n: int = 10,
    base_index: str = RATING_INDEX,
    write_time: str = DEFAULT_WRITE_TIME,
) -> DataFrame:
    """Top-N products of every customer as rating documents for one daily index."""
    from basketlens.functions.columns import timestamp_lit

    top = top_n_products(customer_factors, product_factors, n)
    index = daily_index(base_index, timestamp_lit(write_time))
    return top.select(
        "customer_id",
        "sku",
        F.col("score").alias("rating"),
        index.alias("index"),
        stable_id("recommendation", F.col("customer_id"), F.col("sku")).alias("doc_id"),
        rating_document(F.col("customer_id"), F.col("sku"), F.col("score")).alias("doc"),
    )


def publish_recommendations(
    customer_factors: DataFrame,
    product_factors: DataFrame,
    sink_options: dict,
    n: int = 10,
    base_index: str = RATING_INDEX,
    write_time: str = DEFAULT_WRITE_TIME,
    batch_size: int = 10,
) -> DataFrame:
    """Send every customer's top-N documents in bulk; returns the published rows."""
    docs = materialize(recommendation_documents(customer_factors, product_factors, n, base_index, write_time))
    write_documents(docs.select("index", "doc_id", "doc"), batch_size=batch_size, **sink_options)
    return docs.select("customer_id", "sku", "rating", "index", "doc_id")


def campaign_messages(members: DataFrame, customer_factors: DataFrame, product_factors: DataFrame, sink_options: dict, n: int = 10) -> DataFrame:
    """Sends one message document per customer of ``members`` (audience, customer_id); returns the messages.

    A message has the names of the customer's audiences in alphabetical order
    and their ``n`` best products, best first; none for customers without
    factors.  Its id is the customer's, so a rerun replaces the messages.
    """
    audiences = materialize(members.groupBy("customer_id").agg(F.array_sort(F.collect_set("audience")).alias("audiences")))
    top = top_n_products(materialize(customer_factors.join(audiences, "customer_id", "left_semi")), product_factors, n)
    products = top.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("rank", "sku"))).getField("sku").alias("products"))
    messages = audiences.join(products, "customer_id", "left")
    messages = materialize(messages.withColumn("products", F.coalesce("products", F.array().cast("array<bigint>"))))
    docs = messages.select(
        F.lit(CAMPAIGN_INDEX).alias("index"),
        stable_id("campaign", F.col("customer_id")).alias("doc_id"),
        F.to_json(F.struct(F.col("customer_id").cast("string").alias("customerId"), "audiences", "products")).alias("doc"),
    )
    write_documents(docs, batch_size=1000, **sink_options)
    return messages
