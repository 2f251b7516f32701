"""Churn labels and the churn classifier.

Labels and features come from one conditional aggregation per customer:
features use only sales before the cutoff, the label looks only at
``[cutoff, cutoff + horizon)``.  Rows after the window are filtered out at the
scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import spend, timestamp_lit, whole_days

DEFAULT_CUTOFF = "2020-07-01 00:00:00"
DEFAULT_HORIZON_DAYS = 180


def churn_labels(sales: DataFrame, cutoff: str = DEFAULT_CUTOFF, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """One row per customer with a sale before ``cutoff``.

    recency, frequency and monetary use sales before the cutoff only; label
    is 1 when the customer buys nothing in the following ``horizon_days``.
    """
    start = datetime.fromisoformat(cutoff)
    end = start + timedelta(days=horizon_days)
    before = F.col("ts") < timestamp_lit(start)
    in_window = (F.col("ts") >= timestamp_lit(start)) & (F.col("ts") < timestamp_lit(end))
    state = (
        sales.where(F.col("ts") < timestamp_lit(end))
        .groupBy("customer_id")
        .agg(
            F.max(F.when(before, F.col("ts"))).alias("last_ts"),
            F.count_if(before).alias("n_before"),
            spend(F.when(before, F.col("quantity")), F.col("unit_price")).alias("m_before"),
            F.count_if(in_window).alias("n_window"),
        )
        .where(F.col("n_before") > 0)
    )
    return state.select(
        "customer_id",
        whole_days(F.col("last_ts"), start).cast("double").alias("recency"),
        F.col("n_before").cast("double").alias("frequency"),
        F.col("m_before").alias("monetary"),
        F.when(F.col("n_window") == 0, 1).otherwise(0).cast("int").alias("label"),
    )


def fit_churn_model(labels: DataFrame, seed: int = 42, max_iter: int = 100):
    """Standardize (R, F, M) and fit a logistic regression with intercept.

    Returns the fitted ``PipelineModel`` (scaler + classifier).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    assembler = VectorAssembler(inputCols=["recency", "frequency", "monetary"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.0, fitIntercept=True,
        standardization=False,
    )
    del seed  # logistic regression is deterministic; the seed governs splits
    return Pipeline(stages=[assembler, scaler, lr]).fit(labels.withColumn("label", F.col("label").cast("double")))


def churn_scores(model, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """customer_id, label, probability of churn, predicted flag."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(labels.withColumn("label", F.col("label").cast("double")))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "customer_id",
        F.col("label").cast("int").alias("label"),
        prob.alias("probability"),
        (prob >= F.lit(threshold)).cast("int").alias("predicted"),
    )


def with_churn_probability(model, profiles: DataFrame) -> DataFrame:
    """Profiles (customer_id, recency, frequency, monetary) with the model's ``probability`` of churn."""
    from pyspark.ml.functions import vector_to_array

    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(profiles).select("customer_id", "recency", "frequency", "monetary", probability)


def area_under_roc(scores: DataFrame) -> float:
    """Area under the ROC curve of churn probabilities against labels."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(scores.withColumn("label", F.col("label").cast("double"))))

