"""Household churn scoring: the risk that a household active in the current
12-month window is lost (inactive during the next 12 months).

Training uses windows whose following year is already observed: features of
the window ending at ``M - 12`` with the label "not active in ``M - 11 .. M``"
(exactly the lost-household notion of the report).  An earlier window,
ending at ``M - 24``, is held out to measure the model.  Features come from
one member-month aggregation of the enriched facts; the model is a
distributed logistic regression (Spark ML), so neither training nor scoring
passes households through the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import add_months

WINDOW = 12
NUMERIC_FEATURES = [
    "months_active", "recency_months", "recent_months_active", "log_revenue", "log_visits", "chains",
]


def member_months(facts: DataFrame) -> DataFrame:
    """Revenue, visits and chains per known household and month (anonymous sales excluded)."""
    known = facts.where(F.col("in_member_set") & F.col("member_id").isNotNull())
    return known.groupBy("Country", "member_id", "Mois").agg(
        F.sum("rev").cast("double").alias("revenue"),
        F.count_if("has_header").alias("visits"),
        F.collect_set("label").alias("labels"),
    )


def window_features(monthly: DataFrame, window_end: dt.date) -> DataFrame:
    """Features of every household active in the 12 months ending with ``window_end``."""
    start = add_months(window_end, -(WINDOW - 1))
    recent_start = add_months(window_end, -2)
    end_index = window_end.year * 12 + window_end.month
    idx = F.year("Mois") * 12 + F.month("Mois")
    w = monthly.where((F.col("Mois") >= F.lit(start)) & (F.col("Mois") <= F.lit(window_end)))
    agg = w.groupBy("Country", "member_id").agg(
        F.count(F.lit(1)).alias("months_active"),
        (F.lit(end_index) - F.max(idx)).alias("recency_months"),
        F.count_if(F.col("Mois") >= F.lit(recent_start)).alias("recent_months_active"),
        F.sum("revenue").alias("revenue"),
        F.sum("visits").alias("visits"),
        F.size(F.array_distinct(F.flatten(F.collect_list("labels")))).alias("chains"),
    )
    return agg.select(
        F.lit(window_end).alias("window_end"),
        "Country",
        "member_id",
        *[F.col(c).cast("double").alias(c) for c in ["months_active", "recency_months", "recent_months_active"]],
        F.col("revenue").cast("double").alias("revenue"),
        F.col("visits").cast("double").alias("visits"),
        F.log1p(F.greatest(F.coalesce(F.col("revenue"), F.lit(0.0)), F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.col("visits").cast("double")).alias("log_visits"),
        F.col("chains").cast("double").alias("chains"),
    )


def labelled(monthly: DataFrame, window_end: dt.date) -> DataFrame:
    """Window features with ``lost`` = 1.0 when the household is absent the following 12 months."""
    nxt_lo, nxt_hi = add_months(window_end, 1), add_months(window_end, WINDOW)
    active_next = monthly.where((F.col("Mois") >= F.lit(nxt_lo)) & (F.col("Mois") <= F.lit(nxt_hi))).select(
        "Country", "member_id", F.lit(True).alias("seen")
    ).distinct()
    return window_features(monthly, window_end).join(active_next, ["Country", "member_id"], "left").select(
        "*", F.when(F.col("seen"), F.lit(0.0)).otherwise(F.lit(1.0)).alias("lost")
    ).drop("seen")


def churn_pipeline(reg_param: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="Country", outputCol="country_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["country_idx"], outputCols=["country_vec"]),
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="scaled"),
        VectorAssembler(inputCols=["scaled", "country_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="lost", regParam=reg_param, maxIter=50),
    ])


@dataclass
class ChurnModel:
    model: PipelineModel
    train_end: dt.date
    holdout_end: dt.date

    def score(self, features: DataFrame) -> DataFrame:
        out = self.model.transform(features)
        return out.select(
            *features.columns, vector_to_array("probability")[1].alias("churn_score")
        )

    def holdout_auc(self, monthly: DataFrame) -> float:
        """Area under the ROC curve on the held-out window (NaN without both classes)."""
        data = self.model.transform(labelled(monthly, self.holdout_end))
        counts = {r["lost"]: r["n"] for r in data.groupBy("lost").agg(F.count(F.lit(1)).alias("n")).collect()}
        if len(counts) < 2:
            return float("nan")
        evaluator = BinaryClassificationEvaluator(labelCol="lost", rawPredictionCol="rawPrediction")
        return evaluator.evaluate(data)


def train(monthly: DataFrame, month: dt.date, reg_param: float = 0.01) -> ChurnModel:
    """Fit on the window ending at ``month - 12`` (its next year ends at ``month``)."""
    train_end = add_months(month, -WINDOW)
    data = labelled(monthly, train_end).checkpoint(eager=True)
    model = churn_pipeline(reg_param).fit(data)
    return ChurnModel(model, train_end, add_months(month, -2 * WINDOW))


def score_households(monthly: DataFrame, month: dt.date, reg_param: float = 0.01) -> DataFrame:
    """Households active in the window ending at ``month`` with their churn score."""
    model = train(monthly, month, reg_param)
    scored = model.score(window_features(monthly, month))
    return scored.select(
        F.col("window_end").alias("Mois"),
        "Country",
        "member_id",
        F.col("months_active").cast("int").alias("months_active"),
        F.col("recency_months").cast("int").alias("recency_months"),
        "revenue",
        F.col("visits").cast("bigint").alias("visits"),
        F.col("chains").cast("int").alias("chains"),
        "churn_score",
    )
