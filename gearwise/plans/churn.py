"""Churn model: the probability that an active customer orders nothing in the next months.

Features are computed per customer with grouped aggregates over the order
history before the cutoff; the label is whether the customer ordered in the
outcome window after it.  A logistic regression from Spark ML is trained on
the customers outside the holdout and scores the holdout customers, so both
training and scoring are distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwise.functions.columns import days_between, literal, money
from gearwise.operators.orders import orders_with_totals

CUTOFF = dt.date(2024, 7, 1)
OUTCOME_END = dt.date(2024, 12, 31)
SHARED_ACCOUNTS = (1, 2, 3)
HOLDOUT_MODULUS = 5

# All features describe the order history before the cutoff.
FEATURES = ("recency_days", "tenure_days", "n_orders", "orders_90d",
            "orders_180d", "orders_365d", "log_spend", "avg_order_value", "active_months",
            "days_between_orders")


def churn_features(orders: DataFrame, totals: DataFrame, cutoff: dt.date = CUTOFF,
                   outcome_end: dt.date = OUTCOME_END,
                   excluded: tuple[int, ...] = SHARED_ACCOUNTS) -> DataFrame:
    """One row per customer with an order before ``cutoff``: features and churn label."""
    cut = literal(dt.datetime.combine(cutoff, dt.time()))
    end = literal(dt.datetime.combine(outcome_end + dt.timedelta(days=1), dt.time()))
    base = orders.select("order_id", "customer_id", "order_date") \
        .where(~F.col("customer_id").isin(*excluded))
    history = orders_with_totals(base.where(F.col("order_date") < cut), totals)
    age = days_between("order_date", literal(cutoff))
    feats = history.groupBy("customer_id").agg(
        F.min(age).alias("tenure_days"), F.max(age).alias("_oldest"),
        F.min(age).alias("recency_days"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(age <= 90).alias("orders_90d"),
        F.count_if(age <= 180).alias("orders_180d"),
        F.count_if(age <= 365).alias("orders_365d"),
        F.coalesce(money(F.sum("net")), F.lit(0.0)).alias("spend"),
        F.countDistinct(F.date_trunc("month", "order_date")).alias("active_months"))
    feats = feats.select(
        "customer_id", "recency_days", F.col("_oldest").alias("tenure_days"), "n_orders",
        "orders_90d", "orders_180d", "orders_365d",
        F.log1p(F.greatest("spend", F.lit(0.0))).alias("log_spend"),
        (F.col("spend") / F.col("n_orders")).alias("avg_order_value"), "active_months",
        F.coalesce((F.col("_oldest") - F.col("recency_days"))
                   / F.when(F.col("n_orders") > 1, F.col("n_orders") - 1), F.lit(-1.0))
        .alias("days_between_orders"))
    came_back = (base.where((F.col("order_date") >= cut) & (F.col("order_date") < end))
                 .select("customer_id").distinct().withColumn("_back", F.lit(1)))
    return (feats.join(came_back, "customer_id", "left")
            .withColumn("churned", F.when(F.col("_back").isNull(), 1).otherwise(0))
            .drop("_back"))


def churn_model(orders: DataFrame, totals: DataFrame, holdout_modulus: int = HOLDOUT_MODULUS,
                cutoff: dt.date = CUTOFF) -> DataFrame:
    """Train on customers with customer_id % modulus != 0; score the holdout customers."""
    data = churn_features(orders, totals, cutoff).select(
        "customer_id", "churned", *[F.col(c).cast("double") for c in FEATURES])
    holdout = (F.col("customer_id") % holdout_modulus) == 0
    train = data.where(~holdout)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="churned", maxIter=100,
                           regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(data.where(holdout))
    return scored.select("customer_id", F.col("churned").cast("int"),
                         vector_to_array("probability")[1].alias("churn_probability"))
