"""How likely an order is to arrive late, and a customer to order again, learnt from the time before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.plans.silver import day, ts
from furrow.session import fresh_dir


def likelihood(known: DataFrame, rows: DataFrame, numbers: list[str], categories: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``, the probability that ``happened`` is 1, by a logistic regression on ``known``.

    Categories are hashed, so the model's size doesn't depend on how many there
    are; a NULL counts as none of them. With nothing known, every row gets 0.5.
    """
    if known.isEmpty():
        return rows.withColumn(name, F.lit(0.5))
    hasher = FeatureHasher(inputCols=numbers + categories, categoricalCols=categories, outputCol="features", numFeatures=4096)
    regression = LogisticRegression(labelCol="happened", regParam=0.001, probabilityCol="probability")
    path = fresh_dir(known.sparkSession, "model")
    Pipeline(stages=[hasher, regression]).fit(known).save(path)
    # A fitted model holds the session it was trained in, which can't be sent to tasks once that session
    # has observed a query's metrics. A stored one holds only its coefficients.
    model = PipelineModel.load(path)
    return model.transform(rows).withColumn(name, vector_to_array("probability")[1]).select(*rows.columns, name)


def late_deliveries(orders: DataFrame, addresses: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """order_id, late_probability for orders created and promised from ``since`` to before ``until``.

    ``orders`` are renamed raw orders. Late means delivered after the promised
    day or not at all. Learns from orders created and promised before
    ``since``: by then it was known whether they had kept their day.
    """
    promised, created = F.col("delivery_date"), F.col("created_on")
    days = F.datediff(promised, F.to_date(created))
    described = orders.join(addresses.select(F.col("id").alias("address_id"), "state"), "address_id", "left").select(
        F.col("id").alias("order_id"), created, promised, "delivered_on", "state",
        F.when(days.between(0, 60), days).otherwise(-1).cast("string").alias("days_promised"),
        F.weekday(promised).cast("string").alias("weekday"))
    kept = F.coalesce(F.col("delivered_on") <= promised, F.lit(False))
    features = ["state", "days_promised", "weekday"]
    before = described.filter((created < ts(since)) & (promised < day(since))).select(
        *features, (~kept).cast("double").alias("happened")).checkpoint()
    new = described.filter((created >= ts(since)) & (created < ts(until)) & (promised >= day(since)) & (promised < day(until)))
    return likelihood(before, new.select("order_id", *features), [], features, "late_probability").select(
        "order_id", "late_probability")


def returning_customers(orders: DataFrame, customers: DataFrame, since: dt.datetime, days: int = 28, periods: int = 13) -> DataFrame:
    """customer_id, return_probability: how likely a customer orders again within ``days`` days from ``since``.

    One row per customer with an order before ``since``; later orders are not
    used. Time before ``since`` is cut into periods of ``days`` days. The model learns
    from the last ``periods`` of them, each seen from its first day: who had ordered
    before, how often and how lately, and who then ordered in it. Orders are
    counted per customer and period first, so a busy customer is no larger than others.
    """
    ago = F.datediff(day(since), F.to_date("created_on")) - 1
    counted = (orders.filter(F.col("created_on") < ts(since))
               .groupBy("customer_id", F.floor(ago / days).alias("period"))
               .agg(F.count(F.lit(1)).alias("orders"), F.min(ago).alias("ago"))
               .join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"))
    # Seen from the start of period k - 1 back in time, periods from k on are the past and k - 1 is what follows.
    seen = counted.withColumn("k", F.explode(F.sequence(F.lit(0), F.least(F.col("period") + 1, F.lit(periods)).cast("int"))))
    back = F.col("period") - F.col("k")

    def log_orders(within: int | None = None):
        counts = (back >= 0) if within is None else back.between(0, within - 1)
        return F.log1p(F.coalesce(F.sum(F.when(counts, F.col("orders"))), F.lit(0)).cast("double"))

    past = F.when(back >= 0, F.col("ago") - days * F.col("k"))
    features = {"orders_ever": log_orders(), "orders_lately": log_orders(1), "orders_quarter": log_orders(3),
                "orders_year": log_orders(13), "active_periods": F.count_if(back.between(0, 12)).cast("double"),
                "last_order": F.log1p(F.min(past).cast("double"))}
    described = (seen.groupBy("customer_id", "k")
                 .agg(*[f.alias(n) for n, f in features.items()], F.max((back == -1).cast("double")).alias("happened"))
                 .filter(F.col("last_order").isNotNull()).checkpoint())  # read by training and scoring
    return likelihood(described.filter("k > 0"), described.filter("k = 0").drop("happened"), list(features), [],
                      "return_probability").select("customer_id", "return_probability")
