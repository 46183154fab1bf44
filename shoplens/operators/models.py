"""Models over the loaded tables: segments, churn and return risk, forecasts, recommendations.

Features are built with distributed aggregates; fitting uses Spark ML estimators
(KMeans, logistic regression), which train over partitioned data.  Each model
that learns from the past is checked on a later, held-out period, and the
checks are returned next to the scores.
"""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import as_timestamp, line_revenue, seconds_between
from shoplens.functions.money import REVENUE_SUM_TYPE
from shoplens.operators.analyses import known_orders, order_revenue
from shoplens.operators.candidates import best_candidates
from shoplens.operators.mining import baskets, co_purchase_links
from shoplens.schemas import DEFAULT_AS_OF
from shoplens.session import run_folder
from shoplens.tables import ShopTables


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder, for fits that read it many times."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def days_between(earlier, later) -> F.Column:
    return seconds_between(earlier, later) / F.lit(86400.0)


# ---------------------------------------------------------------- spend segments

def customer_features(t: ShopTables, until: str | None = None) -> DataFrame:
    """Per known customer with an order (before ``until`` if given): revenue, orders, gaps, returns."""
    orders = known_orders(t)
    if until:
        orders = orders.filter(F.col("order_date") < as_timestamp(until))
    per_order = orders.select("order_id", "customer_id", "order_date").join(
        order_revenue(t).select("order_id", "revenue"), "order_id", "left")
    q = F.col("quantity")
    returns = (t.order_items.select("order_id", "quantity")
               .join(orders.select("order_id", "customer_id"), "order_id")
               .groupBy("customer_id")
               .agg(F.sum(F.when(q < 0, -q).otherwise(0)).alias("returned"),
                    F.sum(F.abs(q)).alias("units")))
    agg = (per_order.groupBy("customer_id")
           .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_SUM_TYPE).alias("revenue"),
                F.count(F.lit(1)).alias("order_count"),
                F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")))
    mean_gap = F.when(F.col("order_count") > 1,
                      days_between(F.col("first_order"), F.col("last_order")) / (F.col("order_count") - 1))
    return (agg.join(returns, "customer_id", "left")
            .select("customer_id", F.col("revenue").cast("double").alias("revenue"), "order_count",
                    "first_order", "last_order", mean_gap.alias("mean_gap_days"),
                    F.coalesce(F.col("returned") / F.when(F.col("units") > 0, F.col("units")), F.lit(0.0))
                     .alias("return_share")))


def customer_spend_segments(t: ShopTables, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster known customers by revenue, order count, mean gap and return share.

    Features are log-scaled where long-tailed and standardised; KMeans (k-means||)
    finds ``k`` segments, numbered 1..k by descending mean revenue.
    """
    feats = stored(customer_features(t), "segment-features")
    longest = feats.agg(F.max("mean_gap_days")).scalar()
    prepared = feats.select(
        "*",
        (F.signum("revenue") * F.log1p(F.abs("revenue"))).alias("f_revenue"),
        F.log1p("order_count").alias("f_orders"),
        F.log1p(F.coalesce(F.col("mean_gap_days"), longest, F.lit(0.0))).alias("f_gap"),
        F.col("return_share").alias("f_returns"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_revenue", "f_orders", "f_gap", "f_returns"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    scored = pipeline.fit(prepared).transform(prepared)
    order = (scored.groupBy("cluster").agg(F.avg("revenue").alias("mean_revenue"))
             .withColumn("segment", F.row_number().over(Window.orderBy(F.col("mean_revenue").desc()))))
    return (scored.join(F.broadcast(order.select("cluster", "segment")), "cluster")
            .select("customer_id", F.round("revenue", 2).alias("revenue"), "order_count",
                    F.round("mean_gap_days", 1).alias("mean_gap_days"),
                    F.round("return_share", 4).alias("return_share"), F.col("segment").cast("int")))


# ---------------------------------------------------------------- churn risk

def _churn_frame(t: ShopTables, cutoff: dt.datetime, horizon_days: int) -> DataFrame:
    """Features of each known customer as of ``cutoff`` and whether it then ordered within the horizon."""
    cut = as_timestamp(cutoff.isoformat(sep=" "))
    until = as_timestamp((cutoff + dt.timedelta(days=horizon_days)).isoformat(sep=" "))
    feats = customer_features(t, cutoff.isoformat(sep=" "))
    later = (known_orders(t)
             .filter((F.col("order_date") >= cut) & (F.col("order_date") < until))
             .select("customer_id").distinct().withColumn("ordered_again", F.lit(1)))
    return (feats.join(later, "customer_id", "left")
            .select("customer_id",
                    days_between(F.col("last_order"), cut).alias("recency_days"),
                    days_between(F.col("first_order"), cut).alias("tenure_days"),
                    F.col("order_count").cast("double").alias("order_count"),
                    F.col("revenue"), F.col("return_share"),
                    F.coalesce(F.col("mean_gap_days"), F.lit(-1.0)).alias("mean_gap_days"),
                    F.when(F.col("ordered_again").isNull(), 1.0).otherwise(0.0).alias("label")))


_CHURN_INPUTS = ["recency_days", "tenure_days", "order_count", "revenue", "return_share", "mean_gap_days"]


def logistic(inputs: list[str], categorical: list[str] | None = None) -> Pipeline:
    categorical = categorical or []
    stages = []
    for c in categorical:
        stages += [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"),
                   OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_vec", handleInvalid="keep")]
    stages += [VectorAssembler(inputCols=inputs + [f"{c}_vec" for c in categorical], outputCol="raw",
                               handleInvalid="keep"),
               StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
               LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]
    return Pipeline(stages=stages)


#: Training rows in one task of a fit.  Scaled features are dense and stay in memory, several hundred bytes a row.
ROWS_PER_FIT_TASK = 250_000


def in_fit_tasks(rows: DataFrame) -> DataFrame:
    """``rows`` in tasks of about :data:`ROWS_PER_FIT_TASK`, unless one task per core holds no more than that.

    Files are split by their stored size, and well-compressed rows would fill a task with gigabytes of features.
    """
    tasks = -(-rows.count() // ROWS_PER_FIT_TASK)
    return rows.repartition(tasks) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


def fitted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """``pipeline`` fitted to stored ``rows``, stored and read again.

    A model just fitted carries the summary of its training, and with it the session, to every task.
    That fails once the session has observed metrics of any query; a stored model has no summary.
    """
    folder = run_folder(rows.sparkSession, "model")
    pipeline.fit(in_fit_tasks(rows)).write().save(folder)
    return PipelineModel.load(folder)


def churn_risk_model(t: ShopTables, as_of: str = DEFAULT_AS_OF, horizon_days: int = 90) -> DataFrame:
    """Chance that each known customer places no order in the ``horizon_days`` after ``as_of``.

    The model learns from the customers' state at ``as_of - 2 x horizon`` and what
    they did in the following horizon; it is checked on the state at
    ``as_of - horizon`` against the last horizon (``holdout_auc``), then applied at
    ``as_of``.
    """
    now = dt.datetime.fromisoformat(as_of)
    horizon = dt.timedelta(days=horizon_days)
    t = ShopTables(t.customers, t.products, stored(known_orders(t), "churn-orders"), stored(t.order_items, "churn-lines"))
    train = stored(_churn_frame(t, now - 2 * horizon, horizon_days), "churn-features")
    check = _churn_frame(t, now - horizon, horizon_days)
    model = fitted(logistic(_CHURN_INPUTS), train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction") \
        .evaluate(model.transform(check))
    current = _churn_frame(t, now, horizon_days).drop("label").withColumn("label", F.lit(0.0))
    scored = model.transform(current)
    return scored.select("customer_id", F.round("recency_days", 1).alias("recency_days"),
                         F.col("order_count").cast("bigint").alias("order_count"),
                         F.round("revenue", 2).alias("revenue"),
                         F.round(vector_to_array("probability")[1], 4).alias("churn_probability"),
                         F.lit(round(auc, 4)).alias("holdout_auc"))


# ---------------------------------------------------------------- return risk

def _line_frame(t: ShopTables) -> DataFrame:
    lines = t.order_items.join(t.orders.select("order_id", "order_date", "region_code"), "order_id")
    lines = lines.join(t.products.select("product_id", "category", "cost_price"), "product_id", "left")
    return lines.select(
        "item_id", "order_date",
        F.log1p(F.col("unit_price").cast("double")).alias("log_price"),
        F.col("discount_percent").cast("double").alias("discount"),
        F.log1p(F.coalesce(F.col("cost_price").cast("double"), F.lit(0.0))).alias("log_cost"),
        F.month("order_date").cast("double").alias("month"),
        F.coalesce(F.col("category"), F.lit("(unknown)")).alias("category"),
        F.col("region_code"),
        F.when(F.col("quantity") < 0, 1.0).otherwise(0.0).alias("label"))


def return_risk_model(t: ShopTables, as_of: str = DEFAULT_AS_OF, holdout_days: int = 180) -> DataFrame:
    """Chance that each loaded line is a return, learned from lines with negative quantities.

    Lines ordered before ``as_of - holdout_days`` train the model; later lines are
    held out to check it (``holdout_auc``).  Every line is scored.
    """
    cutoff = as_timestamp((dt.datetime.fromisoformat(as_of) - dt.timedelta(days=holdout_days)).isoformat(sep=" "))
    lines = stored(_line_frame(t), "return-features")
    model = fitted(logistic(["log_price", "discount", "log_cost", "month"], ["category", "region_code"]),
                   lines.filter(F.col("order_date") < cutoff))
    held = model.transform(lines.filter(F.col("order_date") >= cutoff))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held)
    return model.transform(lines).select(
        "item_id", F.round(vector_to_array("probability")[1], 4).alias("return_probability"),
        F.lit(round(auc, 4)).alias("holdout_auc"))


# ---------------------------------------------------------------- forecast

def first_whole_month(lines: dict[int, int], days: list[dt.date], full_share: float) -> int:
    """Where the history begins; ``lines`` by month number, ``days`` with orders in order.

    Stragglers of months that were not exported precede a lasting jump: the month before it has
    less than ``full_share`` of what the next twelve usually have.  Growth and single busy months
    are no such jump.  After it, a month that begins with the longest pause of all was cut off.
    """
    first, last = min(lines), max(lines)
    for m in range(first + 1, last + 1):
        usual = statistics.median(lines.get(k, 0) for k in range(m, min(m + 12, last + 1)))
        if m - min(lines) < last + 1 - m and lines.get(m - 1, 0) < full_share * min(usual, lines.get(m, 0)) \
                and max(lines.get(k, 0) for k in range(min(lines), m)) < full_share * usual:
            first = m
    days = [d for d in days if d.year * 12 + d.month - 1 >= first]
    pauses = [(b - a).days for a, b in zip(days, days[1:])]
    return first + (first < last and bool(pauses) and days[0].day > max(pauses))


def monthly_revenue_forecast(t: ShopTables, as_of: str = DEFAULT_AS_OF, horizon: int = 3,
                             full_share: float = 0.1) -> DataFrame:
    """Revenue of the next ``horizon`` months per region and category from a linear trend.

    The history is every whole month before ``as_of`` (see ``first_whole_month``).  A month without sales counts as zero.  ``holdout_error`` is the error of
    the same trend without the last ``horizon`` months, as a share of what they sold.
    """
    now = dt.datetime.fromisoformat(as_of)
    this_month = now.year * 12 + now.month - 1
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    orders = t.orders.select("order_id", "region_code", month.alias("m")).filter(F.col("m") < this_month)
    per_product = (t.order_items.select("order_id", "product_id", line_revenue().alias("revenue")).join(orders, "order_id")
                   .groupBy("region_code", "product_id", "m")
                   .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"), F.count(F.lit(1)).alias("lines")))
    monthly = stored(per_product.join(t.products.select("product_id", "category"), "product_id")
                      .groupBy("region_code", "category", "m")
                      .agg(F.sum("revenue").cast("double").alias("revenue"), F.sum("lines").alias("lines")), "monthly-revenue")
    lines = dict(monthly.groupBy("m").agg(F.sum("lines")).collect())  # one row per calendar month
    days = t.orders.select(F.to_date("order_date").alias("day")).filter(F.col("day") < F.lit(now.date().replace(day=1))).distinct()
    first = first_whole_month(lines, sorted(r.day for r in days.collect()), full_share) if lines else this_month - 1

    series = monthly.select("region_code", "category").distinct()
    months = F.explode(F.sequence(F.lit(first), F.lit(this_month - 1)))
    history = (series.withColumn("m", months).join(monthly.drop("lines"), ["region_code", "category", "m"], "left")
               .select("region_code", "category", (F.col("m") - first).cast("double").alias("x"),
                       F.coalesce("revenue", F.lit(0.0)).alias("y")))
    held = F.col("x") >= this_month - first - horizon
    early = F.when(~held, F.col("y"))
    fit = history.groupBy("region_code", "category").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("y", "x"), F.avg("y")).alias("intercept"),
        F.regr_slope(early, "x").alias("early_slope"), F.regr_intercept(early, "x").alias("early_intercept"))
    missed = F.abs(F.col("early_intercept") + F.col("early_slope") * F.col("x") - F.col("y"))
    error = (history.filter(held).join(fit, ["region_code", "category"]).groupBy("region_code", "category")
             .agg(F.round(F.try_divide(F.sum(missed), F.sum(F.abs("y"))), 4).alias("holdout_error")))
    ahead = fit.join(error, ["region_code", "category"]).withColumn(
        "m", F.explode(F.sequence(F.lit(this_month), F.lit(this_month + horizon - 1))))
    month_text = F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1)
    return ahead.select("region_code", "category", month_text.alias("month"),
                        F.round(F.col("intercept") + F.col("slope") * (F.col("m") - first), 2).alias("forecast_revenue"),
                        "history_months", "holdout_error")


# ---------------------------------------------------------------- recommendations

def product_recommendations(t: ShopTables, k: int = 1, n: int = 5) -> DataFrame:
    """Up to ``n`` products per known customer, scored by co-purchase with what they bought.

    A candidate's score is the sum, over the customer's distinct purchased products,
    of the number of orders that contain both (links of at least ``k`` common orders).
    Products the customer already bought are not recommended; ties go to the smaller
    product id.
    """
    links = stored(co_purchase_links(t, k), "product-links")
    both = (links.select(F.col("a").alias("bought"), F.col("b").alias("product_id"), "orders")
            .unionByName(links.select(F.col("b").alias("bought"), F.col("a").alias("product_id"), "orders")))
    owned = (baskets(t, known_products_only=True)
             .join(known_orders(t).select("order_id", "customer_id"), "order_id")
             .select("customer_id", "product_id").distinct())
    candidates = best_candidates(owned, both, n)
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("product_id").asc())
    top = candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return (top.join(t.products.select("product_id", "product_name"), "product_id")
            .select("customer_id", F.col("rank").cast("int"), "product_id", "product_name",
                    F.col("score").cast("bigint")))
