"""Forecasting attempt volume and scoring the risk of an unbilled week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.config import WeekSpan
from chargewatch.functions.columns import week_start
from chargewatch.schemas import SERVICE_KEY

# Window lengths, in weeks, the forecast may average over; 0 means every
# training week.
FORECAST_WINDOWS = (1, 2, 3, 4, 6, 8, 0)


def weekly_delivered_counts(attempts: DataFrame, first: date, last: date) -> DataFrame:
    rows = attempts.where(
        (F.col("dnstatus") == "Delivered") & (F.col("tariff") > 0) & F.col("timestamp").isNotNull()
    ).withColumn("week_start", week_start("timestamp"))
    return (
        rows.where(F.col("week_start").between(F.lit(first), F.lit(last)))
        .groupBy("country_code", "gateway", "week_start")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _join_groups(left: DataFrame, right: DataFrame, value: str, *more: str) -> DataFrame:
    """``left`` with ``value`` of the same group in ``right``; a NULL gateway is a group."""
    keys = ["country_code", "gateway", *more]
    right = right.select(*[F.col(k).alias(f"_{k}") for k in keys], value)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(right, same, "left").select(*left.columns, value)


def forecast_next_week(attempts: DataFrame, train: WeekSpan, backtest_weeks: int = 4) -> DataFrame:
    """Forecast per (country, gateway) for the week after ``train``.

    The forecast is a mean over the last k training weeks (missing weeks
    count 0).  k is chosen by a backtest on the last ``backtest_weeks``
    training weeks, each predicted from the weeks before it only; the
    choice is one small aggregate per candidate.
    """
    target = train.last + timedelta(days=7)
    counts = weekly_delivered_counts(attempts, train.first, target)
    training = counts.where(F.col("week_start") <= F.lit(train.last))
    groups = training.select("country_code", "gateway").distinct()
    grid = groups.withColumn(
        "week_start", F.explode(F.sequence(F.lit(train.first), F.lit(train.last), F.expr("INTERVAL 7 DAYS")))
    )
    dense = _join_groups(grid, training, "n", "week_start").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("double")
    ).withColumn("i", (F.datediff(F.col("week_start"), F.lit(train.first)) / 7).cast("int"))
    n_weeks = len(train.weeks)
    order = Window.partitionBy("country_code", "gateway").orderBy("i")
    cands = {}
    for k in FORECAST_WINDOWS:
        frame = order.rowsBetween(-k if k else Window.unboundedPreceding, -1)
        cands[f"k{k}"] = F.avg("n").over(frame)
    scored = dense.withColumns(cands).where(F.col("i") >= n_weeks - backtest_weeks)
    errors = scored.agg(*[F.sum(F.abs(F.col(c) - F.col("n"))).alias(c) for c in cands]).first().asDict()
    best = min(cands, key=lambda c: (errors[c], c))
    k = int(best[1:])
    recent = dense.where(F.col("i") >= (n_weeks - k if k else 0))
    forecast = recent.groupBy("country_code", "gateway").agg((F.sum("n") / F.lit(k or n_weeks)).alias("forecast"))
    actual = counts.where(F.col("week_start") == F.lit(target)).select("country_code", "gateway", F.col("n").alias("actual"))
    return _join_groups(forecast, actual, "actual").select(
        "country_code",
        "gateway",
        F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"),
        F.coalesce(F.col("actual"), F.lit(0)).cast("long").alias("actual"),
    )


def weekly_zero_labels(totals: DataFrame) -> DataFrame:
    """Per week and active subscription: 1 when none of its links had a
    billable attempt, plus its attempt total.

    ``totals`` lists the ``weeks`` of a subscription in one row.  They are written out
    only where all rows of the subscription are together, and stay there.
    """
    subscription = ["country_code", "platform", "accountid"]
    service = [k for k in SERVICE_KEY if k not in subscription]
    weekly = totals.repartition(*subscription).select("*", F.inline("weeks"))
    return weekly.groupBy("week_start", *subscription).agg(
        *[F.first(k).alias(f"_svc_{k}") for k in service],
        F.sum("attempts").cast("long").alias("attempts"),
        F.first("frequency").alias("frequency"),
        F.first("tariff").cast("double").alias("tariff"),
        F.max(F.col("rockman_id").isNotNull().cast("int")).alias("has_id"),
    ).withColumns({"paired": (F.col("attempts") > 0).cast("int"), "zero": (F.col("attempts") == 0).cast("int")})


def _service_zero_last_week(labels: DataFrame) -> DataFrame:
    """Per week and service: the share of its subscribers never charged in
    the week before (joined on the following week)."""
    svc = ["country_code", *[c for c in labels.columns if c.startswith("_svc_")]]
    per = labels.groupBy("week_start", *svc).agg(F.avg("zero").alias("svc_last_zero"))
    return per.withColumn("week_start", F.date_add(F.col("week_start"), 7)), svc


def risk_features(labels: DataFrame, history_weeks: int = 4) -> DataFrame:
    """Features of each (week, subscription) from earlier weeks only."""
    svc_last, svc_keys = _service_zero_last_week(labels)
    # One row per service and week: few enough to send everywhere, so that the labels stay in place.
    labels = labels.join(F.broadcast(svc_last), ["week_start", *svc_keys], "left").withColumn(
        "svc_last_zero", F.coalesce(F.col("svc_last_zero"), F.lit(-1.0))
    )
    sub = Window.partitionBy("country_code", "platform", "accountid")
    day = F.datediff(F.col("week_start"), F.lit("1970-01-05").cast("date"))
    prev = sub.orderBy(day).rangeBetween(-7 * history_weeks, -7)
    last = sub.orderBy(day).rangeBetween(-7, -7)
    return labels.withColumns(
        {
            "prev_weeks": F.count(F.lit(1)).over(prev).cast("double"),
            "prev_zero_rate": F.coalesce(F.avg("zero").over(prev), F.lit(-1.0)),
            "prev_attempts": F.coalesce(F.sum("attempts").over(prev), F.lit(0)).cast("double"),
            "last_zero": F.coalesce(F.max("zero").over(last), F.lit(-1)).cast("double"),
            "last_paired": F.coalesce(F.max("paired").over(last), F.lit(-1)).cast("double"),
            "freq": F.col("frequency").cast("double"),
            "has_id_d": F.col("has_id").cast("double"),
        }
    )


NUMERIC_FEATURES = ["prev_weeks", "prev_zero_rate", "prev_attempts", "last_zero", "last_paired", "freq",
                    "tariff", "has_id_d", "svc_last_zero"]
CATEGORICAL_FEATURES = ["country_code", "platform"]


def zero_charge_risk(features: DataFrame, target_week: date, train_first: date) -> DataFrame:
    """Fit a logistic regression on weeks ``[train_first, target_week)`` and
    score the target week's subscriptions."""
    train = features.where(
        (F.col("week_start") >= F.lit(train_first)) & (F.col("week_start") < F.lit(target_week))
    )
    score = features.where(F.col("week_start") == F.lit(target_week))
    stages = [
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
                      outputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, *[f"{c}_oh" for c in CATEGORICAL_FEATURES]],
                        outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="zero", maxIter=50, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(train.withColumn("zero", F.col("zero").cast("double")))
    scored = model.transform(score)
    return scored.select(
        "country_code",
        "platform",
        "accountid",
        vector_to_array("probability")[1].alias("p_zero"),
        F.col("zero").cast("int").alias("zero"),
    )
