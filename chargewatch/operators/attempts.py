"""Analyses of the raw charge attempts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.config import WeekSpan
from chargewatch.functions.columns import delivered_flag, week_start
from chargewatch.schemas import CHARGE_ATTEMPTS

ATTEMPT_COLUMNS = [f.name for f in CHARGE_ATTEMPTS.fields]
BILLING_SERVICE = ["country_code", "platform", "gateway", "operator_code", "service_identifier1", "service_identifier2"]


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def duplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Rows stored more than once, equal in every column (NULL equal to NULL)."""
    return (
        attempts.groupBy(*ATTEMPT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_attempts(attempts: DataFrame) -> DataFrame:
    """Per country and week: billable attempts, and those that arrived after
    the week had closed."""
    rows = attempts.where(F.col("timestamp").isNotNull() & (F.col("tariff") > 0)).withColumn(
        "week_start", week_start("timestamp")
    )
    close = F.date_add(F.col("week_start"), 7).cast("timestamp_ntz")
    return (
        rows.groupBy("country_code", "week_start")
        .agg(F.count(F.lit(1)).alias("attempts"), _count_if(F.col("received_at") >= close).alias("late_attempts"))
        .withColumn("late_share", F.col("late_attempts") / F.col("attempts"))
    )


BURST_KEYS = ["country_code", "msisdn", "platform", "gateway", "operator_code", "service_identifier1",
              "service_identifier2"]


def retry_bursts(attempts: DataFrame, quiet_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """Bursts of a subscriber's attempts on one service, split at quiet gaps
    longer than ``quiet_minutes`` (a gap of exactly that length continues).

    Two phases keep every task bounded even when one key (a test line)
    holds a tenth of all attempts.  Phase 1 cuts bursts inside each key's
    time bucket (``bucket`` must be at least the gap), so a task orders at
    most one bucket of one key.  Phase 2 stitches bursts across bucket
    edges: only a bucket's first and last burst can continue into a
    neighbour, so it orders at most two rows per key and bucket -- a number
    set by the time span, not by the data volume.
    """
    gap = F.expr(f"INTERVAL {quiet_minutes} MINUTES")
    rows = attempts.where(F.col("timestamp").isNotNull() & F.col("msisdn").isNotNull()).withColumn(
        "_bucket", F.date_trunc(bucket, "timestamp").cast("timestamp_ntz")
    )
    w1 = Window.partitionBy(*BURST_KEYS, "_bucket").orderBy("timestamp")
    prev = F.lag("timestamp").over(w1)
    cut = rows.withColumn("_new", F.when(prev.isNull() | ((F.col("timestamp") - prev) > gap), 1).otherwise(0))
    cut = cut.withColumn("_n", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = cut.groupBy(*BURST_KEYS, "_bucket", "_n").agg(
        F.min("timestamp").alias("_start"),
        F.max("timestamp").alias("_end"),
        F.count(F.lit(1)).alias("attempts"),
        F.sum(delivered_flag()).cast("long").alias("delivered"),
    )
    per_bucket = Window.partitionBy(*BURST_KEYS, "_bucket")
    pieces = pieces.withColumn(
        "_edge", (F.col("_n") == F.min("_n").over(per_bucket)) | (F.col("_n") == F.max("_n").over(per_bucket))
    )
    inner = pieces.where(~F.col("_edge")).withColumn("_burst", F.col("_start"))
    w2 = Window.partitionBy(*BURST_KEYS).orderBy("_start")
    prev_end = F.lag("_end").over(w2)
    edges = pieces.where(F.col("_edge")).withColumn(
        "_opens", prev_end.isNull() | ((F.col("_start") - prev_end) > gap)
    ).withColumn(
        "_burst", F.max(F.when(F.col("_opens"), F.col("_start"))).over(w2.rowsBetween(Window.unboundedPreceding, 0))
    )
    bursts = inner.unionByName(edges.drop("_opens")).groupBy(*BURST_KEYS, "_burst").agg(
        F.min("_start").alias("burst_start"),
        F.max("_end").alias("burst_end"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("delivered").cast("long").alias("delivered"),
    )
    return bursts.select(
        *BURST_KEYS, "burst_start", "burst_end", "attempts", "delivered",
        F.when(F.col("delivered") > 0, F.lit("delivered")).otherwise(F.lit("not_delivered")).alias("outcome"),
    )


def billed_amount(attempts: DataFrame) -> DataFrame:
    """Delivered paid attempts and their exact tariff sum per week and service."""
    rows = attempts.where(
        (F.col("dnstatus") == "Delivered") & (F.col("tariff") > 0) & F.col("timestamp").isNotNull()
    ).withColumn("week_start", week_start("timestamp"))
    return rows.groupBy("week_start", *BILLING_SERVICE).agg(
        F.count(F.lit(1)).alias("delivered_attempts"),
        F.sum("tariff").cast("decimal(28,4)").alias("amount"),
    )


def heavy_hitters(attempts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` phone numbers with the most attempts (a top-k report).

    The per-phone aggregate is partial before the shuffle; ``countries`` is
    the size of a per-phone set of country codes, bounded by the number of
    countries.  Only the top ``k`` rows reach the final ranking.
    """
    per = attempts.where(F.col("msisdn").isNotNull()).groupBy("msisdn").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(delivered_flag()).cast("long").alias("delivered"),
        F.size(F.collect_set("country_code")).cast("long").alias("countries"),
    )
    order = [F.col("attempts").desc(), F.col("msisdn").asc()]
    top = per.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "msisdn", "attempts", "delivered", "countries"
    )


def attempt_rollup(attempts: DataFrame, span: WeekSpan) -> DataFrame:
    """Billable attempts of ``span`` per country, gateway and operator with
    subtotals and a grand total; ``level`` tells the grouping apart from
    NULL values in the data."""
    rows = attempts.where(
        (F.col("timestamp") >= F.lit(span.start)) & (F.col("timestamp") < F.lit(span.end)) & (F.col("tariff") > 0)
    )
    rolled = rows.rollup("country_code", "gateway", "operator_code").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(delivered_flag()).cast("long").alias("delivered"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return rolled.select(level.cast("int").alias("level"), "country_code", "gateway", "operator_code",
                         "attempts", "delivered")


def gateway_delivery_daily(attempts: DataFrame) -> DataFrame:
    rows = attempts.where(F.col("timestamp").isNotNull()).withColumn("day", F.to_date("timestamp"))
    return (
        rows.groupBy("country_code", "gateway", "day")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            _count_if(F.col("dnstatus") == "Delivered").alias("delivered"),
            _count_if(F.col("dnstatus") == "Failed").alias("failed"),
        )
        .withColumn("delivery_rate", F.col("delivered") / F.col("attempts"))
    )


def approx_distinct_payers(attempts: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying phones per country and week.

    Each group keeps a fixed-size sketch (2^16 registers at this precision),
    merged across partitions; memory does not grow with the phones.
    """
    rows = attempts.where(
        (F.col("dnstatus") == "Delivered")
        & (F.col("tariff") > 0)
        & F.col("timestamp").isNotNull()
        & F.col("msisdn").isNotNull()
    ).withColumn("week_start", week_start("timestamp"))
    return rows.groupBy("country_code", "week_start").agg(
        F.approx_count_distinct("msisdn", relative_sd).cast("double").alias("payers")
    )


def running_week(payments: DataFrame, first: date, days: int, earlier: int = 4) -> DataFrame:
    """Delivered paid attempts of the first ``days`` days of the week of ``first``, per
    country, gateway and operator, against the same days of the ``earlier`` weeks."""
    start = first - timedelta(days=7 * earlier)
    in_time = (F.col("timestamp") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("timestamp") < F.lit(first + timedelta(days=days)).cast("timestamp_ntz"))
    paid = payments.where((F.col("dnstatus") == "Delivered") & (F.col("tariff") > 0) & in_time & (F.weekday(F.to_date("timestamp")) < days))
    now = F.col("timestamp") >= F.lit(first).cast("timestamp_ntz")
    zero = F.lit(0).cast("decimal(18,4)")
    sums = paid.groupBy("country_code", "gateway", "operator_code").agg(
        F.count(F.when(now, 1)).alias("payments"),
        F.sum(F.when(now, F.col("tariff")).otherwise(zero)).cast("decimal(28,4)").alias("amount"),
        (F.count(F.when(~now, 1)) / F.lit(float(earlier))).alias("usual_payments"),
        (F.sum(F.when(~now, F.col("tariff")).otherwise(zero)).cast("double") / F.lit(float(earlier))).alias("usual_amount"),
    )
    return sums.withColumn("share", F.when(F.col("usual_payments") > 0, F.col("payments") / F.col("usual_payments")))
