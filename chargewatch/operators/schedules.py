"""Billing schedules: one per country, service and operator.

A schedule row names its operators as a comma list; several rows can cover
the same service and operator.  The picked row is the active one (status
exactly ``A``), then the most recently updated (a NULL date counts as the
most recent), then the highest ``scheduleid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.functions.columns import gateway_from_group, id_text

PICKED_COLUMNS = [
    "country_code",
    "serviceid",
    "operator_code",
    "scheduleid",
    "gateway",
    "service_identifier1",
    "tariff",
    "billing_days",
    "schedule_status",
    "updatedate",
    "platform",
]


def schedule_items(schedules: DataFrame) -> DataFrame:
    """One row per schedule and operator item; items are not trimmed
    (``'OP1, OP2'`` gives ``' OP2'``) and a NULL list is ``Unknown``."""
    return schedules.withColumn(
        "operator_code",
        F.explode(F.split(F.coalesce(F.col("telco"), F.lit("Unknown")), ",", -1)),
    )


def picked_schedules(schedules: DataFrame) -> DataFrame:
    """The schedule chosen per (country_code, serviceid, operator_code).

    A ``max`` over a struct ordered by the preference does the top-1 as a
    hash aggregate with partial aggregation: no sort and no window.
    """
    items = schedule_items(schedules)
    pref = F.struct(
        F.coalesce(F.col("status") == "A", F.lit(False)).alias("active"),
        F.col("updatedate").isNull().alias("undated"),
        F.col("updatedate").alias("updated"),
        F.col("scheduleid").alias("scheduleid"),
        F.col("servicegroup").alias("servicegroup"),
        F.col("shortcode").alias("shortcode"),
        F.col("price").alias("price"),
        F.col("frequency").alias("frequency"),
        F.col("status").alias("status"),
    )
    best = items.groupBy("country_code", "serviceid", "operator_code").agg(F.max(pref).alias("b"))
    return best.select(
        F.col("country_code"),
        id_text("serviceid").alias("serviceid"),
        F.col("operator_code"),
        F.col("b.scheduleid").alias("scheduleid"),
        gateway_from_group(F.col("b.servicegroup")).alias("gateway"),
        F.col("b.shortcode").alias("service_identifier1"),
        F.col("b.price").alias("tariff"),
        F.col("b.frequency").alias("billing_days"),
        F.col("b.status").alias("schedule_status"),
        F.col("b.updated").alias("updatedate"),
        F.lit("sam").alias("platform"),
    )


def schedule_conflicts(schedules: DataFrame) -> DataFrame:
    """Service and operator pairs with two or more active schedule items."""
    items = schedule_items(schedules).where(F.col("status") == "A")
    conflicts = (
        items.groupBy("country_code", "serviceid", "operator_code")
        .agg(
            F.count(F.lit(1)).alias("active_schedules"),
            F.sort_array(F.collect_list("scheduleid")).alias("scheduleids"),
        )
        .where(F.col("active_schedules") >= 2)
    )
    picked = picked_schedules(schedules).select(
        "country_code",
        F.col("serviceid").cast("long").alias("serviceid"),
        "operator_code",
        F.col("scheduleid").alias("picked_scheduleid"),
    )
    return conflicts.join(picked, ["country_code", "serviceid", "operator_code"], "left").select(
        "country_code", "serviceid", "operator_code", "active_schedules", "scheduleids", "picked_scheduleid"
    )
