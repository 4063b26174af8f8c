"""Checks around the weekly report: links, schedules, rules and data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.config import AuditConfig
from chargewatch.functions.columns import parse_threshold
from chargewatch.operators import linking
from chargewatch.operators.usage import with_usage_keys
from chargewatch.schemas import SERVICE_KEY, USAGE_KEYS


def fanout_subscriptions(pair_counts: DataFrame) -> DataFrame:
    return pair_counts.where(F.col("paired_rows") >= 2).select(
        "country_code", "platform", "accountid", "msisdn", "rockman_id", "paired_rows", "total_transactions"
    )


def link_quality_summary(pair_counts: DataFrame) -> DataFrame:
    has_id = F.col("rockman_id").isNotNull()
    linked = F.col("paired_rows") > 0

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return pair_counts.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("active_users"),
        count_if(has_id).alias("by_id"),
        count_if(has_id & linked).alias("id_linked"),
        count_if(~has_id).alias("by_phone"),
        count_if(~has_id & linked).alias("phone_linked"),
        count_if(~linked).alias("unlinked"),
        count_if(F.col("paired_rows") >= 2).alias("fanned_out"),
    )


def rockman_id_collisions(active: DataFrame) -> DataFrame:
    """Ids carried by two or more active subscriptions of a country.

    The id list is what this check reports; it is gathered per id group
    after a partial count, so only colliding groups are collected.
    """
    withid = active.where(F.col("rockman_id").isNotNull())
    return (
        withid.groupBy("country_code", "rockman_id")
        .agg(F.count(F.lit(1)).alias("subscriptions"), F.sort_array(F.collect_list("accountid")).alias("accountids"))
        .where(F.col("subscriptions") >= 2)
    )


def cross_platform_subscribers(active: DataFrame) -> DataFrame:
    sam = F.col("platform").isin("sam", "yamato")
    mcb = F.col("platform") == "mcb"
    return (
        active.where(F.col("msisdn").isNotNull())
        .groupBy("country_code", "msisdn")
        .agg(
            F.sum(F.when(sam, 1).otherwise(0)).cast("long").alias("sam_rows"),
            F.sum(F.when(mcb, 1).otherwise(0)).cast("long").alias("mcb_rows"),
        )
        .where((F.col("sam_rows") > 0) & (F.col("mcb_rows") > 0))
    )


def msisdn_format_mismatches(unmatched: DataFrame, active: DataFrame) -> DataFrame:
    """Unmatched usage whose phone differs from a subscriber's by a leading '+'.

    Two equi-joins on the phone with the plus removed from one side, against
    the distinct subscriber phones of each country.
    """
    phones = active.where(F.col("msisdn").isNotNull()).select("country_code", F.col("msisdn").alias("subscriber_msisdn")).distinct()
    plus = F.col("msisdn").startswith("+")
    usage_plus = unmatched.where(plus).withColumn("_bare", F.expr("substring(msisdn, 2)"))
    a = usage_plus.join(
        phones.withColumnRenamed("subscriber_msisdn", "_bare").withColumn("subscriber_msisdn", F.col("_bare")),
        ["country_code", "_bare"],
        "inner",
    )
    subs_plus = (
        phones.where(F.col("subscriber_msisdn").startswith("+"))
        .withColumn("msisdn", F.expr("substring(subscriber_msisdn, 2)"))
    )
    b = unmatched.join(subs_plus, ["country_code", "msisdn"], "inner")
    cols = [*USAGE_KEYS, "subscriber_msisdn", "total_transactions"]
    return a.select(*cols).unionByName(b.select(*cols)).distinct()


def subscriptions_without_schedule(active: DataFrame, picked: DataFrame) -> DataFrame:
    keys = ["country_code", "serviceid", "operator_code"]
    return (
        active.join(picked.select(*keys), keys, "left_anti")
        .groupBy("country_code", "platform", "serviceid", "operator_code")
        .agg(F.count(F.lit(1)).alias("subscriptions"))
    )


def subscriber_quality_counts(subscriptions: DataFrame) -> DataFrame:
    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    status = F.col("status")
    return subscriptions.groupBy("country_code", "platform").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("msisdn").isNull()).alias("null_msisdn"),
        count_if(F.col("gateway").isNull()).alias("null_gateway"),
        count_if(F.col("gateway") == "").alias("empty_gateway"),
        count_if(F.col("operator_code").isNull()).alias("null_operator"),
        count_if(status.isNull() | ~status.isin("A", "I")).alias("other_status"),
        count_if(F.col("updatedate").isNull()).alias("null_updatedate"),
        count_if(F.col("service_identifier2").isin("None", "Unknown")).alias("unknown_keyword"),
    )


def orphan_references(inputs) -> DataFrame:
    """Referring rows whose id finds no row of the lookup table.

    Each reference is counted per id first (a partial aggregate), then the
    distinct ids are anti-joined with the lookup's ids.
    """
    checks = [
        ("mcb_subscription.gateway_id", inputs.mcb_subscription, "gateway_id", inputs.mcb_gateway, "id"),
        ("mcb_subscription.operator_id", inputs.mcb_subscription, "operator_id", inputs.mcb_operator, "id"),
        ("mcb_subscription.scenario_service_id", inputs.mcb_subscription, "scenario_service_id",
         inputs.mcb_scenario_service, "id"),
        ("mcb_subscription.product_distribution_id", inputs.mcb_subscription, "product_distribution_id",
         inputs.mcb_product_distribution, "id"),
        ("mcb_scenario_service.service_id", inputs.mcb_scenario_service, "service_id", inputs.mcb_service, "id"),
        ("mcb_operator.country_id", inputs.mcb_operator, "country_id", inputs.mcb_country, "id"),
    ]
    out = None
    for ref, table, col, lookup, lookup_col in checks:
        counts = table.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("ref_id")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        ids = lookup.select(F.col(lookup_col).alias("ref_id")).distinct()
        part = counts.join(ids, "ref_id", "left_anti").select(
            F.lit(ref).alias("reference"), F.lit(None).cast("string").alias("country_code"), "ref_id", "rows"
        )
        out = part if out is None else out.unionByName(part)
    sam_counts = inputs.sam_account.where(F.col("serviceid").isNotNull()).groupBy(
        "country_code", F.col("serviceid").alias("ref_id")
    ).agg(F.count(F.lit(1)).alias("rows"))
    sam_ids = inputs.sam_service.select("country_code", F.col("serviceid").alias("ref_id")).distinct()
    sam = sam_counts.join(sam_ids, ["country_code", "ref_id"], "left_anti").select(
        F.lit("sam_account.serviceid").alias("reference"), "country_code", "ref_id", "rows"
    )
    return out.unionByName(sam)


def billed_inactive(
    ended: DataFrame, usage: DataFrame, config: AuditConfig, period: Sequence[str] = ("week_start",)
) -> DataFrame:
    """Ended subscriptions whose paired usage has delivered attempts."""
    pairs = linking.pair_aggregated(
        ended, usage, [], [F.sum("delivered_transactions").alias("_delivered")], config, period
    )
    return (
        pairs.groupBy("country_code", "platform", "accountid", "msisdn", "status", "updatedate")
        .agg(F.sum("_delivered").cast("long").alias("delivered_transactions"))
        .where(F.col("delivered_transactions") > 0)
    )


def tariff_mismatches(
    active: DataFrame, attempts_in_week: DataFrame, config: AuditConfig, period: Sequence[str] = ("week_start",)
) -> DataFrame:
    """Active subscribers charged at a price other than their schedule's.

    Attempts are counted per link key and tariff before pairing, so the
    pairing runs over distinct tariffs, not over raw attempts.
    """
    keyed = with_usage_keys(attempts_in_week)
    subs = active.where(F.col("tariff") != F.lit(-1))
    pairs = linking.pair_aggregated(
        subs, keyed.withColumnRenamed("tariff", "_charged"), ["_charged"], [F.count(F.lit(1)).alias("_n")],
        config, period,
    )
    return (
        pairs.where(F.col("_charged") != F.col("tariff"))
        .groupBy("country_code", "platform", "accountid")
        .agg(
            F.first("tariff").alias("expected_tariff"),
            F.sum("_n").cast("long").alias("mismatched_attempts"),
            F.sort_array(F.collect_set("_charged")).alias("charged_tariffs"),
        )
    )


def first_charge_latency(active: DataFrame, attempts: DataFrame, config: AuditConfig) -> DataFrame:
    """Earliest delivered paid attempt at or after sign-up, per active subscription.

    Attempts are reduced per link key and day to the day's first attempt.
    Days after the sign-up day use that minimum directly; the sign-up day
    itself pairs on (link key, day) against the day's distinct attempt
    times and keeps those at or after the sign-up time.  A subscription thus
    meets at most one row per key and day, plus one day of attempt times.
    """
    good = with_usage_keys(
        attempts.where(
            (F.col("dnstatus") == "Delivered") & (F.col("tariff") > 0) & F.col("timestamp").isNotNull()
        )
    ).withColumn("_day", F.to_date("timestamp"))
    subs = active.select("country_code", "platform", "accountid", "createdate", "msisdn", "rockman_id",
                         "service_identifier2")
    later = linking.pair_aggregated(subs, good, ["_day"], [F.min("timestamp").alias("_first")], config, period=())
    later = later.where(F.col("_day") > F.to_date("createdate"))
    subs_day = subs.withColumn("_day", F.to_date("createdate"))
    first_day = linking.pair_aggregated(
        subs_day, good.withColumnRenamed("timestamp", "_first"), ["_first"], [F.count(F.lit(1)).alias("_n")],
        config, period=("_day",),
    ).where(F.col("_first") >= F.col("createdate"))
    cols = ["country_code", "platform", "accountid", "createdate", "_first"]
    firsts = later.select(*cols).unionByName(first_day.select(*cols))
    best = firsts.groupBy("country_code", "platform", "accountid").agg(F.min("_first").alias("first_delivered_at"))
    out = subs.select("country_code", "platform", "accountid", "createdate").join(
        best, ["country_code", "platform", "accountid"], "left"
    )
    return out.withColumn(
        "hours_to_first",
        F.expr("timestampdiff(MICROSECOND, createdate, first_delivered_at)") / F.lit(3_600_000_000.0),
    )


def expected_vs_actual(services: DataFrame, linked: DataFrame) -> DataFrame:
    sums = linked.groupBy(*SERVICE_KEY).agg(
        F.sum("total_transactions").cast("long").alias("linked_attempts"),
        F.sum("delivered_transactions").cast("long").alias("linked_delivered"),
    )
    zero = F.lit(0).cast("long")
    expected = F.when(F.col("frequency") > 0, F.col("active_users") * F.col("frequency")).cast("long")
    return (
        services.select(*SERVICE_KEY, "active_users")
        .join(sums, SERVICE_KEY, "left")
        .select(
            *SERVICE_KEY,
            "active_users",
            expected.alias("expected_attempts"),
            F.coalesce("linked_attempts", zero).alias("linked_attempts"),
            F.coalesce("linked_delivered", zero).alias("linked_delivered"),
        )
        .withColumn("ratio", F.col("linked_attempts") / F.col("expected_attempts"))
    )


def bucket_inflation(report: DataFrame, pair_counts: DataFrame) -> DataFrame:
    per = report.groupBy(*SERVICE_KEY).agg(
        F.first("active_users").alias("active_users"), F.sum("users").cast("long").alias("bucket_users")
    )
    fanned = (
        pair_counts.where(F.col("paired_rows") >= 2)
        .groupBy(*SERVICE_KEY)
        .agg(F.count(F.lit(1)).alias("fanned_out"))
    )
    return per.join(fanned, SERVICE_KEY, "left").select(
        *SERVICE_KEY,
        "active_users",
        "bucket_users",
        F.greatest(F.col("bucket_users") - F.col("active_users"), F.lit(0)).cast("long").alias("excess"),
        F.coalesce("fanned_out", F.lit(0).cast("long")).alias("fanned_out"),
    )


def top_missed_services(report: DataFrame, k: int = 10) -> DataFrame:
    """Per country, the ``k`` services with the most users never charged."""
    zero = report.where(F.col("total_transactions") == 0).select(
        *SERVICE_KEY, F.col("users").alias("zero_users"), "active_users"
    )
    order = [F.col("zero_users").desc(), *[F.col(c).asc() for c in SERVICE_KEY if c != "country_code"]]
    ranked = zero.withColumn("rank", F.row_number().over(Window.partitionBy("country_code").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "country_code", F.col("rank").cast("int"), *[c for c in SERVICE_KEY if c != "country_code"],
        "zero_users", "active_users"
    )


def attempt_quantiles(report_services: DataFrame, linked: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Members, median and 95th percentile of attempts per reported service."""
    members = linked.join(report_services.select(*SERVICE_KEY).distinct(), SERVICE_KEY, "left_semi")
    q = F.percentile_approx("total_transactions", [0.5, 0.95], accuracy)
    return members.groupBy(*SERVICE_KEY).agg(F.count(F.lit(1)).alias("members"), q.alias("_q")).select(
        *SERVICE_KEY, "members", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p95")
    )



def keyword_mismatches(unmatched: DataFrame, active: DataFrame, config: AuditConfig) -> DataFrame:
    """Unmatched usage whose keyword differs from an id-less active
    subscriber's with the same phone and platform only by case or
    surrounding spaces, in countries that link on the keyword.

    One equi-join on (country, phone, platform, normalized keyword) against
    the distinct subscriber keywords.
    """
    countries_without = [cc for cc, keys in config.link_keys.items() if "service_identifier2" not in keys]
    norm = F.upper(F.trim(F.col("service_identifier2")))
    subs = (
        active.where(F.col("rockman_id").isNull() & F.col("msisdn").isNotNull())
        .where(~F.col("country_code").isin(countries_without) if countries_without else F.lit(True))
        .select("country_code", "msisdn", "platform", norm.alias("_kw"),
                F.col("service_identifier2").alias("subscriber_keyword"))
        .distinct()
    )
    usage = unmatched.withColumn("_kw", norm)
    joined = usage.join(subs, ["country_code", "msisdn", "platform", "_kw"], "inner").where(
        F.col("service_identifier2") != F.col("subscriber_keyword")
    )
    return joined.select(*USAGE_KEYS, "subscriber_keyword", "total_transactions")


def rule_sheet_issues(rules: DataFrame) -> DataFrame:
    """Problems of the typed rule sheet, one row per rule and issue.

    Issues: ``unreadable_minimum`` / ``unreadable_maximum`` (filled in but
    not a number), ``minimum_above_maximum``, ``repeated_keys`` (another rule
    of the country has the same four match keys), ``blank_country`` (matches
    no country) and ``all_wildcard`` (applies only to literal ``*`` values).
    """
    keys = ["country_code", "gateway", "operator_code", "service_identifier1", "service_identifier2"]
    lo = parse_threshold("minimum_expected_transactions")
    hi = parse_threshold("maximum_expected_transactions")
    repeated = rules.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    flagged = rules.join(repeated, keys, "left").withColumn("_repeated", F.col("_n").isNotNull())
    wild = F.lit(True)
    for k in keys[1:]:
        wild = wild & (F.col(k) == "*")
    checks = [
        ("unreadable_minimum", (F.col("minimum_expected_transactions") != "?") & lo.isNull()),
        ("unreadable_maximum", (F.col("maximum_expected_transactions") != "?") & hi.isNull()),
        ("minimum_above_maximum", F.coalesce(lo > hi, F.lit(False))),
        ("repeated_keys", F.col("_repeated")),
        ("blank_country", F.col("country_code") == "*"),
        ("all_wildcard", wild),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return flagged.select("rule_order", "country_code", "handled_by", F.explode(issues).alias("issue"))
