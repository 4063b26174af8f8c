"""Charges that never came: who was not charged, since when, and what it cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.config import AuditConfig, WeekSpan
from chargewatch.functions.columns import delivered_flag, week_start
from chargewatch.operators.linking import LINK_KEYS, phone_link_columns, subscription_link_key, usage_link_probes
from chargewatch.operators.subscriptions import clean_keywords
from chargewatch.operators.usage import billable_attempts, with_usage_keys
from chargewatch.schemas import SERVICE_KEY


def uncharged_subscribers(active: DataFrame, attempts: DataFrame, span: WeekSpan, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Subscriptions of ``active`` not charged in the last week of ``span``, and for how long.

    A link key gets one bit for each week with a delivered attempt, the last week lowest.
    The zeros below its lowest set bit are the weeks since the last charge, so no attempt
    is paired with a subscription.  Weeks before the sign-up don't count.
    """
    n = len(span.weeks)
    back = (F.datediff(F.lit(span.last), "week_start") / 7).cast("int")
    keys = ["country_code", *LINK_KEYS]
    rows = with_usage_keys(billable_attempts(attempts, span)).withColumns({"back": back, "charged": delivered_flag() == 1})
    weeks = usage_link_probes(rows, config).groupBy(*keys).agg(
        F.bit_or(F.when(F.col("charged"), F.expr("shiftleft(1L, back)")).otherwise(F.lit(0).cast("long"))).alias("bits"),
        F.array(*[F.count(F.when(~F.col("charged") & (F.col("back") == i), 1)) for i in range(n)]).alias("tries"),
    )
    found = subscription_link_key(active, config).join(weeks, keys, "left")
    bits = F.coalesce("bits", F.lit(0).cast("long"))
    since_charge = F.when(bits == 0, n).otherwise(F.bit_count(bits.bitwiseAND(-bits) - 1))
    since_signup = (F.datediff(F.lit(span.last), week_start("createdate")) / 7).cast("int")
    run = F.least(since_charge, since_signup).cast("int")
    tries = F.aggregate(F.slice("tries", F.lit(1), F.col("weeks_uncharged")), F.lit(0).cast("long"), lambda total, x: total + x)
    return found.withColumn("weeks_uncharged", run).where("weeks_uncharged > 0").select(
        "country_code", "platform", "accountid", "msisdn", "weeks_uncharged",
        F.date_sub(F.lit(span.last), 7 * (F.col("weeks_uncharged") - 1)).alias("uncharged_since"),
        F.coalesce(tries, F.lit(0)).alias("undelivered_attempts"),
    )


def missed_revenue(histogram: DataFrame, services: DataFrame) -> DataFrame:
    """Charges that the schedules called for and that were not delivered, per unmuted service, with their price.

    ``histogram`` has the number of ``users`` per service, tariff and delivered charges.
    What is missing is cut off at zero per subscriber, so that one subscriber's extra
    charges never hide another's missing ones.
    """
    billed = histogram.where("frequency > 0 AND tariff > 0")
    short = F.greatest(F.col("frequency") - F.col("delivered_transactions"), F.lit(0).cast("long"))
    missed = (short * F.col("users")).alias("missed")
    per_price = billed.select(*SERVICE_KEY, "tariff", "users", missed, F.when(short > 0, F.col("users")).otherwise(0).alias("short"))
    sums = per_price.groupBy(*SERVICE_KEY).agg(
        F.sum("users").alias("subscribers"), F.sum("short").alias("short_subscribers"), F.sum("missed").alias("missed_charges"),
        F.sum(F.col("missed").cast("decimal(18,0)") * F.col("tariff")).cast("decimal(28,4)").alias("missed_amount"),
    )
    return services.where(~F.col("muted")).select(*SERVICE_KEY, "handled_by").join(sums, SERVICE_KEY)


def _reigns(subs: DataFrame, keys: list[str]) -> DataFrame:
    """Per link key, the stretches in which one subscription is the latest to have signed up."""
    first = subs.groupBy(*keys, "createdate").agg(F.min(F.struct("accountid", "platform")).alias("who"))
    until = F.lead("createdate").over(Window.partitionBy(*keys).orderBy("createdate"))
    return first.select(*keys, F.col("createdate").alias("since"), until.alias("until"), F.struct("createdate", "who").alias("owner"))


def credited_payments(attempts: DataFrame, subscriptions: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Every distinct delivered paid attempt, with the ``owner`` it is credited to or NULL.

    The subscription that pairs with the payment and signed up last before it gets it;
    ties go to the smallest account id.  Each link key is a line of stretches with one
    owner, so a payment meets one subscription by id and one by phone, not all of them.
    """
    masks = phone_link_columns(config)
    subs = clean_keywords(subscriptions, config).where(F.col("createdate").isNotNull())
    by_id = _reigns(subs.where(F.col("rockman_id").isNotNull()), ["country_code", "rockman_id"])
    by_phone = _reigns(subs.where(F.col("rockman_id").isNull()).withColumns(masks), ["country_code", *masks])

    paid = attempts.where((F.col("dnstatus") == "Delivered") & (F.col("tariff") > 0) & F.col("timestamp").isNotNull()).distinct()
    keyed = paid.withColumn("service_identifier2", F.coalesce("service_identifier2", F.lit("Unknown"))).withColumns(masks)
    for side, name in ((by_id, "id_owner"), (by_phone, "phone_owner")):
        keys = [c for c in side.columns if c not in ("since", "until", "owner")]
        side = side.select(*[F.col(k).alias(f"_{name}_{k}") for k in keys], "since", "until", F.col("owner").alias(name))
        on = (F.col("timestamp") >= F.col("since")) & (F.col("until").isNull() | (F.col("timestamp") < F.col("until")))
        for k in keys:
            on = on & (F.col(k) == F.col(f"_{name}_{k}"))
        keyed = keyed.join(side, on, "left").drop("since", "until", *[f"_{name}_{k}" for k in keys])
    a, b = F.col("id_owner"), F.col("phone_owner")
    first = b.isNull() | (a["createdate"] > b["createdate"]) | ((a["createdate"] == b["createdate"]) & (a["who"] < b["who"]))
    owner = F.when(a.isNotNull() & first, a).otherwise(b)
    return keyed.select("trx_id", "country_code", "timestamp", "tariff", owner.alias("owner"))


def signup_cohorts(subscriptions: DataFrame, payments: DataFrame, span: WeekSpan) -> DataFrame:
    """Per country, platform and sign-up week: how many pay in each week of their subscription, and how much.

    Only weeks that the whole cohort could complete by the end of ``span`` are given.
    """
    cohort = ["country_code", "platform", "signup_week"]
    last = (F.datediff(F.lit(span.end.date()), "signup_week") / 7).cast("int") - 2
    sizes = subscriptions.withColumn("signup_week", week_start("createdate")).where(F.col("signup_week") >= F.lit(span.first))
    sizes = sizes.groupBy(*cohort).agg(F.count(F.lit(1)).alias("subscribers")).where(last >= 0)
    weeks = sizes.select("*", F.explode(F.sequence(F.lit(0), last)).alias("life_week"))

    made = payments.where("owner IS NOT NULL").select("country_code", "timestamp", "tariff", "owner.createdate", "owner.who.*")
    age = F.timestamp_diff("MICROSECOND", F.col("createdate"), F.col("timestamp"))
    made = made.where(F.col("createdate") >= F.lit(span.start)).withColumns(
        {"signup_week": week_start("createdate"), "life_week": F.floor(age / (7 * 86_400_000_000)).cast("int")})
    each = made.groupBy(*cohort, "life_week", "accountid").agg(F.sum("tariff").alias("amount"))
    paid = each.groupBy(*cohort, "life_week").agg(F.count(F.lit(1)).alias("payers"), F.sum("amount").alias("amount"))
    return weeks.join(paid, [*cohort, "life_week"], "left").select(
        *cohort, "life_week", "subscribers", F.coalesce("payers", F.lit(0).cast("long")).alias("payers"),
        F.coalesce("amount", F.lit(0)).cast("decimal(28,4)").alias("amount"))
