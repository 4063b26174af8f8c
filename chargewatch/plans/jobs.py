"""The audit's published results, one function per result.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame.  Week-based jobs review the week before ``as_of``
(default :data:`REVIEW_AS_OF`); span-based jobs cover :data:`HISTORY_SPAN`.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.config import AuditConfig, WeekSpan
from chargewatch.operators import attempts as attempt_ops
from chargewatch.operators import diagnostics as diag
from chargewatch.operators import drilldown as drill
from chargewatch.operators import history as history_ops
from chargewatch.operators import identity as identity_ops
from chargewatch.operators import models as model_ops
from chargewatch.operators import causes, lifetimes, linking, money
from chargewatch.operators import report as report_ops
from chargewatch.operators import rules as rule_ops
from chargewatch.operators import schedules as schedule_ops
from chargewatch.operators import subscriptions as sub_ops
from chargewatch.operators import usage as usage_ops
from chargewatch.plans.audit import Audit, PastAudit, one_week
from chargewatch.sinks import reports as report_sink
from chargewatch.sinks.versioned import default_output_root, materialize
from chargewatch.schemas import ACTIVE_COLUMNS, LINKED_COLUMNS, SERVICE_KEY, SUBSCRIPTION_COLUMNS, USAGE_COLUMNS
from chargewatch.sources.tables import AuditInputs, read_table
from chargewatch.streaming.landing import landed_attempts

# The review date the jobs use when none is given: the audit then covers the
# week of 2024-03-11 to 2024-03-18.
REVIEW_AS_OF = date(2024, 3, 20)

# The weeks the history jobs cover: Mondays 2024-01-01 to 2024-03-25.
HISTORY_SPAN = WeekSpan(date(2024, 1, 1), date(2024, 3, 25))


def week_audit(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF,
               config: AuditConfig = AuditConfig(), country: str | None = None) -> Audit:
    inputs = AuditInputs.from_dir(spark, data_dir)
    return Audit(inputs, WeekSpan.previous_week(as_of), config, materialize=True, country=country)


# -- normalized inputs -------------------------------------------------------

def sam_accounts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAM accounts of every country in the common subscription schema."""
    inputs = AuditInputs.from_dir(spark, data_dir)
    return sub_ops.sam_accounts_normalized(inputs.sam_account, inputs.sam_service).select(*SUBSCRIPTION_COLUMNS)


def mcb_subscriptions_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """MCB subscriptions with their lookups resolved, in the common schema."""
    i = AuditInputs.from_dir(spark, data_dir)
    return sub_ops.mcb_subscriptions_normalized(
        i.mcb_subscription, i.mcb_gateway, i.mcb_operator, i.mcb_country,
        i.mcb_scenario_service, i.mcb_service, i.mcb_product_distribution,
    ).select(*SUBSCRIPTION_COLUMNS)


def picked_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One billing schedule per country, service and operator."""
    return schedule_ops.picked_schedules(AuditInputs.from_dir(spark, data_dir).sam_sub_schedule)


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service/operator pairs with several active schedules, and the pick."""
    return schedule_ops.schedule_conflicts(AuditInputs.from_dir(spark, data_dir).sam_sub_schedule)


def load_review_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review rule sheet with wildcards and unknown markers filled in."""
    return rule_ops.load_review_rules(AuditInputs.from_dir(spark, data_dir).broadcast_config)


def review_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The countries named in the rule sheet."""
    return rule_ops.review_countries(load_review_rules(spark, data_dir))


# -- the weekly audit --------------------------------------------------------

def active_subscriptions(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Subscriptions active throughout the review week, with their schedule."""
    return one_week(week_audit(spark, data_dir, as_of).active).select(*ACTIVE_COLUMNS)


def usage_per_user(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Billable attempts of the review week per subscriber and service key."""
    return one_week(week_audit(spark, data_dir, as_of).usage).select(*USAGE_COLUMNS)


def linked_subscriptions(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Each active subscription paired with its week's usage rows."""
    return one_week(week_audit(spark, data_dir, as_of).linked).select(*LINKED_COLUMNS)


def service_rule_assignment(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Active users per service with the best rule's attributes and a muted flag."""
    return one_week(week_audit(spark, data_dir, as_of).services)


def weekly_billing_report(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Per unmuted service: users with 0, 1, 2, ... billable attempts."""
    return one_week(week_audit(spark, data_dir, as_of).report)


def billing_summary(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Active subscribers, billable attempts and matched attempts per country and platform."""
    return one_week(week_audit(spark, data_dir, as_of).summary)


# -- views of the weekly report ----------------------------------------------

def review_workbook_view(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Per reported service: users never charged against users charged at least once."""
    audit = week_audit(spark, data_dir, as_of)
    return report_ops.workbook_view(one_week(audit.report), audit.rule_attributes)


def collapsed_billing_report(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """The weekly report with each subscriber in exactly one bucket."""
    return one_week(week_audit(spark, data_dir, as_of).collapsed_report)


def delivered_histogram_report(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """The weekly report bucketed by delivered attempts."""
    rep = one_week(week_audit(spark, data_dir, as_of).delivered_report)
    return rep.select(*SERVICE_KEY, "active_users", "handled_by", "delivered_transactions", "users")


def histogram_pivot(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF,
                    buckets: list[int] | None = None) -> DataFrame:
    """The weekly report in wide form, one ``trx_<n>`` column per attempt count.

    Without ``buckets`` the distinct counts are gathered first (one small
    job: at most a few dozen values), which fixes the output schema.
    """
    rep = weekly_billing_report(spark, data_dir, as_of)
    if buckets is None:
        rep = materialize(rep, "report")
        buckets = sorted(
            r[0] for r in rep.select("total_transactions").distinct().collect()
        )
    return report_ops.report_pivot(rep, sorted(set(buckets) | {0}))


def threshold_breaches(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Users below the rule's minimum or above its maximum, per reported service."""
    return report_ops.threshold_breaches(weekly_billing_report(spark, data_dir, as_of))


def top_missed_services(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Per country, the ten reported services with the most users never charged."""
    return diag.top_missed_services(weekly_billing_report(spark, data_dir, as_of), 10)


def bucket_inflation(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """How far each reported service's buckets exceed its active users."""
    audit = week_audit(spark, data_dir, as_of)
    return diag.bucket_inflation(one_week(audit.report), one_week(audit.pair_counts()))


def approx_attempt_quantiles(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Approximate median and 95th percentile of attempts per reported service."""
    audit = week_audit(spark, data_dir, as_of)
    return diag.attempt_quantiles(one_week(audit.report), one_week(audit.linked))


def expected_vs_actual_attempts(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Attempts the schedule implies against attempts linked, per service."""
    audit = week_audit(spark, data_dir, as_of)
    return diag.expected_vs_actual(one_week(audit.services), one_week(audit.linked))


# -- drill-down --------------------------------------------------------------

# The report line the drill-down job opens when none is given.
DRILLDOWN_SELECTOR = {"country_code": "MY", "platform": "sam", "gateway": "TELCOBILL"}


def drilldown_service(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF,
                      selector: dict | None = None) -> DataFrame:
    """The linked rows behind one report line."""
    sel = DRILLDOWN_SELECTOR if selector is None else selector
    audit = week_audit(spark, data_dir, as_of, country=sel.get("country_code"))
    return drill.drilldown_service(one_week(audit.linked).select(*LINKED_COLUMNS), sel)


def drilldown_selectors(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF,
                        country: str = "MY") -> DataFrame:
    """Resolve pasted report-line prefixes (platform, gateway, operator of every
    service of ``country``) to the linked rows behind each."""
    audit = week_audit(spark, data_dir, as_of, country=country)
    selectors = one_week(audit.services).select(
        F.concat_ws("\t", "platform", "gateway", "operator_code").alias("selector")
    ).distinct()
    return drill.drilldown_selectors(one_week(audit.linked).select(*LINKED_COLUMNS), selectors)


# -- link and data diagnostics ------------------------------------------------

def unmatched_attempts(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """The week's usage rows that no active subscription pairs with."""
    audit = week_audit(spark, data_dir, as_of)
    return one_week(linking.unpaired_usage(audit.usage, audit.active, audit.config)).select(*USAGE_COLUMNS)


def billed_inactive_subscribers(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Subscriptions ended before the week that still got delivered paid attempts."""
    audit = week_audit(spark, data_dir, as_of)
    subs = sub_ops.subscriptions_normalized(audit.inputs, audit.config)
    ended = subs.where(
        ~F.coalesce(F.col("status") == "A", F.lit(False)) & (F.col("updatedate") < F.lit(audit.span.start))
    ).withColumn("week_start", F.lit(audit.span.first))
    return diag.billed_inactive(ended, audit.usage, audit.config)


def fanout_subscriptions(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Active subscriptions that pair with two or more usage rows."""
    return diag.fanout_subscriptions(one_week(week_audit(spark, data_dir, as_of).pair_counts()))


def link_quality_summary(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Per country: subscribers linked by id, by phone, not at all, fanned out."""
    return diag.link_quality_summary(one_week(week_audit(spark, data_dir, as_of).pair_counts()))


def rockman_id_collisions(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Shared ids carried by several active subscriptions of a country."""
    return diag.rockman_id_collisions(active_subscriptions(spark, data_dir, as_of))


def cross_platform_subscribers(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Phones actively subscribed on both platforms in one country."""
    return diag.cross_platform_subscribers(active_subscriptions(spark, data_dir, as_of))


def msisdn_format_mismatches(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Unmatched usage whose phone differs from a subscriber's by a leading '+'."""
    audit = week_audit(spark, data_dir, as_of)
    unmatched = one_week(linking.unpaired_usage(audit.usage, audit.active, audit.config)).select(*USAGE_COLUMNS)
    return diag.msisdn_format_mismatches(unmatched, one_week(audit.active).select(*ACTIVE_COLUMNS))


def subscriptions_without_schedule(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Active subscriptions that find no billing schedule, counted."""
    audit = week_audit(spark, data_dir, as_of)
    return diag.subscriptions_without_schedule(one_week(audit.active), audit.picked_schedules)


def rule_match_candidates(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Every applying rule per service, with score and the chosen one."""
    audit = week_audit(spark, data_dir, as_of)
    return rule_ops.rule_match_candidates(one_week(audit.services), audit.rules)


def rule_coverage(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Per rule: services it applies to and services it wins."""
    audit = week_audit(spark, data_dir, as_of)
    return rule_ops.rule_coverage(one_week(audit.services), audit.rules)


def services_without_rule(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Services with active users that no rule covers."""
    audit = week_audit(spark, data_dir, as_of)
    return rule_ops.services_without_rule(one_week(audit.services), audit.rules)


def subscriber_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of normalized subscriber records."""
    return diag.subscriber_quality_counts(sub_ops.subscriptions_normalized(AuditInputs.from_dir(spark, data_dir)))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference ids that point to no lookup row, counted per id."""
    return diag.orphan_references(AuditInputs.from_dir(spark, data_dir))


def tariff_mismatches(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Active subscribers charged at a price other than their schedule's."""
    audit = week_audit(spark, data_dir, as_of)
    attempts = usage_ops.billable_attempts(audit.inputs.charge_attempts, audit.span)
    return diag.tariff_mismatches(audit.active, attempts, audit.config)


def first_charge_latency(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Hours from sign-up to the first delivered paid attempt, per active subscriber."""
    audit = week_audit(spark, data_dir, as_of)
    return diag.first_charge_latency(one_week(audit.active), audit.inputs.charge_attempts, audit.config)


# -- history -------------------------------------------------------------------

def history_audit(spark: SparkSession, data_dir: str, span: WeekSpan = HISTORY_SPAN,
                  config: AuditConfig = AuditConfig()) -> Audit:
    return Audit(AuditInputs.from_dir(spark, data_dir), span, config, materialize=True)


def weekly_report_backfill_rows(spark: SparkSession, data_dir: str, span: WeekSpan = HISTORY_SPAN) -> DataFrame:
    """The weekly report of every week of ``span``, each week independent."""
    rep = history_audit(spark, data_dir, span).report
    return rep.select("week_start", *[c for c in rep.columns if c != "week_start"])


def zero_charge_trend_weekly(spark: SparkSession, data_dir: str, span: WeekSpan = HISTORY_SPAN) -> DataFrame:
    """Per week and reported service: the share of active users never charged."""
    return history_ops.zero_charge_trend(history_audit(spark, data_dir, span).report)


def zero_charge_spike_detection(spark: SparkSession, data_dir: str, span: WeekSpan = HISTORY_SPAN) -> DataFrame:
    """Service-weeks whose never-charged share jumps above the previous four weeks."""
    return history_ops.zero_charge_spikes(zero_charge_trend_weekly(spark, data_dir, span))


def active_subscribers_by_week(spark: SparkSession, data_dir: str, span: WeekSpan = HISTORY_SPAN) -> DataFrame:
    """Subscriptions active throughout each week of the span, per country and platform."""
    inputs = AuditInputs.from_dir(spark, data_dir)
    return history_ops.active_subscribers_by_week(sub_ops.subscriptions_normalized(inputs, span=span), span)


def subscriber_churn_weekly(spark: SparkSession, data_dir: str, span: WeekSpan = HISTORY_SPAN) -> DataFrame:
    """Subscriptions started and ended per week, country and platform."""
    inputs = AuditInputs.from_dir(spark, data_dir)
    return history_ops.subscriber_churn(sub_ops.subscriptions_normalized(inputs), span)


def report_week_over_week(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Per service: the review week's never-charged and active users against the week before."""
    current = WeekSpan.previous_week(as_of).first
    previous = current - timedelta(days=7)
    audit = Audit(AuditInputs.from_dir(spark, data_dir), WeekSpan(previous, current), materialize=True)
    return history_ops.week_over_week(audit.report, previous, current)


# -- charge attempts -------------------------------------------------------------

def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AuditInputs.from_dir(spark, data_dir).charge_attempts


def duplicate_charge_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts stored more than once, identical in every column."""
    return attempt_ops.duplicate_attempts(_attempts(spark, data_dir))


def late_charge_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and week, billable attempts that arrived after the week closed."""
    return attempt_ops.late_attempts(_attempts(spark, data_dir))


def retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's attempts on a service grouped into retry bursts."""
    return attempt_ops.retry_bursts(_attempts(spark, data_dir))


def billed_amount_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered paid attempts and money collected per week and billing-side service."""
    return attempt_ops.billed_amount(_attempts(spark, data_dir))


def heavy_hitter_msisdns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty phone numbers with the most attempts."""
    return attempt_ops.heavy_hitters(_attempts(spark, data_dir), 20)


def attempt_rollup(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Billable attempts of the review week with subtotals and a grand total."""
    return attempt_ops.attempt_rollup(_attempts(spark, data_dir), WeekSpan.previous_week(as_of))


def gateway_delivery_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery outcomes per country and gateway."""
    return attempt_ops.gateway_delivery_daily(_attempts(spark, data_dir))


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying phones per country and week."""
    return attempt_ops.approx_distinct_payers(_attempts(spark, data_dir))


# -- jobs that write their results ----------------------------------------------

def weekly_audit_run(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF,
                     output_root: str | None = None) -> DataFrame:
    """The weekly audit as scheduled: derive the week from ``as_of``, write
    each country's report as CSV and the billing summary into the period's
    folder (replacing an earlier run of the same period), and return the
    committed report."""
    audit = week_audit(spark, data_dir, as_of)
    root = output_root or default_output_root(spark, data_dir)
    paths = report_sink.write_week_reports(spark, root, audit.span.weeks, audit.report, audit.summary)
    return spark.read.parquet(f"{paths[audit.span.first]}/report")


def weekly_report_backfill(spark: SparkSession, data_dir: str, span: WeekSpan = HISTORY_SPAN,
                           output_root: str | None = None) -> DataFrame:
    """The weekly report of every week of ``span`` computed in one plan and
    written into one period folder per week; returns all weeks' rows."""
    audit = history_audit(spark, data_dir, span)
    root = output_root or default_output_root(spark, data_dir)
    paths = report_sink.write_week_reports(spark, root, span.weeks, audit.report, audit.summary)
    weeks = [spark.read.parquet(f"{paths[w]}/report").withColumn("week_start", F.lit(w)) for w in span.weeks]
    out = weeks[0]
    for w in weeks[1:]:
        out = out.unionByName(w)
    return out.select("week_start", *[c for c in out.columns if c != "week_start"])


def report_csv_export(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF,
                      output_root: str | None = None) -> DataFrame:
    """Write the weekly report as one CSV per country under the period's
    folder and return every written file read back as text."""
    audit = week_audit(spark, data_dir, as_of)
    root = output_root or default_output_root(spark, data_dir)
    columns = [c for c in one_week(audit.report).columns]
    paths = report_sink.write_week_reports(spark, root, audit.span.weeks, audit.report)
    return report_sink.read_country_csv(spark, f"{paths[audit.span.first]}/csv", columns)


# -- identity and models -----------------------------------------------------------

def msisdn_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones and shared ids connected through subscriptions and attempts."""
    inputs = AuditInputs.from_dir(spark, data_dir)
    edges = identity_ops.identity_edges(
        inputs.mcb_subscription.select("msisdn", "rockman_id"), inputs.charge_attempts.select("msisdn", "rockman_id")
    )
    return identity_ops.identity_clusters(edges)


# Training weeks of the volume forecast: Mondays 2024-01-01 to 2024-03-18.
FORECAST_TRAINING = WeekSpan(date(2024, 1, 1), date(2024, 3, 18))


def attempt_volume_forecast(spark: SparkSession, data_dir: str, train: WeekSpan = FORECAST_TRAINING) -> DataFrame:
    """Next week's delivered paid attempts per country and gateway."""
    return model_ops.forecast_next_week(_attempts(spark, data_dir), train)


# Weeks of the zero-charge risk model: features from 2024-01-01 on, training
# labels from 2024-02-05, scored week 2024-03-25.
RISK_SPAN = WeekSpan(date(2024, 1, 1), date(2024, 3, 25))
RISK_TRAIN_FIRST = date(2024, 2, 5)


def zero_charge_risk_model(spark: SparkSession, data_dir: str, span: WeekSpan = RISK_SPAN,
                           train_first: date = RISK_TRAIN_FIRST) -> DataFrame:
    """Risk that a subscriber active in the last week of ``span`` gets no
    billable attempt, learned from earlier weeks."""
    audit = history_audit(spark, data_dir, span)
    totals = materialize(linking.weekly_totals(audit.active_spans, audit.usage, audit.config), "weekly-totals")
    labels = model_ops.weekly_zero_labels(totals)
    features = materialize(model_ops.risk_features(labels), "risk-features")
    return model_ops.zero_charge_risk(features, span.last, train_first)


# -- rule sheet and keyword checks ---------------------------------------------------

def keyword_mismatches(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Unmatched usage whose keyword differs from a subscriber's only by case or spaces."""
    audit = week_audit(spark, data_dir, as_of)
    unmatched = one_week(linking.unpaired_usage(audit.usage, audit.active, audit.config)).select(*USAGE_COLUMNS)
    return diag.keyword_mismatches(unmatched, one_week(audit.active), audit.config)


def miskeyed_msisdns(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Unmatched usage whose number is one digit away from an active subscriber's."""
    audit = week_audit(spark, data_dir, as_of)
    unmatched = one_week(linking.unpaired_usage(audit.usage, audit.active, audit.config))
    return causes.miskeyed_msisdns(unmatched, one_week(audit.active), audit.config)


def rule_sheet_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with unreadable or inverted thresholds, repeated keys, or that can never match."""
    return diag.rule_sheet_issues(load_review_rules(spark, data_dir))


# -- past weeks as they were -----------------------------------------------------------

def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which status and operator each subscription had when, from the change log."""
    return lifetimes.subscription_periods(read_table(spark, data_dir, "subscription_change"))


def historical_weekly_report(spark: SparkSession, data_dir: str, span: WeekSpan = HISTORY_SPAN) -> DataFrame:
    """The weekly report of every week of ``span`` with subscriptions as they then were,
    so that later changes leave it as it is."""
    periods = subscription_history(spark, data_dir)
    rep = PastAudit(periods, AuditInputs.from_dir(spark, data_dir), span, materialize=True).report
    return rep.select("week_start", *[c for c in rep.columns if c != "week_start"])


# -- missed money ------------------------------------------------------------------------

def uncharged_subscribers(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Each active subscriber not charged in the review week, since when, and how often it was tried."""
    audit = week_audit(spark, data_dir, as_of)
    span = WeekSpan(HISTORY_SPAN.first, audit.span.last)
    return money.uncharged_subscribers(one_week(audit.active), audit.inputs.charge_attempts, span, audit.config)


def zero_charge_causes(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Why subscribers were never charged: the report's zero bucket per service and likely cause."""
    audit = week_audit(spark, data_dir, as_of)
    _, uncharged = linking.pair(audit.active, audit.usage, {}, audit.config)
    services = report_ops.reported_services(one_week(audit.services), audit.countries)
    earlier = causes.attempts_before(audit.inputs.charge_attempts, audit.span)
    return causes.zero_charge_causes(one_week(uncharged), services, audit.picked_schedules, audit.usage, earlier)


def missed_revenue_per_service(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF) -> DataFrame:
    """Charges the schedules called for but that were never delivered, and their amount, per service."""
    audit = week_audit(spark, data_dir, as_of)
    histogram = audit.histogram("delivered_transactions", whole=True, by=(*SERVICE_KEY, "tariff"))
    return money.missed_revenue(one_week(histogram), one_week(audit.services))


def _credited(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = AuditInputs.from_dir(spark, data_dir)
    return money.credited_payments(inputs.charge_attempts, sub_ops.subscriptions_normalized(inputs))


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collected payment with the one subscription it is credited to, if any."""
    return _credited(spark, data_dir).select(
        "trx_id", "country_code", "timestamp", "tariff", "owner.who.platform", "owner.who.accountid")


def revenue_by_signup_cohort(spark: SparkSession, data_dir: str, span: WeekSpan = HISTORY_SPAN) -> DataFrame:
    """How many subscribers of each sign-up week pay in each week of their subscription, and how much."""
    subscriptions = sub_ops.subscriptions_normalized(AuditInputs.from_dir(spark, data_dir))
    return money.signup_cohorts(subscriptions, _credited(spark, data_dir), span)


# The week that is still running, and how many of its days are complete.
RUNNING_WEEK = date(2024, 4, 1)
RUNNING_DAYS = 4


def running_week_check(spark: SparkSession, data_dir: str, first: date = RUNNING_WEEK, days: int = RUNNING_DAYS) -> DataFrame:
    """The running week's payments, landed files included, against the same days of earlier weeks."""
    columns = ["country_code", "gateway", "operator_code", "dnstatus", "tariff", "timestamp"]
    landed = landed_attempts(read_table(spark, data_dir, "attempt_landing"))
    return attempt_ops.running_week(_attempts(spark, data_dir).select(*columns).unionByName(landed.select(*columns)), first, days)
