"""One audit over a span of review weeks, as one lazy Spark plan.

Every intermediate result carries ``week_start``, so a single review week
and a thirteen-week backfill are the same plan with a different span: the
subscriptions active in each week, the week's usage, the links between them
and the report are all keyed by the week.  Nothing is collected to the
driver; each property below is a lazy DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.config import AuditConfig, WeekSpan
from chargewatch.operators import active as active_ops
from chargewatch.operators import lifetimes, linking, report, rules, schedules, subscriptions, usage
from chargewatch.schemas import ACTIVE_COLUMNS, LINKED_COLUMNS, SERVICE_KEY
from chargewatch.sinks.versioned import materialize
from chargewatch.sources.tables import AuditInputs

PERIOD = ("week_start",)


class Audit:
    """The audit of ``span`` over ``inputs``, of all countries or of ``country`` only."""

    def __init__(self, inputs: AuditInputs, span: WeekSpan, config: AuditConfig = AuditConfig(),
                 materialize: bool = False, country: str | None = None):
        self.inputs = inputs
        self.span = span
        self.config = config
        self.materialize = materialize
        self.country = country

    def _kept(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` of the audited country.  With ``materialize``, compute it once
        into the shared checkpoint folder: the active set and the usage feed
        several joins, and the usage comes from the largest input."""
        if self.country is not None:
            df = df.where(F.col("country_code") == self.country)
        return materialize(df, label) if self.materialize else df

    # -- inputs in the common schemas -------------------------------------
    @cached_property
    def subscriptions(self) -> DataFrame:
        """Both platforms' subscriptions that may be active in the span."""
        return subscriptions.subscriptions_normalized(self.inputs, self.config, self.span)

    @cached_property
    def picked_schedules(self) -> DataFrame:
        return schedules.picked_schedules(self.inputs.sam_sub_schedule)

    @cached_property
    def rules(self) -> DataFrame:
        return rules.load_review_rules(self.inputs.broadcast_config)

    @cached_property
    def rule_attributes(self) -> list[str]:
        return rules.rule_attributes(self.rules)

    @cached_property
    def countries(self) -> DataFrame:
        return rules.review_countries(self.rules)

    # -- the audit ----------------------------------------------------------
    @cached_property
    def active_spans(self) -> DataFrame:
        """Active subscriptions, each one row from its ``first_week`` to its ``last_week``."""
        return self._kept(active_ops.active_subscriptions(self.subscriptions, self.picked_schedules, self.span, self.config), "active")

    @cached_property
    def active(self) -> DataFrame:
        """Active subscriptions, one row per week."""
        return subscriptions.each_week(self.active_spans).select(*PERIOD, *ACTIVE_COLUMNS)

    @cached_property
    def usage_spans(self) -> DataFrame:
        """Billable attempts per usage key, each one row that lists its weeks."""
        return self._kept(usage.usage_per_user(self.inputs.charge_attempts, self.span), "usage")

    @cached_property
    def usage(self) -> DataFrame:
        """Billable attempts per usage key, one row per week."""
        return usage.each_usage_week(self.usage_spans)

    @cached_property
    def linked_flagged(self) -> DataFrame:
        """Linked rows with the internal ``_paired`` flag."""
        return linking.link(self.active, self.usage, self.config, PERIOD)

    @cached_property
    def linked(self) -> DataFrame:
        return self.linked_flagged.select(*PERIOD, *LINKED_COLUMNS)

    @cached_property
    def services(self) -> DataFrame:
        """Per week and service: active users, rule attributes, muted flag."""
        return rules.assign_rules(self._kept(rules.active_per_service(self.active, PERIOD), "active-per-service"), self.rules)

    def histogram(self, bucket: str, whole: bool = False, by: tuple[str, ...] = tuple(SERVICE_KEY)) -> DataFrame:
        """Active users per ``by`` and number of attempts, from counts on both sides of the links."""
        return linking.paired_histogram(self.active_spans, self.usage_spans, by, bucket, whole, self.config, self.span.weeks)

    @cached_property
    def service_histogram(self) -> DataFrame:
        """Active users per service and number of attempts: the report and the summary both need it."""
        return self._kept(self.histogram("total_transactions"), "histogram")

    @cached_property
    def report(self) -> DataFrame:
        return self._report(self.service_histogram, "total_transactions")

    def _report(self, histogram: DataFrame, bucket: str) -> DataFrame:
        return report.weekly_report(self.services, histogram, self.countries, bucket, PERIOD)

    @cached_property
    def collapsed_report(self) -> DataFrame:
        return self._report(self.histogram("total_transactions", whole=True), "total_transactions")

    @cached_property
    def delivered_report(self) -> DataFrame:
        return self._report(self.histogram("delivered_transactions"), "delivered_transactions")

    @cached_property
    def summary(self) -> DataFrame:
        return report.billing_summary(self.active, self.usage, self.service_histogram, PERIOD)

    def pair_counts(self) -> DataFrame:
        """Per active subscription: its number of usage pairs and their sums."""
        keys = [*PERIOD, "country_code", "platform", "accountid"]
        return self.linked_flagged.groupBy(*keys, "msisdn", "rockman_id", *[k for k in SERVICE_KEY if k not in keys]).agg(
            F.sum(F.col("_paired").cast("long")).alias("paired_rows"),
            F.sum("total_transactions").cast("long").alias("total_transactions"),
        )


def one_week(df: DataFrame) -> DataFrame:
    """Drop the week column from a single-week result."""
    return df.drop("week_start")


class PastAudit(Audit):
    """The audit of past weeks with the subscriptions as they were then, by ``periods`` of the change log."""

    def __init__(self, periods: DataFrame, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.periods = periods

    @cached_property
    def active_spans(self) -> DataFrame:
        then = lifetimes.active_weeks_then(self.periods, self.span)
        today = subscriptions.subscriptions_normalized(self.inputs, self.config).drop("operator_code")
        return self._kept(active_ops.with_terms(today.join(then, lifetimes.SUBSCRIPTION), self.picked_schedules, self.config), "past-active")
