"""Plain SQL statements of what the jobs return, for cross-checking.

Each ``sql/<name>.sql`` file is one SELECT written directly from the job's
definition, independent of the Spark operators (for example, rule matching
there is a theta join, linking a conditional join).  It refers to the raw
tables and to other statements by name; :func:`expected_sql` inlines the
statements it needs as common table expressions.  The SQL is standard enough
to run on DuckDB over the same Parquet tables registered as views.
"""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Statements each statement refers to by name (raw tables are not listed).
DEPENDS: dict[str, list[str]] = {
    "sam_accounts_normalized": [],
    "mcb_subscriptions_normalized": [],
    "picked_schedules": [],
    "load_review_rules": [],
    "review_countries": ["load_review_rules"],
    "active_subscriptions": ["sam_accounts_normalized", "mcb_subscriptions_normalized", "picked_schedules"],
    "usage_per_user": [],
    "linked_subscriptions": ["active_subscriptions", "usage_per_user"],
    "service_rule_assignment": ["active_subscriptions", "load_review_rules"],
    "weekly_billing_report": ["service_rule_assignment", "review_countries", "linked_subscriptions"],
    "billing_summary": ["active_subscriptions", "usage_per_user", "linked_subscriptions"],
    "linked_pairs": ["active_subscriptions", "usage_per_user"],
    "subscription_pairs": ["linked_pairs"],
    "review_workbook_view": ["weekly_billing_report"],
    "collapsed_billing_report": ["service_rule_assignment", "review_countries", "linked_subscriptions"],
    "delivered_histogram_report": ["service_rule_assignment", "review_countries", "linked_subscriptions"],
    "threshold_breaches": ["weekly_billing_report"],
    "top_missed_services": ["weekly_billing_report"],
    "bucket_inflation": ["weekly_billing_report", "subscription_pairs"],
    "expected_vs_actual_attempts": ["service_rule_assignment", "linked_subscriptions"],
    "drilldown_service": ["linked_subscriptions"],
    "drilldown_selectors": ["service_rule_assignment", "linked_subscriptions"],
    "unmatched_attempts": ["usage_per_user", "active_subscriptions"],
    "billed_inactive_subscribers": ["sam_accounts_normalized", "mcb_subscriptions_normalized", "usage_per_user"],
    "fanout_subscriptions": ["subscription_pairs"],
    "link_quality_summary": ["subscription_pairs"],
    "rockman_id_collisions": ["active_subscriptions"],
    "cross_platform_subscribers": ["active_subscriptions"],
    "msisdn_format_mismatches": ["unmatched_attempts", "active_subscriptions"],
    "subscriptions_without_schedule": ["active_subscriptions", "picked_schedules"],
    "rule_match_candidates": ["service_rule_assignment", "load_review_rules"],
    "rule_coverage": ["load_review_rules", "rule_match_candidates"],
    "services_without_rule": ["service_rule_assignment", "rule_match_candidates"],
    "subscriber_quality_counts": ["sam_accounts_normalized", "mcb_subscriptions_normalized"],
    "orphan_references": [],
    "tariff_mismatches": ["active_subscriptions"],
    "first_charge_latency": ["active_subscriptions"],
    "schedule_conflicts": ["picked_schedules"],
    "weekly_report_backfill": [],
    "zero_charge_trend_weekly": ["weekly_report_backfill"],
    "zero_charge_spike_detection": ["zero_charge_trend_weekly"],
    "active_subscribers_by_week": ["sam_accounts_normalized", "mcb_subscriptions_normalized"],
    "subscriber_churn_weekly": ["sam_accounts_normalized", "mcb_subscriptions_normalized"],
    "report_week_over_week": [],
    "duplicate_charge_attempts": [],
    "late_charge_attempts": [],
    "retry_bursts": [],
    "billed_amount_per_service": [],
    "heavy_hitter_msisdns": [],
    "attempt_rollup": [],
    "gateway_delivery_daily": [],
    "ingest_charge_attempts": [],
    "invalid_charge_attempts": [],
    "usage_export": ["usage_per_user"],
    "snapshot_extract": ["active_subscriptions"],
    "report_csv_export": ["weekly_billing_report"],
    "usage_per_user_stream": [],
    "attempt_volume_hourly_stream": [],
    "dedup_attempts_stream": [],
    "incremental_usage_merge": [],
    "keyword_mismatches": ["unmatched_attempts", "active_subscriptions"],
    "rule_sheet_issues": ["load_review_rules"],
    "subscription_history": [],
    "subscriber_snapshot_changes": ["subscription_history"],
    "past_subscriptions": ["subscription_history", "sam_accounts_normalized", "mcb_subscriptions_normalized", "picked_schedules"],
    "historical_weekly_report": [],
    "attempt_pairs": ["active_subscriptions"],
    "uncharged_subscribers": ["active_subscriptions", "attempt_pairs"],
    "miskeyed_msisdns": ["unmatched_attempts", "active_subscriptions"],
    "zero_charge_causes": ["linked_subscriptions", "service_rule_assignment", "review_countries", "usage_per_user", "picked_schedules"],
    "missed_revenue_per_service": ["linked_subscriptions", "service_rule_assignment"],
    "credited": ["sam_accounts_normalized", "mcb_subscriptions_normalized"],
    "payment_ledger": ["credited"],
    "revenue_by_signup_cohort": ["credited", "sam_accounts_normalized", "mcb_subscriptions_normalized"],
    "landed_attempts": [],
    "running_week_check": ["landed_attempts"],
}

# Statements built from the weekly report of several weeks (no .sql file).
COMPOSED = {"weekly_report_backfill", "report_week_over_week", "historical_weekly_report"}

# Helper statements that are not jobs of their own.
HELPERS = {"linked_pairs", "subscription_pairs", "past_subscriptions", "attempt_pairs", "credited", "landed_attempts"}


# Weeks covered by the history statements: Mondays 2024-01-01 to 2024-03-25.
SPAN_FIRST = date(2024, 1, 1)
SPAN_LAST = date(2024, 3, 25)


def _weeks(first: date, last: date) -> list[date]:
    return [first + timedelta(days=7 * i) for i in range((last - first).days // 7 + 1)]


def _report_of(week: date, **instead: str) -> str:
    return f"SELECT DATE '{week.isoformat()}' AS week_start, * FROM (\n{expected_sql('weekly_billing_report', week, **instead)}\n)"


def _composed(name: str, week: date) -> str:
    if name == "weekly_report_backfill":
        return "\nUNION ALL\n".join(_report_of(w) for w in _weeks(SPAN_FIRST, SPAN_LAST))
    if name == "historical_weekly_report":
        return "\nUNION ALL\n".join(_report_of(w, active_subscriptions="past_subscriptions") for w in _weeks(SPAN_FIRST, SPAN_LAST))
    previous = week - timedelta(days=7)
    key = ["country_code", "platform", "gateway", "operator_code", "service_identifier1", "service_identifier2",
           "frequency"]
    on = " AND ".join(f"p.{k} = c.{k}" for k in key)
    pick = ", ".join(f"coalesce(c.{k}, p.{k}) AS {k}" for k in key)
    side = ("SELECT {keys}, any_value(active_users) AS active_users, "
            "CAST(sum(CASE WHEN total_transactions = 0 THEN users ELSE 0 END) AS BIGINT) AS zero "
            "FROM ({sql}) GROUP BY ALL")
    keys = ", ".join(key)
    return (
        f"WITH p AS ({side.format(keys=keys, sql=expected_sql('weekly_billing_report', previous))}),\n"
        f"c AS ({side.format(keys=keys, sql=expected_sql('weekly_billing_report', week))})\n"
        f"SELECT {pick}, p.active_users AS active_prev, c.active_users AS active_cur, "
        f"p.zero AS zero_prev, c.zero AS zero_cur, c.zero - p.zero AS zero_delta\n"
        f"FROM p FULL OUTER JOIN c ON {on}"
    )


def _body(name: str, week: date) -> str:
    if name in COMPOSED:
        return _composed(name, week)
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    text = text.replace("{SPAN_FIRST}", SPAN_FIRST.isoformat()).replace("{SPAN_LAST}", SPAN_LAST.isoformat())
    text = text.replace("{W_START}", f"{week.isoformat()} 00:00:00")
    text = text.replace("{W_END}", f"{(week + timedelta(days=7)).isoformat()} 00:00:00")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str], instead: dict[str, str]) -> list[str]:
    for dep in DEPENDS[instead.get(name, name)]:
        if dep not in seen:
            _order(dep, seen, instead)
    if name not in seen:
        seen.append(name)
    return seen


def expected_sql(name: str, week: date = date(2024, 3, 11), **instead: str) -> str:
    """The statement for ``name`` with its dependencies inlined, for the week
    starting on ``week``.  ``instead`` names statements that stand in for others."""
    order = _order(name, [], instead)
    deps = order[:-1]
    main = _body(name, week)
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{_body(instead.get(d, d), week)}\n)" for d in deps)
    if main.upper().startswith("WITH "):
        return f"WITH {ctes},\n{main[5:]}"
    return f"WITH {ctes}\n{main}"


def available() -> list[str]:
    """Job names that have a statement."""
    return sorted(set(DEPENDS) - HELPERS)
