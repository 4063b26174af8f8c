"""The physical plans have the shape the design relies on at scale.

Plans are taken from an audit that does not materialize intermediates, so
they show every operator from the source scans up.
"""

import pytest

from chargewatch.config import WeekSpan
from chargewatch.operators import diagnostics, linking, usage
from chargewatch.plans.audit import Audit, one_week
from chargewatch.plans.jobs import REVIEW_AS_OF, weekly_billing_report
from chargewatch.sources.tables import AuditInputs

WEEK = WeekSpan.previous_week(REVIEW_AS_OF)


def plan_text(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture(scope="module")
def audit(spark, sf_small):
    return Audit(AuditInputs.from_dir(spark, sf_small), WEEK)


def heavy_plans(audit):
    attempts = usage.billable_attempts(audit.inputs.charge_attempts, audit.span)
    return {
        "report": audit.report,
        "collapsed_report": audit.collapsed_report,
        "linked": audit.linked,
        "services": audit.services,
        "summary": audit.summary,
        "unmatched": linking.unpaired_usage(audit.usage, audit.active, audit.config),
        "tariff_mismatches": diagnostics.tariff_mismatches(audit.active, attempts, audit.config),
        "first_charge": diagnostics.first_charge_latency(one_week(audit.active), audit.inputs.charge_attempts,
                                                         audit.config),
    }


@pytest.mark.parametrize("name", ["report", "collapsed_report", "linked", "services", "summary", "unmatched",
                                  "tariff_mismatches", "first_charge"])
def test_no_pair_products_and_no_python(audit, name):
    text = plan_text(heavy_plans(audit)[name])
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_week_bounds_reach_the_attempt_scan(audit):
    text = plan_text(audit.usage)
    scan = [line for line in text.splitlines() if "charge_attempts" in line and "PushedFilters" in line]
    assert scan, text
    assert "GreaterThanOrEqual(timestamp" in scan[0] and "LessThan(timestamp" in scan[0]
    assert "GreaterThan(tariff" in scan[0]


def test_sam_activity_bounds_reach_the_scan(audit):
    text = plan_text(audit.active)
    scan = [line for line in text.splitlines() if "sam_account" in line and "PushedFilters" in line]
    assert scan and "LessThan(createdate" in scan[0]


def test_scans_read_only_needed_columns(audit):
    text = plan_text(audit.usage)
    scan = [line for line in text.splitlines() if "charge_attempts" in line and "ReadSchema" in line][0]
    read = scan.split("ReadSchema: struct<", 1)[1]
    assert "trx_id" not in read and "received_at" not in read


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(weekly_billing_report(spark, sf_small).collect(), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(weekly_billing_report(spark, sf_small).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
