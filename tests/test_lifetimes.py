"""Periods from the change log, past weeks, and money that was never charged.

All rows are made up for the tests.
"""

import random
from datetime import date, datetime, timedelta

import pytest

from chargewatch.config import WeekSpan
from chargewatch.operators import lifetimes, linking, money
from chargewatch.plans.audit import PastAudit
from chargewatch.schemas import FEED_SCHEMAS, SERVICE_KEY
from tests.builders import inputs, money as price, table, ts


def log(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["subscription_change"])


def plain_periods(rows):
    """Walks through each subscription's changes in time."""
    found, by_sub = set(), {}
    for row in rows:
        by_sub.setdefault(row[1:4], []).append(row)
    for sub, changes in by_sub.items():
        final = {}
        for c in sorted(changes, key=lambda c: c[0]):
            final[c[4]] = None if c[5] == "delete" else c[6:]
        since, state = None, None
        for at in sorted(final):
            if final[at] != state:
                if state is not None:
                    found.add((*sub, since, at, *state))
                since, state = at, final[at]
        if state is not None:
            found.add((*sub, since, None, *state))
    return found


def test_periods_match_a_walk_through_the_log(spark):
    dice, rows = random.Random(8), []
    for change_id in range(600):
        at = datetime(2024, 1, 1) + timedelta(hours=dice.randrange(40))
        rows.append((change_id, "MY", "sam", str(dice.randrange(30)), at, dice.choice(["insert", "update", "update", "delete"]),
                     dice.choice(["A", "I", "a", None]), dice.choice(["op1", None])))
    dice.shuffle(rows)
    want = plain_periods(rows)
    assert {tuple(r) for r in lifetimes.subscription_periods(log(spark, rows)).collect()} == want
    assert lifetimes.subscription_periods(log(spark, [])).collect() == []


@pytest.mark.parametrize("changes, weeks", [
    # A start on Monday midnight is too late for that week; an end on one still counts for the week before.
    ([("2024-01-08", "A", "x"), ("2024-01-22", "I", "x")], [("2024-01-15", "x")]),
    # A new operator changes the service, not the activity.
    ([("2024-01-03", "A", "x"), ("2024-01-17", "active", "y"), ("2024-01-18", "A", "z")], [("2024-01-08", "x"), ("2024-01-15", "z"), ("2024-01-22", "z")]),
    # A gap of an hour ends the week it lies in.
    ([("2024-01-03", "A", "x"), ("2024-01-17 10:00", "I", "x"), ("2024-01-17 11:00", "A", "x")], [("2024-01-08", "x"), ("2024-01-22", "x")]),
])
def test_activity_in_past_weeks(spark, changes, weeks):
    rows = [(i, "MY", "mcb", "1", ts(at), "update", status, operator) for i, (at, status, operator) in enumerate(changes)]
    then = lifetimes.active_then(lifetimes.subscription_periods(log(spark, rows)), WeekSpan(date(2024, 1, 1), date(2024, 1, 22)))
    assert sorted((str(r["week_start"]), r["operator_code"]) for r in then.collect()) == weeks


def test_later_changes_leave_old_weeks_alone(spark):
    account = dict(accountid=1, country_code="MY", mphone="601", status="I", createdate=ts("2024-03-30"), updatedate=ts("2024-03-30"),
                   servicegroup="MY_GW", moperator="new", serviceid=7, shortcode="99")
    tables = inputs(spark, sam_account=[account], sam_service=[dict(serviceid=7, country_code="MY", smskeyword="K")],
                    broadcast_config=[dict(rule_order=1, country_code="MY")])
    start = (1, "MY", "sam", "1", ts("2024-01-02"), "insert", "A", "old")
    later = [(2, "MY", "sam", "1", ts("2024-01-15"), "update", "A", "new"), (3, "MY", "sam", "1", ts("2024-01-24"), "delete", None, None)]

    def report(changes):
        return PastAudit(lifetimes.subscription_periods(log(spark, changes)), tables, WeekSpan(date(2024, 1, 8), date(2024, 1, 15))).report.collect()

    before, after = report([start]), report([start, *later])
    assert [(str(r["week_start"]), r["operator_code"], r["users"]) for r in sorted(after)] == [("2024-01-08", "old", 1), ("2024-01-15", "new", 1)]
    assert [r for r in before if str(r["week_start"]) == "2024-01-08"] == [r for r in after if str(r["week_start"]) == "2024-01-08"]


def test_extra_charges_do_not_offset_missing_ones(spark):
    service = ("MY", "sam", "GW", "op", "1", "k", 3)
    histogram = spark.createDataFrame([(*service, price("1.25"), 0, 2), (*service, price("0.5"), 9, 1), (*service, price("2"), 2, 1)],
                                      ", ".join(f"{k} {'int' if k == 'frequency' else 'string'}" for k in SERVICE_KEY)
                                      + ", tariff decimal(18,4), delivered_transactions long, users long")
    services = histogram.select(*SERVICE_KEY).distinct().selectExpr("*", "'team' AS handled_by", "false AS muted")
    found = money.missed_revenue(histogram, services).first()
    assert tuple(found)[-4:] == (4, 3, 7, price("9.5"))


def active(spark, rows):
    return spark.createDataFrame(rows, "country_code string, platform string, accountid string, msisdn string, createdate timestamp_ntz, "
                                       "rockman_id string, service_identifier2 string")


def test_weeks_since_the_last_charge(spark):
    span = WeekSpan(date(2024, 1, 1), date(2024, 1, 22))
    subs = active(spark, [
        ("MY", "sam", "gap", "1", ts("2023-01-01"), None, "k"), ("MY", "sam", "never", "2", ts("2023-01-01"), None, "k"),
        ("MY", "sam", "young", "3", ts("2024-01-08"), None, "k"), ("MY", "sam", "paid", "4", ts("2023-01-01"), None, "k"),
        ("MY", "mcb", "unknown", "5", ts("2023-01-01"), "Unknown", "k"), ("BE", "mcb", "id", "6", ts("2023-01-01"), "r1", "k")])
    tries = [("1", "2024-01-02", "Delivered"), ("1", "2024-01-09", "Failed"), ("1", "2024-01-16", "Delivered"), ("1", "2024-01-23", "Failed"),
             ("1", "2024-01-23", None), ("3", "2024-01-10", "delivered"), ("4", "2024-01-28", "Delivered")]
    attempts = [dict(country_code="MY", platform="sam", msisdn=m, service_identifier2="k", timestamp=ts(t), dnstatus=s, tariff=price(1)) for m, t, s in tries]
    found = money.uncharged_subscribers(subs, table(spark, "charge_attempts", attempts), span).collect()
    assert {r["accountid"]: (r["weeks_uncharged"], str(r["uncharged_since"]), r["undelivered_attempts"]) for r in found} == {
        "gap": (1, "2024-01-22", 2), "never": (4, "2024-01-01", 0), "young": (2, "2024-01-15", 0), "id": (4, "2024-01-01", 0)}


def test_histogram_counts_links_without_pairing_them(spark):
    n = 400
    subs = active(spark, [("MY", "sam", str(i), str(i), ts("2023-01-01"), "Unknown", "k") for i in range(n)]).selectExpr("*", "DATE'2024-01-01' AS week_start")
    usage = spark.range(n).selectExpr("DATE'2024-01-01' AS week_start", "'MY' AS country_code", "'Unknown' AS rockman_id", "CAST(id AS STRING) AS msisdn",
                                      "'sam' AS platform", "'k' AS service_identifier2", "1 + id % 2 AS total_transactions")
    by = ["country_code", "platform"]
    each, whole = linking.paired_histogram(subs, usage, by), linking.paired_histogram(subs, usage, by, whole=True)
    assert sorted((r["total_transactions"], r["users"]) for r in each.collect()) == [(1, n * n // 2), (2, n * n // 2)]
    assert [(r["total_transactions"], r["users"]) for r in whole.collect()] == [(3 * n // 2, n)]
    # Both sides of the join are counts already.
    join = next(node for node in each._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1:])
    assert join.count("Aggregate") == 2


def test_the_change_log_is_dealt_out_once(spark):
    changes = spark.createDataFrame([("MY", "sam", "1", 1, datetime(2024, 1, 1), "insert", "A", "o")], "country_code string, platform string, "
                                    "accountid string, change_id long, changed_at timestamp_ntz, operation string, status string, operator_code string")
    found = lifetimes.subscription_periods(changes)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
