"""One small case per tricky rule of the audit.  All rows are made up."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chargewatch.functions.columns import parse_threshold
from chargewatch.config import WeekSpan
from chargewatch.functions.columns import billing_frequency, parse_threshold
from chargewatch.operators import drilldown, linking, rules
from chargewatch.plans.audit import Audit, one_week
from tests.builders import inputs, table, ts

WEEK = WeekSpan.single(date(2024, 1, 8))


def sam_row(acct, **kw):
    row = {"accountid": acct, "country_code": "TH", "createdbyyamato": 0, "mphone": f"06{acct}", "status": "A",
           "createdate": ts("2024-01-01 08:00"), "updatedate": ts("2024-01-01 08:00"), "servicegroup": "TH_GW1",
           "moperator": "OP1", "serviceid": 1, "shortcode": "4001"}
    row.update(kw)
    return row


def test_previous_week_window():
    assert WeekSpan.previous_week(date(2024, 1, 15)) == WEEK
    assert WeekSpan.previous_week(date(2024, 1, 21)) == WEEK
    assert WEEK.label() == "2024-01-08_2024-01-15"


def test_activity_rule_and_time_zone(spark):
    data = inputs(spark, sam_account=[
        sam_row(1, status="I", updatedate=None),                          # inactive, no date: out
        sam_row(2, createdate=ts("2024-01-08 07:59:59")),                 # 23:59:59 UTC: in
        sam_row(3, createdate=ts("2024-01-08 08:00:00")),                 # midnight UTC: out
        sam_row(4, status="I", updatedate=ts("2024-01-15 08:00:00")),     # left at the end: in
        sam_row(5, status="I", updatedate=ts("2024-01-15 07:59:59")),     # left before: out
        sam_row(6, status=None, updatedate=ts("2024-02-01")),             # NULL status, later update: in
    ])
    active = one_week(Audit(data, WEEK).active)
    assert sorted(r.accountid for r in active.collect()) == ["2", "4", "6"]


def test_billing_frequency_counts_items(spark):
    df = spark.createDataFrame([(None,), ("",), ("1,",), ("1,1",), ("1,3,5",)], "d string")
    assert [r[0] for r in df.select(billing_frequency("d")).collect()] == [-1, 1, 2, 2, 3]


def test_keyword_cleanup_only_in_my(spark):
    data = inputs(
        spark,
        sam_account=[sam_row(1, country_code="MY"), sam_row(2, country_code="BE")],
        sam_service=[{"serviceid": 1, "country_code": "MY", "smskeyword": "ON ACTION PACK"},
                     {"serviceid": 1, "country_code": "BE", "smskeyword": "ON ACTION PACK"}],
    )
    got = {r.country_code: r.service_identifier2 for r in one_week(Audit(data, WEEK).active).collect()}
    assert got == {"MY": "ACTIPACK", "BE": "ON ACTION PACK"}


def test_rule_scoring(spark):
    rule_rows = [
        {"rule_order": 1, "country_code": "TH", "gateway": "*", "handled_by": "literal_star"},
        {"rule_order": 2, "country_code": None, "gateway": "GW1", "handled_by": "blank_country"},
        {"rule_order": 3, "country_code": "TH", "operator_code": "OP1", "handled_by": "operator"},
        {"rule_order": 4, "country_code": "TH", "service_identifier2": "K", "handled_by": "keyword"},
        {"rule_order": 5, "country_code": "TH", "gateway": "GW1", "operator_code": "OP1",
         "service_identifier1": "S", "handled_by": "three"},
    ]
    loaded = rules.load_review_rules(table(spark, "broadcast_config", rule_rows))
    services = spark.createDataFrame(
        [("TH", "sam", "*", "OPX", "S", "Z", -1, 1),    # data '*' equals rule '*': score 1
         ("TH", "sam", "GW1", "OP1", "S", "K", -1, 1),  # keyword alone (8) beats three keys (7)
         ("TH", "sam", "GW1", "OP1", "S", "Q", -1, 1)],
        "country_code string, platform string, gateway string, operator_code string, "
        "service_identifier1 string, service_identifier2 string, frequency int, active_users long",
    )
    got = {r.service_identifier2: r.handled_by for r in rules.assign_rules(services, loaded).collect()}
    assert got == {"Z": "literal_star", "K": "keyword", "Q": "three"}
    assert [r.country_code for r in rules.review_countries(loaded).collect()].count("*") == 1


def test_rule_sheet_rejects_report_column_names(spark):
    sheet = table(spark, "broadcast_config", []).withColumn("active_users", F.lit("x"))
    with pytest.raises(ValueError):
        rules.load_review_rules(sheet)


def test_muted_needs_both_thresholds_negative(spark):
    df = spark.createDataFrame([(" -1 ", "-2"), ("-1", "?"), ("-1", "0"), ("n/a", "-1")], "minimum_expected_transactions string, maximum_expected_transactions string")
    assert [r[0] for r in df.select(rules.muted_flag()).collect()] == [True, False, False, False]


def test_unknown_id_pairs_with_every_idless_usage_row(spark):
    subs = spark.createDataFrame(
        [(date(2024, 1, 8), "TH", "1", "mcb", "0601", "GAME", "Unknown")],
        "week_start date, country_code string, accountid string, platform string, msisdn string, "
        "service_identifier2 string, rockman_id string",
    )
    usage = spark.createDataFrame(
        [(date(2024, 1, 8), "TH", "Unknown", "0701", "sam", "X", 3, 1),
         (date(2024, 1, 8), "TH", "Unknown", "0702", "mcb", "Y", 2, 2),
         (date(2024, 1, 8), "TH", "r9", "0601", "mcb", "GAME", 5, 5),
         (date(2024, 1, 8), "BE", "Unknown", "0703", "sam", "X", 7, 7)],
        "week_start date, country_code string, rockman_id string, msisdn string, platform string, "
        "service_identifier2 string, total_transactions long, delivered_transactions long",
    )
    linked = linking.link(subs, usage)
    assert sorted(r.total_transactions for r in linked.collect()) == [2, 3]


def test_country_link_keys(spark):
    subs = spark.createDataFrame(
        [(date(2024, 1, 8), cc, "1", "sam", "0601", "GAME", None) for cc in ("TH", "BE", "IQ")],
        "week_start date, country_code string, accountid string, platform string, msisdn string, "
        "service_identifier2 string, rockman_id string",
    )
    usage = spark.createDataFrame(
        [(date(2024, 1, 8), cc, "Unknown", "0601", plat, kw, 1, 1)
         for cc in ("TH", "BE", "IQ") for plat, kw in (("sam", "GAME"), ("yamato", "GAME"), ("sam", "OTHER"))],
        "week_start date, country_code string, rockman_id string, msisdn string, platform string, "
        "service_identifier2 string, total_transactions long, delivered_transactions long",
    )
    pairs = linking.link(subs, usage).groupBy("country_code").agg(F.sum("total_transactions").alias("n"))
    assert {r.country_code: r.n for r in pairs.collect()} == {"TH": 1, "BE": 3, "IQ": 2}


def test_no_schedule_no_usage_and_all_muted(spark):
    data = inputs(
        spark,
        sam_account=[sam_row(1), sam_row(2)],
        broadcast_config=[{"rule_order": 1, "country_code": "TH", "gateway": "GW1",
                           "minimum_expected_transactions": "-1", "maximum_expected_transactions": "-1"}],
    )
    audit = Audit(data, WEEK)
    assert {r.frequency for r in one_week(audit.active).collect()} == {-1}
    assert one_week(audit.report).count() == 0
    unmuted = inputs(spark, sam_account=[sam_row(1), sam_row(2)],
                     broadcast_config=[{"rule_order": 1, "country_code": "TH", "gateway": "GW1"}])
    rep = one_week(Audit(unmuted, WEEK).report).collect()
    assert [(r.total_transactions, r.users) for r in rep] == [(0, 2)]


def test_selectors(spark):
    linked = spark.createDataFrame(
        [("MY", "sam", "GW", "OP", "S1", "K", 3), ("MY", "sam", "GW", "OP2", "S1", "K", 3)],
        "country_code string, platform string, gateway string, operator_code string, "
        "service_identifier1 string, service_identifier2 string, frequency int",
    )
    sel = spark.createDataFrame([("sam",), ("sam\tGW\tOP\tS1\tK",), ("sam\tGW\tOP\tS1\tK\t3",),
                                 ("sam\tGW\tOP\tS1\tK\t3\textra",), ("sam\tGW\tOP\tS1\tK\t4",)], "selector string")
    got = sorted((r.selector.count("\t"), r.operator_code)
                 for r in drilldown.drilldown_selectors(linked, sel).collect())
    assert got == [(0, "OP"), (0, "OP2"), (4, "OP"), (5, "OP"), (6, "OP")]
    bad = spark.createDataFrame([("sam\tGW\tOP\tS1\tK\tx",)], "selector string")
    with pytest.raises(PySparkException):
        drilldown.drilldown_selectors(linked, bad).collect()


def test_drilldown_service_unsupplied_keys_are_free(spark):
    linked = spark.createDataFrame(
        [("MY", "sam", "GW", None), ("MY", "mcb", "GW", "OP"), ("TH", "sam", "GW", "OP")],
        "country_code string, platform string, gateway string, operator_code string",
    )
    assert drilldown.drilldown_service(linked, {"country_code": "MY"}).count() == 2
    assert drilldown.drilldown_service(linked, {"operator_code": "OP"}).count() == 2
    assert drilldown.drilldown_service(linked, {}).count() == 3


@pytest.mark.parametrize("text, number", [(" 2 ", 2.0), ("1.5", 1.5), ("-1", -1.0), ("5d", None), ("NaN", None), ("Infinity", None), ("n/a", None), ("", None), (None, None)])
def test_thresholds_are_numbers_or_nothing(spark, text, number):
    row = spark.createDataFrame([(text,)], "t string").select(parse_threshold("t")).first()
    assert row[0] == number
