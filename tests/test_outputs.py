"""Written results: replacement on rerun, reuse, idempotence and restarts."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chargewatch.config import WeekSpan
from chargewatch.plans import jobs, stores
from chargewatch.plans.audit import Audit
from chargewatch.schemas import USAGE_KEYS
from chargewatch.sinks import reports
from chargewatch.sinks.storage import SnapshotStore
from chargewatch.sinks.versioned import VersionedFolder
from chargewatch.sinks.weekly import WeeklyUsageTable
from chargewatch.sources.rules_csv import read_rules_csv
from chargewatch.operators.rules import load_review_rules
from chargewatch.sources.tables import AuditInputs
from tests.builders import inputs, ts

WEEK = WeekSpan.single(date(2024, 1, 8))


def sorted_rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def _csv_countries(path):
    return sorted(d.split("=", 1)[1] for d in os.listdir(f"{path}/csv") if d.startswith("country="))


def test_report_rerun_replaces_period(spark, scratch):
    def sam(acct, cc):
        # made-up account, active all week
        return {"accountid": acct, "country_code": cc, "createdbyyamato": 0, "mphone": f"06{acct}", "status": "A",
                "createdate": ts("2024-01-01 08:00"), "servicegroup": f"{cc}_GW1", "moperator": "OP1",
                "serviceid": 1, "shortcode": "4001"}

    rules = [{"rule_order": 1, "country_code": "TH", "gateway": "GW1"},
             {"rule_order": 2, "country_code": "BE", "gateway": "GW1"}]
    first = Audit(inputs(spark, sam_account=[sam(1, "TH"), sam(2, "BE")], broadcast_config=rules), WEEK)
    paths = reports.write_week_reports(spark, scratch, WEEK.weeks, first.report, first.summary)
    assert _csv_countries(paths[WEEK.first]) == ["BE", "TH"]
    csv_files = [f for f in os.listdir(f"{paths[WEEK.first]}/csv/country=TH") if f.endswith(".csv")]
    assert len(csv_files) == 1
    second = Audit(inputs(spark, sam_account=[sam(1, "TH")], broadcast_config=rules), WEEK)
    reports.write_week_reports(spark, scratch, WEEK.weeks, second.report, second.summary)
    folder = reports.period_folder(spark, scratch, WEEK.first, WEEK.first.replace(day=15))
    assert _csv_countries(folder.current_path()) == ["TH"]
    assert len(folder.commits()) == 2


def test_backfill_week_rerun_replaces_only_that_week(spark, sf_small, scratch):
    span = WeekSpan(date(2024, 3, 4), date(2024, 3, 11))
    jobs.weekly_report_backfill(spark, sf_small, span, output_root=scratch)
    before = {w: reports.period_folder(spark, scratch, w, w.fromordinal(w.toordinal() + 7)).current()["run_id"]
              for w in span.weeks}
    jobs.weekly_audit_run(spark, sf_small, date(2024, 3, 20), output_root=scratch)
    after = {w: reports.period_folder(spark, scratch, w, w.fromordinal(w.toordinal() + 7)).current()["run_id"]
             for w in span.weeks}
    assert after[date(2024, 3, 4)] == before[date(2024, 3, 4)]
    assert after[date(2024, 3, 11)] != before[date(2024, 3, 11)]


def test_snapshot_reuse_refresh_and_failure(spark, scratch):
    store = SnapshotStore(spark, scratch)
    calls = []

    def compute():
        calls.append(1)
        return spark.createDataFrame([("TH", "0601")], "country_code string, msisdn string")

    a = store.load("x", "p", compute, ["TH", "BE"]).collect()
    b = store.load("x", "p", compute, ["TH", "BE"]).collect()
    assert a == b and len(calls) == 1
    assert store.coverage("x", "p") == ["BE", "TH"]          # BE fetched, empty
    store.load("x", "p", compute, ["TH"], refresh=True)
    assert len(calls) == 2

    def failing():
        raise RuntimeError("source down")

    with pytest.raises(RuntimeError):
        store.load("y", "p", failing)
    assert store.coverage("y", "p") is None                  # nothing stored

    empty = store.load("z", "p", lambda: spark.createDataFrame([], "country_code string, n long"), ["TH"])
    assert empty.count() == 0 and empty.schema.fieldNames() == ["country_code", "n"]
    assert store.coverage("z", "p") == ["TH"]


def test_snapshot_texts_survive(spark, sf_small, scratch):
    stored = stores.snapshot_extract(spark, sf_small, output_root=scratch)
    fresh = jobs.active_subscriptions(spark, sf_small)
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in fresh.schema]
    assert sorted_rows(stored) == sorted_rows(fresh)


def test_ingest_is_idempotent(spark, odd_dir, scratch):
    first = stores.ingest_charge_attempts(spark, odd_dir, output_root=scratch).count()
    again = stores.ingest_charge_attempts(spark, odd_dir, output_root=scratch).count()
    bad = stores.invalid_charge_attempts(spark, odd_dir).count()
    total = AuditInputs.from_dir(spark, odd_dir).charge_attempts.count()
    assert first == again and first + bad == total


def test_usage_export_is_sorted(spark, sf_small, scratch):
    rows = stores.usage_export(spark, sf_small, output_root=scratch).collect()

    def key(r):
        return tuple((v is None, (v or "").encode("utf-8")) for v in (r[k] for k in USAGE_KEYS))

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
    folder = VersionedFolder(spark, f"{scratch}/exports/usage/2024-03-11_2024-03-18")
    files = sorted(f for f in os.listdir(folder.current_path()) if f.startswith("part-"))
    read = [spark.read.parquet(f"{folder.current_path()}/{f}").collect() for f in files]
    flat = [r for part in read for r in part]
    assert [key(r) for r in flat] == sorted(key(r) for r in flat)


def test_stream_restart_does_not_double_count(spark, sf_small, scratch):
    first = stores.usage_per_user_stream(spark, sf_small, output_root=scratch)
    first_rows = sorted_rows(first)
    assert first_rows == sorted_rows(stores.usage_per_user_stream(spark, sf_small, output_root=scratch))


def test_incremental_merge_of_a_filling_day(spark, sf_small, scratch):
    attempts = AuditInputs.from_dir(spark, sf_small).charge_attempts
    days = [r[0] for r in attempts.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect() if r[0]]
    daily, at_once = WeeklyUsageTable(spark, f"{scratch}/daily"), WeeklyUsageTable(spark, f"{scratch}/once")
    noon = F.lit(f"{days[20]} 12:00:00").cast("timestamp_ntz")
    for landed in (attempts.where("false"), attempts.where(F.col("received_at") < noon), attempts, attempts):
        daily.merge(landed)
    at_once.merge(attempts)
    rows = sorted_rows(at_once.read())
    assert rows and sorted_rows(daily.read()) == rows


def test_merge_rewrites_only_the_weeks_it_touches(spark, scratch):
    # Made-up attempts: two a day for six weeks, and on the last day one for the first week.
    table, monday = WeeklyUsageTable(spark, scratch), datetime(2024, 1, 1, 9)
    sent = [(monday + timedelta(days=d), monday + timedelta(days=d)) for d in range(42) for _ in range(2)]
    sent.append((monday, monday + timedelta(days=41)))
    attempts = spark.createDataFrame(
        [("TH", "r", "066", "GW1", "op", "1", "K", "mcb", "Delivered", Decimal(1), *times) for times in sent],
        "country_code string, rockman_id string, msisdn string, gateway string, operator_code string, service_identifier1 string, "
        "service_identifier2 string, platform string, dnstatus string, tariff decimal(18,4), timestamp timestamp_ntz, received_at timestamp_ntz")
    weeks = []
    for day in (13, 27, 41, 42):
        table.merge(attempts.where(F.col("received_at") < F.lit(monday + timedelta(days=day)).cast("timestamp_ntz")))
        weeks.append(table.folder.current()["weeks"])
        assert len(table.read().inputFiles()) <= len(weeks[-1]) + 2
    assert weeks[0]["2024-01-01"] == weeks[2]["2024-01-01"] == weeks[3]["2024-01-01"]
    assert {r.week_start.isoformat(): r.total_transactions for r in table.read().collect()} == {
        (monday + timedelta(weeks=w)).date().isoformat(): 14 + (w == 0) for w in range(6)}


def test_failing_source_stores_nothing(spark, scratch):
    store = SnapshotStore(spark, scratch)
    good = lambda: spark.createDataFrame([("TH", "0601")], "country_code string, msisdn string")
    broken = lambda: good().withColumn("msisdn", F.raise_error(F.lit("source down")).cast("string"))
    with pytest.raises(Exception, match="source down"):
        store.load_all({"a": good, "b": broken}, "p")
    assert store.coverage("a", "p") is None and store.coverage("b", "p") is None


def test_rules_csv_round_trip(spark, sf_small, scratch):
    sheet = AuditInputs.from_dir(spark, sf_small).broadcast_config
    path = f"{scratch}/rules_csv"
    keep = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    sheet.coalesce(1).orderBy("rule_order").write.options(**keep).csv(path)
    back = load_review_rules(read_rules_csv(spark, path))
    assert sorted_rows(back) == sorted_rows(load_review_rules(sheet))
    no_order = f"{scratch}/rules_csv_no_order"
    sheet.orderBy("rule_order").drop("rule_order").coalesce(1).write.option("header", True).csv(no_order)
    derived = read_rules_csv(spark, no_order).orderBy("rule_order").select("gateway").collect()
    assert derived == sheet.orderBy("rule_order").select("gateway").collect()


def test_pivot_equals_long_report(spark, sf_small):
    long_rows = jobs.weekly_billing_report(spark, sf_small).collect()
    wide = jobs.histogram_pivot(spark, sf_small)
    buckets = sorted(int(c[4:]) for c in wide.columns if c.startswith("trx_"))
    assert buckets[0] == 0 and buckets == sorted({r.total_transactions for r in long_rows} | {0})
    want = {}
    for r in long_rows:
        want.setdefault(tuple(r[:12]), {})[r.total_transactions] = r.users
    got = {}
    for r in wide.collect():
        got[tuple(r[:12])] = {b: r[f"trx_{b}"] for b in buckets if r[f"trx_{b}"] or b == 0}
    assert got == {k: {b: v.get(b, 0) for b in v} | {0: v.get(0, 0)} for k, v in want.items()}
    fixed = jobs.histogram_pivot(spark, sf_small, buckets=buckets[:1])
    with pytest.raises(Exception):
        fixed.collect()
