"""Approximate and learned results against exact brute-force answers."""

import collections
import math
from datetime import date

import duckdb
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from chargewatch.plans import jobs


def test_distinct_payers_within_three_percent(spark, sf_medium):
    got = {(r.country_code, r.week_start): r.payers for r in jobs.approx_distinct_payers(spark, sf_medium).collect()}
    exact = dict(((c, w), n) for c, w, n in duckdb.sql(
        f"SELECT country_code, CAST(date_trunc('week', timestamp) AS DATE), count(DISTINCT msisdn) "
        f"FROM '{sf_medium}/charge_attempts.parquet' WHERE dnstatus = 'Delivered' AND tariff > 0 "
        f"AND timestamp IS NOT NULL AND msisdn IS NOT NULL GROUP BY ALL").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.03 * exact[k] for k in exact)


def test_attempt_quantiles_within_rank_tolerance(spark, sf_small):
    q = {tuple(r[:7]): r for r in jobs.approx_attempt_quantiles(spark, sf_small).collect()}
    members = collections.defaultdict(list)
    report_keys = {tuple(r[:7]) for r in jobs.weekly_billing_report(spark, sf_small).collect()}
    for r in jobs.linked_subscriptions(spark, sf_small).collect():
        key = (r.country_code, r.platform, r.gateway, r.operator_code, r.service_identifier1,
               r.service_identifier2, r.frequency)
        if key in report_keys:
            members[key].append(r.total_transactions)
    assert q.keys() == report_keys
    for key, values in members.items():
        values.sort()
        n = len(values)
        assert q[key].members == n
        for p, got in ((0.5, q[key].p50), (0.95, q[key].p95)):
            rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - rank) for r in ranks) <= max(1, 0.01 * n)


def test_forecast_beats_last_week(spark, sf_medium):
    f = jobs.attempt_volume_forecast(spark, sf_medium).collect()
    last = dict(((c, g), n) for c, g, n in duckdb.sql(
        f"SELECT country_code, gateway, count(*) FROM '{sf_medium}/charge_attempts.parquet' "
        f"WHERE dnstatus = 'Delivered' AND tariff > 0 AND timestamp >= TIMESTAMP '2024-03-18' "
        f"AND timestamp < TIMESTAMP '2024-03-25' GROUP BY ALL").fetchall())
    week = dict(((c, g), n) for c, g, n in duckdb.sql(
        f"SELECT country_code, gateway, count(*) FROM '{sf_medium}/charge_attempts.parquet' "
        f"WHERE dnstatus = 'Delivered' AND tariff > 0 AND timestamp >= TIMESTAMP '2024-03-25' "
        f"AND timestamp < TIMESTAMP '2024-04-01' GROUP BY ALL").fetchall())
    assert any(r.gateway is None and r.actual for r in f)
    assert all(r.actual == week.get((r.country_code, r.gateway), 0) for r in f)
    model = sum(abs(r.forecast - r.actual) for r in f)
    naive = sum(abs(last.get((r.country_code, r.gateway), 0) - r.actual) for r in f)
    assert all(r.forecast >= 0 for r in f)
    assert model <= naive


def test_risk_model_auc(spark, sf_medium):
    scored = jobs.zero_charge_risk_model(spark, sf_medium)
    active = jobs.active_subscriptions(spark, sf_medium, as_of=date(2024, 4, 1))
    assert scored.count() == active.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_zero", labelCol="zero").evaluate(
        scored.withColumn("zero", F.col("zero").cast("double"))
    )
    assert auc >= 0.70


def test_identity_clusters_match_union_find(spark, odd_dir):
    got = {r.node: (r.cluster, r.cluster_size) for r in jobs.msisdn_identity_clusters(spark, odd_dir).collect()}
    rows = duckdb.sql(
        f"SELECT msisdn, rockman_id FROM '{odd_dir}/mcb_subscription.parquet' UNION ALL "
        f"SELECT msisdn, rockman_id FROM '{odd_dir}/charge_attempts.parquet'").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, rid in rows:
        if not m or rid in (None, "", "Unknown"):
            continue
        a, b = "m:" + m, "r:" + rid
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = collections.defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    want = {n: (min(v), len(v)) for v in comps.values() for n in v}
    assert got == want
