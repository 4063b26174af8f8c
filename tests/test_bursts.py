"""Retry bursts across bucket edges, against a brute-force sessionizer.

The attempt rows are made up for the test.
"""

import random
from datetime import datetime, timedelta

from chargewatch.operators.attempts import retry_bursts
from tests.builders import table


def brute(rows, gap=timedelta(minutes=30)):
    by_key = {}
    for phone, t, dn in rows:
        by_key.setdefault(phone, []).append((t, dn))
    out = set()
    for phone, items in by_key.items():
        items.sort()
        start, end, n, d = None, None, 0, 0
        for t, dn in items:
            if start is not None and t - end > gap:
                out.add((phone, start, end, n, d))
                start, n, d = None, 0, 0
            if start is None:
                start = t
            end, n, d = t, n + 1, d + (dn == "Delivered")
        out.add((phone, start, end, n, d))
    return out


def test_bursts_match_brute_force(spark):
    rng = random.Random(7)
    base = datetime(2024, 3, 11)
    rows = []
    for phone in ("0601", "0602", "0603"):
        t = base
        for _ in range(300):
            t += timedelta(minutes=rng.choice([1, 5, 20, 29, 30, 31, 45, 90, 400]), seconds=rng.choice([0, 0, 1]))
            rows.append((phone, t, rng.choice(["Delivered", "Failed", None])))
    rows.append(("0601", rows[10][1], "Delivered"))  # an exact repeat of a timestamp
    df = table(spark, "charge_attempts", [
        {"trx_id": i, "country_code": "TH", "msisdn": p, "platform": "sam", "gateway": "GW1", "dnstatus": dn,
         "timestamp": t, "received_at": t} for i, (p, t, dn) in enumerate(rows)
    ])
    got = {(r.msisdn, r.burst_start, r.burst_end, r.attempts, r.delivered) for r in retry_bursts(df).collect()}
    assert got == brute(rows)


def test_chain_across_many_buckets(spark):
    base = datetime(2024, 3, 11, 0, 50)
    times = [base + timedelta(minutes=25 * i) for i in range(12)]      # one burst over five hours
    times.append(times[-1] + timedelta(minutes=30))                    # exactly 30 continues
    times.append(times[-1] + timedelta(minutes=30, seconds=1))         # a new burst
    df = table(spark, "charge_attempts", [
        {"trx_id": i, "country_code": "TH", "msisdn": "0601", "platform": "sam", "timestamp": t,
         "dnstatus": "Failed"} for i, t in enumerate(times)
    ])
    got = sorted((r.burst_start, r.burst_end, r.attempts, r.outcome) for r in retry_bursts(df).collect())
    assert got == [(times[0], times[12], 13, "not_delivered"), (times[13], times[13], 1, "not_delivered")]
