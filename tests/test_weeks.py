"""Subscriptions kept as one row for all their weeks give the results of single weeks.

All rows are made up for the tests.
"""

import random
from datetime import date, datetime, timedelta

from chargewatch.config import WeekSpan
from chargewatch.operators import report, usage as usage_ops
from chargewatch.schemas import SERVICE_KEY, USAGE_KEYS

WEEKS = [date(2024, 1, 1) + timedelta(days=7 * i) for i in range(5)]
SUBS = ("country_code string, platform string, accountid string, msisdn string, rockman_id string, service_identifier2 string, "
        "first_week date, last_week date")
USAGE = ("week_start date, country_code string, rockman_id string, msisdn string, platform string, service_identifier2 string, "
         "total_transactions long")


def tables(spark):
    dice = random.Random(7)
    subs = []
    for i in range(60):
        first, last = sorted(dice.choices(WEEKS, k=2))
        subs.append((dice.choice(["MY", "BE"]), dice.choice(["sam", "mcb"]), str(i), dice.choice([None, *"12345"]),
                     dice.choice([None, None, "Unknown", "r1", "r2"]), dice.choice("kl"), first, last))
    usage = [(dice.choice(WEEKS), dice.choice(["MY", "BE"]), dice.choice(["Unknown", "r1"]), dice.choice("123"), dice.choice(["sam", "mcb"]),
              dice.choice("kl"), dice.randrange(1, 4)) for _ in range(40)]
    return spark.createDataFrame(subs, SUBS), spark.createDataFrame(usage, USAGE)


def test_usage_of_all_weeks_is_one_row_per_key(spark):
    key = ("MY", None, "1", "g", None, "s", None, "sam")
    times = [(datetime(2024, 1, day, 12), status) for day, status in ((1, "Delivered"), (7, None), (7, "Failed"), (15, "Delivered"), (29, None))]
    columns = ", ".join(f"{c} string" for c in USAGE_KEYS)
    attempts = spark.createDataFrame([(*key, *time, 1) for time in times], f"{columns}, timestamp timestamp_ntz, dnstatus string, tariff int")
    found = usage_ops.usage_per_user(attempts, WeekSpan(WEEKS[0], WEEKS[3]))
    assert [[tuple(week) for week in row["weeks"]] for row in found.collect()] == [[(WEEKS[0], 3, 1), (WEEKS[2], 1, 1)]]
    known = ("MY", "Unknown", "1", "g", None, "s", "Unknown", "sam")
    assert sorted(map(tuple, usage_ops.each_usage_week(found).collect())) == [(WEEKS[0], *known, 3, 1), (WEEKS[2], *known, 1, 1)]


def test_report_reads_its_services_once(spark):
    service = ["'MY' AS country_code", "'sam' AS platform", "'g' AS gateway", "'o' AS operator_code", "'s' AS service_identifier1",
               "CAST(id AS STRING) AS service_identifier2", "7 AS frequency"]
    services = spark.range(3).selectExpr("DATE'2024-01-01' AS week_start", *service, "5L AS active_users")
    key = (WEEKS[0], "MY", "sam", "g", "o", "s")
    histogram = spark.createDataFrame([(*key, "0", 7, 0, 4), (*key, "0", 7, 2, 1), (*key, "1", 7, 3, 5)],
                                      "week_start date, country_code string, platform string, gateway string, operator_code string, "
                                      "service_identifier1 string, service_identifier2 string, frequency int, total_transactions long, users long")
    found = report.bucket_histogram(histogram, services)
    rows = sorted(tuple(r) for r in found.select("service_identifier2", "total_transactions", "users").collect())
    assert rows == [("0", 0, 4), ("0", 2, 1), ("1", 0, 0), ("1", 3, 5), ("2", 0, 0)]
    assert set(SERVICE_KEY) < set(found.columns)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
