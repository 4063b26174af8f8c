"""Mistyped numbers and the causes behind subscribers without a charge.

All rows are made up for the tests.
"""

import random

from chargewatch.operators import causes
from chargewatch.schemas import SERVICE_KEY

USAGE = ("country_code string, rockman_id string, msisdn string, gateway string, operator_code string, service_identifier1 string, "
         "service_identifier2 string, platform string, total_transactions long")
ACTIVE = "country_code string, platform string, msisdn string, service_identifier2 string, rockman_id string"


def one_digit_off(typed: str, meant: str) -> str | None:
    """Tries every correction of one digit."""
    places = [i for i, c in enumerate(typed) if c in "0123456789"]
    if any(typed[:i] + d + typed[i + 1:] == meant for i in places for d in "0123456789" if d != typed[i]):
        return "wrong"
    if any(typed[:i] + typed[i + 1:] == meant for i in places):
        return "extra"
    return "missing" if any(typed[:i] + d + typed[i:] == meant for i in range(len(typed) + 1) for d in "0123456789") else None


def test_mistyped_numbers_match_trying_every_correction(spark):
    dice = random.Random(4)
    number = lambda: "".join(dice.choice("01+?") for _ in range(dice.randrange(5)))
    subs = [(dice.choice(["MY", "BE", "IQ"]), dice.choice(["sam", "mcb"]), dice.choice([None, number(), number()]), dice.choice("kl"),
             dice.choice([None, None, "r"])) for _ in range(30)]
    usage = [(dice.choice(["MY", "BE", "IQ"]), "u", number(), "g", "o", str(n), dice.choice("kl"), dice.choice(["sam", "mcb"]), n) for n in range(120)]
    usage += [("MY", "u", None, "g", "o", "n", "k", "sam", 1)]
    want = set()
    for u in usage:
        if u[2] is None or any(s[0] == u[0] and s[2] == u[2] for s in subs):
            continue
        for country, platform, phone, keyword, shared in subs:
            fits = country == u[0] and (country == "BE" or keyword == u[6]) and (country in ("BE", "IQ") or platform == u[7])
            if fits and shared is None and phone is not None and (error := one_digit_off(u[2], phone)):
                want.add((*u[:8], phone, error, u[8]))
    found = causes.miskeyed_msisdns(spark.createDataFrame(usage, USAGE), spark.createDataFrame(subs, ACTIVE)).collect()
    assert {e[9] for e in want} == {"wrong", "missing", "extra"}
    assert sorted(map(tuple, found)) == sorted(want)


def test_first_cause_counts(spark):
    service = ("GW", "op", "1", "k", 3)
    rows = [  # platform, phone, service id, tariff
        ("sam", "1", "none", 1), ("sam", "1", "ended", 1), ("sam", "1", "odd", 1), ("sam", "1", "open", 0), ("sam", "1", "open", None),
        ("sam", "1", "open", 1), ("sam", "+2", "open", 1), ("sam", "3", "open", 1), ("sam", None, "open", 1), ("mcb", "3", "none", -1)]
    subs = spark.createDataFrame([("MY", p, *service, m, s, t) for p, m, s, t in rows],
                                 "country_code string, platform string, gateway string, operator_code string, service_identifier1 string, "
                                 "service_identifier2 string, frequency int, msisdn string, serviceid string, tariff int")
    services = subs.select(*SERVICE_KEY).distinct().selectExpr("*", "'team' AS handled_by")
    picked = spark.createDataFrame([("MY", "ended", "op", "I"), ("MY", "odd", "op", None), ("MY", "open", "op", "A")],
                                   "country_code string, serviceid string, operator_code string, schedule_status string")
    phones = "country_code string, msisdn string"
    usage = spark.createDataFrame([("MY", "+1"), ("MY", "1"), ("BE", "3"), ("MY", None)], phones)
    earlier = spark.createDataFrame([("MY", "1"), ("MY", "2"), ("MY", "2")], phones)
    found = causes.zero_charge_causes(subs, services, picked, usage, earlier).collect()
    assert {(r["platform"], r["cause"]): r["subscribers"] for r in found} == {
        ("sam", "no_schedule"): 1, ("sam", "ended_schedule"): 2, ("sam", "free"): 2, ("sam", "other_key"): 1, ("sam", "stopped"): 1,
        ("sam", "never_tried"): 2, ("mcb", "never_tried"): 1}


def test_index_of_numbers_holds_hashes_only(spark):
    numbers = spark.createDataFrame([(1, "MY", "0123")], "number long, country_code string, msisdn string")
    index = causes._index(numbers, "number", ["country_code"], causes._digits_left_out("msisdn", "missing", "extra"))
    assert [kind for _, kind in index.dtypes] == ["bigint", "bigint"] and index.count() == 9
