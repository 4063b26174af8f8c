"""A hand-worked week for country TH: the report, the summary and the
collapsed variant, with every bucket derived by hand.

Week [2024-01-08, 2024-01-15).  Accounts: 1 fans out over two gateways,
2 is never charged, 3 left exactly at the end (kept), 4 left mid-week,
5 joined exactly at the start (both dropped), 6 links by id, 7's id misses
and is not retried by phone, 8 is in a muted service, 9 has no gateway.
"""

from datetime import date

import pytest

from chargewatch.config import WeekSpan
from chargewatch.operators import report as report_ops
from chargewatch.plans.audit import Audit, one_week
from tests.builders import inputs, money, ts

WEEK = WeekSpan.single(date(2024, 1, 8))


def sam(acct, phone, status, created, updated, group, op, service):
    # SAM times are local +08:00.
    return {"accountid": acct, "country_code": "TH", "createdbyyamato": 0, "mphone": phone, "status": status,
            "createdate": ts(created), "updatedate": ts(updated), "servicegroup": group, "moperator": op,
            "serviceid": service, "shortcode": "4001"}


@pytest.fixture(scope="module")
def audit(spark):
    data = inputs(
        spark,
        sam_account=[
            sam(1, "0601", "A", "2024-01-01 08:00", "2024-01-01 08:00", "TH_GW1", "OP1", 10),
            sam(2, "0602", "A", "2024-01-01 08:00", "2024-01-01 08:00", "TH_GW1", "OP1", 10),
            sam(3, "0603", "I", "2024-01-01 08:00", "2024-01-15 08:00", "TH_GW1", "OP1", 10),
            sam(4, "0604", "I", "2024-01-01 08:00", "2024-01-14 08:00", "TH_GW1", "OP1", 10),
            sam(5, "0605", "A", "2024-01-08 08:00", "2024-01-08 08:00", "TH_GW1", "OP1", 10),
            sam(8, "0608", "A", "2024-01-01 08:00", "2024-01-01 08:00", "TH_GW1", "OP2", 11),
            sam(9, "0609", "A", "2024-01-01 08:00", "2024-01-01 08:00", None, "OP1", 10),
        ],
        sam_service=[
            {"serviceid": 10, "country_code": "TH", "smskeyword": "GAME"},
            {"serviceid": 11, "country_code": "TH", "smskeyword": "NEWS"},
        ],
        sam_sub_schedule=[
            {"scheduleid": 1, "country_code": "TH", "servicegroup": "TH_GW1", "serviceid": 10, "price": money(1),
             "frequency": "1,3,5", "status": "A", "telco": "OP1,OP2", "updatedate": ts("2023-01-01")},
            {"scheduleid": 2, "country_code": "TH", "servicegroup": "TH_GW1", "serviceid": 10, "price": money(2),
             "frequency": "1", "status": "I", "telco": "OP1", "updatedate": ts("2023-06-01")},
            {"scheduleid": 3, "country_code": "TH", "servicegroup": "TH_GW1", "serviceid": 10, "price": money(3),
             "frequency": "2,4", "status": "A", "telco": "OP2", "updatedate": ts("2023-03-01")},
        ],
        mcb_subscription=[
            {"subscription_id": 6, "msisdn": "0606", "status": "active", "create_date_time": ts("2024-01-01"),
             "update_date_time": ts("2024-01-01"), "gateway_id": 2, "operator_id": 2, "product_distribution_id": 1,
             "rockman_id": "r6"},
            {"subscription_id": 7, "msisdn": "0607", "status": "active", "create_date_time": ts("2024-01-01"),
             "update_date_time": ts("2024-01-01"), "gateway_id": 2, "operator_id": 2, "product_distribution_id": 1,
             "rockman_id": "r7"},
        ],
        mcb_gateway=[{"id": 2, "code": "gw2"}],
        mcb_operator=[{"id": 2, "fqn": "OP2", "country_id": 1}],
        mcb_country=[{"id": 1, "code": "TH"}],
        mcb_product_distribution=[{"id": 1, "product_id": 1, "product_identifier_1": "P1"}],
        charge_attempts=[
            {"trx_id": i, "country_code": "TH", "rockman_id": rid, "msisdn": phone, "gateway": gw,
             "operator_code": op, "service_identifier1": s1, "service_identifier2": s2, "platform": plat,
             "dnstatus": dn, "timestamp": ts(t), "tariff": money(tariff), "received_at": ts(t)}
            for i, (rid, phone, gw, op, s1, s2, plat, t, tariff, dn) in enumerate([
                (None, "0601", "GW1", "OP1", "4001", "GAME", "sam", "2024-01-08", 1, "Delivered"),
                (None, "0601", "GW1", "OP1", "4001", "GAME", "sam", "2024-01-10", 1, "Failed"),
                (None, "0601", "GW9", "OP1", "4001", "GAME", "sam", "2024-01-11", 1, "Delivered"),
                (None, "0602", "GW1", "OP1", "4001", "GAME", "sam", "2024-01-15", 1, "Delivered"),
                (None, "0602", "GW1", "OP1", "4001", "GAME", "sam", "2024-01-09", 0, "Delivered"),
                (None, "0603", "GW1", "OP1", "4001", "GAME", "sam", "2024-01-09", 1, "Delivered"),
                ("r6", "0699", "GW2", "OP2", "P1", None, "mcb", "2024-01-09", 1, "Delivered"),
                (None, "0607", "GW2", "OP2", "P1", None, "mcb", "2024-01-09", 1, "Delivered"),
            ])
        ],
        broadcast_config=[
            {"rule_order": 1, "country_code": "TH", "handled_by": "team_a",
             "minimum_expected_transactions": "0", "maximum_expected_transactions": "9"},
            {"rule_order": 2, "country_code": "TH", "gateway": "GW1", "operator_code": "OP1",
             "service_identifier1": "4001", "handled_by": "team_b",
             "minimum_expected_transactions": "1", "maximum_expected_transactions": "3"},
            {"rule_order": 3, "country_code": "TH", "service_identifier2": "GAME", "handled_by": "team_c",
             "minimum_expected_transactions": "2", "maximum_expected_transactions": "3"},
            {"rule_order": 4, "country_code": "TH", "service_identifier2": "GAME", "handled_by": "team_d",
             "minimum_expected_transactions": "5", "maximum_expected_transactions": "5"},
            {"rule_order": 5, "country_code": "TH", "service_identifier2": "NEWS", "handled_by": "team_e",
             "minimum_expected_transactions": "-1", "maximum_expected_transactions": "-1"},
        ],
    )
    return Audit(data, WEEK)


def buckets(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.platform, r.gateway, r.operator_code, r.service_identifier1, r.service_identifier2,
                        r.frequency), {})[r.total_transactions] = r.users
    return out


def test_report(audit):
    rep = one_week(audit.report)
    assert buckets(rep) == {
        ("mcb", "GW2", "OP2", "P1", "Unknown", -1): {0: 1, 1: 1},
        ("sam", "GW1", "OP1", "4001", "GAME", 3): {0: 1, 1: 2, 2: 1},
    }
    attrs = {(r.platform, r.handled_by, r.minimum_expected_transactions, r.maximum_expected_transactions,
              r.active_users) for r in rep.collect()}
    assert attrs == {("mcb", "?", "?", "?", 2), ("sam", "team_c", "2", "3", 3)}


def test_collapsed_report(audit):
    got = buckets(one_week(audit.collapsed_report))
    assert got[("sam", "GW1", "OP1", "4001", "GAME", 3)] == {0: 1, 1: 1, 3: 1}
    assert got[("mcb", "GW2", "OP2", "P1", "Unknown", -1)] == {0: 1, 1: 1}


def test_summary(audit):
    rows = {(r.platform, r.active_users, r.total_transactions, r.matched_transactions)
            for r in one_week(audit.summary).collect()}
    assert rows == {("mcb", 2, 2, 1), ("sam", 5, 4, 4)}


def test_workbook_view(audit):
    view = report_ops.workbook_view(one_week(audit.report), audit.rule_attributes)
    rows = {(r.platform, r.active_users, r.users_without, r.users_with) for r in view.collect()}
    # users_with is the bucket sum (3), not active minus never charged (2).
    assert rows == {("mcb", 2, 1, 1), ("sam", 3, 1, 3)}


def test_decoy_rules_never_win(audit):
    handlers = {r.handled_by for r in one_week(audit.services).collect()}
    assert not handlers & {"team_a", "team_b", "team_d"}


def test_schedule_pick(audit):
    picked = {(r.operator_code, r.scheduleid) for r in audit.picked_schedules.collect()}
    assert picked == {("OP1", 1), ("OP2", 3)}
