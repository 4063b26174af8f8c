"""Attempt files that land late, again, or broken.  All lines are made up for the test."""

import pytest
from pyspark.errors import StreamingQueryException

from chargewatch.schemas import ATTEMPT_LANDING, CHARGE_ATTEMPTS
from chargewatch.sinks import batches
from chargewatch.streaming.landing import LandedAttempts, landed_attempts, typed_lines
from tests.builders import ts

GOOD = dict(trx_id="1", country_code="MY", msisdn="601", platform="sam", timestamp="2024-04-01 10:00:00", tariff="1.5")


def line(line_id, file, landed, **changes):
    values = dict(line_id=line_id, file_name=file, landed_at=ts(landed)) | {f.name: "" for f in CHARGE_ATTEMPTS if f.name != "received_at"} | GOOD | changes
    return tuple(values[name] for name in ATTEMPT_LANDING.fieldNames())


def test_later_deliveries_replace_earlier_ones_in_any_order(spark, scratch, monkeypatch):
    deliveries = [
        [line(1, "b", "2024-04-03"), line(2, "b", "2024-04-03", tariff="2")],
        [line(3, "a", "2024-04-01"), line(4, "a", "2024-04-01")],
        [line(5, "b", "2024-04-02", tariff="9")],
        [line(6, "a", "2024-04-05", trx_id="n/a")],
        [line(7, "c", "2024-04-05", timestamp="2031-04-04T10:00:00"), line(8, "c", "2024-04-05")],
    ]
    landed = LandedAttempts(spark, f"{scratch}/landed")

    def deliver(i):
        spark.createDataFrame(deliveries[i], ATTEMPT_LANDING).coalesce(1).write.parquet(f"{scratch}/files/{i}")

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped between write and commit")

    for i in range(3):
        deliver(i)
    landed.land(f"{scratch}/files/*/*.parquet", max_files=1)
    assert sorted(r["line_id"] for r in landed.attempts().collect()) == [1, 2, 3, 4]
    deliver(3)
    deliver(4)
    with monkeypatch.context() as patch:
        patch.setattr(batches.VersionedFolder, "commit", stopped)
        with pytest.raises(StreamingQueryException):
            landed.land(f"{scratch}/files/*/*.parquet", max_files=1)
    for _ in range(2):
        landed.land(f"{scratch}/files/*/*.parquet", max_files=1)
    # The last delivery of file a has no readable line, so none of its attempts is left.
    assert sorted(r["line_id"] for r in landed.attempts().collect()) == [1, 2, 7, 8]
    assert [(r["line_id"], r["reason"]) for r in landed.unreadable().collect()] == [(6, "trx_id")]
    every = spark.createDataFrame(sum(deliveries, []), ATTEMPT_LANDING)
    assert sorted(landed_attempts(every).collect()) == sorted(landed.attempts().collect())


@pytest.mark.parametrize("changes, reason", [
    ({}, None), ({"tariff": "-0.1234"}, None), ({"timestamp": "2024-02-29T00:00:00"}, None), ({"tariff": "12345678901234.5"}, None),
    ({"trx_id": "5d"}, "trx_id"), ({"trx_id": "1" * 19}, "trx_id"), ({"trx_id": "1\n"}, "trx_id"), ({"trx_id": "١"}, "trx_id"),
    ({"timestamp": "2024-02-30 10:00:00"}, "timestamp"), ({"timestamp": "2024-04-01"}, "timestamp"), ({"timestamp": "2024-04-01 24:00:00"}, "timestamp"),
    ({"tariff": "1,50"}, "tariff"), ({"tariff": "1e3"}, "tariff"), ({"tariff": "1."}, "tariff"), ({"tariff": ""}, "tariff"),
    ({"msisdn": ""}, "msisdn"), ({"platform": "SAM"}, "platform"), ({"platform": ""}, "platform"),
])
def test_lines_are_read_strictly(spark, changes, reason):
    found = typed_lines(spark.createDataFrame([line(1, "a", "2024-04-01", **changes)], ATTEMPT_LANDING)).first()
    assert found["reason"] == reason
