"""Streaming jobs over a landing folder whose files arrive in any order.

The streams run, more files land, one run stops before its commit, and the
streams start again from their checkpoints; the tables must equal one batch
computation over all rows.
"""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chargewatch.sinks import batches
from chargewatch.sinks.batches import BatchTable
from chargewatch.sources.tables import AuditInputs
from chargewatch.streaming import attempts as feed
from tests.builders import table, ts


def sorted_rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_streams_lose_and_repeat_nothing(spark, sf_small, scratch, monkeypatch):
    attempts = AuditInputs.from_dir(spark, sf_small).charge_attempts
    # One attempt dated far ahead lands first, the oldest arrivals last.
    ahead = attempts.where("timestamp IS NOT NULL AND tariff > 0").limit(1).withColumn(
        "timestamp", F.lit("2031-01-06 10:00:00").cast("timestamp_ntz"))
    attempts = attempts.unionByName(ahead)
    landing = os.path.join(scratch, "landing")

    def land(name, rows):
        rows.coalesce(1).write.parquet(f"{landing}/{name}")

    late = F.col("received_at") >= F.lit("2024-02-15").cast("timestamp_ntz")
    land("0", ahead)
    land("1", AuditInputs.from_dir(spark, sf_small).charge_attempts.where(late))
    monkeypatch.setattr(batches, "FOLD_AFTER", 2)

    def stream():
        return feed.attempts_stream(spark, f"{landing}/*/*.parquet", max_files_per_trigger=1)

    tables = {
        name: BatchTable(spark, f"{scratch}/{name}/table", schema, fold) for name, schema, fold in (
            ("weekly", feed.weekly_usage(attempts).schema, feed.add_up(feed.WEEKLY_KEYS)),
            ("hourly", feed.hourly_volume(attempts).schema, feed.add_up(feed.HOURLY_KEYS)),
        )
    }
    tables["distinct"] = feed.distinct_attempts_table(spark, f"{scratch}/distinct/table")
    prepare = {"weekly": feed.weekly_usage, "hourly": feed.hourly_volume,
               "distinct": lambda batch: feed.unseen_attempts(batch, tables["distinct"])}

    def run():
        for name, table in tables.items():
            feed.run_available(stream(), table, f"{scratch}/{name}/checkpoint", prepare[name])

    run()
    land("2", AuditInputs.from_dir(spark, sf_small).charge_attempts.where(~late | F.col("received_at").isNull()))

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(batches.VersionedFolder, "commit", stopped)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    run()
    assert sorted_rows(tables["weekly"].read()) == sorted_rows(feed.weekly_usage(attempts))
    assert sorted_rows(tables["hourly"].read()) == sorted_rows(feed.hourly_volume(attempts))
    assert sorted_rows(tables["distinct"].read().drop(feed.ARRIVED_ON)) == sorted_rows(attempts.distinct())
    # A batch is compared only with what is stored of its own arrival dates.
    day = attempts.where(F.to_date("received_at") == F.lit("2024-02-20").cast("date"))
    files = feed.unseen_attempts(day, tables["distinct"]).inputFiles()
    stored = [file for file in files if "/distinct/table/" in file]
    assert stored and all("arrived_on=2024-02-20" in file for file in stored)


def test_new_attempts_are_shuffled_once(spark, scratch):
    # Attempts made up for the test.
    attempts = table(spark, "charge_attempts", [dict(trx_id=i % 3, received_at=ts("2024-02-20")) for i in range(6)])
    stored = feed.distinct_attempts_table(spark, scratch)
    stored.add(feed.unseen_attempts(attempts.where("trx_id = 1"), stored), 0)
    new = feed.unseen_attempts(attempts, stored)
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    stored.add(new, 1)
    assert sorted(r["trx_id"] for r in stored.read().collect()) == [0, 1, 2]
