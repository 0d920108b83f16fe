"""Streams over files that arrive one by one end with the batch ingestion's tables."""

import os
import time

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from crowdspark.operators import analytics as A
from crowdspark.operators.ingest import ingest_pledges, ingest_refunds, ingest_updates, ingest_users
from crowdspark.plans.load import run_load
from crowdspark.sources.raw import read_raw
from crowdspark.streaming import streams as S
from crowdspark.streaming.sink import raw_stream


def _deliveries(spark, df, folder, pieces, reverse=False):
    """Write ``df`` as ``pieces`` files in _seq order (or reversed), each file older than the next."""
    os.makedirs(folder)
    bounds = df.approxQuantile("_seq", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col("_seq") >= edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("_seq") < edges[i + 1])
        tmp = os.path.join(folder, f"_tmp{i}")
        part.coalesce(1).write.parquet(tmp)
        (data,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        target = os.path.join(folder, f"delivery-{i:03d}.parquet")
        os.rename(os.path.join(tmp, data), target)
        stamp = time.time() - 1000 + (pieces - i if reverse else i) * 10
        os.utime(target, (stamp, stamp))


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory):
    return run_load(spark, small_dir, str(tmp_path_factory.mktemp("state")))


@pytest.mark.parametrize("reverse", [False, True])
def test_pledge_stream_equals_batch(spark, small_dir, loaded, scratch, reverse):
    p = loaded.platform("projects")
    pledges = read_raw(spark, small_dir, "pledges")
    incoming = os.path.join(scratch, "incoming")
    _deliveries(spark, pledges, incoming, 4, reverse)  # reversed, later rows hold keys until earlier ones come
    sink_dir = os.path.join(scratch, "sink")

    # Compacting after every second micro-batch: readers see one compaction plus newer batches.
    sink = S.pledge_stream(spark, raw_stream(spark, incoming, "pledges", "delivery-*.parquet"), p, sink_dir, 2)
    done = sink.log.completed()
    assert len([s for s in done if s.startswith("epoch-")]) == 4
    assert len([s for s in done if s.startswith("compact-")]) == 2
    whole = ingest_pledges(pledges, p.projects, p.rewards, p.backers)
    assert spark_rows(S.stored(sink, "backs")) == spark_rows(whole.tables["backs"])
    assert spark_rows(sink.read("rejected")) == spark_rows(whole.rejected.select(*sink.read("rejected").columns))
    assert (sink.read("replaced").count() > 0) == reverse

    # Running views agree with the batch questions over the same pledges.
    q = p.with_tables(backs=whole.tables["backs"])
    assert spark_rows(S.running_funding(sink, p.projects)) == spark_rows(A.project_funding(q))
    reached = A.goal_reached_on(whole.tables["backs"], p.projects).select("id", "reached_on", F.col("days").cast("int"))
    assert spark_rows(S.goal_reached(sink, p.projects)) == spark_rows(reached)

    # A restart from the saved progress writes nothing new.
    again = S.pledge_stream(spark, raw_stream(spark, incoming, "pledges", "delivery-*.parquet"), p, sink_dir, 2)
    assert spark_rows(S.stored(again, "backs")) == spark_rows(whole.tables["backs"])
    assert len([s for s in again.log.completed() if s.startswith("epoch-")]) == 4


def test_signup_stream_equals_batch(spark, small_dir, scratch):
    signups = read_raw(spark, small_dir, "signups")
    incoming = os.path.join(scratch, "incoming")
    _deliveries(spark, signups, incoming, 3)
    sink = S.signup_stream(spark, raw_stream(spark, incoming, "signups", "delivery-*.parquet"), os.path.join(scratch, "s"))
    whole = ingest_users(signups)
    for name in ("users", "backers", "creators"):
        assert spark_rows(sink.read(name)) == spark_rows(whole.tables[name])


def test_refund_request_stream_in_any_order(spark, small_dir, loaded, scratch):
    """The valid request with the largest _seq decides, even when later requests arrive first."""
    p = loaded.platform("pledges")
    requests = read_raw(spark, small_dir, "refund_requests")
    incoming = os.path.join(scratch, "incoming")
    _deliveries(spark, requests, incoming, 3, reverse=True)
    stream = raw_stream(spark, incoming, "refund_requests", "delivery-*.parquet")
    sink = S.refund_request_stream(spark, stream, p, os.path.join(scratch, "r"))
    want = loaded.platform("refund_requests").backs.select("email", "id", "request")
    assert spark_rows(S.requested_backs(sink, p.backs).select("email", "id", "request")) == spark_rows(want)


def test_refund_stream_in_any_order(spark, small_dir, loaded, scratch):
    """An earlier decision that comes late replaces the stored one, also where a late request forces a rejection."""
    p = loaded.platform("refund_requests")
    refunds = read_raw(spark, small_dir, "refunds")
    later = refunds.withColumns({"_seq": F.col("_seq") + 1_000_000, "accepted": ~F.col("accepted")})
    refunds = refunds.unionByName(later)  # every decision comes again, turned round
    incoming = os.path.join(scratch, "incoming")
    _deliveries(spark, refunds, incoming, 3, reverse=True)
    stream = raw_stream(spark, incoming, "refunds", "delivery-*.parquet")
    sink = S.refund_stream(spark, stream, p, os.path.join(scratch, "d"))
    whole = ingest_refunds(refunds, p.backs, p.projects, p.employees)
    assert spark_rows(S.stored(sink, "refunds")) == spark_rows(whole.tables["refunds"])
    assert spark_rows(sink.read("rejected")) == spark_rows(whole.rejected.select(*sink.read("rejected").columns))
    assert sink.read("replaced").count() > 0


def test_update_stream_keeps_one_per_instant(spark, small_dir, loaded, scratch):
    projects = loaded.platform().projects
    news = read_raw(spark, small_dir, "updates").withColumn("_seq", F.monotonically_increasing_id())
    incoming = os.path.join(scratch, "incoming")
    _deliveries(spark, news, incoming, 3)
    stream = raw_stream(spark, incoming, "updates", "delivery-*.parquet")
    sink = S.update_stream(spark, stream, projects, os.path.join(scratch, "u"))
    whole = ingest_updates(read_raw(spark, small_dir, "updates"), projects).tables["updates"]
    assert spark_rows(sink.read("updates").select("time", "id")) == spark_rows(whole.select("time", "id"))


def test_a_table_stored_as_a_folder_gives_the_batch_result(spark, small_dir, scratch):
    signups = read_raw(spark, small_dir, "signups")
    signups.repartition(5, "email").write.parquet(os.path.join(scratch, "signups.parquet"))
    sink = S.signup_stream(spark, raw_stream(spark, scratch, "signups"), os.path.join(scratch, "s"))
    whole = ingest_users(signups).tables["users"]
    assert sink.read("users").count() > 0
    assert sorted(sink.read("users").collect()) == sorted(whole.collect())
