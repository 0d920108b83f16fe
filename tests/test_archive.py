"""The archive and the live tables together hold exactly what was stored."""

from collections import Counter

from crowdspark.operators.audit import integrity_report
from crowdspark.plans import jobs
from crowdspark.plans.archive import read_archive
from crowdspark.schema import PLATFORM
from crowdspark.sources.store import read_saved_platform


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_nothing_is_lost_or_doubled_over_several_runs(spark, small_dir, scratch):
    before, moved = jobs.state(spark, small_dir), []
    for today in ("2024-09-01", "2025-07-01", "2025-07-01"):
        report = jobs.archive_closed_projects(spark, small_dir, today=today, folder=scratch)
        moved.append(report.filter("archived").count())
    assert moved[0] and moved[1] and not moved[2]
    live, archive = read_saved_platform(spark, scratch), read_archive(spark, scratch)
    for name in PLATFORM:
        old = rows(archive[name]) if name in archive else Counter()
        assert rows(live[name]) + old == rows(before[name]), name
    counts = integrity_report(live).drop("table_name", "rows").collect()
    assert not any(sum(r) for r in counts)
