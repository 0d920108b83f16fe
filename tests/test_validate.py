"""Repeated keys and broken references are found without shuffling the tables that hold them."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from crowdspark.operators import ingest, validate
from crowdspark.operators.audit import _suspicions, integrity_report
from crowdspark.operators.ingest import check_refund_requests
from crowdspark.operators.maintenance import cascade_email_rename
from crowdspark.operators.validate import mark_repeats, with_row_id
from crowdspark.sources.store import empty_platform


@contextmanager
def large_tables(spark):
    """Spark plans joins as for tables too large to broadcast by their estimated size."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_leave_the_batch_unshuffled(spark):
    rows = [("a", 1, 5), ("a", 1, 3), ("a", 2, 1), (None, 1, 2), (None, 1, 4), ("b", 1, 3), ("a", 1, 3)]
    raw = spark.createDataFrame(rows, "email string, id long, _seq long").coalesce(1)
    with large_tables(spark):
        marked = mark_repeats(with_row_id(raw).withColumn("reason", F.lit(None).cast("string")), ["email", "id"], ["_seq"])
        assert "SortMergeJoin" not in plan(marked)
        found = [(r.email, r.id, r._seq, r.reason) for r in marked.orderBy("_row").collect()]
    lost = [0, 6]  # a null key equals no other
    assert found == [(*row, "duplicate_key" if i in lost else None) for i, row in enumerate(rows)]


def test_many_stored_keys_leave_the_batch_unshuffled(spark, monkeypatch):
    monkeypatch.setattr(validate, "SHARED", 2)
    raw = spark.createDataFrame([("a", 1, 1), ("b", 1, 2), ("c", 1, 3), ("d", 1, 4), ("d", 1, 5), ("e", 1, 6)], "email string, id int, _seq long")
    stored = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("c", 2), ("f", 1), (None, 1)], "email string, id long")
    with large_tables(spark):
        judged = with_row_id(raw).withColumn("reason", F.lit(None).cast("string"))
        marked = mark_repeats(judged, ["email", "id"], ["_seq"], stored)
        assert "SortMergeJoin" not in plan(marked)
        assert {r._seq for r in marked.collect() if r.reason == "duplicate_key"} == {1, 2, 3, 5}


def test_checks_of_projects_and_backers_leave_the_pledges_unshuffled(spark, monkeypatch):
    projects = spark.sql("SELECT 1L AS id, DATE'2024-01-01' AS created, DATE'2024-03-01' AS deadline")
    rewards = spark.sql("SELECT 1L AS id, 't' AS name, 5BD AS min_amt")
    backers = spark.sql("SELECT email FROM VALUES ('a'), ('b') AS t(email)")
    pledges = spark.sql(
        "SELECT email, 't' AS name, id, DATE'2024-02-01' AS backing, DATE(NULL) AS request, amount, _seq "
        "FROM VALUES ('a', 1L, 5BD, 1L), ('b', 1L, 4BD, 2L), ('c', 1L, 9BD, 3L), ('c', 1L, 9BD, 4L), (NULL, 1L, 9BD, 5L), ('a', 2L, 9BD, 6L) "
        "AS t(email, id, amount, _seq)"
    )
    judged = []
    monkeypatch.setattr(ingest, "mark_repeats", lambda df, *_: judged.append(df) or df)
    with large_tables(spark):
        rows = ingest.ingest_pledges(pledges, projects, rewards, backers).rows.collect()
        assert "SortMergeJoin" not in plan(judged[0])
    reasons = [None, "reward_amount", "foreign_key", "foreign_key", "not_null", "backing_window"]
    assert {r._seq: r.reason for r in rows} == dict(enumerate(reasons, 1))


def test_requests_leave_the_pledges_unshuffled(spark):
    backs = spark.createDataFrame([("a", 1, 50), ("b", 1, 60), ("b", 2, 5)], "email string, id long, amount int")
    backs = backs.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    projects = spark.sql("SELECT id, 100BD AS goal, DATE'2024-01-01' AS deadline FROM VALUES (1L), (2L) AS t(id)")
    asked = spark.sql("SELECT *, DATE'2024-02-01' AS request FROM VALUES ('a', 1L, 1L), ('b', 2L, 2L), ('c', 1L, 3L) AS t(email, id, _seq)")
    with large_tables(spark):
        judged = check_refund_requests(asked, backs, projects)
        assert "BroadcastHashJoin" in plan(judged)
        assert {r.email: r.reason for r in judged.collect()} == {"a": None, "b": "refund_rule", "c": "refund_rule"}


def test_audit_shuffles_keys_only_of_broken_tables(spark):
    p = empty_platform(spark)
    employees = spark.sql("SELECT id, 'n' AS name, 1BD AS salary FROM VALUES (1L), (2L), (2L), (NULL) AS t(id)")
    types = spark.sql("SELECT * FROM VALUES ('x', 1L), ('y', 9L), ('z', 2L) AS t(name, id)")
    p = p.with_tables(employees=employees, project_types=types)
    assert _suspicions(p) == {("employees", "key"), ("project_types", "reference")}
    report = integrity_report(p).collect()
    found = {r.table_name: (r.rows, r.key_violations, r.reference_violations, r.null_violations) for r in report}
    assert found.pop("employees") == (4, 3, 0, 1)
    assert found.pop("project_types") == (3, 0, 1, 0)
    assert set(found.values()) == {(0, 0, 0, 0)}


def test_renames_leave_the_users_unshuffled(spark):
    users = spark.sql("SELECT email, 'n' AS name, '1' AS cc1, '2' AS cc2 FROM VALUES ('Anna'), ('Bo'), ('bo') AS t(email)")
    with large_tables(spark):
        after, _ = cascade_email_rename(empty_platform(spark).with_tables(users=users))
        assert "SortMergeJoin" not in plan(after.users)
        assert sorted(r.email for r in after.users.collect()) == ["Bo", "anna", "bo"]
