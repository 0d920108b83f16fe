"""The platform load and its questions as plain SQL over the raw tables.

These statements state what the Spark jobs compute, one row-at-a-time rule
per CASE branch, and serve as an independent cross-check: the tests run them
in DuckDB with each raw table registered as a view under its own name and
compare the results with the jobs.  They favour clarity over speed and are
meant for small inputs.

``STATE`` is a chain of common table expressions: for every raw batch a
``*_v`` relation with each row's ``reason``, and ``st_*`` relations with the
eleven platform tables.  ``with_state(sql)`` prefixes a query with it.
"""

from __future__ import annotations

from crowdspark.schema import PLATFORM

STATE = """
e_c AS (
  SELECT *, CASE WHEN id IS NULL OR name IS NULL OR salary IS NULL THEN 'not_null'
                 WHEN salary <= 0 THEN 'check' END AS r0
  FROM employees),
e_v AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN row_number() OVER (PARTITION BY id, r0 IS NULL ORDER BY id, name, salary) > 1
                 THEN 'duplicate_key' END AS reason
  FROM e_c),
st_employees AS (SELECT id, name, salary FROM e_v WHERE reason IS NULL),
t_c AS (
  SELECT t.*, CASE WHEN t.name IS NULL OR t.id IS NULL THEN 'not_null'
                   WHEN NOT EXISTS (SELECT 1 FROM st_employees e WHERE e.id = t.id) THEN 'foreign_key' END AS r0
  FROM project_types t),
t_v AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN row_number() OVER (PARTITION BY name, r0 IS NULL ORDER BY name, id) > 1
                 THEN 'duplicate_key' END AS reason
  FROM t_c),
st_project_types AS (SELECT name, id FROM t_v WHERE reason IS NULL),
s_c AS (
  SELECT *, CASE
      WHEN email IS NULL OR name IS NULL OR cc1 IS NULL
        OR (kind IN ('BACKER', 'BOTH') AND (street IS NULL OR num IS NULL OR zip IS NULL OR country IS NULL))
        OR (kind IN ('CREATOR', 'BOTH') AND country IS NULL) THEN 'not_null'
      WHEN cc1 = cc2 THEN 'check'
      WHEN kind IS NULL OR kind NOT IN ('BACKER', 'CREATOR', 'BOTH') THEN 'role' END AS r0
  FROM signups),
s_v AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN row_number() OVER (PARTITION BY email, r0 IS NULL ORDER BY _seq) > 1
                 THEN 'duplicate_key' END AS reason
  FROM s_c),
st_users AS (SELECT email, name, cc1, cc2 FROM s_v WHERE reason IS NULL),
st_backers AS (SELECT email, street, num, zip, country FROM s_v WHERE reason IS NULL AND kind IN ('BACKER', 'BOTH')),
st_creators AS (SELECT email, country FROM s_v WHERE reason IS NULL AND kind IN ('CREATOR', 'BOTH')),
v_c AS (
  SELECT v.*, CASE
      WHEN v.email IS NULL OR v.id IS NULL OR v.verified IS NULL THEN 'not_null'
      WHEN NOT EXISTS (SELECT 1 FROM st_users u WHERE u.email = v.email)
        OR NOT EXISTS (SELECT 1 FROM st_employees e WHERE e.id = v.id) THEN 'foreign_key' END AS r0
  FROM verifies v),
v_v AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN row_number() OVER (PARTITION BY email, r0 IS NULL ORDER BY _seq) > 1
                 THEN 'duplicate_key' END AS reason
  FROM v_c),
st_verifies AS (SELECT email, id, verified FROM v_v WHERE reason IS NULL),
p_c AS (
  SELECT p.*, CASE
      WHEN p.id IS NULL OR p.email IS NULL OR p.ptype IS NULL OR p.created IS NULL OR p.name IS NULL
        OR p.deadline IS NULL OR p.goal IS NULL THEN 'not_null'
      WHEN p.deadline < p.created OR p.goal <= 0 THEN 'check'
      WHEN NOT EXISTS (SELECT 1 FROM st_creators c WHERE c.email = p.email)
        OR NOT EXISTS (SELECT 1 FROM st_project_types t WHERE t.name = p.ptype) THEN 'foreign_key'
      WHEN len(list_filter(range(1, len(p.names) + 1),
                           lambda i: p.names[i] IS NULL OR p.amounts[i] IS NULL)) > 0 THEN 'reward_not_null'
      WHEN len(list_filter(range(1, len(p.names) + 1), lambda i: p.amounts[i] <= 0)) > 0 THEN 'reward_check'
      WHEN len(list_distinct(p.names)) < len(p.names) THEN 'reward_duplicate'
      WHEN p.names IS NULL OR len(p.names) = 0 THEN 'no_reward' END AS r0
  FROM projects p),
p_v AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN row_number() OVER (PARTITION BY id, r0 IS NULL ORDER BY _seq) > 1
                 THEN 'duplicate_key' END AS reason
  FROM p_c),
st_projects_in AS (SELECT * FROM p_v WHERE reason IS NULL),
st_projects AS (SELECT id, email, ptype, created, name, deadline, goal FROM st_projects_in),
st_rewards AS (
  SELECT p.names[t.i] AS name, p.id, p.amounts[t.i] AS min_amt
  FROM st_projects_in p, unnest(range(1, len(p.names) + 1)) AS t(i)),
g_c AS (
  SELECT g.*, CASE
      WHEN p.id IS NULL OR g.backing IS NULL OR g.backing < p.created OR g.backing > p.deadline THEN 'backing_window'
      WHEN r.min_amt IS NULL OR g.amount IS NULL OR g.amount < r.min_amt THEN 'reward_amount'
      WHEN g.email IS NULL OR g.name IS NULL THEN 'not_null'
      WHEN g.amount <= 0 THEN 'check'
      WHEN b.email IS NULL THEN 'foreign_key' END AS r0
  FROM pledges g
  LEFT JOIN st_projects p ON p.id = g.id
  LEFT JOIN st_rewards r ON r.name = g.name AND r.id = g.id
  LEFT JOIN st_backers b ON b.email = g.email),
g_v AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN row_number() OVER (PARTITION BY email, id, r0 IS NULL ORDER BY _seq) > 1
                 THEN 'duplicate_key' END AS reason
  FROM g_c),
backs_loaded AS (SELECT email, name, id, backing, request, amount FROM g_v WHERE reason IS NULL),
funding_loaded AS (SELECT id, sum(amount) AS total FROM backs_loaded GROUP BY id),
q_v AS (
  SELECT q.*, CASE WHEN b.email IS NOT NULL AND f.total >= p.goal AND q.request > p.deadline
                   THEN NULL ELSE 'refund_rule' END AS reason
  FROM refund_requests q
  LEFT JOIN backs_loaded b ON b.email = q.email AND b.id = q.id
  LEFT JOIN funding_loaded f ON f.id = q.id
  LEFT JOIN st_projects p ON p.id = q.id),
q_new AS (SELECT email, id, arg_max(request, _seq) AS request FROM q_v WHERE reason IS NULL GROUP BY email, id),
st_backs AS (
  SELECT b.email, b.name, b.id, b.backing, coalesce(n.request, b.request) AS request, b.amount
  FROM backs_loaded b LEFT JOIN q_new n ON n.email = b.email AND n.id = b.id),
f_c AS (
  SELECT f.*, CASE WHEN b.request > p.deadline + 90 THEN false ELSE f.accepted END AS acc,
    CASE
      WHEN b.request IS NULL OR f.date IS NULL OR f.date < b.request THEN 'refund_rule'
      WHEN f.eid IS NULL OR (CASE WHEN b.request > p.deadline + 90 THEN false ELSE f.accepted END) IS NULL
        THEN 'not_null'
      WHEN NOT EXISTS (SELECT 1 FROM st_employees e WHERE e.id = f.eid) THEN 'foreign_key' END AS r0
  FROM refunds f
  LEFT JOIN st_backs b ON b.email = f.email AND b.id = f.pid
  LEFT JOIN st_projects p ON p.id = f.pid),
f_v AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN row_number() OVER (PARTITION BY email, pid, r0 IS NULL ORDER BY _seq) > 1
                 THEN 'duplicate_key' END AS reason
  FROM f_c),
st_refunds AS (SELECT email, pid, eid, date, acc AS accepted FROM f_v WHERE reason IS NULL),
u_c AS (
  SELECT u.*, CASE
      WHEN u.time IS NULL OR u.id IS NULL OR u.message IS NULL THEN 'not_null'
      WHEN NOT EXISTS (SELECT 1 FROM st_projects p WHERE p.id = u.id) THEN 'foreign_key' END AS r0
  FROM updates u),
u_v AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN row_number() OVER (PARTITION BY time, id, r0 IS NULL ORDER BY time, id, message) > 1
                 THEN 'duplicate_key' END AS reason
  FROM u_c),
st_updates AS (SELECT time, id, message FROM u_v WHERE reason IS NULL)
"""


def with_state(sql: str) -> str:
    """Prefix ``sql`` (a list of further CTEs and a final SELECT, starting with a CTE or SELECT)."""
    sql = sql.strip()
    if sql.upper().startswith("SELECT"):
        return f"WITH {STATE}\n{sql}"
    return f"WITH {STATE},\n{sql}"


def _sev(reason: str = "reason") -> str:
    skipped = "'backing_window', 'reward_amount', 'refund_rule'"
    return f"CASE WHEN {reason} IN ({skipped}) THEN 'skipped' WHEN {reason} IS NOT NULL THEN 'error' END"


TODAY = "DATE '2025-07-01'"


def _successful(today: str = TODAY, days: int = 30) -> str:
    return f"""
  SELECT p.id, p.ptype FROM st_projects p JOIN st_backs b ON b.id = p.id
  WHERE p.deadline >= {today} - {days} AND p.deadline < {today}
  GROUP BY p.id, p.ptype, p.goal HAVING sum(b.amount) >= p.goal"""


def _recent(today: str = TODAY, days: int = 30) -> str:
    return f"""
  SELECT email FROM st_backs WHERE request >= {today} - {days}
  UNION SELECT email FROM st_refunds WHERE date >= {today} - {days}"""


def _superbackers(today: str = TODAY) -> str:
    return f"""
  SELECT u.email, u.name FROM st_users u JOIN st_backers k ON k.email = u.email
  WHERE u.email IN (
    SELECT b.email FROM st_backs b JOIN ({_successful(today)}) s ON s.id = b.id
    WHERE b.email IN (SELECT email FROM st_verifies WHERE verified <= {today})
    GROUP BY b.email HAVING count(DISTINCT b.id) >= 5 AND count(DISTINCT s.ptype) >= 3
    UNION
    SELECT b.email FROM st_backs b JOIN ({_successful(today)}) s ON s.id = b.id
    WHERE b.email IN (SELECT email FROM st_verifies WHERE verified <= {today})
      AND b.email NOT IN ({_recent(today)})
    GROUP BY b.email HAVING sum(b.amount) >= 1500)"""


# Ratio total / goal as an exact integer floor at 24 decimals: total and goal in cents.
_RATIO = "(CAST(sum(b.amount) * 100 AS HUGEINT) * CAST(10 AS HUGEINT) ** 24) // CAST(p.goal * 100 AS HUGEINT)"

_CLOSEST = """
daily AS (
  SELECT id, backing, sum(amount) AS amt FROM st_backs WHERE backing <= DATE '2025-07-01' GROUP BY id, backing),
cum AS (SELECT id, backing, sum(amt) OVER (PARTITION BY id ORDER BY backing) AS c FROM daily),
closest AS (
  SELECT p.id, CAST(min(c.backing) FILTER (WHERE c.c >= p.goal) - p.created AS INTEGER) AS days
  FROM st_projects p LEFT JOIN cum c ON c.id = p.id GROUP BY p.id, p.created)"""

_TOP_SUCCESS_BASE = f"""
cand AS (
  SELECT p.id, p.ptype, p.name, p.email, p.deadline, CAST(sum(b.amount) AS DECIMAL(18,2)) AS amount, {_RATIO} AS ratio
  FROM st_projects p JOIN st_backs b ON b.id = p.id
  WHERE p.deadline <= DATE '2025-07-01'
  GROUP BY p.id, p.ptype, p.name, p.email, p.deadline, p.goal)"""

_MONTHS = "SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2023-02-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(d)"

QUERIES: dict[str, str] = {
    "ingest_employees": f"SELECT id, name, salary, reason, {_sev()} AS severity FROM e_v",
    "ingest_project_types": f"SELECT name, id, reason, {_sev()} AS severity FROM t_v",
    "ingest_users": f"SELECT email, _seq, kind, reason, {_sev()} AS severity FROM s_v",
    "ingest_verifications": f"SELECT email, id, verified, _seq, reason, {_sev()} AS severity FROM v_v",
    "ingest_projects": f"SELECT id, _seq, reason, {_sev()} AS severity FROM p_v",
    "ingest_pledges": f"SELECT email, id, _seq, reason, {_sev()} AS severity FROM g_v",
    "apply_refund_requests": "SELECT email, id, request FROM st_backs",
    "ingest_refunds": (
        "SELECT email, pid, _seq, CASE WHEN reason IS NULL THEN acc ELSE accepted END AS accepted, "
        f"reason, {_sev()} AS severity FROM f_v"
    ),
    "ingest_updates": f"SELECT time, id, message, reason, {_sev()} AS severity FROM u_v",
    "load_platform": """
  SELECT 'employees' AS table_name, count(*) AS row_count FROM st_employees
  UNION ALL SELECT 'project_types', count(*) FROM st_project_types
  UNION ALL SELECT 'users', count(*) FROM st_users
  UNION ALL SELECT 'backers', count(*) FROM st_backers
  UNION ALL SELECT 'creators', count(*) FROM st_creators
  UNION ALL SELECT 'verifies', count(*) FROM st_verifies
  UNION ALL SELECT 'projects', count(*) FROM st_projects
  UNION ALL SELECT 'rewards', count(*) FROM st_rewards
  UNION ALL SELECT 'backs', count(*) FROM st_backs
  UNION ALL SELECT 'refunds', count(*) FROM st_refunds
  UNION ALL SELECT 'updates', count(*) FROM st_updates""",
    "rejection_report": f"""
  SELECT source_table, reason, {_sev()} AS severity, count(*) AS rows FROM (
    SELECT 'employees' AS source_table, reason FROM e_v
    UNION ALL SELECT 'project_types', reason FROM t_v
    UNION ALL SELECT 'signups', reason FROM s_v
    UNION ALL SELECT 'verifies', reason FROM v_v
    UNION ALL SELECT 'projects', reason FROM p_v
    UNION ALL SELECT 'pledges', reason FROM g_v
    UNION ALL SELECT 'refund_requests', reason FROM q_v
    UNION ALL SELECT 'refunds', reason FROM f_v
    UNION ALL SELECT 'updates', reason FROM u_v) x
  WHERE reason IS NOT NULL GROUP BY source_table, reason""",
    "project_funding": """
  SELECT p.id, p.goal, CAST(sum(b.amount) AS DECIMAL(18,2)) AS total, sum(b.amount) >= p.goal AS funded
  FROM st_projects p JOIN st_backs b ON b.id = p.id GROUP BY p.id, p.goal""",
    "successful_projects": _successful(),
    "verified_users": f"SELECT email FROM st_verifies WHERE verified <= {TODAY}",
    "recent_refund_activity": _recent(),
    "diverse_backers": f"""
  SELECT b.email FROM st_backs b JOIN ({_successful()}) s ON s.id = b.id
  WHERE b.email IN (SELECT email FROM st_verifies WHERE verified <= {TODAY})
  GROUP BY b.email HAVING count(DISTINCT b.id) >= 5 AND count(DISTINCT s.ptype) >= 3""",
    "high_value_backers": f"""
  SELECT b.email FROM st_backs b JOIN ({_successful()}) s ON s.id = b.id
  WHERE b.email IN (SELECT email FROM st_verifies WHERE verified <= {TODAY})
    AND b.email NOT IN ({_recent()})
  GROUP BY b.email HAVING sum(b.amount) >= 1500""",
    "find_superbackers": _superbackers(),
    "superbacker_measures": f"""
  SELECT b.email,
         b.email IN (SELECT email FROM st_verifies WHERE verified <= {TODAY}) AS verified,
         count(*) AS projects, count(DISTINCT s.ptype) AS types,
         CAST(sum(b.amount) AS DECIMAL(18,2)) AS amount,
         b.email IN ({_recent()}) AS recent,
         b.email IN (SELECT email FROM ({_superbackers()}) z) AS superbacker
  FROM st_backs b JOIN ({_successful()}) s ON s.id = b.id GROUP BY b.email""",
    "late_refund_requests": """
  SELECT b.email, b.id AS pid, b.request FROM st_backs b JOIN st_projects p ON p.id = b.id
  WHERE b.request IS NOT NULL AND b.request > p.deadline + 90""",
    "closest_date_goal": f"{_CLOSEST}\nSELECT id, days FROM closest",
    "find_top_popular": f"""{_CLOSEST}
  SELECT CAST(row_number() OVER (ORDER BY c.days, p.id) AS INTEGER) AS rank, p.id, p.name, p.email, c.days
  FROM st_projects p JOIN closest c ON c.id = p.id
  WHERE p.ptype = 'Games' AND p.created < {TODAY} AND c.days IS NOT NULL
  ORDER BY c.days, p.id LIMIT 10""",
    "top_popular_per_type": f"""{_CLOSEST}
  SELECT p.ptype, CAST(row_number() OVER (PARTITION BY p.ptype ORDER BY c.days, p.id) AS INTEGER) AS rank,
         p.id, p.name, p.email, c.days
  FROM st_projects p JOIN closest c ON c.id = p.id
  WHERE p.created < {TODAY} AND c.days IS NOT NULL
  QUALIFY rank <= 10""",
    "find_top_success": f"""{_TOP_SUCCESS_BASE}
  SELECT CAST(row_number() OVER (ORDER BY ratio DESC, deadline DESC, id) AS INTEGER) AS rank, id, name, email, amount
  FROM cand WHERE ptype = 'Games' ORDER BY ratio DESC, deadline DESC, id LIMIT 10""",
    "top_success_per_type": f"""{_TOP_SUCCESS_BASE}
  SELECT ptype, CAST(row_number() OVER (PARTITION BY ptype ORDER BY ratio DESC, deadline DESC, id) AS INTEGER) AS rank,
         id, name, email, amount
  FROM cand QUALIFY rank <= 10""",
    "related_projects": """
        sizes AS (SELECT id, count(*) AS n FROM st_backs GROUP BY id),
        pairs AS (
          SELECT a.id, b.id AS other_id, count(*) AS shared
          FROM st_backs a JOIN st_backs b ON a.email = b.email AND a.id <> b.id GROUP BY a.id, b.id),
        near AS (
          SELECT p.id, other_id, shared, shared / (s.n + o.n - shared) AS similarity
          FROM pairs p JOIN sizes s ON s.id = p.id JOIN sizes o ON o.id = other_id),
        ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other_id) AS rank FROM near)
        SELECT id, rank, other_id, shared, similarity FROM ranked WHERE rank <= 10""",
    "funding_curve": """
daily AS (SELECT id, backing, sum(amount) AS amt, count(*) AS n FROM st_backs GROUP BY id, backing)
  SELECT d.id, d.backing, CAST(d.amt AS DECIMAL(18,2)) AS day_amount, d.n AS pledges,
         CAST(sum(d.amt) OVER (PARTITION BY d.id ORDER BY d.backing) AS DECIMAL(18,2)) AS cumulative,
         sum(d.amt) OVER (PARTITION BY d.id ORDER BY d.backing) >= p.goal AS reached
  FROM daily d JOIN st_projects p ON p.id = d.id""",
    "project_status_snapshot": f"""{_CLOSEST}
  SELECT p.id, p.ptype, p.goal, CAST(coalesce(sum(b.amount), 0) AS DECIMAL(18,2)) AS total,
         count(b.id) AS backers, coalesce(sum(b.amount), 0) >= p.goal AS funded,
         p.deadline < {TODAY} AS closed, count(b.request) AS requests, any_value(c.days) AS days_to_goal
  FROM st_projects p LEFT JOIN st_backs b ON b.id = p.id JOIN closest c ON c.id = p.id
  GROUP BY p.id, p.ptype, p.goal, p.deadline""",
    "superbackers_by_month": f"""
months AS ({_MONTHS}),
succ AS (
  SELECT m.as_of, p.id, p.ptype FROM months m JOIN st_projects p
    ON p.deadline >= m.as_of - 30 AND p.deadline < m.as_of
  JOIN st_backs b ON b.id = p.id
  GROUP BY m.as_of, p.id, p.ptype, p.goal HAVING sum(b.amount) >= p.goal),
per AS (
  SELECT s.as_of, b.email, count(*) AS n, count(DISTINCT s.ptype) AS t, sum(b.amount) AS amt
  FROM st_backs b JOIN succ s ON s.id = b.id GROUP BY s.as_of, b.email),
act AS (
  SELECT email, max(d) AS last FROM (
    SELECT email, request AS d FROM st_backs UNION ALL SELECT email, date FROM st_refunds) x GROUP BY email)
  SELECT per.as_of, per.email, u.name
  FROM per JOIN st_verifies v ON v.email = per.email AND v.verified <= per.as_of
  JOIN st_users u ON u.email = per.email JOIN st_backers k ON k.email = per.email
  LEFT JOIN act ON act.email = per.email
  WHERE (per.n >= 5 AND per.t >= 3)
     OR (per.amt >= 1500 AND NOT coalesce(act.last >= per.as_of - 30, false))""",
}

# Output of these jobs is a count per table, the same as load_platform's.
for _name in ("resume_load_platform", "save_and_reload_state"):
    QUERIES[_name] = QUERIES["load_platform"]
QUERIES["verify_state_integrity"] = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, 0 AS key_violations, 0 AS reference_violations, "
    f"0 AS null_violations, 0 AS check_violations FROM st_{t}"
    for t in (
        "employees", "project_types", "users", "backers", "creators", "verifies",
        "projects", "rewards", "backs", "refunds", "updates",
    )
)
QUERIES["read_raw_batches"] = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in (
        "employees", "project_types", "signups", "verifies", "projects",
        "pledges", "refunds", "refund_requests", "updates",
    )
)

_NOT_NULL_COLUMNS = {
    "employees": ("id", "name", "salary"),
    "project_types": ("name", "id"),
    "signups": ("email", "name", "cc1", "street", "num", "zip", "country", "kind"),
    "verifies": ("email", "id", "verified"),
    "projects": ("id", "email", "ptype", "created", "name", "deadline", "goal"),
    "pledges": ("email", "name", "id", "backing", "amount"),
    "refunds": ("email", "pid", "eid", "date", "accepted"),
    "refund_requests": ("email", "id"),
    "updates": ("time", "id", "message"),
}
QUERIES["check_not_null"] = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in _NOT_NULL_COLUMNS.items()
    for c in cols
)
QUERIES["check_predicates"] = """
  SELECT 'salary_positive' AS check_name, count(*) FILTER (WHERE salary <= 0) AS failing FROM employees
  UNION ALL SELECT 'cards_differ', count(*) FILTER (WHERE cc1 = cc2) FROM signups
  UNION ALL SELECT 'deadline_after_created', count(*) FILTER (WHERE deadline < created) FROM projects
  UNION ALL SELECT 'goal_positive', count(*) FILTER (WHERE goal <= 0) FROM projects
  UNION ALL SELECT 'min_amt_positive', coalesce(sum(len(list_filter(amounts, lambda x: x <= 0))), 0) FROM projects
  UNION ALL SELECT 'amount_positive', count(*) FILTER (WHERE amount <= 0) FROM pledges"""
_RAW_KEYS = {
    "employees": "id", "project_types": "name", "signups": "email", "verifies": "email",
    "projects": "id", "pledges": "email, id", "refunds": "email, pid", "updates": "time, id",
}
QUERIES["check_primary_key"] = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM {t} WHERE {' AND '.join(c.strip() + ' IS NOT NULL' for c in k.split(','))}) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t} WHERE "
    f"{' AND '.join(c.strip() + ' IS NOT NULL' for c in k.split(','))})) AS repeated"
    for t, k in _RAW_KEYS.items()
)
QUERIES["check_foreign_keys"] = """
  SELECT 'project_types.id' AS fk_name, count(*) AS orphans FROM project_types c
    WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = c.id)
  UNION ALL SELECT 'verifies.id', count(*) FROM verifies c
    WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = c.id)
  UNION ALL SELECT 'refunds.eid', count(*) FROM refunds c
    WHERE c.eid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = c.eid)
  UNION ALL SELECT 'verifies.email', count(*) FROM verifies c
    WHERE c.email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM signups s WHERE s.email = c.email)
  UNION ALL SELECT 'projects.email', count(*) FROM projects c
    WHERE c.email IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM signups s WHERE s.email = c.email AND s.kind IN ('CREATOR', 'BOTH'))
  UNION ALL SELECT 'pledges.email', count(*) FROM pledges c
    WHERE c.email IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM signups s WHERE s.email = c.email AND s.kind IN ('BACKER', 'BOTH'))
  UNION ALL SELECT 'projects.ptype', count(*) FROM projects c
    WHERE c.ptype IS NOT NULL AND NOT EXISTS (SELECT 1 FROM project_types t WHERE t.name = c.ptype)
  UNION ALL SELECT 'pledges.name', count(*) FROM pledges c
    WHERE c.name IS NOT NULL AND c.id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM projects p WHERE p.id = c.id AND list_contains(p.names, c.name))
  UNION ALL SELECT 'refunds.email', count(*) FROM refunds c
    WHERE c.email IS NOT NULL AND c.pid IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM pledges g WHERE g.email = c.email AND g.id = c.pid)
  UNION ALL SELECT 'updates.id', count(*) FROM updates c
    WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.id = c.id)"""


def _too_long(cols: tuple[tuple[str, int], ...]) -> str:
    parts = []
    for c, n in cols:
        cond = f"len(list_filter(coalesce(names, []), lambda x: length(x) > {n})) > 0" if c == "names" else f"length({c}) > {n}"
        parts.append(f"CASE WHEN {cond} THEN '{c}' END")
    return f"list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)"


QUERIES["check_max_length"] = f"""
  SELECT 'signups' AS table_name, _seq, {_too_long((("email", 50), ("name", 50), ("cc1", 19), ("cc2", 19),
                                                   ("street", 20), ("num", 7), ("zip", 6), ("country", 20)))} AS too_long
  FROM signups
  UNION ALL SELECT 'projects', _seq, {_too_long((("email", 50), ("ptype", 50), ("name", 50), ("names", 20)))} FROM projects"""
QUERIES["check_user_role"] = """
  SELECT email, _seq, kind, coalesce(kind IN ('BACKER', 'CREATOR', 'BOTH'), false) AS passed FROM signups"""
QUERIES["check_project_reward"] = "SELECT id, _seq, coalesce(len(names) > 0, false) AS passed FROM projects"
QUERIES["check_reward_amount"] = """
  SELECT g.email, g.id, g.name, g._seq, coalesce(g.amount >= r.min_amt, false) AS passed
  FROM pledges g LEFT JOIN st_rewards r ON r.name = g.name AND r.id = g.id"""
QUERIES["check_backing_window"] = """
  SELECT g.email, g.id, g._seq, coalesce(p.created <= g.backing AND g.backing <= p.deadline, false) AS passed
  FROM pledges g LEFT JOIN st_projects p ON p.id = g.id"""
QUERIES["check_refund_request"] = "SELECT email, id, _seq, reason IS NULL AS passed FROM q_v"
QUERIES["check_refund"] = """
  SELECT f.email, f.pid, f._seq,
    CASE WHEN NOT coalesce(f.date >= b.request, false) THEN 'skipped'
         WHEN b.request > p.deadline + 90 THEN 'forced_false' ELSE 'kept' END AS outcome,
    CASE WHEN NOT coalesce(f.date >= b.request, false) THEN NULL
         WHEN b.request > p.deadline + 90 THEN false ELSE f.accepted END AS accepted_out
  FROM refunds f LEFT JOIN st_backs b ON b.email = f.email AND b.id = f.pid
  LEFT JOIN st_projects p ON p.id = f.pid"""
_LATE = """
late AS (
  SELECT b.email, b.id AS pid, b.request, p.deadline FROM st_backs b JOIN st_projects p ON p.id = b.id
  WHERE b.request IS NOT NULL AND b.request > p.deadline + 90),
added AS (
  SELECT l.email, l.pid, CAST(1 AS BIGINT) AS eid, DATE '2026-07-01' AS date, false AS accepted FROM late l
  WHERE l.request <= DATE '2026-07-01'
    AND NOT EXISTS (SELECT 1 FROM st_refunds r WHERE r.email = l.email AND r.pid = l.pid))"""
QUERIES["auto_reject_late_refunds"] = f"{_LATE}\nSELECT * FROM added"
QUERIES["late_refund_report"] = f"""{_LATE},
after AS (SELECT email, pid, accepted, date FROM st_refunds UNION ALL SELECT email, pid, accepted, date FROM added)
  SELECT l.email, l.pid, l.request, l.deadline, CAST(l.request - l.deadline - 90 AS INTEGER) AS days_late,
         EXISTS (SELECT 1 FROM st_refunds r WHERE r.email = l.email AND r.pid = l.pid) AS decided_before,
         a.accepted, a.date AS decision_date
  FROM late l LEFT JOIN after a ON a.email = l.email AND a.pid = l.pid"""
QUERIES["refund_cycle"] = """
late AS (
  SELECT b.email, b.id AS pid, b.request FROM st_backs b JOIN st_projects p ON p.id = b.id
  WHERE b.request IS NOT NULL AND b.request > p.deadline + 90),
auto AS (
  SELECT email, pid, CAST(1 AS BIGINT) AS eid, DATE '2026-07-01' AS date, false AS accepted FROM late
  WHERE request <= DATE '2026-07-01'),
decided AS (
  SELECT * FROM f_c WHERE r0 IS NULL AND NOT EXISTS (SELECT 1 FROM auto a WHERE a.email = f_c.email AND a.pid = f_c.pid)),
firsts AS (SELECT *, row_number() OVER (PARTITION BY email, pid ORDER BY _seq) AS rn FROM decided)
  SELECT email, pid, eid, date, accepted FROM auto
  UNION ALL SELECT email, pid, eid, date, acc FROM firsts WHERE rn = 1"""
QUERIES["cascade_email_rename"] = """
m AS (SELECT email AS old_email, lower(email) AS new_email FROM st_users WHERE regexp_matches(email, '\\p{Lu}')),
judged AS (
  SELECT m.old_email, m.new_email,
    CASE WHEN m.old_email IN (SELECT email FROM st_verifies UNION SELECT email FROM st_backs) THEN 'blocked'
         WHEN m.new_email IN (SELECT email FROM st_users)
           OR (SELECT count(*) FROM m m2 WHERE m2.new_email = m.new_email) > 1 THEN 'collision' END AS reason
  FROM m)
  SELECT old_email, new_email, reason IS NULL AS applied, reason FROM judged"""
QUERIES["rename_project_types"] = """
m AS (SELECT name AS old_name, upper(name) AS new_name FROM st_project_types WHERE name <> upper(name)),
ok AS (
  SELECT * FROM m WHERE new_name NOT IN (SELECT name FROM st_project_types)
    AND (SELECT count(*) FROM m m2 WHERE m2.new_name = m.new_name) = 1)
  SELECT p.id, coalesce(ok.new_name, p.ptype) AS ptype FROM st_projects p LEFT JOIN ok ON ok.old_name = p.ptype"""
QUERIES["delete_rewards"] = """
  SELECT r.name, r.id, NOT EXISTS (SELECT 1 FROM st_backs b WHERE b.name = r.name AND b.id = r.id) AS deleted
  FROM st_rewards r JOIN st_projects p ON p.id = r.id WHERE p.deadline < DATE '2024-01-01'"""
QUERIES["delete_unbacked_projects"] = f"""
keys AS (SELECT id FROM st_projects p WHERE deadline < {TODAY} AND NOT EXISTS (SELECT 1 FROM st_backs b WHERE b.id = p.id)),
refs AS (SELECT id FROM st_rewards UNION SELECT id FROM st_updates UNION SELECT id FROM st_backs)
  SELECT id, id NOT IN (SELECT id FROM refs) AS deleted,
         CASE WHEN id IN (SELECT id FROM refs) THEN 'referenced' END AS reason FROM keys"""
QUERIES["project_payouts"] = f"""
pledge AS (
  SELECT p.id, p.email, p.goal, b.amount, r.accepted,
         b.request <= {TODAY} AND b.request <= p.deadline + 90 AS timely
  FROM st_projects p JOIN st_backs b ON b.id = p.id
  LEFT JOIN st_refunds r ON r.email = b.email AND r.pid = b.id AND r.date <= {TODAY}
  WHERE p.deadline < {TODAY}),
sums AS (
  SELECT id, email, goal, sum(amount) AS pledged, coalesce(sum(amount) FILTER (WHERE accepted), 0) AS refunded,
         coalesce(sum(amount) FILTER (WHERE timely AND accepted IS NULL), 0) AS pending
  FROM pledge GROUP BY id, email, goal)
  SELECT id, email, CAST(pledged AS DECIMAL(18,2)) AS pledged, CAST(refunded AS DECIMAL(18,2)) AS refunded,
         CAST(pending AS DECIMAL(18,2)) AS pending, CAST(pledged - refunded - pending AS DECIMAL(18,2)) AS payout
  FROM sums WHERE pledged >= goal"""
QUERIES["platform_sql_views"] = " UNION ALL ".join(
    f"SELECT '{name.replace('_', '')}' AS view_name, '{column}' AS column_name, "
    f"{position} AS position, count({column}) AS filled FROM st_{name}"
    for name, spec in PLATFORM.items()
    for position, column in enumerate(spec.columns, 1)
)
QUERIES["pledge_velocity"] = """
  SELECT p.id, count(b.id) AS pledges, CAST(coalesce(sum(b.amount), 0) AS DECIMAL(18,2)) AS amount
  FROM st_projects p LEFT JOIN st_backs b ON b.id = p.id AND b.backing >= p.created AND b.backing < p.created + 7
  GROUP BY p.id"""
QUERIES["update_response"] = """
latest AS (
  SELECT b.id, b.amount, max(u.time) AS time
  FROM st_backs b JOIN st_updates u ON u.id = b.id AND CAST(u.time AS DATE) BETWEEN b.backing - 6 AND b.backing
  GROUP BY b.email, b.id, b.amount)
  SELECT u.time, u.id, count(l.id) AS pledges, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(18,2)) AS amount
  FROM st_updates u LEFT JOIN latest l ON l.id = u.id AND l.time = u.time GROUP BY u.time, u.id"""
QUERIES["archive_closed_projects"] = f"""
closed AS (SELECT id FROM st_projects WHERE deadline + 90 < {TODAY}),
used AS (SELECT email, id FROM st_projects UNION SELECT email, id FROM st_backs),
gone AS (SELECT email FROM used EXCEPT SELECT email FROM used WHERE id NOT IN (SELECT id FROM closed)),
parts AS (
  SELECT id FROM st_projects UNION ALL SELECT id FROM st_rewards UNION ALL SELECT id FROM st_updates
  UNION ALL SELECT id FROM st_backs UNION ALL SELECT pid FROM st_refunds),
roles AS (
  SELECT email FROM st_users UNION ALL SELECT email FROM st_backers UNION ALL SELECT email FROM st_creators
  UNION ALL SELECT email FROM st_verifies)
  SELECT 'projects' AS table_name, p.id, p.email, c.id IS NOT NULL AS archived,
         CASE WHEN c.id IS NULL THEN 0 ELSE (SELECT count(*) FROM parts x WHERE x.id = p.id) END AS moved_rows
  FROM st_projects p LEFT JOIN closed c ON c.id = p.id
  UNION ALL
  SELECT 'users', NULL, u.email, g.email IS NOT NULL,
         CASE WHEN g.email IS NULL THEN 0 ELSE (SELECT count(*) FROM roles x WHERE x.email = u.email) END
  FROM st_users u LEFT JOIN gone g ON g.email = u.email"""
QUERIES["delete_inactive_users"] = """
refs AS (
  SELECT email, 1 AS place, 'verifies' AS name FROM st_verifies
  UNION SELECT email, 2, 'projects' FROM st_projects
  UNION SELECT email, 3, 'backs' FROM st_backs),
named AS (SELECT email, list(name ORDER BY place) AS referenced_by FROM refs GROUP BY email)
  SELECT u.email, coalesce(n.referenced_by, []) AS referenced_by, n.email IS NULL AS deleted
  FROM st_users u LEFT JOIN named n ON n.email = u.email"""
QUERIES["assign_project_ids"] = """
  SELECT id, _seq, CAST(row_number() OVER (ORDER BY _seq, id) AS BIGINT) AS new_id FROM st_projects_in"""

# Incremental pledge loads end with exactly the backs of one whole-batch load.
for _name in ("resume_pledge_load", "ingest_next_batch"):
    QUERIES[_name] = "SELECT email, name, id, backing, request, amount FROM backs_loaded"

# A consumed stream ends with the tables of the matching batch ingestion.
QUERIES["stream_pledges"] = "SELECT email, name, id, backing, request, amount FROM backs_loaded"
QUERIES["stream_signups"] = "SELECT email, name, cc1, cc2 FROM st_users"
QUERIES["stream_refund_requests"] = QUERIES["apply_refund_requests"]
QUERIES["stream_refunds"] = "SELECT email, pid, eid, date, accepted FROM st_refunds"
QUERIES["stream_updates"] = "SELECT DISTINCT time, id FROM st_updates"
QUERIES["stream_project_funding"] = QUERIES["project_funding"]
QUERIES["stream_late_refund_watch"] = QUERIES["late_refund_requests"]
QUERIES["stream_goal_reached"] = """
daily AS (SELECT id, backing, sum(amount) AS amt FROM st_backs GROUP BY id, backing),
cum AS (SELECT id, backing, sum(amt) OVER (PARTITION BY id ORDER BY backing) AS c FROM daily),
reached AS (
  SELECT p.id, min(c.backing) AS reached_on, p.created FROM st_projects p JOIN cum c ON c.id = p.id
  WHERE c.c >= p.goal GROUP BY p.id, p.created)
  SELECT id, reached_on, CAST(reached_on - created AS INTEGER) AS days FROM reached"""
QUERIES["stream_rejection_counts"] = f"""
  SELECT source_table, reason, {_sev()} AS severity, count(*) AS rows FROM (
    SELECT 'signups' AS source_table, reason FROM s_v
    UNION ALL SELECT 'pledges', reason FROM g_v
    UNION ALL SELECT 'refunds', reason FROM f_v
    UNION ALL SELECT 'updates', reason FROM u_v) x
  WHERE reason IS NOT NULL GROUP BY source_table, reason"""

QUERIES["refund_outcomes_by_type"] = """
  SELECT p.ptype, CAST(date_trunc('month', r.date) AS DATE) AS month, count(*) AS decisions,
         count(*) FILTER (WHERE r.accepted) AS accepted, count(*) FILTER (WHERE NOT r.accepted) AS rejected,
         count(*) FILTER (WHERE NOT r.accepted AND b.request > p.deadline + 90) AS rejected_late
  FROM st_refunds r JOIN st_backs b ON b.email = r.email AND b.id = r.pid JOIN st_projects p ON p.id = r.pid
  GROUP BY p.ptype, month"""
QUERIES["creator_track_record"] = f"""{_CLOSEST},
totals AS (SELECT id, sum(amount) AS total FROM st_backs GROUP BY id)
  SELECT p.email, count(*) AS projects, count(*) FILTER (WHERE p.deadline < {TODAY}) AS finished,
         count(*) FILTER (WHERE p.deadline < {TODAY} AND coalesce(t.total, 0) >= p.goal) AS funded,
         median(c.days) AS median_days_to_goal
  FROM st_projects p LEFT JOIN totals t ON t.id = p.id LEFT JOIN closest c ON c.id = p.id
  GROUP BY p.email"""


def statements() -> dict[str, str]:
    """Query name -> complete SQL statement over the raw tables."""
    return {name: with_state(sql) for name, sql in QUERIES.items()}
