"""The platform's rules on Python dictionaries, one row at a time, to compare the Spark jobs with."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb

from crowdspark.schema import RAW_SCHEMAS

STEPS = ("employees", "project_types", "signups", "verifies", "projects", "pledges", "refund_requests", "refunds", "updates")
SKIPPED = ("backing_window", "reward_amount", "refund_rule")


def read_rows(raw_dir: str, name: str) -> list[dict]:
    columns = RAW_SCHEMAS[name].names
    rows = duckdb.sql(f"SELECT {', '.join(f'"{c}"' for c in columns)} FROM '{raw_dir}/{name}.parquet'").fetchall()
    return [dict(zip(columns, row, strict=True)) for row in rows]


def severity(reason: str | None) -> str | None:
    return reason and ("skipped" if reason in SKIPPED else "error")


class PlainPlatform:
    """Stored rows by table and key."""

    def __init__(self):
        self.stored = defaultdict(dict)
        self.requested = {}  # the _seq of the request applied to a pledge
        self.totals = defaultdict(int)

    def load(self, source: str, rows: list[dict]) -> list[tuple[dict, str | None]]:
        """Every row with its reason, None if it was stored."""
        def order(row):
            return (row["_seq"],) if "_seq" in row else tuple((v is None, v) for v in row.values())

        self.totals = defaultdict(int)
        for pledge in self.stored["backs"].values():
            self.totals[pledge["id"]] += pledge["amount"]
        return [(row, getattr(self, source)(row)) for row in sorted(rows, key=order)]

    def keep(self, table: str, key, row: dict) -> str | None:
        if key in self.stored[table]:
            return "duplicate_key"
        self.stored[table][key] = dict(row)
        return None

    def employees(self, r):
        if None in r.values():
            return "not_null"
        return "check" if r["salary"] <= 0 else self.keep("employees", r["id"], r)

    def project_types(self, r):
        if None in r.values():
            return "not_null"
        return self.keep("project_types", r["name"], r) if r["id"] in self.stored["employees"] else "foreign_key"

    def signups(self, r):
        backer, creator = r["kind"] in ("BACKER", "BOTH"), r["kind"] in ("CREATOR", "BOTH")
        needed = ["email", "name", "cc1", *(["street", "num", "zip"] if backer else []), *(["country"] if backer or creator else [])]
        if any(r[c] is None for c in needed):
            return "not_null"
        if r["cc1"] == r["cc2"]:
            return "check"
        if not (backer or creator):
            return "role"
        reason = self.keep("users", r["email"], r)
        if not reason:
            for table in ["backers"] * backer + ["creators"] * creator:
                self.stored[table][r["email"]] = r
        return reason

    def verifies(self, r):
        if None in (r["email"], r["id"], r["verified"]):
            return "not_null"
        if r["email"] not in self.stored["users"] or r["id"] not in self.stored["employees"]:
            return "foreign_key"
        return self.keep("verifies", r["email"], r)

    def projects(self, r):
        if any(r[c] is None for c in ("id", "email", "ptype", "created", "name", "deadline", "goal")):
            return "not_null"
        if r["deadline"] < r["created"] or r["goal"] <= 0:
            return "check"
        if r["email"] not in self.stored["creators"] or r["ptype"] not in self.stored["project_types"]:
            return "foreign_key"
        names, amounts = r["names"] or [], r["amounts"] or []
        least = [amounts[i] if i < len(amounts) else None for i in range(len(names))]
        if None in names or None in least:
            return "reward_not_null"
        if any(a <= 0 for a in least):
            return "reward_check"
        if len(set(names)) < len(names):
            return "reward_duplicate"
        if not names:
            return "no_reward"
        reason = self.keep("projects", r["id"], r)
        if not reason:
            self.stored["rewards"] |= {(r["id"], name): amount for name, amount in zip(names, least, strict=True)}
        return reason

    def pledges(self, r):
        project = self.stored["projects"].get(r["id"])
        if not project or r["backing"] is None or not project["created"] <= r["backing"] <= project["deadline"]:
            return "backing_window"
        least = self.stored["rewards"].get((r["id"], r["name"]))
        if least is None or r["amount"] is None or r["amount"] < least:
            return "reward_amount"
        if r["email"] is None:
            return "not_null"
        return self.keep("backs", (r["email"], r["id"]), r) if r["email"] in self.stored["backers"] else "foreign_key"

    def refund_requests(self, r):
        key = r["email"], r["id"]
        pledge, project = self.stored["backs"].get(key), self.stored["projects"].get(r["id"])
        if not pledge or not r["request"] or self.totals[r["id"]] < project["goal"] or r["request"] <= project["deadline"]:
            return "refund_rule"
        if r["_seq"] >= self.requested.get(key, r["_seq"]):
            pledge["request"], self.requested[key] = r["request"], r["_seq"]
        return None

    def refunds(self, r):
        pledge = self.stored["backs"].get((r["email"], r["pid"]))
        if not pledge or None in (pledge["request"], r["date"]) or r["date"] < pledge["request"]:
            return "refund_rule"
        late = pledge["request"] > self.stored["projects"][r["pid"]]["deadline"] + dt.timedelta(90)
        accepted = False if late else r["accepted"]
        if r["eid"] is None or accepted is None:
            return "not_null"
        if r["eid"] not in self.stored["employees"]:
            return "foreign_key"
        return self.keep("refunds", (r["email"], r["pid"]), r | {"accepted": accepted})

    def updates(self, r):
        if None in r.values():
            return "not_null"
        return self.keep("updates", (r["time"], r["id"]), r) if r["id"] in self.stored["projects"] else "foreign_key"
