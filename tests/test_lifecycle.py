"""Multi-day pipeline cycles and compaction on one store, checked against a row-by-row reference."""

import json
import random
from datetime import timedelta

from followtrail.history.jobs import compact
from followtrail.plans.cycle import run_cycle
from followtrail.sources.tables import (
    ACCOUNT_BATCHES,
    ACCOUNTS,
    DELETE_REQUESTS,
    PROFILES,
    RESPONSES,
)
from tests.support import (
    at,
    make_batch_body,
    make_body_with_count,
    make_df,
    read_published_lines,
    sorted_rows,
)

NAMES = [f"user{number}" for number in range(12)]


class InMemoryService:
    """In-memory reference implementation of the registry and history, with sequential account ids."""

    def __init__(self):
        self.accounts = {}
        self.history = []
        self.last_id = 0

    def upsert(self, name, status, now):
        if name not in self.accounts:
            self.last_id += 1
        id, _, _, created_at = self.accounts.get(
            name, (self.last_id, name, status, now)
        )
        self.accounts[name] = (id, name, status, created_at)

    def delete(self, name):
        if account := self.accounts.pop(name, None):
            self.history = [row for row in self.history if row[1] != account[0]]

    def store(self, id, name, count, time):
        if name in self.accounts and self.accounts[name][2] == "active" and count != -1:
            self.history.append((id, self.accounts[name][0], count, "", "", "", time))

    def leaderboard(self):
        counts = {
            row[1]: row[2]
            for row in sorted(self.history, key=lambda row: (row[6], row[0]))
        }
        eligible = [
            a for a in self.accounts.values() if a[2] == "active" and a[0] in counts
        ]
        return sorted(
            ((name, counts[id]) for id, name, *_ in eligible),
            key=lambda e: (-e[1], e[0]),
        )


def test_daily_cycles_match_reference_service(spark, store, tmp_path):
    rng = random.Random(0)
    service = InMemoryService()
    output = tmp_path / "leaderboard"
    for day in range(4):
        now = at("04-10") + timedelta(days=day)
        entries = [
            (rng.choice(NAMES), rng.choice(["active"] * 3 + [None])) for _ in range(12)
        ]
        deletes = [(day * 10 + n, rng.choice(NAMES), now) for n in range(3)]
        fetches = [
            (
                day * 100 + n,
                rng.choice(NAMES),
                rng.randint(-1, 5),
                now - timedelta(n % 4),
            )
            for n in range(20)
        ]
        for name, status in entries:
            service.upsert(name, status, now)
        for _, name, _ in deletes:
            service.delete(name)
        for fetch in fetches:
            service.store(*fetch)

        batch_body = make_batch_body(
            *({"username": name, "status": status} for name, status in entries)
        )
        responses = [
            (id, name, 200, make_body_with_count(n), time)
            for id, name, n, time in fetches
        ]
        run_cycle(
            store,
            make_df(spark, ACCOUNT_BATCHES, [(day, now, batch_body)]),
            make_df(spark, DELETE_REQUESTS, deletes),
            make_df(spark, RESPONSES, responses),
            str(output),
            now,
        )
        if day == 1:
            compact(store, PROFILES)

        assert sorted_rows(store.read(ACCOUNTS)) == sorted(service.accounts.values())
        assert sorted_rows(store.read(PROFILES)) == service.history
        published = map(json.loads, read_published_lines(spark, output))
        assert [
            (r["username"], r["follower_count"]) for r in published
        ] == service.leaderboard()
