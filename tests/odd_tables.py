"""Generate a small dataset with many ties, nulls, duplicates and boundary values.

All names, text and malformed documents are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from followtrail.sources import tables
from tests.support import at, make_batch_body, make_response_body, write_rows

NAMES = [
    *[
        "ann",
        "Ann",
        " ann",
        "@ann",
        "anne",
        "anna",
        "an",
        "nan",
        "a",
        "",
        "bo",
        "b\u00f6",
    ],
    *["bo\u0308", "b😀", 'q"\\/\t', "velquorin.daily", "cy.d", "di_", "x" * 255],
]
STATUSES = ["active"] * 7 + ["Active", "active ", "paused", "", None]
STARTERS = ["cron", "manual", "Cron", None]
COUNTS = [
    None,
    -5,
    -1,
    0,
    0,
    1,
    99,
    100,
    900,
    999,
    1000,
    1000,
    1100,
    10**6,
    10**9,
    2**31 - 1,
]
PICTURES = [
    None,
    "",
    "?x",
    "p/blank.jpg?1",
    *(f"p/{n}.jpg?s={n % 3}?t" for n in range(900)),
]
FULL_NAMES = [None, "", "Ann", "Ann", "Ann", "ann ", "😀" * 255]
BIOGRAPHIES = [
    *[
        None,
        "",
        "@ann @ANN. @bo...",
        "me@ann.example",
        "@@cy.d,@di_ @. @new",
        "@a@bo @gone",
    ],
    *[
        "#Tag #tag#Über ## #_1 #e\u0301",
        'é@anne\t"x"\n\\',
        "@anna #日本",
        "@new.@an @nan",
    ],
    *[f"see https://{n}.example/,\nor http://x{n}.example." for n in range(3)],
]
DAYS = [
    *["01-01", "01-07", "01-08", "01-31", "02-23", "02-28", "02-29"],
    *(f"03-{day:02d}" for day in range(1, 32) if not 11 <= day <= 17),
    "04-01",
]
TIME_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 0, -1e-6, 1e-6, 0.12, 30, 600, 9000)
]


class _Generator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self, days: list[str]) -> datetime:
        return at(self.pick(days)) + self.pick(TIME_OFFSETS) + self.pick(TIME_OFFSETS)

    def recent(self) -> datetime:
        return self.time(["03-31", "04-01", "04-02", "04-10", "04-11", "04-12"])

    def or_null(self, value: object) -> object:
        return None if self.random.random() < 0.04 else value

    def name(self) -> str:
        return self.pick([*NAMES, "new", "New", "gone", "later"])

    def redelivered(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def accounts(self) -> list[tuple]:
        names = [*NAMES, "ann", "ann", "bo", "velquorin.daily", "velquorin.daily"]
        return [
            (id, name, self.pick(STATUSES), self.or_null(self.time(DAYS)))
            for id, name in enumerate(names, 1)
        ]

    def snapshot(self, id: int) -> tuple:
        account_id = self.pick(
            [1, 1, 2, 16, self.random.randint(1, 23), self.pick([3, 4, 25, 99])]
        )
        count = self.pick(COUNTS) if account_id != 2 or id % 9 == 0 else 5000 + id % 7
        random_fields = (
            self.pick(PICTURES),
            self.pick(FULL_NAMES),
            self.pick(BIOGRAPHIES),
        )
        stable_fields = "p/same.jpg?" + str(id), self.pick(FULL_NAMES), None
        time = self.time(DAYS)
        return (
            id,
            self.or_null(account_id),
            count,
            *(stable_fields if account_id == 2 else random_fields),
            self.or_null(time) if account_id % 4 == 0 else time,
        )

    def body(self, name: str) -> str | None:
        count = self.pick(
            [*COUNTS, *COUNTS, "12", "-1", "1e3", 12.0, 2**31, True, [7], " 1"]
        )
        user = {
            "edge_followed_by": self.pick([{"count": count}] * 9 + [None, {}, 7]),
            "profile_pic_url_hd": self.pick([None, "", "hd"]),
            "profile_pic_url": "sd",
            "full_name": self.pick([*FULL_NAMES, 115, "é" * 256]),
            "biography": self.pick([*BIOGRAPHIES, ["a", 1], False]),
            "FOLLOWers": self.pick(
                [{"count": "7"}, {"count": 2**63}, {"Count": 1}, 1.5]
            ),
        }
        user_json = json.dumps(
            {key: value for key, value in user.items() if self.random.random() < 0.9}
        )
        well_formed = make_response_body(user_json)
        edge_cases = [
            None,
            "",
            "<html>",
            "null",
            '{"results":[]}',
            well_formed[:-1],
            well_formed + "]",
        ]
        duplicate_key_body = make_response_body(
            '{"edge_followed_by":{"count":1},"edge_followed_by":{"count":2}}'
        )
        if name in ("a", "an", "nan", "anna", "di_"):
            return self.pick([make_response_body(None)] * 5 + [well_formed])
        return self.pick(
            [well_formed] * 20
            + [
                *edge_cases,
                duplicate_key_body,
                make_response_body({}),
                make_response_body([]),
            ]
        )

    def response(self, id: int) -> tuple:
        name, time = self.name(), self.recent()
        status = self.pick([200] * (2 if time.day in (1, 2) else 30) + [None, 201, 500])
        return (id, name, status, self.body(name), self.or_null(time))

    def response_line(self) -> str:
        *values, time = self.response(self.random.randint(1080, 1140))
        record = dict(
            zip(tables.RESPONSES.columns, [*values, time and time.isoformat()])
        )
        overrides = [
            *[{"response_id": v} for v in ("7", 7.0, 2**63, 2**63 - 1, None, True)],
            *[{"http_status": v} for v in ("200", 2**31, 200.5)],
            *[{"username": None}, {"username": 5}, {"body": {}}, {"extra": [1]}],
            *[
                {"fetched_at": f"2024-{t}"}
                for t in ("02-30T00:00:00", "04-01 02:00:05", "04-01")
            ],
            *[
                {"fetched_at": f"2024-03-10T02:30:{s}"}
                for s in ("05.1", "05.1234567", "60", "05Z")
            ],
        ]
        line = json.dumps(record | self.pick([{}] * 20 + overrides))
        duplicate_key_line = '{"response_id":"x",' + line[1:]
        return self.pick(
            [line] * 14 + ["", line[:-1], line + " x", f"[{line}]", duplicate_key_line]
        )

    def batch(self) -> str | None:
        def make_entry() -> object:
            name = self.pick([self.name()] * 12 + ["y" * 256])
            return self.pick(
                [name, {"username": name, "status": self.pick([*STATUSES, "s" * 51])}]
            )

        entries = [make_entry() for _ in range(self.random.randint(0, 5))]
        invalid_entry = self.pick(
            [None, 5, {"username": 5}, {"username": "ann", "status": 1}, {}]
        )
        edge_cases = [
            None,
            "[]",
            '{"accounts":{}}',
            '{"Accounts":[]}',
            make_batch_body(*entries, invalid_entry),
            "{",
        ]
        return self.pick([make_batch_body(*entries)] * 20 + edge_cases)

    def deliveries(self, record_ids: range) -> list[tuple]:
        return [
            (id, self.pick(record_ids), self.or_null(self.recent()))
            for id in range(600)
        ]

    def lookup(self, id: int) -> tuple:
        status = self.pick([200] * 5 + [500, None])
        user = self.pick([None] * 3 + [*range(7)])
        return (id, self.name(), status, user, self.or_null(self.recent()))

    def dump_line(self) -> str:
        def encode_field(value: object) -> str:
            escapes = {"\\": r"\\", "\t": r"\t", "\n": r"\n"}
            return (
                r"\N" if value is None else str(value).translate(str.maketrans(escapes))
            )

        fields = [
            encode_field(value)
            for value in self.snapshot(self.random.randint(690, 760))
        ]
        edge_cases = [
            *[
                r"\N",
                r"\\N",
                r"\\\t\x\r\\n" + "\\",
                "",
                "+1",
                "1.0",
                " 1",
                "-0",
                "007",
                "a\tb",
            ],
            *[
                str(2**31),
                str(2**63),
                "n" * 256,
                "2023-02-29 00:00:00",
                "2024-03-10 02:30:00.5",
            ],
        ]
        if self.random.random() < 0.6:
            fields[self.random.randrange(7)] = self.pick(edge_cases)
        return "\t".join(fields[: self.pick([7] * 15 + [6, 0])])


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Generate all input tables and write them to `data_dir` as Parquet files."""
    generator = _Generator(seed)
    run_times = [generator.time(DAYS[3:]) for _ in range(25)] + [
        at("04-02"),
        at("04-12"),
        at("04-12"),
    ]
    rows_by_table = {
        "accounts": generator.accounts(),
        "profiles": [generator.snapshot(id) for id in range(700)],
        "responses": generator.redelivered(
            [generator.response(id) for id in range(680, 1100)]
        ),
        "response_lines": [
            (n, f"f{n % 3}.jsonl", generator.response_line()) for n in range(200)
        ],
        "fetch_calls": generator.redelivered(
            [
                (
                    id,
                    generator.pick([None, 1, 2, 3, 99]),
                    generator.name(),
                    generator.recent(),
                )
                for id in range(400)
            ]
        ),
        "scrape_runs": [
            (id, time, STARTERS[id % 4]) for id, time in enumerate(run_times)
        ],
        "account_batches": generator.redelivered(
            [(n, generator.recent(), generator.batch()) for n in range(40)]
        ),
        "delete_requests": generator.redelivered(
            [(id, generator.name(), generator.recent()) for id in range(18)]
        ),
        "profile_dump": [(n, generator.dump_line()) for n in range(300)],
        "account_reviews": [
            (
                id,
                generator.random.randint(1, 26),
                generator.pick([True, False, None]),
                generator.recent(),
            )
            for id in range(40)
        ],
        "response_deliveries": generator.deliveries(range(670, 1100)),
        "call_deliveries": generator.deliveries(range(410)),
        "user_lookups": generator.redelivered(
            [generator.lookup(id) for id in range(120)]
        ),
    }
    for table in tables.INPUT_TABLES:
        write_rows(data_dir / f"{table.name}.parquet", table, rows_by_table[table.name])
