"""Synthetic test data with frequent ties, nulls, duplicates, boundary values and malformed JSON.

Values are drawn from small pools to force collisions. One id, one title and one user each account
for about a third of the rows, and timestamps span a daylight-saving gap and two week boundaries.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import ABSENT, body, numbered, format_timestamp, without_absent

# New York's daylight-saving transition skips 02:00 to 03:00 on this date.
START = datetime(2026, 3, 8)

# The last two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_TEXT = ["", " ", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
TITLES = (
    ["Hot"] * 5
    + ["hot", "Hot\N{NO-BREAK SPACE}", "\tCold", "Caf\xe9", "Mild"]
    + _EDGE_CASE_TEXT
)
USERS = (
    ["Ada"] * 6
    + ["ada", "Abbott", "Ben", "Cy", "Di", "Eve", "192.0.2.1"]
    + _EDGE_CASE_TEXT
)
COMMENTS = [
    "fix",
    'a "quote"\nand a break',
    "\N{IDEOGRAPHIC SPACE}\x1f",
    "\N{ZERO WIDTH SPACE}",
]
SIZES = [0, 1, 500, 501, 501, 1000, 1001, 5000, 5001, 5001]
MIXED_TYPE_VALUES = [
    ABSENT,
    None,
    False,
    True,
    0,
    0.0,
    7,
    1.5,
    "",
    " ",
    "0",
    "12",
    [],
    [0],
    {},
]
INVALID_TIMESTAMPS = [
    "soon",
    "2026-02-30T10:15:00Z",
    "2026-03-08 02:30:00",
    "2026-03-08T02:30:00Z\n",
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "[1]",
    '"text"',
    "{}",
    '{"title": "Cut o',
    '{"title": "x"} y',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    return {
        "wiki_edits": generator.with_repeats(generator.edit, 700),
        "wiki_bot_edits": generator.with_repeats(generator.edit, 150),
        "wiki_dlq": generator.with_repeats(generator.dead_letter, 120),
        "raw_changes": numbered(
            generator.with_repeats(generator.delivery, 400), "delivery_id"
        ),
        "api_pages": numbered(generator.responses(40), "response_id"),
        "archive_lines": numbered(
            generator.with_repeats(generator.archive_line, 250), "line_id"
        ),
        "patrol_labels": generator.with_repeats(generator.label, 100),
        "load_runs": [generator.logged_run(index) for index in range(30)],
    }


class _RowGenerator(Random):
    def with_repeats(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        rows += self.choices(rows, k=count // 10)
        return self.sample(rows, len(rows))

    def mostly(
        self, default: object, alternatives: list, probability: float = 0.08
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def hour(self) -> datetime:
        days = self.choice([0, 0, 0, 1, 2, 16])
        hours = self.choice([0, 1, 2, 3, 23])
        return START + timedelta(days=days, hours=hours)

    def time(self) -> datetime:
        return self.hour() + timedelta(seconds=self.choice([0, 0, 1, 1800, 1801, 3599]))

    def event_id(self) -> int:
        return self.mostly(self.randrange(300), [7], 1 / 3)

    def title(self) -> str:
        return self.mostly(self.choice(TITLES), [f"Page {n}" for n in range(40)], 0.25)

    def run(self) -> dict:
        hour = self.hour()
        return {
            "run_id": f"{self.mostly('scheduled', ['manual'])}__{hour.isoformat()}+00:00",
            "window_start": hour,
            "ingested_at": hour + timedelta(minutes=self.choice([65, 70])),
        }

    def edit(self) -> dict:
        run, title = self.run(), self.title()
        optional = {
            "event_id": self.mostly(str(self.event_id()), ["", "None"]),
            "revision_id": self.randrange(60),
            "normalized_title": title.strip(),
            "namespace": self.mostly(0, [1, 4, 6, 100, 118], 0.2),
            "event_type": "edit",
            "user": self.choice(USERS),
            "user_is_anon": self.random() < 0.2,
            "byte_delta": self.choice(SIZES) * self.choice([1, -1]),
            "is_minor": self.random() < 0.4,
            "comment": self.choice(COMMENTS + _EDGE_CASE_TEXT),
            "server_name": "en.wiki.example",
            "event_timestamp": self.time()
            + timedelta(microseconds=self.mostly(0, [1, 999_999])),
            "publisher_ts": run["ingested_at"],
            "window_start": run["window_start"],
        }
        required = {"wiki": "enwiki", "title": title, "ingested_at": run["ingested_at"]}
        return {
            name: self.mostly(value, [None]) for name, value in optional.items()
        } | required

    def change(self) -> dict:
        base_fields = {
            "rcid": self.event_id(),
            "revid": self.randrange(60),
            "ns": 0,
            "type": self.mostly("edit", ["new", "log", "Edit"], 0.2),
            "title": self.title(),
            "user": self.choice(USERS),
            "userid": self.choice([0, 7]),
            "oldlen": self.choice(SIZES),
            "newlen": self.choice([0, 0, 1]),
            "comment": self.mostly(self.choice(COMMENTS), ["\N{GRINNING FACE}" * 501]),
            "timestamp": self.mostly(format_timestamp(self.time()), INVALID_TIMESTAMPS),
        }
        flags = {
            key: self.mostly(ABSENT, MIXED_TYPE_VALUES, 0.4)
            for key in ("minor", "bot", "Title")
        }
        fuzzed_fields = {
            key: self.mostly(value, MIXED_TYPE_VALUES, 0.05)
            for key, value in base_fields.items()
        }
        return without_absent(fuzzed_fields | flags)

    def json_text(self, value: dict) -> str | None:
        return self.mostly(
            json.dumps(value, ensure_ascii=self.random() < 0.5), INVALID_PAYLOADS
        )

    def delivery(self) -> dict:
        return {"payload": self.json_text(self.change()), **self.run()}

    def dead_letter(self) -> dict:
        size = self.choice(
            [5, "5", "007", "123456789", "1234567890", "-5", "5\n", "n/a"]
        )
        return {
            "raw_payload": self.json_text(self.change() | {"oldlen": size}),
            "error": self.choice([None, "", "bad size", "Bad size", "timed out"]),
            "ingested_at": self.run()["ingested_at"],
        }

    def responses(self, num_fetches: int) -> list[dict]:
        rows = []
        for fetch_id in range(num_fetches):
            run = self.run()
            for cursor in self.choices(
                [None, None, "", "a", "a", "b"], k=self.randint(1, 7)
            ):
                changes = [
                    self.mostly(self.change(), [None, 7])
                    for _ in range(self.randrange(4))
                ]
                next_cursor = self.choice([ABSENT, "a", "a", "b", "b", "", 5])
                text = body(self.mostly(changes, [None, {}]), next_cursor)
                response = {
                    "http_status": self.mostly(200, [None, 503], 0.15),
                    "body": self.mostly(text, INVALID_PAYLOADS, 0.15),
                }
                rows.append(
                    {"fetch_id": fetch_id, "request_cursor": cursor, **run, **response}
                )
        return self.sample(rows, len(rows))

    def archive_line(self) -> dict:
        record = {
            name: format_timestamp(value) if isinstance(value, datetime) else value
            for name, value in self.edit().items()
        }
        fuzzed_fields = {
            name: self.mostly(value, MIXED_TYPE_VALUES, 0.03)
            for name, value in record.items()
        }
        line = self.json_text(without_absent(fuzzed_fields))
        return {"object_name": "raw/day/run.ndjson", "line": line}

    def label(self) -> dict:
        return {
            "revision_id": self.randrange(70),
            "reviewed_at": self.hour(),
            "is_vandalism": self.choice([True, False, None]),
        }

    def logged_run(self, index: int) -> dict:
        return {
            "run_id": f"run {index}",
            "execution_time": self.time() + timedelta(hours=self.choice([0, 0, 2])),
            "state": self.choice(
                ["success", "Success", "failed", "failed", "fetched", None]
            ),
        }
