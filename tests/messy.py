"""Generate a synthetic dataset with a high proportion of edge cases and deliberately corrupted rows.

Values are drawn from small pools, so ties, shared URLs, cycles and timestamps exactly on a boundary are common.
"""

import json
from datetime import datetime, timedelta, timezone
from random import Random

from tests.builders import verdict

MISSING = object()

LOAD_TIMES = [
    datetime(2025, month, day)
    for month, day in [(1, 13), (3, 1), (4, 2), (5, 1), (6, 15), (6, 30)]
]
LANDING_TIMES = [
    datetime(2025, 7, day, hour)
    for day, hour in [(1, 8), (1, 9), (2, 0), (3, 12), (4, 6)]
]
REPOSITORIES = [
    "alpha",
    "beta gamma",
    ".dotted",
    "_under",
    "ünï+50%",
    "co:lon",
    "[br]{ace}*",
]
NAMES = [
    "bug",
    "Bug",
    " bug ",
    "Ärger",
    "ärger",
    "docs",
    "",
    "Zeta",
    "🚧 blocked",
    "ﬁx",
    None,
]
TEXTS = [
    "",
    " padded ",
    "NULL",
    "Data LOSS on save",
    "It CRASHes\nslowly",
    "wor\u212aaround",
    'a "typo" 😀 \u2028',
    "100% %s {body}",
    None,
    MISSING,
]
URL_PREFIXES = ["https://forge.example/a/issues/", "https://forge.example/b/issues/"]


class _MessyDataGenerator(Random):
    def pick(self, *values):
        return self.choice(values)

    def mostly(self, value, *edge_cases):
        return value if self.random() < 0.88 else self.pick(None, MISSING, *edge_cases)

    def record(self, **fields) -> dict:
        return {name: value for name, value in fields.items() if value is not MISSING}

    def record_id(self, pool_size: int):
        number = self.randrange(pool_size)
        return self.mostly(2**53 + number if number % 7 == 0 else number)

    def time(self):
        base_time = self.pick(
            datetime(2023, 12, 30),
            datetime(2024, 2, 28),
            datetime(2024, 12, 29),
            datetime(2025, 6, 1),
        )
        timestamp = base_time + timedelta(
            days=self.pick(0, 0, 1, 2, 7, 30),
            seconds=self.pick(0, 0, 0.25, 0.9, 27, 86399),
        )
        tz = timezone(timedelta(minutes=self.pick(0, 0, 330, -480)))
        text = (
            timestamp.replace(tzinfo=timezone.utc)
            .astimezone(tz)
            .isoformat()
            .replace("+00:00", "Z")
        )
        return self.mostly(
            text,
            "unknown",
            "",
            2024,
            True,
            "2009-12-30T23:00:00Z",
            "2036-01-02T00:00:00Z",
        )

    def url(self, number: int | None = None):
        return self.mostly(
            self.choice(URL_PREFIXES)
            + str(self.randrange(30) if number is None else number)
        )

    def body(self):
        number = self.randrange(30)
        links = [
            f"Duplicate OF #{number}",
            f"duplicate of #{number}, duplicate of #1",
            f"see #{number}x #0{number}",
        ]
        return self.choice(links if self.random() < 0.4 else TEXTS)

    def user(self):
        user_record = self.record(
            id=self.record_id(14),
            login=self.mostly(self.pick("ann", "Bo", "çe")),
            type=self.mostly(self.pick("User", "User", "Bot", "bot")),
            site_admin=self.mostly(self.random() < 0.5, "maybe"),
        )
        return self.mostly(user_record, "ghost", [user_record])

    def issues(self) -> dict:
        labels = [
            self.pick(*[self.record(id=self.record_id(18))] * 9, None, 3)
            for _ in range(self.randrange(5))
        ]
        issue_id = self.record_id(90)
        stable_url = (
            f"{URL_PREFIXES[0]}{issue_id}" if isinstance(issue_id, int) else None
        )
        return self.record(
            url=self.pick(stable_url, self.url()),
            id=issue_id,
            number=self.mostly(self.randrange(30), "n/a", 2.5),
            user=self.user(),
            milestone=self.mostly(self.record(id=self.record_id(8)), "v1"),
            labels=self.mostly(labels, "bug", {"id": 1}),
            state=self.mostly(self.pick("open", "closed"), "Open"),
            title=self.choice(TEXTS),
            body=self.body(),
            comments=self.mostly(self.randrange(3), "many"),
            locked=self.mostly(self.random() < 0.2, "maybe"),
            created_at=self.time(),
            updated_at=self.time(),
            closed_at=self.pick(None, self.time(), self.time()),
            author_association=self.mostly(self.pick("NONE", "OWNER")),
            pull_request=self.pick(MISSING, MISSING, None, {}, {"url": "p"}, "yes"),
            Title=self.pick(MISSING, MISSING, "another field"),
        )

    def comments(self) -> dict:
        return self.record(
            id=self.record_id(260),
            issue_url=self.url(self.pick(1, None, None)),
            user=self.user(),
            author_association=self.mostly("NONE"),
            body=self.body(),
            created_at=self.time(),
            updated_at=self.time(),
        )

    def labels(self) -> dict:
        return self.record(
            id=self.record_id(15),
            name=self.choice(NAMES),
            color=self.mostly("001e05"),
            description=self.choice(TEXTS),
            default=self.mostly(True, "maybe"),
            created_at=self.pick(MISSING, self.time()),
            updated_at=self.pick(MISSING, MISSING, self.time()),
        )

    def milestones(self) -> dict:
        timestamps = {
            name: self.time() for name in ("due_on", "created_at", "updated_at")
        }
        return self.record(
            id=self.record_id(10),
            number=self.mostly(1, "one"),
            title=self.choice(TEXTS),
            closed_at=self.pick(None, self.time()),
            **timestamps,
        )

    def payload(self, entity: str) -> str:
        text = json.dumps(getattr(self, entity)(), ensure_ascii=self.random() < 0.5)
        return (
            text
            if self.random() < 0.96
            else self.pick('{"message": "busy"}', "null", "7", f"[{text}]", "{}")
        )

    def bronze(self, entity: str, count: int) -> list[tuple]:
        files = [f"raw/{entity}/{name}/x.json" for name in REPOSITORIES[:2]] + [
            "flat.json"
        ]
        rows = [
            (self.payload(entity), self.choice(LOAD_TIMES), self.choice(files))
            for _ in range(count)
        ]
        rows += [(None, LOAD_TIMES[-1], files[0])] * 2 + self.sample(rows, count // 10)
        self.shuffle(rows)
        return rows

    def landing_lines(self) -> list[tuple]:
        entity_by_path = {
            f"raw/{entity}/{name}/{entity}_raw.json{self.pick('', '.gz')}": entity
            for entity in ("issues", "comments", "labels")
            for name in REPOSITORIES
        }
        entity_by_path |= {
            "raw/issues/flat.json": "issues",
            "raw/pulls/alpha/x.json": "issues",
            "notes.txt": "labels",
        }
        return [
            (path, modified_at, line_index + 1, self.line(entity))
            for path, entity in entity_by_path.items()
            for modified_at in self.sample(LANDING_TIMES, self.randint(1, 3))
            for line_index in range(self.randint(1, 12))
        ]

    def line(self, entity: str) -> bytes:
        valid = self.payload(entity).encode()
        tolerated = [
            b"",
            b"   ",
            b"\\N",
            b"NULL",
            b"  " + valid + b" ",
            valid.replace(b"NONE", b"N\xffNE"),
        ]
        malformed = (
            [valid[:-3], b"<html>", b" NULL", b"\t", b"{} {}", b'{"id": 1}] x']
            if entity != "labels"
            else []
        )
        return valid if self.random() < 0.7 else self.choice(tolerated + malformed)

    def api_pages(self) -> list[tuple]:
        pages = [
            (
                repository,
                run_no,
                endpoint,
                page_no,
                *self.response(endpoint.rpartition("/")[2]),
            )
            for repository in [*REPOSITORIES, "owner/name", "..", "raw"]
            for run_no in self.sample([1, 1, 1, 2, 4], 2)
            for endpoint in ("labels", "milestones", "issues", "issues/comments")
            for page_no in (1, 2, 3)
            if self.random() < 0.9
        ]
        return [(request_id, *page) for request_id, page in enumerate(pages)]

    def response(self, entity: str) -> tuple[int, str | None]:
        if self.random() < 0.08:
            invalid_bodies = (None, '{"message": "no"}', "[{", "[] x")
            return self.pick(
                (403, "[]"), (500, None), *((200, body) for body in invalid_bodies)
            )
        return (
            200,
            "[\n"
            + ",\n".join(
                self.payload(entity) for _ in range(self.pick(0, 3, 99, 100, 100, 101))
            )
            + "]",
        )

    def log_row(self) -> tuple:
        issue_id, title, body = (
            None if v is MISSING else v
            for v in (self.record_id(50), *self.choices(TEXTS, k=2))
        )
        severity = self.pick("critical", "high", "medium", "low", "High", " low", None)
        details = (
            self.pick(0.5, 1.2, None),
            "why",
            None,
            self.pick("m1", "m2"),
            self.choice(LOAD_TIMES[:2]),
        )
        return (
            None if issue_id is None else str(issue_id),
            title,
            body,
            severity,
            *details,
        )

    def model_replies(self) -> list[tuple]:
        invalid = [
            None,
            "",
            "no",
            "[]",
            "null",
            f"```json\n{verdict()}\n```",
            verdict() + " thanks",
            verdict()[:-2],
            "{}",
            verdict("High"),
            verdict(["low"]),
            verdict(None),
            verdict(confidence="0.5"),
            verdict(confidence=1.01),
            verdict(confidence=True),
            verdict(reasoning=3),
            verdict(evidence=["a"]),
            verdict(evidence=None),
        ]
        valid = [
            verdict("low", confidence=0),
            verdict("critical", confidence=1, extra={}),
            verdict(confidence=1e-7),
        ]
        calls = [
            (
                str(issue_id),
                attempt_no,
                "m3",
                LANDING_TIMES[attempt_no],
                self.choice(self.pick(valid, invalid)),
            )
            for issue_id in range(90)
            for attempt_no in self.choices([1, 1, 2, 3, 4], k=4)
        ]
        return [(call_id, *call) for call_id, call in enumerate(calls)]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _MessyDataGenerator(seed)
    return {
        "bronze_issues": generator.bronze("issues", 350),
        "bronze_comments": generator.bronze("comments", 700),
        "bronze_labels": generator.bronze("labels", 60),
        "bronze_milestones": generator.bronze("milestones", 30),
        "landing_lines": generator.landing_lines(),
        "api_pages": generator.api_pages(),
        "issues_enrich": [generator.log_row() for _ in range(90)],
        "model_replies": generator.model_replies(),
    }
