"""Small edge-case tables with skewed keys, ties, duplicates, nulls and boundary values.

All data is synthetic, and many archive lines are deliberately malformed.
"""

import json
import math
import random
from datetime import timedelta

import pyarrow.parquet as pq

from issueclock import schemas
from issueclock.functions.times import utc
from tests.support.builders import arrow_table, event_line, iso

TABLES = (
    schemas.ARCHIVE_LINES,
    schemas.WIDE_FACT,
    schemas.DIM_REPO,
    schemas.DIM_ORG,
    schemas.DIM_USER,
    schemas.DIM_ISSUE,
    schemas.WAREHOUSE_FILES,
    schemas.TRAINING_ISSUES,
    schemas.WORD_VECTORS,
    schemas.LOGGED_PREDICTIONS,
)

# Includes characters that sort differently by code point than by UTF-16 code unit.
NAMES = [None, "", " ", "a", "A", "b", "é", "ｚ", "𝒛"]
WORDS = "crash Crash slow typo docs the the the Größe данные 速度 ٣٤ x1 ｚ 𝒛 é 🐛 a_b".split()
LABELS = [None, "", "bug", "Bug", " bug", "question", "Enhancement", "É", "ｚ", "𝒛"]
DURATIONS = [None, None, -5, 0, 0.25, 3, 3, 24, 50, 168, 168, 700]

BROKEN_LINES = [
    "",
    "   ",
    "null",
    "42",
    '"IssuesEvent"',
    "}{",
    "{}",
    "[]",
    f"[{event_line(1)}]",
    event_line(1)[:-1],
    event_line(1)[:60],
    event_line(1) + "}",
    event_line(1) + " tail",
    event_line(1) + event_line(2),
    event_line(1) + "," + event_line(2),
    event_line(1).replace('"', "'"),
]
BAD_IDS = [None, "", "x1", " 7", "7.0", 7.5, True, "9" * 19, {"n": 1}]
BAD_TIMES = [
    None,
    "",
    "2024",
    "2024-12-05",
    "2024-02-30T00:00:00Z",
    "2024-12-05T25:00:00Z",
    17,
]
ALTERNATE_FORMAT_TIMES = [
    "2024-12-09T07:30:00+02:00",
    "2024-12-09T07:30:00.25Z",
    "2024-12-09T07:30",
]
FILES = [
    *(
        f"2024-12-{day:02}-{hour}.json.gz"
        for day in (1, 8, 15, 31)
        for hour in (1, 2, 9, 10, 23)
    ),
    "2024-12-09-03.json.gz",
    "2024-11-30-23.json.gz",
    "notes.txt",
]


class _DataGenerator(random.Random):
    def key(self, upper_bound, nullable=True):
        """Return a skewed random key; key 1 accounts for a third of all rows."""
        return self.choice(
            [
                1,
                1,
                1,
                *self.choices(range(2, upper_bound), k=5),
                None if nullable else 2,
            ]
        )

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def moment(self, start, days):
        """Return a random timestamp, biased to day boundaries to create ties and hit cutoffs."""
        offset = self.choice([0, 0, 1, 1_000_000, self.randrange(86_400_000_000)])
        return start + timedelta(days=self.randrange(days), microseconds=offset)

    def closing(self, created_at):
        hours = self.choice(DURATIONS)
        return (
            None
            if hours is None or created_at is None
            else created_at + timedelta(hours=hours)
        )

    def text(self):
        words = self.choices(WORDS, k=self.choice([0, 2, 9, 300]))
        return self.maybe(self.choice(" \n,").join(words))

    def labels(self):
        label = {
            "id": self.key(5),
            "default": self.choice([None, True, False]),
            "color": "aa00ff",
        }
        entries = [
            label | {"name": self.choice(LABELS)} for _ in range(self.randrange(4))
        ]
        return self.maybe([self.maybe(entry) for entry in entries])

    def milestone(self, format_timestamp=lambda ts: ts):
        milestone = {
            "id": self.key(6),
            "title": self.choice(NAMES),
            "state": self.choice(["open", "closed", None]),
            "open_issues": self.maybe(self.randrange(3)),
            "closed_issues": self.maybe(self.randrange(3)),
            "due_on": self.maybe(format_timestamp(utc(2025, 1, 1))),
            "updated_at": self.maybe(
                format_timestamp(utc(2024, 10, self.randrange(1, 4)))
            ),
        }
        return self.choice([None, milestone])

    def snapshot(self):
        return {
            "issue_title": self.text(),
            "issue_body": self.text(),
            "author_association": self.choice(NAMES),
            "issue_creator": self.maybe(
                {"id": self.key(6), "is_bot": self.choice([0, 1, None])}
            ),
            "issue_comment_count": self.maybe(self.choice([0, 0, 1, 40])),
            "num_assignees": self.maybe(self.randrange(3)),
            "labels": self.labels(),
            "milestone": self.milestone(),
        }

    def with_copies(self, rows):
        """Duplicate a few rows, and repeat one so that it makes up about a third of the table."""
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        self.shuffle(rows)
        return rows

    def fact_row(self, event_id):
        created_at = self.maybe(self.moment(utc(2024, 9, 25), 10))
        window_start = self.choice(
            [utc(2024, 9, 29), utc(2024, 10, 30), utc(2024, 11, 29)]
        )
        return self.snapshot() | {
            "event_id": event_id,
            "action": self.choice([*schemas.ACTIONS * 5, "Closed", "a/b=c", ""]),
            "issue_state": self.choice(["open", "closed"] * 4 + ["Open", None]),
            "issue_state_reason": self.choice([None, "", "completed"]),
            "issue_created_at": created_at,
            "issue_closed_at": self.closing(created_at),
            "event_created_at": self.moment(window_start, 4),
            "issue_id": self.key(150, nullable=False),
            "user_id": self.key(12),
            "org_id": self.key(8),
        }

    def account(self, id_upper_bound, name_field):
        attributes = {name_field: self.choice(NAMES), "url": self.choice(NAMES[:4])}
        return self.choice(
            [None, "ghost", *[attributes | {"id": self.key(id_upper_bound)}] * 8]
        )

    def archive_line(self, event_id, shared_fields):
        created_at = self.moment(utc(2024, 12, 1), 3)
        closed_at = self.closing(created_at)
        user = {
            "id": self.key(9),
            "login": self.choice(["ada", "ci[bot]", None]),
            "url": "u",
        }
        issue = {
            "id": self.choice(
                [shared_fields["issue_id"], str(shared_fields["issue_id"])] * 20
                + BAD_IDS
            ),
            "title": self.text(),
            "state": self.choice(["open", "closed", "closed", None]),
            "comments": self.choice([0, 3, "4", "many", None]),
            "created_at": self.choice([iso(created_at)] * 8 + ["soon"]),
            "updated_at": self.choice(
                [iso(created_at), iso(utc(2024, 12, 2)), None, "soon"]
            ),
            "closed_at": closed_at and iso(closed_at),
            "user": self.choice([None, "ghost", {}, user, user | {"type": "Bot"}]),
            "assignees": self.choice([None, [], [{"id": 1}, None, 3], "nobody"]),
            "labels": self.choice([self.labels()] * 5 + ["none"]),
            "milestone": self.milestone(iso),
        }
        valid_timestamps = [iso(utc(2024, 12, day, 5)) for day in (8, 9)] * 15
        line = event_line(
            event_id,
            self.choice([shared_fields["action"]] * 10 + ["labeled", "Closed", None]),
            issue=issue,
            id=self.choice([event_id, str(event_id)] * 20 + BAD_IDS),
            type=self.choice(
                ["IssuesEvent"] * 12 + ["IssueCommentEvent", "issuesevent", None]
            ),
            created_at=self.choice(
                valid_timestamps + ALTERNATE_FORMAT_TIMES + BAD_TIMES
            ),
            repo=self.account(20, "name"),
            actor=shared_fields["actor"],
            org=shared_fields["org"],
        )
        escaped_line = json.dumps(json.loads(line)).replace(
            "IssuesEvent", "\\u0049ssuesEvent"
        )
        return self.choice([line, line, escaped_line, f" {line} "])

    def archive(self):
        lines = list(BROKEN_LINES)
        for event_id in range(500, 800):
            # Versions of the same event share their keys, as redelivered events do.
            shared_fields = {
                "issue_id": self.key(200, nullable=False),
                "action": self.choice([*schemas.ACTIONS, "created"]),
                "actor": self.account(20, "login"),
                "org": self.account(12, "login"),
            }
            num_versions = 60 if event_id == 500 else self.choice([1, 1, 2, 3])
            lines += [
                self.archive_line(event_id, shared_fields) for _ in range(num_versions)
            ]
        return self.with_copies(
            [{"file_name": self.choice(FILES), "line": x} for x in lines]
        )

    def dimension(self, num_rows, name_field):
        rows = [{"id": self.key(num_rows, nullable=False)} for _ in range(num_rows)]
        return [
            row | {name_field: self.choice(NAMES), "url": self.choice(NAMES[:4])}
            for row in rows
        ]

    def training_issue(self, issue_id):
        window_start = self.choice(
            [utc(2023, 7, 24), utc(2023, 9, 23), utc(2023, 9, 30)]
        )
        created_at = self.moment(window_start, 10)
        row = self.snapshot() | {
            "issue_id": issue_id,
            "repo_id": self.key(40, nullable=False),
        }
        if created_at >= utc(2023, 10, 1) and self.random() < 0.2:
            row["author_association"] = "FIRST_TIMER"
        return row | {
            "issue_created_at": created_at,
            "issue_closed_at": self.closing(created_at),
        }

    def word_vectors(self):
        vectors = {
            word: [self.uniform(-1, 1) for _ in range(50)]
            for word in ("crash", "Crash", "the", "größe", "速度", "𝒛", ",")
        }
        short_vector = [0.5] * 49
        vectors |= {
            "slow": short_vector,
            "typo": [*short_vector, math.nan],
            "docs": [*short_vector, None],
            "x1": [],
        }
        return [{"word": word, "vector": vector} for word, vector in vectors.items()]

    def predictions(self):
        hours = [
            None,
            math.nan,
            math.inf,
            -3.0,
            0.0,
            5.5,
            24.0,
            24.0,
            90.0,
            168.0,
            400.0,
            400.0,
        ]
        rows = []
        for issue_id in range(200):
            issue = {
                "issue_id": issue_id,
                "repo_id": self.key(60, nullable=False),
                "split": self.choice(["train", "validation", "test", "test", "Test"]),
                "actual_hours": self.choice(hours),
            }
            tied_hours = self.choice(hours)
            hours_by_config = {
                "linear": self.choice(hours),
                "ｚ": tied_hours,
                "𝒛": tied_hours,
                "mute": None,
            }
            hours_by_config["exact"] = issue["actual_hours"]
            rows += [
                issue | {"config": name, "predicted_hours": x}
                for name, x in hours_by_config.items()
            ]
        return self.with_copies(rows)


def generate_tables(seed=1):
    generator = _DataGenerator(seed)
    issues = [
        {"id": issue_id, "repo_id": generator.key(20), "creator_id": generator.key(9)}
        | {"created_at": generator.maybe(generator.moment(utc(2024, 9, 1), 30))}
        for issue_id in range(1, 130)
    ]
    files = [
        {
            "file_path": f"data/{index}",
            "table_name": generator.choice(
                ["fct_issue_event", "fct_issue_events", "dim_repo", "Dim"]
            ),
            "partition_action": generator.choice([None, "", "opened"]),
            "record_count": generator.choice([0, 0, 0, 9]),
            "file_size_in_bytes": generator.choice([1_000, 3 * 2**30]),
        }
        for index in range(30)
    ]
    return {
        "archive_lines": generator.archive(),
        "fct_issue_event": generator.with_copies(
            [generator.fact_row(n) for n in range(600)]
        ),
        "dim_repo": generator.dimension(16, "name"),
        "dim_org": generator.dimension(7, "name"),
        "dim_user": generator.dimension(10, "login"),
        "dim_issue": generator.with_copies(issues),
        "warehouse_files": files,
        "training_issues": [
            generator.training_issue(issue_id) for issue_id in range(300)
        ],
        "word_vectors": generator.word_vectors(),
        "logged_predictions": generator.predictions(),
    }


def write_tables(data_dir, rows_by_table):
    """Write each table to ``data_dir`` as Parquet; tables not in ``rows_by_table`` are empty."""
    data_dir.mkdir(exist_ok=True)
    for table in TABLES:
        table_data = arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(table_data, data_dir / f"{table.name}.parquet")
    return str(data_dir)
