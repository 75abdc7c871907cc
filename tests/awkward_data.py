"""Generate small random tables that satisfy the data contracts but are otherwise full of edge cases.

All data, including the malformed files and lines, is synthetic. Values are drawn from small pools, so that
ties, boundary values, nulls, duplicates and inconsistent denormalized columns are all frequent.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queuelens.sources.report_lines import HEADER
from queuelens.sources.schemas import TABLE_SCHEMAS

START = datetime(2026, 3, 7, 20)
QUEUES = [("acme/app", "main")] * 4 + [
    ("acme/app", "Main"),
    ("acme/lib/x", "main"),
    ("solo", ""),
    ("é/😀", "a=b/%20+"),
]
NAMES = [
    "build",
    "Build",
    "build ",
    "lint",
    "test",
    "docs",
    "Unknown",
    "",
    "～",
    "😀 pack",
    None,
]
STATUSES = ["COMPLETED"] * 6 + [
    "completed",
    "QUEUED",
    "in_progress",
    "IN_PROGRESS",
    "WAITING",
    "PENDING",
    "",
    None,
]
CONCLUSIONS = [
    "SUCCESS",
    "success",
    "FAILURE",
    "failure",
    "CANCELLED",
    "SKIPPED",
    "TIMED_OUT",
    "",
    None,
    None,
]
AUTHORS = ["ada", "Ada", "bo", "N/A", "", None]
TITLES = ["Mend cache", "Migrate <store> & index", 'say "hi"\nthere', "%s 😀", "", None]
ESTIMATES = [None, 0, -61, -60, 1, 59, 900, 1800, 3600, 5553]
UNREADABLE_TIMES = [
    *(
        "",
        " ",
        "soon",
        "2026-03-08",
        "2026-03-08 02:30:00",
        "2026-02-30T00:00:00",
        "2026-03-08T24:00:00",
    ),
    *(
        "2026-03-08T02:30:60Z",
        "2026-03-08T02:30:00.1234567",
        "2026-03-08T02:30:00+0100",
        "2026-03-08T02:30:00Z\n",
    ),
    *(
        "2026-03-08T02:30:00z",
        "2026-3-8T02:30:00",
        "0000-01-01T00:00:00",
        "2026-03-08T02:30:00+25:00",
    ),
]


class _RowFactory(random.Random):
    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def instant(self, quarter_hours=200):
        jitter = self.choice([0, 0, 0, 0, 1, -1, 500_000, 61_000_000])
        return START + timedelta(
            minutes=15 * self.randrange(quarter_hours), microseconds=jitter
        )

    def time_text(self, quarter_hours=200):
        if self.random() < 0.12:
            return self.choice([None, None, "", *UNREADABLE_TIMES])
        zone, minutes = self.choice(
            [
                ("", 0),
                ("Z", 0),
                ("Z", 0),
                ("+02:00", 120),
                ("-07:30", -450),
                ("-00:30", -30),
            ]
        )
        return (
            self.instant(quarter_hours) + timedelta(minutes=minutes)
        ).isoformat().replace(".500000", ".5") + zone

    def some(self, factory, *lengths):
        return self.maybe(
            [self.maybe(factory(), 0.05) for _ in range(self.choice(lengths))], 0.05
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def api_check(self):
        return {
            "name": self.choice(NAMES),
            "status": self.choice(STATUSES),
            "conclusion": self.choice(CONCLUSIONS),
            "startedAt": self.time_text(),
            "completedAt": self.time_text(),
            "detailsUrl": self.choice(["https://ci.example/1", "", " ", None]),
            "context": self.choice(["gate", "", None]),
            "state": self.choice(["PENDING", "queued", "COMPLETED", None]),
            "targetUrl": self.choice(["https://gate.example", "", None]),
        }

    def api_entry(self):
        checks = self.some(self.api_check, *[0, 1, 2, 3, 10, 11] * 4, 99, 100)
        rollup = {
            "state": self.choice(["PENDING", "failure", None]),
            "contexts": self.maybe({"nodes": checks}),
        }
        commit = {
            "oid": self.choice(["0123456789", "😀bc", None]),
            "statusCheckRollup": self.maybe(rollup),
        }
        pull_request = {
            "number": self.maybe(self.randrange(25)),
            "title": self.choice(TITLES),
            "author": self.maybe({"login": self.choice(AUTHORS)}),
            "createdAt": self.time_text(),
            "url": self.maybe("https://code.example/pull"),
        }
        return {
            "position": self.maybe(self.randrange(5)),
            "state": self.choice(["QUEUED", "MERGEABLE", None]),
            "estimatedTimeToMerge": self.choice(ESTIMATES),
            "enqueuedAt": self.time_text(),
            "headCommit": self.maybe(commit, 0.2),
            "pullRequest": self.maybe(pull_request),
        }

    def api_response(self, response_id):
        repository, branch = self.choice(
            [*QUEUES, *[(f"many/{self.randrange(20)}", "main")] * 3]
        )
        owner, _, name = repository.partition("/")
        entries = {
            "totalCount": self.maybe(self.randrange(6)),
            "nodes": self.some(self.api_entry, 0, 1, 2, 4),
        }
        data = entries
        for field in ("entries", "mergeQueue", "repository"):
            data = {field: self.maybe(data, 0.02)}
        errors = self.choice(
            [None] * 25
            + [[], [None], [{"type": "LIMIT", "message": "later"}, {"type": "OTHER"}]]
        )
        return {
            "response_id": response_id,
            "repo_owner": owner,
            "repo_name": name,
            "branch": branch,
            "polled_at": self.instant(),
            "landed_at": self.instant(),
            "http_status": self.choice([200] * 20 + [399, 400, 502, None]),
            "body": self.maybe(
                {"data": self.maybe(data, 0.02), "errors": errors}, 0.03
            ),
        }

    def sparse(self, fields):
        """Return a copy of a JSON object with a few fields randomly dropped or set to null."""
        return {
            name: self.maybe(value, 0.04)
            for name, value in fields.items()
            if self.random() > 0.04
        }

    def stored_entry(self):
        def make_check():
            fields = {
                "name": self.choice(NAMES),
                "status": self.choice(STATUSES),
                "extra": {"name": 1},
            }
            return self.sparse(
                {
                    **fields,
                    "started_at": self.time_text(3),
                    "completed_at": self.time_text(),
                }
            )

        counts = {
            name: self.randrange(2)
            for name in ("total_checks", "running", "completed", "queued")
        }
        ci_status = {
            "ci_started_at": self.time_text(3),
            **counts,
            "checks": self.some(make_check, 0, 1, 3),
        }
        return self.sparse(
            {
                "position": self.randrange(5),
                "pr_title": self.choice(TITLES),
                "enqueued_at": self.time_text(),
                "estimated_time_to_merge_seconds": self.choice(ESTIMATES),
                "commit": {"sha": "abc"},
                "ci_status": self.sparse(ci_status),
            }
        )

    def snapshot_file(self, file_index):
        repository, branch = self.choice(QUEUES)
        fields = {
            "timestamp": self.time_text(self.choice([3, 200])),
            "repository": repository,
            "branch": branch,
            "total_prs": self.maybe(self.randrange(-1, 5), 0.3),
            "entries": self.some(self.stored_entry, 0, 1, 2, 3),
        }
        text = json.dumps(
            self.sparse(fields),
            indent=self.choice([None, 2]),
            ensure_ascii=self.random() < 0.5,
        )
        malformed = [
            None,
            "",
            " \t\r\n",
            "null",
            "words",
            text[:-3],
            f"[{text}]",
            text + text,
            text + " x",
        ]
        malformed += [
            json.dumps({**fields, **bad})
            for bad in ({"branch": 7}, {"total_prs": "1"}, {"entries": "no"})
        ]
        malformed += [
            text.replace('"abc"', "true"),
            text.replace('"position": 1', '"position": 1.0'),
        ]
        folder = self.choice(
            [
                "",
                "/",
                "a/stats/",
                "a/stats/",
                ' b, "c"/',
                "merge_queue_x.json/",
                "line\nbreak/é/",
            ]
        )
        name = self.choice(
            ["merge_queue_{}.json"] * 12
            + ["Merge_queue_{}.json", "merge_queue_{}.json.tmp", "{}.log"]
        )
        return {
            "file_path": folder + name.format(file_index),
            "modified_at": self.instant(2),
            "content": self.choice(malformed) if self.random() < 0.2 else text,
        }

    def report_line(self):
        metrics = ["", "", "0", "0.0", "-1.5", "92.55", "1e3", "2.5E-4", "007"]
        ts = self.instant(400).strftime("%Y-%m-%d,%H:%M:%S")
        line = f"{ts},{self.randrange(-1, 5)},{self.choice(metrics)},{self.choice(metrics)}"
        malformed = [
            HEADER,
            "",
            " ",
            "\r",
            line[:15],
            f"{line},",
            f" {line}",
            f"{ts},,,",
            f"{ts},1.0,,",
        ]
        malformed += [
            f"{ts},+1,,",
            f"{ts},1,.5,",
            f"{ts},1,,NaN",
            f"{ts},{2**63},,",
            f'{ts},"1",,',
        ]
        malformed += [
            "2026-02-30,01:00:00,1,,",
            "2026-03-08,24:00:00,1,,",
            f"{ts},١,,",
            HEADER.upper(),
        ]
        return (self.choice(malformed) if self.random() < 0.15 else line) + self.choice(
            ["", "\r"]
        )

    def history(self):
        snapshots, entries, checks = [], [], []
        for snapshot_id in self.sample(range(-5, 900), 420):
            repository, branch = self.choice(QUEUES)
            poll = {
                "snapshot_id": snapshot_id,
                "repository": repository,
                "branch": branch,
                "taken_at": self.instant(),
            }
            if self.random() < 0.95:
                total_prs = self.choice([None, -1, 0, 0, 0, 1, 2, 4, 5, 5, 6, 7, 40])
                name = f"merge_queue_{self.randrange(4)}.json"
                snapshots.append(
                    {
                        **poll,
                        "file_name": name,
                        "total_prs": total_prs,
                        "loaded_at": self.instant(400),
                    }
                )
            for entry_index in self.sample(range(7), self.choice([0, 1, 2, 4, 6])):
                entry = self.history_entry(self.astray(poll), entry_index)
                if self.random() < 0.95:
                    entries.append(entry)
                for check_index in self.sample(range(9), self.choice([0, 1, 3])):
                    checks.append(
                        self.history_check(self.astray(poll), entry, check_index)
                    )
        return {
            "queue_snapshots": snapshots,
            "queue_entries": entries,
            "entry_checks": checks,
        }

    def astray(self, poll):
        """Return the denormalized poll columns for an entry or check, occasionally inconsistent with the poll."""
        if self.random() < 0.95:
            return poll
        repository, branch = self.choice(QUEUES)
        return {
            **poll,
            "repository": repository,
            "branch": branch,
            "taken_at": self.instant(),
        }

    def history_entry(self, poll, entry_index):
        period = (poll["taken_at"] - START) // timedelta(hours=6)
        pr_offset = self.randrange(8)
        enqueued_at = START + timedelta(
            hours=6 * period - self.choice([0, 0, 0, 30]), minutes=15 * (pr_offset // 2)
        )
        return {
            **poll,
            "entry_index": entry_index,
            "queue_position": self.maybe(self.randrange(5)),
            "state": self.choice(["QUEUED"] * 6 + ["queued", None]),
            "pr_number": self.maybe(pr_offset + period, 0.05),
            "pr_title": self.choice(TITLES),
            "author": self.choice(AUTHORS),
            "enqueued_at": self.maybe(enqueued_at, 0.05),
            "estimated_time_to_merge_seconds": self.choice(ESTIMATES),
            "commit_sha": self.maybe(f"c{period}-{pr_offset}-{self.choice('aaab')}"),
            "overall_state": self.choice(
                ["PENDING"] * 7 + ["FAILURE", "failure", None]
            ),
        }

    def history_check(self, poll, entry, check_index):
        started_at = poll["taken_at"].replace(minute=0) - timedelta(
            minutes=self.choice([0, 0, 30, 120, 135, 11_000])
        )
        duration = timedelta(
            seconds=self.choice(
                [-1, 0, 0.000001, 60, 600, 900, 1800, 3600, 5400, 20_000.5]
            )
        )
        url = f"https://ci.example/runs/{self.choice(['1', '01', '2', '9' * 25])}/job/{self.randrange(30)}"
        return {
            **poll,
            "entry_index": entry["entry_index"],
            "check_index": check_index,
            "commit_sha": entry["commit_sha"] or "",
            "check_name": self.choice(NAMES),
            "status": self.choice(STATUSES),
            "conclusion": self.choice(CONCLUSIONS),
            "started_at": self.maybe(started_at),
            "completed_at": self.maybe(started_at + duration),
            "details_url": self.choice(
                [url] * 4 + [f"{url}\n", f"{url}?x", "/runs/١/job/1", "", None]
            ),
        }


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    factory = _RowFactory(seed)
    line_counts = {"a/report.csv": 300, "<b> & é/report.csv": 40, "A/report.csv": 1}
    lines = [
        {"report_path": path, "line_no": line_no, "line_text": factory.report_line()}
        for path, line_count in line_counts.items()
        for line_no in factory.sample(range(1, 400_000), line_count)
    ]
    return {
        "api_responses": factory.with_copies(
            [factory.api_response(i) for i in factory.sample(range(999), 220)]
        ),
        "snapshot_files": [factory.snapshot_file(i) for i in range(400)],
        "report_lines": [
            *lines,
            {"report_path": "header only.csv", "line_no": 1, "line_text": HEADER},
        ],
        **{name: factory.with_copies(rows) for name, rows in factory.history().items()},
    }


def write_tables(data_dir, tables: dict[str, list[dict]], files: int = 3) -> str:
    """Append rows to the tables in `data_dir`, writing `files` new Parquet files per table."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        num_existing = len(list(table_dir.iterdir()))
        for i in range(files):
            pq.write_table(
                pa.Table.from_pylist(rows[i::files], schema),
                table_dir / f"{num_existing + i}.parquet",
            )
    return str(data_dir)
