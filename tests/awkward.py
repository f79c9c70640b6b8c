"""Generate a small edge-case dataset with many ties, boundary values, nulls, duplicates and malformed strings.

All rows are synthetic, including the deliberately corrupted logs and payloads.
"""

import gzip
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from runledger.sources.tables import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": "l_orderkey bigint, l_extendedprice double, l_discount double",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_name string",
    "documents": "doc_id bigint, text string",
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# Week boundaries, bounds used by the sample plans, and an hour that daylight saving skips in New York.
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 1, 8),
    datetime(2024, 1, 15, 6),
    datetime(2024, 1, 15, 12),
    datetime(2024, 1, 16),
    datetime(2024, 1, 22),
    datetime(2024, 3, 10, 2, 30),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    1e-6,
    -1e-6,
    0.5,
    10,
    -10,
    60,
    -60,
    600,
    -600,
    900,
    -900,
    3600,
    -3600,
    7200.25,
    -86400,
]
NUMBERS = [None, 0.0, 0.25, 10.5, -3.0, float("nan"), float("inf"), float("-inf")]
APPLICATIONS = ["app-1", "app-1", "app-2", "app-é", "app-unlisted"]
JOB_NAMES = ["hot"] * 6 + [
    "Hot",
    "hot ",
    "",
    "ADHOC-x",
    "x' OR '1'='1",
    "é",
    "e\u0301",
    "\U0001f69a" * 21,
    "\uffee",
]
PREFIXES = [
    None,
    "",
    "nobucket",
    "gs:///",
    *(f"s3://b{key}" for key in ("", "/", "/", "/x/", "/x", "//a b?c#d%20/")),
]
NON_TERMINAL_STATES = [
    "PENDING",
    "SCHEDULED",
    *["RUNNING"] * 8,
    None,
    "",
    "success",
    "FAILED ",
]
TERMINAL_STATE_CHOICES = [*["SUCCESS"] * 5, *["FAILED"] * 4, "CANCELLING", "CANCELLED"]
CONF_FRAGMENTS = [
    "--conf spark.driver.cores=2",
    "--conf spark.driver.cores=1234567",
    "--conf spark.driver.memory=512M",
    "--conf spark.driver.memory=8",
    "--conf spark.driver.cores=3 --conf spark.driver.memory=2T",
    '--conf "a=1\n"',
    '--conf "spark.driver.extraJavaOptions=-Db=1 -Da -D=x -D -Xss4m x-Dc=1 -Db=2=3\t-Dé=$(schedule_time)"',
    "--jars s3://b/a.jar,,s3://b/a.jar,local.jar,s3://b/x/",
    "--jars=s3://b/glued.jar",
    "--files s3://b/one.properties,s3://b/two.properties",
    '--files "s3://b/one.properties, s3://b/one.properties,s3://b/one.properties"',
    *[
        "--conf",
        "--jars",
        "--files",
        '"--conf"',
        "--confx",
        "--conf jars=x",
        "--conf conf=files=x",
        '--conf "t"q=q"t"',
    ],
    *['""', '"', "a=", "=b", "a=b=c", "A=1", "'", "\\", "\x0b", "\u00a0"],
    *["$(offset_hour)", "$(x$(offset_hour))", "$(Other) $(Other) $() $(é)"],
]
SQL_FRAGMENTS = [
    *[
        "INSERT INTO d.a",
        "insert  overwrite table D.B",
        "insert overwrite table d.c",
        "\u0130nsert overwrite",
    ],
    *["Create Table d.d", "CREATE TABLE IF NOT EXISTS d.e"],
    *[
        "FROM d.a",
        "from d.b",
        "JOIN d.c",
        "from\n`d.d`",
        "join d.e",
        "from",
        "from plain",
    ],
    *[";", ";", "'", '"', "`", "\\", "--", "/*", "*/", "/", "-", "*", "'it\\'s;'"],
    *["1, 2 ,3", "x1", "1.5e3", ".5", "?", ",", "#", "\\N", "null"],
    *["\n", "\r\n", "\r", "\t", "\x0b", "\u2028", "\u212a", "\U0001f69a", "\ufeff"],
]
STAGE_REPORT_TEMPLATE = "StageClock: stage {} done: tasks=2 millis={} spilled_bytes={}"
LOG_LINES = [
    "24/01/15 06:00:00 INFO A.b$c: task 12 ended",
    "24/03/10 02:30:00 WARN Store: request Timed Out twice: timed out",
    "24/02/30 00:00:00 ERROR A: no such day",
    "24/01/01 23:59:60 DEBUG A: ",
    "99/12/31 24:00:00 INFO A:  x \r",
    "24/01/01 00:00:00 INFO A:",
    "24/01/01 00:00:00 TRACE A: x",
    "x\r24/01/01 00:00:00 INFO A: y",
    "a.BadException: table 'x1' and 'y at 12",
    "Caused by: f.DeepException: a: b\u2028c\r",
    *[
        "Caused by: b.OopsError",
        "Exception",
        "Error: ",
        "c.FooError:x",
        "d.BarError\r",
        "g.ErrorLike: x",
    ],
    *["\tat a.b(C.java:1)", " e.IndentedError: x", "", "", "t\u0130med out"],
    *[
        STAGE_REPORT_TEMPLATE.format(stage, millis, 10**12 - 1)
        for stage in ("1", "01", "2")
        for millis in (5, 7)
    ],
    STAGE_REPORT_TEMPLATE.format(3, 1, "1\r"),
    STAGE_REPORT_TEMPLATE.format(4, 1, 10**12),
]
BORDER = "+----+--+"
TABLE_HEADERS = [
    *[f"{BORDER}\n|name| b|\n{BORDER}\n"] * 3,
    f"{BORDER}\n|short|\n{BORDER}\n",
    f"{BORDER}\r\n",
    "",
]
TABLE_LINES = [
    BORDER,
    "|NULL| a|",
    "| a|b|\U0001f69a |",
    "|    |\t1|",
    "| timed out |",
    "+--+",
    "++",
    "",
    "+--+----+",
]
PROPERTY_LINES = [
    *[
        "a=1",
        "a = ${b}/x ",
        "b: ${c}${c}",
        "c=$",
        "c=${a}",
        "d=${c}{a}",
        "e=${gone}",
        "f=${f}",
        "g=${}${a b}",
        "h:=:",
    ],
    *[
        "bare",
        "=stray",
        " # note",
        "!note",
        "",
        "\tA\x0b=\\n # kept\r",
        "\u00a0k=v\u2028",
        "i=${e}",
        "j=\\1$0${h}",
    ],
]
ARGUMENTS = [
    None,
    [],
    ["spark-sql", "-e"],
    ["spark-sql", "-e", 'a\n"é"\\', "x"],
    [None, "-e", "x"],
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir``. Those missing from ``tables`` are written empty."""
    for name in ALL_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write a table's rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)


def arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named table's schema."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, ALL_SCHEMAS[table].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables in random row order, with duplicate rows in the tables that allow them."""
    generator = RandomDataGenerator(seed)
    runs = generator.job_runs()
    polls = [
        poll
        for run in [*runs[5:], ("app-2", "run-unknown", generator.time())]
        for poll in generator.polls(run)
    ]
    tables = {
        "applications": generator.applications(),
        "app_requests": generator.app_requests(),
        "job_requests": generator.repeat(
            [(i, generator.time(), generator.payload()) for i in range(120)]
        ),
        "task_runs": generator.task_runs(),
        "job_runs": generator.repeat(runs),
        "run_polls": generator.repeat(polls),
        "log_objects": generator.log_objects(runs, polls),
        "driver_logs": generator.driver_logs(runs),
        "store_objects": generator.repeat(generator.store_objects(runs)),
        "property_files": generator.property_files(),
        **generator.business_tables(),
    }
    return {name: generator.sample(rows, len(rows)) for name, rows in tables.items()}


class RandomDataGenerator(random.Random):
    def time(self, base_time: datetime | None = None) -> datetime:
        return (base_time or self.choice(BOUNDARY_TIMESTAMPS)) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def text(
        self, fragments: list[str], separators: list[str], max_fragments: int
    ) -> str | None:
        sampled = self.choices(fragments, k=self.randint(0, max_fragments))
        joined = "".join(
            self.choice(separators) * bool(i) + fragment
            for i, fragment in enumerate(sampled)
        )
        return None if self.random() < 0.1 else joined

    def repeat(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 4)

    def session_arguments(self) -> tuple:
        return (
            self.choice(JOB_NAMES),
            self.choice(["sql", "sql", "file", "SQL"]),
            self.text(SQL_FRAGMENTS, [" ", " ", ""], 7),
            self.choice([None, "", "a.py", "a.jar", ' a,"b".py ', "x" * 20]),
            self.choice(["role/a", "role/b"]),
            *self.choices(PREFIXES, k=3),
            self.text(CONF_FRAGMENTS, [" ", " ", " ", "\t\n", ""], 6),
        )

    def applications(self) -> list[tuple]:
        names = ["app-1", "app-2", "app-é", *(f"app-x{i}" for i in range(14))]
        return [
            (
                name,
                f"scope-{i % 6}",
                -i,
                None,
                self.choice(["Spark", "Spark", "Hive", "SPARK", "Spark "]),
                self.choice(["STARTED", "STOPPED"]),
                [None, "r1", "r2"][i % 3],
                self.time(),
            )
            for i, name in enumerate(names)
        ]

    def app_requests(self) -> list[tuple]:
        requests = [
            (f"scope-{self.randint(1, 7)}", self.choice([None, "", " ", "app-1"]))
            for _ in range(150)
        ]
        return [
            (i, *request, *self.session_arguments(), self.time())
            for i, request in enumerate(requests)
        ]

    def payload(self) -> str | None:
        submit = {
            "entryPoint": self.choice(["a.py", "a.py", "", None]),
            "entryPointArguments": self.choice(ARGUMENTS),
        }
        request = {
            self.choice(["applicationId"] * 4 + ["ApplicationId"]): self.choice(
                ["app-1", " ", ""]
            ),
            "executionRoleArn": "role/\U0001f69a",
            "name": self.choice(["x", None]),
            "jobDriver": self.choice([{"sparkSubmit": submit}] * 4 + [None, {}]),
            "configurationOverrides": {
                "monitoringConfiguration": {
                    "s3MonitoringConfiguration": {"logUri": "s3://b/"}
                }
            },
            "extra": [{"name": 1}],
        }
        valid = json.dumps(
            request, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed = [None, "", " ", "null", "7", "busy", valid[:-1], f"[{valid}]"]
        malformed += [f"{valid} x", f"{valid}]", f"{valid},{valid}", valid + valid]
        malformed += [
            valid.replace('"', "'"),
            '{"extra": NaN}',
            '{"a": 1,}',
            '{"name": "a\nb"}',
        ]
        return self.choice(
            [
                valid,
                f" {valid}\n",
                valid,
                "{}",
                self.choice(malformed),
                self.choice(malformed),
            ]
        )

    def task_runs(self) -> list[tuple]:
        # A long chain with descending ids, a self-loop, a two-node cycle with a tail, and random edges.
        parents = {task_run_id: task_run_id + 1 for task_run_id in range(37)} | {
            37: 999,
            38: 38,
            39: 40,
            40: 39,
            41: 40,
        }
        return [
            (
                task_run_id,
                self.choice(["w1", "w2"]),
                self.choice(["t1", "t2"]),
                self.choices(
                    ["SQL task", "Script task", "", None],
                    k=self.choice([0, 1, 1, 1, 2, 3]),
                ),
                self.choice([None, *(self.time() for _ in range(6))]),
                self.choice([None, 0, -2, 1, 1, 6, 6, 24, 200]),
                None,
                parents.get(task_run_id, self.choice([None, None, self.randrange(90)])),
                self.time(),
            )
            for task_run_id in range(80)
        ]

    def job_runs(self) -> list[tuple]:
        keys = sorted(
            {
                (self.choice(APPLICATIONS), f"run-{self.randrange(200)}")
                for _ in range(400)
            }
        )
        tasks = [None] * 10 + [2**62 + 1, *range(85)]
        steps = [None, 0, 0, 0, 1, 2, -1]
        return [
            (
                *key,
                self.choice(tasks),
                self.choice(steps),
                *self.session_arguments(),
                self.time(),
            )
            for key in keys
        ]

    def polls(self, run: tuple) -> list[tuple]:
        states = self.choices(NON_TERMINAL_STATES, k=self.randint(0, 9))
        states += self.choices(
            TERMINAL_STATE_CHOICES, k=self.choice([0, 1, 1, 1, 2, 3])
        )
        states += self.choices(
            NON_TERMINAL_STATES + TERMINAL_STATE_CHOICES, k=self.choice([0, 0, 0, 3])
        )
        seq = self.choice([0, 0, -3, 10, 60, 2**16 - 5, 2**53])
        ts = self.time(run[-1])
        polls = []
        for state in states:
            delay = self.choice([0, 1, 1, 1, 600, 600.000001, 6 * 86400, 13 * 86400])
            polls.append((*run[:2], seq, ts, state, ts + timedelta(seconds=delay)))
            seq += self.choice([1] * 8 + [2, 64, 2**16])
            ts += timedelta(
                seconds=self.choice(
                    [
                        10,
                        10,
                        10,
                        9.999,
                        10.000001,
                        0,
                        20,
                        60,
                        60.000001,
                        -30,
                        900,
                        40_000,
                    ]
                )
            )
        return polls

    def log(self, stream: str) -> str | None:
        if stream == "stderr":
            return self.text(LOG_LINES, ["\n"], 14)
        ascii_table = self.choice(TABLE_HEADERS) + (
            self.text(TABLE_LINES, ["\n"], 6) or ""
        )
        return self.choice(["", "wrote 3 rows\n"]) + ascii_table

    def driver_logs(self, runs: list[tuple]) -> list[tuple]:
        logs = [
            (*run[:2], stream, self.log(stream), self.time())
            for run in runs[::2]
            for stream in ("stderr", "stdout")
        ]
        return [*logs, ("app-1", "run-only-logged", "other", "TIMED OUT", self.time())]

    def body(self) -> bytes | None:
        raw = (self.log("stderr") or "").encode()
        compressed = gzip.compress(raw, mtime=0)
        bad_checksum = compressed[:-8] + bytes([compressed[-8] ^ 1]) + compressed[-7:]
        not_utf8 = gzip.compress(b"\xff" + raw, mtime=0)
        corrupted = [
            None,
            b"",
            raw + b"plain",
            compressed[:-1],
            compressed + compressed[:12],
            bad_checksum,
            not_utf8,
        ]
        return self.choice(
            [compressed, compressed, compressed + compressed, self.choice(corrupted)]
        )

    def log_objects(self, runs: list[tuple], polls: list[tuple]) -> list[tuple]:
        ended_at = {
            poll[:2]: poll[3]
            for poll in reversed(polls)
            if poll[4] in TERMINAL_STATE_CHOICES
        }
        names = ["SPARK_DRIVER/stderr.gz"] * 4 + [
            "SPARK_DRIVER/stdout.gz",
            "SPARK_DRIVER/a.gz.gz",
            "SPARK_DRIVER/.gz",
        ]
        names += [
            "SPARK_DRIVER/old/stderr.gz",
            "SPARK_EXECUTOR/1/stderr.gz",
            "SPARK_DRIVER/stderr.gz\n",
        ]
        timestamps_by_uri = {
            f"{root}applications/{run[0]}/jobs/{run[1]}/{self.choice(names)}": self.time(
                ended_at.get(run[:2])
            )
            for run in runs
            for root in self.choices(
                [run[10], run[10], "s3://backup/old logs/", "s3://Backup/"], k=3
            )
        }
        return [(uri, ts, self.body()) for uri, ts in timestamps_by_uri.items()]

    def store_objects(self, runs: list[tuple]) -> list[tuple]:
        staged_keys = {
            f"{self.choice(['', 'x/', 'x'])}sql_template_{run[-1]:%Y%m%d%H%M%S}.py"
            for run in runs[::4]
        }
        other_keys = [
            "",
            "/",
            "a.jar",
            "A.py",
            "x/",
            "x//y/z",
            "x/a\nb/é/",
            "one.properties",
            "sql_template_1.py",
        ]
        keys = [*sorted(staged_keys), *other_keys]
        return [
            (bucket, key, self.choice([0, 5, 2**40]), self.time())
            for bucket in "bc"
            for key in keys
        ]

    def property_files(self) -> list[tuple]:
        uris = ["s3://b/one.properties", "other", "another"]
        versions = sorted({(self.choice(uris), self.time()) for _ in range(60)})
        reference_chain = "\n".join(
            ["k0=x", *(f"k{depth + 1}=${{k{depth}}}" for depth in range(1500))]
        )
        files = [
            (*version, self.text(PROPERTY_LINES, ["\n"], 14)) for version in versions
        ]
        return [*files, ("deep", self.time(), reference_chain)]

    def business_tables(self) -> dict[str, list[tuple]]:
        def make_order(key: int) -> tuple:
            order_date = self.choice(
                [
                    None,
                    *(
                        self.time(datetime(year, 1, 1))
                        for year in (1999, 1999, 2000, 2000)
                    ),
                ]
            )
            return (
                key,
                self.choice([None, 0, 1, 2, 3, 9]),
                None,
                self.choice(NUMBERS),
                order_date,
                "",
            )

        def make_event(key: int) -> tuple:
            ts = self.time() if self.random() < 0.9 else None
            event_type = self.choice([None, "error", "Error", "view"])
            return (
                key,
                ts,
                self.choice([None, 1, 2]),
                event_type,
                self.choice(NUMBERS),
                self.choice([None, "", "{}"]),
            )

        words = ["a", "A", "a,", "\u00a0", "é", "\ufeff", "\x1c", "\u2028", "\x85"]
        separators = [" ", "\t", "\r", "\n\n", "\x0b", "\x0c", ""]
        return {
            "events": self.repeat([make_event(i // 2) for i in range(300)]),
            "orders": [make_order(key) for key in range(60)],
            "lineitem": self.repeat(
                [(self.randrange(70), *self.choices(NUMBERS, k=2)) for _ in range(200)]
            ),
            "customer": [
                (0, "a", 0, None),
                (1, None, 1, "x"),
                (2, "c", 1, "x"),
                (3, "d", None, "y"),
            ],
            "nation": [(0, "NORTH"), (1, "SOUTH")],
            "documents": [
                (doc_id, self.text(words, separators, 9)) for doc_id in range(60)
            ],
        }
