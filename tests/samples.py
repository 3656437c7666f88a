"""Small test datasets. All addresses, devices, hosts and corrupted lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logpulse.sources.datasets import SCHEMAS, dataset_path

# Midnight in the service's time zone, expressed in UTC.
MIDNIGHT = datetime(2024, 2, 29, 16)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_IPS = [
    *[
        "-",
        "",
        "::1",
        "10.1",
        "010.000.001.007",
        "266.0.1.7",
        "10.0.1.7:80",
        "10.0.1.7, 10.0.1.8",
        "10..1",
    ],
    *[
        "0.0.0.0",
        "255.255.255.255",
        "2147483647.1",
        "2147483648.1",
        "1.2.3.4.5",
        "+10.0.0.1",
        "１０.0.0.1",
    ],
]
EDGE_CASE_TIMES = [
    *[
        "30/Feb/2024:23:59:00 +0800",
        "29/Feb/2024:24:00:00 +0800",
        "29/Feb/2024:23:59:60 +0800",
        "-",
        "",
    ],
    *[
        "29/fEB/2024:23:59:00 +0800",
        "9/Mar/2024:07:05:00 +0800",
        "29/Feb/2024:23:59:00",
        "01/Jan/0000:00:00:00 +0000",
    ],
    *[
        "01/Jan/2036:00:00:00 +0800",
        "31/Dec/1969:23:59:31 -0000",
        "29/Feb/2024:23:59:00 +0860",
    ],
]
EDGE_CASE_STATUSES = [
    "-",
    "",
    "2OO",
    "000",
    "+404",
    "-500",
    "404.0",
    "2147483648",
    "600",
    "399",
    "\x0b404",
    "４０４",
]
EDGE_CASE_NUMBERS = [
    "-",
    "",
    "NaN",
    "Infinity",
    "1e999",
    "0,120",
    "-0.001",
    "1.2e-2",
    ".5",
    "5.",
    "1d",
    "0.1, 0.2",
    "0.1, -",
]
EDGE_CASE_REQUESTS = [
    "PUT /TARGET HTTP/1.1",
    "HEAD /h HTTP/1.1",
    "get /a",
    "GET",
    "GET   /a   HTTP/1.1",
    "GET\t/a",
    "",
]
EDGE_CASE_AGENTS = [
    "",
    "os/ os/Late appversion/1/2",
    "xos/No OS/No os/Yes\tappversion/3",
    "/ plain",
    "os/鸿 appversion/",
]
PATHS = [
    "/a/12/7?x=1",
    "/a/3/4",
    "12/a",
    "/a/1x",
    "/A",
    "/",
    "",
    "/a//5/",
    "/帮助",
    "/\U0001f600",
    "/～",
    "?q=/1",
]


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `MIDNIGHT`."""
    return MIDNIGHT + timedelta(seconds=seconds)


def log_line(
    second: int = 0,
    ip: str = "10.0.0.1",
    request: str = "GET /a HTTP/1.1",
    status: object = 200,
    device: str = "d1",
    latency: object = 0.1,
    user_agent: str = "os/Alpha appversion/1.0",
    backend_latency: object = 0.05,
    time: str | None = None,
    utc_offset_minutes: int = 480,
) -> str:
    local_time = (
        at(second)
        .replace(tzinfo=UTC)
        .astimezone(timezone(timedelta(minutes=utc_offset_minutes)))
    )
    timestamp = f"{local_time:%d/%b/%Y:%H:%M:%S %z}" if time is None else time
    fields = [
        ip,
        timestamp,
        request,
        "-",
        status,
        166,
        "-",
        device,
        "phone",
        "-",
        user_agent,
        "-",
        latency,
        backend_latency,
    ]
    return " ^^A ".join(map(str, fields))


def message(
    offset: int, second: float, line: str | bytes | None, host: bytes | None = b"web-1"
) -> tuple:
    return (
        "access",
        0,
        offset,
        at(second),
        host,
        line.encode() if isinstance(line, str) else line,
    )


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is a dataset name or a DDL string. Naive timestamps are treated as UTC."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(", "))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def deliver(input_dir: Path, messages: list[tuple]) -> None:
    """Atomically add a Parquet file of messages to a stream's input directory."""
    input_dir.mkdir(exist_ok=True)
    temp_file = input_dir / ".writing"
    pq.write_table(arrow_table("log_messages", messages), temp_file)
    temp_file.rename(input_dir / f"delivery-{len(list(input_dir.iterdir()))}.parquet")


def write_data_folder(folder: Path, **datasets: list[tuple]) -> str:
    """Write every dataset to Parquet, using an empty table for any that is not provided."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, datasets.get(name, [])), dataset_path(folder, name)
        )
    return str(folder)


def edge_case_datasets(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all datasets with many malformed values, ties, duplicates and boundary values for every rule."""
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    history = _generate_history(rng)
    return {
        "log_messages": messages,
        "log_files": _generate_log_files(rng, messages),
        "offset_commits": _generate_commits(rng, messages),
        "request_history": history,
        "ip_verdicts": [
            (i, rng.choice(history)[2], rng.choice([True, False, False, None]), at(0))
            for i in range(40)
        ],
        "ip_range_lines": _generate_range_lines(rng),
        "ip_range_lines_next": _generate_range_lines(rng),
    }


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _random_ip(rng: random.Random) -> str:
    return _maybe_edge_case(
        rng, f"10.0.{rng.randrange(5)}.{rng.choice([0, 7, 128, 255])}", EDGE_CASE_IPS
    )


def _random_device_id(rng: random.Random) -> str:
    return _maybe_edge_case(rng, f"d{rng.randrange(40)}", ["-", "", "D1", "设备"])


def _random_log_line(rng: random.Random, second: int, ip: str) -> bytes:
    line = log_line(
        second,
        ip,
        _maybe_edge_case(
            rng,
            f"{rng.choice(['GET', 'POST'])} {rng.choice(PATHS)} HTTP/1.1",
            EDGE_CASE_REQUESTS,
        ),
        _maybe_edge_case(
            rng,
            rng.choice([*[200] * 50, 400, 404, 405, 408, 499, 500, 502, 503]),
            EDGE_CASE_STATUSES,
        ),
        _random_device_id(rng),
        _maybe_edge_case(rng, rng.randrange(300) / 100, EDGE_CASE_NUMBERS),
        _maybe_edge_case(
            rng, f"os/Alpha appversion/1.{rng.randrange(3)}", EDGE_CASE_AGENTS
        ),
        _maybe_edge_case(rng, rng.randrange(200) / 100, EDGE_CASE_NUMBERS),
        _maybe_edge_case(rng, None, EDGE_CASE_TIMES),
        rng.choice([480, 0, -210]),
    ).encode()
    corrupt_lines = [
        b"",
        line + b"\r\n",
        line + b" ^^A extra",
        line.rpartition(b"^^A")[0],
        line[: rng.randrange(len(line))],
        line.replace(b" ^^A ", b"^^A"),
        line.replace(b" ^^A ", b"\t^^A\t"),
        line.replace(b"^^A d", b"^^^A \xed\xa0\x80\xe4\xb8d"),
    ]
    return _maybe_edge_case(rng, line, corrupt_lines)


def _generate_messages(rng: random.Random) -> list[tuple]:
    seconds = [
        rng.choice([-4000, -600, -120, 60, 180, 2400]) + rng.randrange(120)
        for _ in range(900)
    ]
    delays = [120, 120.000001, -120, -120.5, 900]
    events = [
        (
            second + _maybe_edge_case(rng, rng.random() * 3, delays),
            _random_log_line(rng, second, _random_ip(rng)),
        )
        for second in seconds
    ]
    bursts = [
        (-60, "-", 60),
        (0, "-", 60),
        (120, "-", 70),
        (-300, "10.9.0.1", 50),
        (-240, "10.9.0.1", 51),
    ]
    bursts += [(-360, "10.8.0.1", 30), (-360, "10.8.0.01", 15), (-360, "10.8.0.2", 30)]
    events += [
        (start + 59, log_line(start + i % 60, ip).encode())
        for start, ip, size in bursts
        for i in range(size)
    ]
    events += [
        (100, log_line(second, device="paused").encode())
        for second in (-5000, -3200, -1399)
    ]
    events += [(-4300, None), (2900, None), (3200, None), (3500.000001, None)]

    next_offsets = {("web", 0): 2**16 - 100, ("web", 1): 0, ("Web", 0): 2**32 - 50}
    messages = []
    for second, payload in sorted(
        events, key=lambda event: event[0] + rng.random() * 30
    ):
        partition = rng.choice(list(next_offsets))
        next_offsets[partition] += _maybe_edge_case(rng, 1, [1, 1, 1, 2, 9, 70_000])
        host = _maybe_edge_case(
            rng, rng.choice([b"web-1", b"web-2"]), [None, b"-", b"web-\xff"]
        )
        messages.append(
            (*partition, next_offsets[partition], at(second), host, payload)
        )
    duplicate_candidates = [
        row for row in messages if row[5] is None or b"10.9.0.1" not in row[5]
    ]
    messages += rng.choices(duplicate_candidates, k=60)
    rng.shuffle(messages)
    return messages


def _generate_log_files(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    shipped = [
        (key, payload)
        for *_, key, payload in messages
        if key in (b"web-1", b"web-2") and payload is not None
    ]
    lines = rng.choices(shipped, k=1_100) + [
        (b"web-3", _random_log_line(rng, -9000, "10.0.0.1")) for _ in range(30)
    ]
    return [
        (
            host.decode(),
            f"access-{line_number % 2}.log",
            line_number,
            payload.decode(errors="replace").rstrip("\r\n"),
        )
        for line_number, (host, payload) in enumerate(lines, start=1)
    ]


def _generate_commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    commits = [
        (1, "idle", "web", 0, "processed", 5, at(0)),
        (2, "stray", "web", 9, "consumed", 5, at(0)),
    ]
    for i in range(1, 200):
        topic, partition, offset, received_at, *_ = rng.choice(messages)
        kind = rng.choice(["consumed", "consumed", "processed", "Consumed"])
        committed_offset = rng.choice([offset, offset, offset + 1, None, -5, 2**40])
        committed_at = _maybe_edge_case(
            rng, rng.choice(messages)[3], [at(-9000), received_at]
        )
        commits.append(
            (
                i * 9_000,
                rng.choice("abcd"),
                topic,
                partition,
                kind,
                committed_offset,
                committed_at,
            )
        )
    return commits


def _generate_history(rng: random.Random) -> list[tuple]:
    def make_request(second: float, ip: str) -> tuple:
        return (
            at(second),
            ip,
            _maybe_edge_case(rng, "GET", [None, "POST", "post", "-"]),
            _maybe_edge_case(rng, rng.choice(PATHS[:3]), [None, *PATHS]),
            rng.choice([200, 200, 399, 400, 404, 499, 500, 600, None]),
            _random_device_id(rng),
            _maybe_edge_case(
                rng,
                rng.randrange(50) / 10,
                [None, float("nan"), float("inf"), -1.5, 0.0, 4000.5],
            ),
        )

    starts = [
        day * 86_400 + hour * 3_600
        for day in (-30, -21, -14, -9, -8, -7, -5, -4, -1, 0)
        for hour in (0, 0.5, 5)
    ]
    requests = [
        make_request(
            rng.choice(starts) + rng.randrange(-6, 6) * 30,
            _maybe_edge_case(rng, _random_ip(rng), [" 10.0.1.7 "]),
        )
        for _ in range(1_500)
    ]
    requests += [make_request(step / 2, "10.9.0.1") for step in range(-45, 150)]
    requests += [make_request(-86_400 + step, "10.9.0.2") for step in range(-25, 26)]
    rows = [(request_id, *row) for request_id, row in enumerate(requests)]
    return rows + rng.choices(rows, k=80)


def _generate_range_lines(rng: random.Random) -> list[tuple]:
    def random_range_line() -> str:
        start = 10 * 2**24 + rng.randrange(1_000)
        location = rng.choice(
            ["中国 - 东岭", "中国 - *", "* - *", "Avel - x", "avel - x", "中国 -  x"]
        )
        return f"{start} {start + rng.choice([-3, 0, 1, 7, 40, 127])} {location}"

    lines = [random_range_line() for _ in range(40)]
    lines += [
        lines[0],
        "",
        " \t",
        "# a b c d e",
        "1 2 short row",
        "1\t2\tAvel\t-\tx",
        "1  2 Avel - x",
    ]
    lines += ["1.0.0.0 9 Dotted - x"]
    lines += [
        "-9 +5 Low - x",
        f"\x01 {2**32 - 2**21 - 9} {2**40} High - x\r",
        f"0 {2**64} Huge - x",
        "3 4\t Tab - x",
    ]
    lines += [
        f"{2**20 - 2} {2**20 - 1} Seam - x",
        f"{2**20} {2**22} Seam - x",
        f"{2**33} {2**34} Beyond - x",
    ]
    return list(zip(rng.sample(range(1, 500), len(lines)), lines))
