"""Small edge-case input tables for tests. All IDs, files and malformed records are synthetic."""

import csv
import io
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from adrank.functions.dates import date_range

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_ID_FIELDS = {"advertiser_id": _TEXT, "product_id": _TEXT}
_COMMON_LOG_FIELDS = {"date": _TEXT, "logged_at": _TIME, "referrer": _TEXT}
SCHEMAS = {
    "advertisers": {"advertiser_id": _TEXT},
    "ads_views": {**_ID_FIELDS, "type": _TEXT, **_COMMON_LOG_FIELDS},
    "product_views": {**_ID_FIELDS, **_COMMON_LOG_FIELDS},
    "published_ctr": {**_ID_FIELDS, "ctr": pa.float64(), "date": _TEXT},
    "published_views": {**_ID_FIELDS, "views": pa.int64(), "date": _TEXT},
    "api_requests": {
        "request_id": pa.int64(),
        "requested_at": _TIME,
        "endpoint": _TEXT,
        "advertiser_id": _TEXT,
        "model": _TEXT,
    },
    "source_files": {"file_name": _TEXT, "feed": _TEXT, "body": _TEXT},
    "ranking_files": {"file_name": _TEXT, "body": _TEXT},
}

_ACTIVE_ADVERTISER_IDS = [
    "BIG",
    "B",
    "C",
    "D",
    "007",
    " ",
    "#E",
    'F,"',
    "\u00d1",
    "advertiser_id",
]
_UNLISTED_ADVERTISER_IDS = ["GONE", "b", "B ", "", None]
_SINGLE_LINE_PRODUCT_IDS = [
    *[
        "",
        None,
        "0042",
        "42",
        "1e5",
        "NA",
        "null",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "#1",
        "back\\",
    ],
    *[
        " p01",
        "p01 ",
        "P01",
        "\t",
        "caf\u00e9",
        "cafe\u0301",
        "\uffee",
        "\U0001f600",
        "\ufeffp",
    ],
    *["x" * 255, "x" * 256],
]
_EDGE_CASE_PRODUCT_IDS = [
    *_SINGLE_LINE_PRODUCT_IDS,
    "two\nlines",
    "two\rlines",
    "two\r\nlines",
    "nul\0",
]
_EDGE_CASE_DATES = [
    *[
        None,
        "",
        "n/a",
        "2024-5-5",
        "05/05/2024",
        "20240505",
        "2024-04-31",
        "2023-02-29",
    ],
    *[
        " 2024-05-05",
        "2024-05-05 ",
        "2024-05-05T10:00",
        "02024-5-05",
        "\u0662024-05-05",
    ],
    *[
        "0000-01-01",
        "0001-01-08",
        "1582-10-10",
        "1970-01-01",
        "2034-05-05",
        "9999-12-31",
    ],
]
_EDGE_CASE_TIMESTAMPS = [None, None, datetime(1969, 12, 1), datetime(1970, 1, 1)]
_LOG_DATES = [*date_range(date(2024, 5, 4), date(2024, 5, 7)), date(2024, 5, 11)]
_LOG_DATES += date_range(date(2024, 5, 13), date(2024, 5, 16))
_PUBLISHED_DATES = [
    date(2024, 4, 28),
    date(2024, 4, 29),
    date(2024, 5, 5),
    date(2024, 5, 6),
]


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables with no rows given are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all tables, with duplicates and skew (one advertiser has over a third)."""
    rng = Random(seed)
    event_types = ["impression"] * 12 + ["click"] * 5 + ["Click", "hover", None]
    ads = [_make_event(rng, rng.choice(event_types)) for _ in range(3000)]
    views = [_make_event(rng) for _ in range(2000)]
    boundary_clicks, boundary_views = _make_time_boundary_events()
    ctr_values = [
        0.0,
        0.0,
        -0.0,
        0.1,
        0.25,
        1 / 3,
        0.5,
        2.0,
        -1.0,
        float("nan"),
        float("inf"),
        None,
    ]
    view_counts = [1, 1, 1, 2, 2, 3, 5, 8, 400, 0, -4, 2**40, None]
    return {
        "advertisers": [
            (advertiser_id,)
            for advertiser_id in [*_ACTIVE_ADVERTISER_IDS, "BIG", "SILENT", "", None]
        ],
        "ads_views": ads + ads[:50] + boundary_clicks,
        "product_views": views + views[:50] + boundary_views,
        "published_ctr": _make_published_rows(rng, ctr_values, _PUBLISHED_DATES),
        "published_views": _make_published_rows(rng, view_counts, _PUBLISHED_DATES[1:]),
        "api_requests": [_make_request(rng, 3 * i) for i in range(300)],
        "source_files": _make_source_files(rng),
        "ranking_files": _make_ranking_files(rng),
    }


def _ids(rng: Random, edge_case_product_ids: list = _EDGE_CASE_PRODUCT_IDS) -> tuple:
    advertiser_id = rng.choice(
        ["BIG"] * 9 + _ACTIVE_ADVERTISER_IDS + _UNLISTED_ADVERTISER_IDS
    )
    if advertiser_id in ("C", "D"):
        return advertiser_id, f"niche{rng.randrange(4)}"
    if rng.random() < 0.25:
        return advertiser_id, rng.choice(edge_case_product_ids)
    return advertiser_id, f"p{int(rng.expovariate(0.1)):02}"


def _make_date_string(rng: Random, day: date) -> str | None:
    return rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.08 else day.isoformat()


def _make_event(rng: Random, *event_type: str | None) -> tuple:
    day = rng.choice([date(2024, 5, 5)] * 3 + _LOG_DATES)
    delay = timedelta(hours=rng.uniform(0, 27), days=rng.choice([0] * 19 + [3]))
    logged_at = datetime.combine(day, time()) + delay
    if rng.random() < 0.02:
        logged_at = rng.choice(_EDGE_CASE_TIMESTAMPS)
    referrer = rng.choice([None] * 9 + ["", " ", 'a,"b"\\', "one\r\ntwo", "r" * 5000])
    return *_ids(rng), *event_type, _make_date_string(rng, day), logged_at, referrer


def _make_time_boundary_events() -> tuple[list[tuple], list[tuple]]:
    """Build clicks and views at and just past the streaming jobs' time thresholds."""

    def make_event_at(
        product_id: str, offset_seconds: float, *event_type: str
    ) -> tuple:
        logged_at = datetime(2024, 5, 5, 23, 55) + timedelta(seconds=offset_seconds)
        return "B", product_id, *event_type, "2024-05-05", logged_at, None

    bursts = {
        "on-gap": (10, 60),
        "past-gap": (10, 60.000001),
        "short": (9, 1),
        "instant": (12, 0),
    }
    clicks = [
        make_event_at(name, n * gap, "click")
        for name, (size, gap) in bursts.items()
        for n in range(size)
    ]
    clicks += [make_event_at("last-burst", 20 * 86400 + n, "click") for n in range(11)]
    clicks += [
        make_event_at("closing", seconds, "click") for seconds in (7499.999999, 7500)
    ]
    view_delays = {
        "before": -0.000001,
        "at-once": 0,
        "on-wait": 300,
        "past-wait": 300.000001,
    }
    cases = [
        (f"{name}{start}", start, delay)
        for name, delay in view_delays.items()
        for start in (0, 7)
    ]
    clicks += [make_event_at(name, start, "click") for name, start, _ in cases]
    return clicks, [make_event_at(name, start + delay) for name, start, delay in cases]


def _make_published_rows(
    rng: Random, metric_values: list, days: list[date]
) -> list[tuple]:
    rows = [
        (
            *_ids(rng),
            rng.choice(metric_values),
            _make_date_string(rng, rng.choice(days)),
        )
        for _ in range(700)
    ]
    return rows + rows[:40]


def _make_request(rng: Random, request_id: int) -> tuple:
    day = rng.choice(_PUBLISHED_DATES) + timedelta(
        days=rng.choice([0, 1, 1, 1, 2, 8, 9])
    )
    requested_at = datetime.combine(day, rng.choice([time.min, time(12), time.max]))
    endpoint = rng.choice(
        ["recommendations"] * 6 + ["history"] * 2 + ["stats", "History"]
    )
    models = ["topctr", "TopCTR", "topviews", "TOPVIEWS"] * 2
    model = rng.choice([*models, " topctr", "TOPV\u0130EWS", "history", "", None])
    return request_id, requested_at, endpoint, _ids(rng)[0], model


def _make_csv_body(
    rng: Random, header: list[str], metric_values: list[str] | None = None
) -> str:
    """Generate CSV content with a random dialect, random column order and a few malformed lines."""
    header = rng.sample(header, len(header))
    records = [header]
    for _ in range(40):
        values = dict(zip(_ID_FIELDS, _ids(rng, _SINGLE_LINE_PRODUCT_IDS)))
        values["date"] = _make_date_string(rng, rng.choice(_LOG_DATES[:2]))
        fallback_values = metric_values or ["impression", "click", ""]
        records.append(
            [values.get(name, rng.choice(fallback_values)) for name in header]
        )
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    ).writerows(records)
    lines = buffer.getvalue().split("\r\n")
    lines += [
        lines[1],
        lines[0],
        f"{lines[2]},",
        '"open,1,1',
        'B,a"b,1',
        'B,"a"b,1',
        " ",
        ",,",
    ]
    line_sep = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff", line_sep])
        + line_sep.join(lines)
        + rng.choice(["", line_sep])
    )


def _make_source_files(rng: Random) -> list[tuple]:
    columns_by_feed = {
        "ads_views": [*_ID_FIELDS, "type", "date"],
        "product_views": [*_ID_FIELDS, "date"],
        "advertiser_ids": ["advertiser_id"],
        "Ads_Views": [*_ID_FIELDS, "type", "date"],
    }
    files = []
    for feed, columns in columns_by_feed.items():
        headers = [
            columns,
            columns,
            [*columns, "extra"],
            [*columns[1:], "x"],
            columns + columns,
        ]
        bodies = [_make_csv_body(rng, header) for header in headers]
        bodies += ["", "\ufeff\r\n", ",".join(columns), f'"{",".join(columns)}\nB']
        files += [(f"in/{feed}/{i}.csv", feed, body) for i, body in enumerate(bodies)]
    return files


def _make_ranking_files(rng: Random) -> list[tuple]:
    ctr_values = [
        "0",
        "0.1",
        "0.30000000000000004",
        "1e-3",
        "2",
        "-1",
        "",
        "nan",
        "inf",
        "1e999",
        "1d",
    ]
    view_counts = [
        "1",
        "2",
        "3",
        "0042",
        "-1",
        "3000000000",
        "",
        "2.5",
        " 7",
        "many",
        "9" * 20,
    ]
    files = {"out/a/top_ctr_2024-05-06.csv": "advertiser_id,product_id,CTR\n"}
    suffixes = [
        "2024-05-05.csv",
        "2024-05-07.csv",
        "2024-05-05.csv.tmp",
        "2024-04-31.csv",
    ]
    for directory in ("out/a", "out/b"):
        for suffix in suffixes:
            files[f"{directory}/top_ctr_{suffix}"] = _make_csv_body(
                rng, [*_ID_FIELDS, "CTR"], ctr_values
            )
            files[f"{directory}/top_views_{suffix}"] = _make_csv_body(
                rng, [*_ID_FIELDS, "views"], view_counts
            )
    files["out/c/top_views_2024-05-05.csv"] = _make_csv_body(
        rng, [*_ID_FIELDS, "CTR"], view_counts
    )
    files["out/c/top_views_2024-04-29.csv"] = ""
    return list(files.items())
