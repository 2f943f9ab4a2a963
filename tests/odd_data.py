"""Small landing tables with edge-case rows. All values, valid or corrupted, are synthetic test data."""

import csv
import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketloom.schema import INT, MONEY, ORDERS, TABLES, TIME, Field, Table

INSTANT = pa.timestamp("us", "UTC")
SCHEMAS = {
    **{
        f"raw_{name}": pa.schema(
            {
                "line_no": pa.int64(),
                **{field.header: pa.string() for field in table.fields},
            }
        )
        for name, table in TABLES.items()
    },
    "raw_order_changes": pa.schema(
        {
            "line_no": pa.int64(),
            "export_date": pa.date32(),
            **dict.fromkeys(ORDERS.columns, pa.string()),
        }
    ),
    "click_events": pa.schema(
        {
            **dict.fromkeys(
                ["event_id", "event_type", "customer_id", "session_id"], pa.string()
            ),
            "event_time": INSTANT,
            **dict.fromkeys(
                ["user_agent", "ip_address", "product_id", "search_query"], pa.string()
            ),
            "quantity": pa.int32(),
        }
    ),
    "click_messages": pa.schema(
        {"message_offset": pa.int64(), "arrived_at": INSTANT, "payload": pa.string()}
    ),
}

START = datetime(2024, 12, 23, 22, 0, tzinfo=UTC)
BLANKS = [None, "", "NA", "null", "#N/A"]
EDGE_CASE_TEXT = [
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "ends with \\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
    "lone\rreturn",
    "\n",
    "ends\r",
    "tab\t",
    "#hash",
    "it's",
    "ação 🎁",
    "🎁🎁",
    "Null",
    "x" * 101,
]
EDGE_CASE_VALUES = {
    INT: [
        "40.0",
        " 7 ",
        "12.5",
        "-2.5",
        "+3",
        "01",
        "five",
        "1e3",
        "5.",
        ".5",
        "2147483647.5",
        "-2147483648",
        "7\n",
        "٣",
    ],
    MONEY: [
        "1.005",
        "-1.005",
        "0",
        "12,90",
        "$5",
        "99999999.994",
        "99999999.995",
        "100000000",
    ],
    TIME: [
        "2024-02-30 00:00:00",
        "2024-01-02",
        "2024-01-02T03:04:05",
        "1677-12-31 23:59:59",
        "9999-12-31 23:59:59",
        "2024-01-02 24:00:00",
        "2024-01-02 23:59:60",
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "soon",
    ],
}
ID_COUNTS = {
    "customer_id": 40,
    "customer_unique_id": 25,
    "seller_id": 8,
    "product_id": 20,
    "order_id": 150,
    "review_id": 120,
    "product_category_name": 8,
}
LINE_COUNTS = {"category_translation": 6, "order_items": 400, "order_payments": 200}
SEARCHES = [None, "", "  ", "Ação", " AÇÃO ", "a  b", "\tlamp", "lamp", "NA", "🎁"]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "timed out",
    "[]",
    "null",
    "5",
    "{}",
    '{"session_id": "s1"',
    "{'session_id': 's1'}",
    '[{"session_id": "s1", "event_type": "search"}]',
    '{"session_id": "s1", "event_type": null}',
    '{"Session_id": "s1", "event_type": "search"}',
    '{"inner": {"session_id": "s1"}, "event_type": "search"}',
]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all landing tables as Parquet in randomized row order. Omitted tables are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        write_table(
            output_dir / f"{name}.parquet",
            name,
            random.Random(0).sample(rows, len(rows)),
        )
    return str(output_dir)


def write_csv_file(
    path: Path, header: list[str], records: list, line_ending: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_ending).writerows([header, *records])


def write_order_files(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the eight raw tables as CSV files, preserving row order."""
    for name, table in TABLES.items():
        header = [field.header for field in table.fields]
        records = [
            [row.get(column) for column in header]
            for row in tables.get(f"raw_{name}", [])
        ]
        write_csv_file(output_dir / f"{name}.csv", header, records)
    return str(output_dir)


def clean_tables() -> dict[str, list[dict]]:
    """Return one valid row for each raw order table."""
    values = {INT: "1", MONEY: "9.90", TIME: "2024-01-02 03:04:05"}
    return {
        f"raw_{name}": [
            {
                "line_no": 1,
                **{
                    field.header: values.get(field.data_type, "a")
                    for field in table.fields
                },
            }
        ]
        for name, table in TABLES.items()
    }


def edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all tables with duplicates, orphans, ties, window boundaries and one hot key per ID column (1/3 of rows)."""
    rng = random.Random(seed)
    tables = {f"raw_{name}": _lines(rng, table) for name, table in TABLES.items()}
    tables["raw_order_changes"] = [
        {
            **rng.choice(
                [_generate_line(rng, ORDERS), rng.choice(tables["raw_orders"])]
            ),
            "line_no": 7 * i,
            "export_date": date(2025, 1, rng.randint(1, 5)),
        }
        for i in range(150)
    ]
    return {
        **tables,
        "click_events": _generate_clicks(rng),
        "click_messages": _generate_messages(rng),
    }


def _generate_id(rng: random.Random, column: str, index: int | None = None) -> str:
    if index is None:
        index = 0 if rng.random() < 1 / 3 else rng.randrange(ID_COUNTS[column] + 2)
    return f"{column[0]}{index}"


def _generate_value(rng: random.Random, field: Field) -> str | None:
    sample = rng.random()
    if sample < 0.03:
        return rng.choice(BLANKS)
    if sample < 0.08:
        return rng.choice(EDGE_CASE_VALUES.get(field.data_type, EDGE_CASE_TEXT))
    if field.name in ID_COUNTS:
        return _generate_id(rng, field.name) + (" " if sample < 0.09 else "")
    if field.data_type == TIME:
        hours = rng.choice([rng.randrange(-15_000, 0), rng.randrange(60)])
        return f"{START + timedelta(hours=hours):%Y-%m-%d %H:%M:%S}"
    return rng.choice(
        {INT: "123456", MONEY: ["5.00", "10.00", "19.99"]}.get(
            field.data_type, ["SP", "sp", "RJ"]
        )
    )


def _generate_line(rng: random.Random, table: Table) -> dict:
    return {field.header: _generate_value(rng, field) for field in table.fields}


def _lines(rng: random.Random, table: Table) -> list[dict]:
    key = table.key[0]
    rows = [
        _generate_line(rng, table)
        for _ in range(LINE_COUNTS.get(table.name, ID_COUNTS[key]))
    ]
    if len(table.key) == 1:
        rows = [{**row, key: _generate_id(rng, key, i)} for i, row in enumerate(rows)]
    rows += rng.sample(rows, 3) + [
        _generate_line(rng, table) for _ in range(len(rows) // 5)
    ]
    rows += [{**_generate_line(rng, table), key: blank} for blank in BLANKS[:3]]
    return [{**row, "line_no": 3 * i} for i, row in enumerate(rows, start=1)]


def _generate_clicks(rng: random.Random) -> list[dict]:
    gap_seconds = [
        0,
        0,
        0.000001,
        1,
        1,
        2,
        5,
        10,
        29.999999,
        30,
        900,
        1800,
        1800.000001,
    ]
    event_types = (
        ["page_view"] * 4
        + ["add_to_cart", "checkout", "search"] * 2
        + ["remove_from_cart", "PAGE_VIEW", "a,b"]
    )
    clicks = []
    for session in range(60):
        event_time = START + timedelta(hours=rng.randrange(40))
        customer_id = _generate_id(rng, "customer_id")
        for _ in range(180 if session == 0 else rng.randint(1, 10)):
            clicks.append(
                {
                    "event_id": f"{rng.getrandbits(48):012x}",
                    "event_type": rng.choice(event_types),
                    "customer_id": rng.choice([customer_id] * 8 + [None, ""]),
                    "session_id": f"s{session}",
                    "event_time": event_time,
                    "user_agent": rng.choice(
                        [None, "", "Browser", "Browser", 'Craw"ler\\']
                    ),
                    "ip_address": rng.choice(
                        [f"10.0.{session // 2}.1"] * 150
                        + [None] * 9
                        + ["1.2.3", "1.2.3.4\n"]
                    ),
                    "product_id": rng.choice(
                        [_generate_id(rng, "product_id")] * 9 + [None]
                    ),
                    "search_query": rng.choice(SEARCHES),
                    "quantity": rng.choice([None, 1, 2, 0, -1, 2**31 - 1]),
                }
            )
            event_time += timedelta(
                seconds=rng.choice(gap_seconds[:8] if session % 3 == 1 else gap_seconds)
            )
    return clicks + rng.choices(clicks, k=30) + [clicks[0]] * 20


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = [
        (START + timedelta(hours=3 * i), payload)
        for i, payload in enumerate(INVALID_PAYLOADS)
    ]
    for click in _generate_clicks(rng):
        body = {
            key: value
            for key, value in click.items()
            if value is not None or rng.random() < 0.5
        }
        event_time = body.pop("event_time")
        body["timestamp"] = event_time.astimezone(
            timezone(timedelta(minutes=rng.choice([0, 0, -180, 330])))
        ).isoformat()
        if rng.random() < 0.15:
            body |= rng.choice(
                [
                    {"timestamp": "just now"},
                    {"timestamp": "2024-02-30T00:00:00Z"},
                    {"timestamp": f"{event_time:%Y-%m-%dT%H:%M:%S}"},
                    {"timestamp": f"{event_time:%Y-%m-%dT%H:%M:%S}.5Z"},
                    {"quantity": rng.choice(["two", "3", 3.0, 2**31, True, [1]])},
                    {"event_id": None},
                    {"referrer": {"session_id": "nested", "quantity": 9}},
                ]
            )
        delay = rng.choice([0] * 12 + [30, 31, 600, 601, -600, -601, 90_000])
        payload = json.dumps(dict(rng.sample(list(body.items()), len(body))))
        messages.append((event_time + timedelta(seconds=delay), payload))
    return [
        {"message_offset": 1_000 * i, "arrived_at": arrived_at, "payload": payload}
        for i, (arrived_at, payload) in enumerate(
            sorted(messages, key=lambda message: message[0])
        )
    ]
