"""Generate a small edge-case dataset. All data, including the corrupted text, is synthetic.

Values are drawn from short lists so that ties, duplicates and hot keys are common. They include
extreme ids, null struct fields, path-like segment values and timestamps around a DST gap.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support.rows import (
    START_TIME,
    make_document,
    make_event,
    to_json_line,
    write_tables,
)

CONSUMERS = [0, -1, 1, 2**32 + 1, 2**63 - 1, -(2**63), *range(10, 34)]
PRODUCTS = [7, 2**32 + 7, -7, 2**63 - 1, -(2**63), 1, 10, *range(100, 118)]
ORGANIZATIONS = [0, 1, -5, 2**40]
TIMES_OF_DAY = [
    "night",
    "Night",
    "night ",
    "",
    'after "work"',
    "a/b=c%20",
    "null",
    "007",
    "é",
    "😀",
]
NAMES = [
    None,
    "",
    "Tea",
    "tea",
    'Wrap 12"',
    "a\\b\t\x01\x7f",
    "Café ￮",
    "😀",
    "{x}",
    "1.50",
    "0",
]
CHANGE_TYPES = [None, None, "ADDITION", "DELETION", "deletion", "DELETION ", ""]
MONTHS = ["0912", "2403", "2406"]
LOCAL_TIMES = [
    None,
    "2024-02-30T10:00:00",
    "2024-03-10 02:30:00",
    "2024-03-10T24:00:00",
    "2024-03-10T02:30:00\n",
    "2024-3-10T02:30:00",
    "2024-12-30T23:59:59",
]
FILE_DELIVERY_TIMES = {
    "Logs/v1/2024/03/a.log": datetime(2024, 3, 31, 23, 59, 59, 999999),
    "Logs/v1/2024/03/09/second try/b [1]+c": datetime(2024, 3, 10),
    "Logs/v1/2024/03/day=31/late 12:30.log.gz": datetime(2024, 4, 1),
    "Logs/v1/2009/12/é.log": datetime(2009, 12, 2),
    "Logs/v1/2024/12/only late.log": datetime(2025, 1, 5),
    "Logs/v1/2024/03/_tmp=1/a.log": START_TIME,
    "Logs/v1/2024/03/.a.log": START_TIME,
    "Logs/v1/2024/03/_metadata": START_TIME,
    "Logs/v1/2024/13/a.log": START_TIME,
    "Logs/v1/2024/3/a.log": START_TIME,
    "Logs/v1/2023/05/_upload": START_TIME,
    "Logs/v2/2024/03/a.log": START_TIME,
}
LINE_CORRUPTIONS = [
    lambda line: "",
    lambda line: " \t",
    lambda line: "null",
    lambda line: f"[{line}]",
    lambda line: line[: len(line) // 2],
    lambda line: f" \t{line}{line} and more",
    lambda line: line.replace('"productId"', "productId"),
    lambda line: line.replace('"productId"', "'ProductId'"),
    lambda line: line[:-1] + ', "price": "12", "discount": 1.0e1, "eventType": 1.50}',
    lambda line: line[:-1] + ', "price": 2147483648}',
    lambda line: line[:-1] + ', "baseConsumer": "guest"}',
    lambda line: line[:-1] + ', "baseConsumer": {}}',
    lambda line: line[:-1]
    + ', "a": {"b": {"c": [{"d": 1}], "e": true}}, "a.b": {"e": false}}',
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all seven tables, each as two files."""
    for name, rows in make_edge_case_tables(seed).items():
        write_tables(data_dir, **{name: rows[::2]})
        write_tables(data_dir, **{name: rows[1::2]})
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "log_lines": _random_log_lines(rng),
        "order_events": _with_duplicates(rng, [_random_event(rng) for _ in range(700)]),
        "rated_events": _with_duplicates(
            rng, [_random_rated_event(rng) for _ in range(500)]
        ),
        "old_rated_lines": _random_archived_lines(rng),
        "stored_recommendations": [
            _random_document(rng, doc_index) for doc_index in range(500)
        ],
        "consumer_factors": _vectors(rng, "consumer_id", CONSUMERS),
        "product_factors": _vectors(rng, "product_id", PRODUCTS),
    }


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice([0, 0, 1, 9])
    minutes = rng.choice([0, 1, 30, 60, 119, 120, 270])
    microseconds = rng.choice([0, 0, 999, 420000])
    return START_TIME + timedelta(days=days, minutes=minutes, microseconds=microseconds)


def _random_date_block(rng: random.Random) -> dict | None:
    if rng.random() < 0.1:
        return None
    timestamp = _random_timestamp(rng).replace(microsecond=0)
    millis = int(timestamp.replace(tzinfo=UTC).timestamp()) * 1000
    date_block = {
        "local_date_time": (
            timestamp.isoformat() if rng.random() < 0.7 else rng.choice(LOCAL_TIMES)
        ),
        "year": timestamp.year,
        "month": timestamp.month,
        "time_of_day": _skewed_choice(rng, TIMES_OF_DAY),
        "week": timestamp.isocalendar().week,
        "hour": timestamp.hour,
        "epoch_milli": rng.choice(
            [millis] * 8
            + [0, -5, 1, millis + 50_400_000, millis - 50_400_001, 2**63 - 1, -(2**63)]
        ),
        "quarter": 1,
        "week_day": rng.choice([timestamp.isoweekday()] * 5 + [0, -1]),
    }
    return {name: value for name, value in date_block.items() if rng.random() > 0.04}


def _random_event(rng: random.Random) -> dict:
    row = make_event(
        _skewed_choice(rng, [*CONSUMERS, None, None]),
        _skewed_choice(rng, [*PRODUCTS, 0, 0]),
        event_id=_skewed_choice(rng, [None, "", "é", "😀", "￮", *map(str, range(200))]),
        event_date_block=_random_date_block(rng),
        order_id=_skewed_choice(rng, [5, 0, -1, *range(10, 70)]),
        organization_id=rng.choice(ORGANIZATIONS),
        store_id=rng.choice([0, -1, 3, 4]),
        order_element_change_type=rng.choice(CHANGE_TYPES),
        order_element_name=rng.choice(NAMES),
        price=rng.choice([-100, 0, 250]),
        discount=rng.choice([0, 10]),
        currency=rng.choice([None, "EUR", "SEK"]),
        log_month=rng.choice(MONTHS),
        received_at=_random_timestamp(rng),
    )
    if row["product_id"] == 117:
        row["order_element_change_type"] = "DELETION"
        row["organization_id"] = 99
    if rng.random() < 0.02:
        row["base_consumer"] = {}
    return row


def _random_rated_event(rng: random.Random) -> dict:
    consumer_id = _skewed_choice(rng, CONSUMERS)
    product_id = _skewed_choice(rng, PRODUCTS)
    base_rating = 1 + (consumer_id % 3) * (product_id % 3)
    rating = min(5, base_rating + (rng.random() < 0.1))
    overrides = {
        "base_consumer": {"consumer_id": consumer_id, "rating": rating},
        "product_id": product_id,
    }
    return _random_event(rng) | overrides


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    redelivered = [
        row | {"log_month": rng.choice(MONTHS)} for row in rng.sample(rows, 30)
    ]
    return rows + rng.sample(rows, 30) + redelivered


def _random_log_lines(rng: random.Random) -> list[dict]:
    def make_line() -> str:
        text = to_json_line(_random_event(rng), ensure_ascii=rng.random() < 0.5)
        return rng.choice(LINE_CORRUPTIONS)(text) if rng.random() < 0.3 else text

    return [
        {
            "file_path": path,
            "line_no": line_no,
            "delivered_at": delivered_at,
            "line_text": make_line(),
        }
        for path, delivered_at in FILE_DELIVERY_TIMES.items()
        for line_no in range(1, 61)
    ]


def _random_archived_lines(rng: random.Random) -> list[dict]:
    def make_line() -> bytes:
        row = _random_rated_event(rng) if rng.random() < 0.9 else _random_event(rng)
        row["store_name"] = rng.choice(["Nådor", "Ã©", "\x85\xa0ÿ", None])
        text = to_json_line(row, ensure_ascii=False)
        line_text = rng.choice(LINE_CORRUPTIONS)(text) if rng.random() < 0.2 else text
        return line_text.encode("latin-1", "replace")

    return [
        {"file_name": file_name, "line_no": line_no, "line_bytes": make_line()}
        for file_name in ("0901ratings.log", "2402ratings.log")
        for line_no in range(1, 150, 2)
    ]


def _segments() -> list[tuple[str, str]]:
    return [
        ("general", "all"),
        *(("weekday", str(day)) for day in (0, 1, 6, 7)),
        *(("time_of_day", name) for name in TIMES_OF_DAY[:6]),
        *(("organization", str(organization_id)) for organization_id in ORGANIZATIONS),
    ]


def _random_document(rng: random.Random, doc_index: int) -> dict:
    segment_type, segment_value = _skewed_choice(rng, _segments())
    product_ids = rng.choice(
        [[7], [7, 1], [1, 7], rng.sample(PRODUCTS + [999], rng.randint(1, 10))]
    )
    return make_document(
        f"{rng.choice(['a', 'Z', '😀', '￮'])}{doc_index}",
        _skewed_choice(rng, CONSUMERS[:-4]),
        product_ids,
        segment_type=segment_type,
        segment_value=segment_value,
        written_at=_random_timestamp(rng),
    )


def _vectors(rng: random.Random, id_column: str, ids: list[int]) -> list[dict]:
    def make_vector() -> list[float]:
        return [rng.gauss(0, 1) for _ in range(10)]

    shared_vector = make_vector()
    return [
        {
            id_column: entity_id,
            "segment_type": segment_type,
            "segment_value": segment_value,
            "features": rng.choice(
                [
                    shared_vector,
                    shared_vector,
                    [0.0] * 10,
                    *(make_vector() for _ in range(6)),
                ]
            ),
        }
        for segment_type, segment_value in _segments()
        for entity_id in rng.sample(
            ids, 20 if segment_type == "general" else rng.choice([0, 3, 15])
        )
    ]
