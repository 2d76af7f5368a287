"""Builders for small input tables. All rows, including the deliberately corrupted text, are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

JUNE_24_MS = int(datetime(2019, 6, 24, tzinfo=timezone.utc).timestamp()) * 1000
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000

BAD_DATES = [
    None,
    "",
    "2019-06-31",
    "2019/06/05",
    "2019-6-5",
    "2019-06-05 ",
    "2019-06-1",
    "0000-01-01",
    "２０１９-06-05",
]
BAD_TIMES = [
    None,
    "",
    "2019-06-05",
    "2019-06-05 10:00",
    "2019-06-05T10:00:00",
    "2019-06-05 24:00:00",
    "2019-06-05 10:00:60",
    "2019-06-05 10:00:00\n",
    "2019-06-05 10:00:00.5",
    "2019-02-29 10:00:00",
    "0000-00-00 00:00:00",
]
EDGE_CASE_ID_LISTS = [
    "",
    " ",
    ",",
    "1, 2 ,,3",
    "null,-1,+2,4",
    "1;2",
    "007,7",
    "1\t,2",
    "3\n",
    "1 2,5",
    "٣",
    "9" * 18,
    "9" * 19,
]
BAD_LINES = [
    None,
    "",
    " ",
    "1561334400000 north oak 1",
    "1561334400000\tnorth\toak\t1\t1",
    " 1561334400000 north oak 1 1",
    "15613344000000 north oak 1 1",
    "soon north oak 1 1",
    "1561334400000  oak 1 1",
    "1561334400000 north  1 1",
    "1561334400000 north oak -1 1",
    "1561334400000 north oak 1 ",
    "1561334400000 north oak 1 1\n",
    f"1561334400000 north oak 1 {'9' * 19}",
]


def add_file(source_dir: str | Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table. Write then rename, so a running stream never reads a partial file."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path = Path(source_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(path.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"_{name}")
    (path / f"_{name}").rename(path / name)


def write_tables(source_dir: str | Path, **tables: list[dict]) -> str:
    """Write all source tables, leaving any not passed in `tables` empty."""
    for table in SCHEMAS:
        add_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def make_action(
    session_id: str | None, action_time: str | None, page_id: int = 1, **columns
) -> dict:
    """Build an action row that defaults to a page view, with `columns` as overrides."""
    row = {
        "date": action_time and action_time[:10],
        "user_id": 1,
        "session_id": session_id,
        "page_id": page_id,
        "action_time": action_time,
    }
    return {
        **row,
        "click_category_id": -1,
        "click_product_id": -1,
        "city_id": 1,
        **columns,
    }


def line(event_ms: int, user: int = 1, ad: int = 1, place: str = "north oak") -> str:
    return f"{event_ms} {place} {user} {ad}"


def records(
    arrivals: list[tuple[int, str | None]], first_offset: int = 0
) -> list[dict]:
    """Convert (arrival time in milliseconds, log line) pairs to topic records."""
    return [
        {
            "log_offset": offset,
            "shard": offset % 3,
            "arrival_time": arrival_ms * 1000,
            "line": text,
        }
        for offset, (arrival_ms, text) in enumerate(arrivals, first_offset)
    ]


def _generate_edge_case_action(
    rng: random.Random,
    session_id: str | None,
    user: int,
    action_time: datetime,
    page_id: int,
) -> dict:
    def generate_id_list(limit: int) -> str | None:
        return (
            ",".join(map(str, rng.choices(range(limit), k=3)))
            if rng.random() < 0.8
            else rng.choice(EDGE_CASE_ID_LISTS)
        )

    action_types = [
        {},
        {
            "click_category_id": rng.randrange(13),
            "click_product_id": rng.randrange(-1, 14),
        },
        {
            "order_category_ids": generate_id_list(6),
            "order_product_ids": rng.choice([generate_id_list(8)] * 9 + [None]),
        },
        {
            "pay_category_ids": generate_id_list(6),
            "pay_product_ids": generate_id_list(8),
        },
        {
            "search_keyword": rng.choice(
                [
                    "tea",
                    " Tea ",
                    "TEA",
                    "Éclair",
                    "éclair",
                    "茶",
                    "　茶",
                    "",
                    " ",
                    "it's ${x}",
                ]
            )
        },
        {"click_product_id": 3, "order_product_ids": "1,2"},
    ]
    row = make_action(
        session_id,
        f"{action_time:%Y-%m-%d %H:%M:%S}",
        page_id,
        user_id=user,
        city_id=rng.randrange(6),
    )
    for columns in rng.choices(
        action_types, [2, 9, 2, 2, 4, 0.3], k=rng.choices([1, 2], [9, 1])[0]
    ):
        row.update(columns)
    corruptions = [
        {},
        {"date": rng.choice(BAD_DATES)},
        {"action_time": rng.choice(BAD_TIMES)},
        {"date": f"{action_time + timedelta(days=rng.choice([-1, 1, 3])):%Y-%m-%d}"},
        {"session_id": None},
        {"user_id": 99},
    ]
    return row | rng.choices(corruptions, [40, 1, 1, 2, 1, 1])[0]


def generate_edge_case_actions(rng: random.Random) -> list[dict]:
    start_times = [
        datetime(2019, *day, 23, 59, 30)
        for day in [(5, 31), (6, 3), (6, 9), (6, 16), (6, 23), (6, 24), (6, 30)]
    ]
    session_ids = ["", "a", "A", "a ", "é", "😀", "￿", *[f"s-{i}" for i in range(90)]]
    rows = []
    for session_id, length in [
        ("endless", 400),
        *[(sid, rng.choice([1, 2, 5, 9, 14, 31])) for sid in session_ids],
    ]:
        action_time = rng.choice(start_times)
        user = rng.randrange(24)
        page_id = 1
        for _ in range(length):
            rows += [
                _generate_edge_case_action(rng, session_id, user, action_time, page_id)
            ] * rng.choices([1, 2, 4], [20, 2, 1])[0]
            action_time += timedelta(
                seconds=rng.choices(
                    [0, 1, 10, 59, 60, 1799, 1800, 1801], [6, 4, 6, 1, 1, 1, 1, 1]
                )[0]
            )
            page_id = rng.choice(
                [page_id, page_id % 7 + 1, page_id % 7 + 1, page_id % 7 + 1, 10, 1]
            )
    rows += [
        make_action("ancient", "0001-01-01 00:00:00", 11),
        make_action("ancient", "1582-10-10 12:00:00", 12),
    ]
    rows += [
        make_action(
            "distant",
            "9999-12-31 23:59:59",
            13,
            click_category_id=0,
            click_product_id=0,
        )
    ]
    rng.shuffle(rows)
    return rows


def generate_edge_case_ad_logs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Return the click log and the impression log, each sorted by arrival time."""
    places = ["north oak", "north Oak", "south oak", "a_b c", "a b_c", "华北 北\r京"]
    gaps = [
        0,
        1,
        999,
        10_000,
        MINUTE - 1,
        MINUTE,
        5 * MINUTE,
        5 * MINUTE + 1,
        10 * MINUTE,
        10 * MINUTE + 1,
        7 * HOUR,
    ]
    events = []
    for user in range(24):
        event_ms = JUNE_24_MS + rng.randrange(3) * 23 * HOUR
        for _ in range(25):
            event_ms += rng.choice(gaps)
            events.append(
                (event_ms, user, rng.choice([1, 2, 3, 10]), rng.choice(places))
            )
    # Click bursts just below, at and above the threshold, plus one that spans midnight.
    for user, count, start in [
        (1, 99, 30 * HOUR),
        (2, 100, 31 * HOUR),
        (3, 150, 26 * HOUR),
        (4, 150, DAY - MINUTE),
    ]:
        events += [
            (JUNE_24_MS + start + step * 800, user, 20 + user % 3, "north oak")
            for step in range(count)
        ]
    # Coordinated accounts: a chain, three identical accounts linked to it, and a pair that co-occurs only twice.
    for hour, (users, num_clicks) in enumerate(
        [((50, 51), 3), ((51, 52), 4), ((52, 53, 54, 55), 3), ((60, 61), 2)]
    ):
        timestamps = [
            JUNE_24_MS + hour * HOUR + step * 1000 for step in range(num_clicks)
        ]
        events += [
            (timestamp + user, user, 5, "south oak")
            for user in users
            for timestamp in timestamps
        ]

    def build_log(log_events: list[tuple]) -> list[dict]:
        delays = [
            0,
            0,
            0,
            400,
            400,
            400,
            4000,
            -2000,
            MINUTE,
            MINUTE + 1,
            HOUR,
            30 * HOUR,
        ]
        entries = [
            (event[0], line(*event) + rng.choice(["", "", "", " ", " x y"]))
            for event in log_events
        ]
        entries += [
            *rng.sample(entries, 40),
            (JUNE_24_MS, "0000000000007 north oak 001 0002"),
        ]
        entries += [(JUNE_24_MS + i * HOUR, text) for i, text in enumerate(BAD_LINES)]
        end_ms = JUNE_24_MS + 58 * HOUR
        arrivals = [
            (
                min(event_ms + rng.choice(delays), end_ms - rng.randrange(16) * 5000),
                text,
            )
            for event_ms, text in entries
        ]
        return records(
            sorted(
                [*arrivals, (end_ms + 10_000, "the last word")],
                key=lambda arrival: arrival[0],
            )
        )

    lead_times = [-1, 0, 3000, 10 * MINUTE, 10 * MINUTE + 1]
    return build_log(events), build_log(
        [
            (event_ms - rng.choice(lead_times), *rest)
            for event_ms, *rest in rng.sample(events, 700)
        ]
    )


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    clicks, impressions = generate_edge_case_ad_logs(rng)
    sellers = [None, "", "own", "OWN", "unknown"]
    tasks = [
        {"target_page_flow": "1,2,3"},
        {
            "start_date": "2019-06-01",
            "end_date": "2019-06-30",
            "start_age": "20",
            "target_page_flow": "1, 1,2,x,1,2",
        },
        {
            "start_date": "",
            "end_date": "2019-06-24",
            "end_age": "30",
            "start_age": " 99",
            "target_page_flow": "10,1",
        },
        {
            "professionals": " cook ,,茶艺师",
            "gender": "F",
            "city": "x, ",
            "target_page_flow": "5",
        },
        {
            "keywords": "it's ${x}, Tea ,\\",
            "city": "1, 02",
            "category_ids": "0,1,-1",
            "target_page_flow": "2,3",
        },
        {
            "start_date": "2019-06-30",
            "end_date": "2019-06-01",
            "target_page_flow": "1,2",
        },
        {
            "start_date": "2019-06-25",
            "gender": "",
            "start_age": "0",
            "end_age": "9" * 18,
            "target_page_flow": "",
        },
    ]
    return {
        "user_visit_action": generate_edge_case_actions(rng),
        "ads_log": clicks,
        "ad_impression_log": impressions,
        "user_info": [
            {
                "user_id": user,
                "username": rng.choice([None, "", "kim", "Kim"]),
                "age": rng.choice([-1, 0, 1, 19, 20, 30, 99, 100]),
                "professional": rng.choice(
                    [None, "", "cook", "cook", " cook", "茶艺师"]
                ),
                "gender": rng.choice([None, "", "F", "F", "f", "M"]),
            }
            for user in [*range(20), 1000]
        ],
        "product_info": [
            {
                "product_id": product,
                "product_name": name,
                "extend_info": rng.choice(sellers),
            }
            for product, name in enumerate([None, "", 'a,"b"\nc', *"defghijklmnop"], 2)
        ],
        "city_info": [
            {"city_id": city, "city_name": "oak", "area": area}
            for city, area in enumerate(
                ["north", "north", "north", "", None, "quiet"], 1
            )
        ],
        "banned_users": [{"user_id": 2}, {"user_id": 7}, {"user_id": 5000}],
        "task_conditions": [
            {"task_id": i * 10, **task} for i, task in enumerate(tasks)
        ],
    }
