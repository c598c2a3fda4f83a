"""Generate a small e-commerce dataset of edge cases and malformed records.

All data, including the corrupted text, is synthetic. It is deliberately skewed: one session and
one account each hold about a third of the actions, and one row is duplicated hundreds of times.
Timestamps are clustered so that ties and exact boundary values are common.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from shoptrail.sources import schemas

BIG_ID = 2**62 + 1
USER_IDS = [0, -5, BIG_ID, *range(1, 40)]
PRODUCT_IDS = [0, BIG_ID, *range(1, 90)]
KEYWORDS = ["kw1", "kw11", "KW1", " kw1", "", "a,b", "x=y|z", "3_a_b", "é", "é", "￮"]
KEYWORDS += ["\U0001f6d2", 'it\'s "so"\n', "long " * 1200]
INVALID_TIMES = [
    None,
    "",
    "NULL",
    "2016-09-31 10:00:00",
    "2016-10-18 24:00:00",
    "2016-10-18 10:00:60",
]
INVALID_TIMES += ["2016-10-18T10:00:00", "2016-10-18 10:00", "2016-10-18 10:00:00\n"]
INVALID_TIMES += ["0000-01-01 1:00:00"]
INVALID_TIMES += [" 2016-10-18 10:00:00", "2016-10-18 10:00:00.5", "2016-10-8 10:00:00"]
INVALID_DATES = [
    None,
    "",
    "20161018",
    "2016-10-1",
    "2016-10-18 ",
    "2016-09-31",
    "2016-10-1x",
]
EDGE_CASE_ID_STRINGS = [
    "",
    " 3",
    "3 ",
    "x",
    "null",
    "+4",
    "-2",
    "007",
    "1.0",
    "1e1",
    "٣",
    "9" * 20,
    "5\n",
]
AMOUNTS = [
    None,
    0.0,
    1.005,
    2.675,
    -3.335,
    19.99,
    1e12,
    999999999999.99,
    math.nan,
    math.inf,
]
ACTION_GAP_SECONDS = [0, 0, 0, 1, 1, 2, 3, 30, 59, 60, 61, 1800, 1801, 86_400]


def generate_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        schemas.ACTIONS: _make_actions(rng),
        schemas.USERS: _make_users(rng),
        schemas.PRODUCTS: _make_products(rng),
        schemas.CITIES: _make_cities(),
        schemas.TASKS: _make_tasks(),
        schemas.REGISTRATIONS: _make_registrations(rng),
        schemas.ACTIVITY_LOG: _make_log_entries(rng),
        schemas.FEED_LINES: _make_feed_lines(rng),
        schemas.SESSION_RECORDS: _make_records(rng),
    }


def _maybe_replace(
    rng: random.Random, value, replacements: list, probability: float = 0.05
):
    return rng.choice(replacements) if rng.random() < probability else value


def _make_time_string(rng: random.Random, timestamp: datetime) -> str | None:
    return _maybe_replace(
        rng, f"{timestamp:%Y-%m-%d} {timestamp.hour}:{timestamp:%M:%S}", INVALID_TIMES
    )


def _make_id_list(rng: random.Random, ids: list[int], size: int) -> str:
    return ",".join(
        _maybe_replace(rng, str(rng.choice(ids)), EDGE_CASE_ID_STRINGS, 0.15)
        for _ in range(size)
    )


def _make_action(
    rng: random.Random, session_id: str, user_id: int | None, timestamp: datetime
) -> dict:
    load_date = timestamp + timedelta(_maybe_replace(rng, 0, [1, 2, -1]))
    row = {
        "action_date": _maybe_replace(rng, f"{load_date:%Y-%m-%d}", INVALID_DATES),
        "user_id": _maybe_replace(
            rng, user_id, [None, None, None, 777, *USER_IDS[:5]], 0.02
        ),
        "session_id": _maybe_replace(rng, session_id, [None, ""], 0.02),
        "page_id": _maybe_replace(rng, rng.randint(1, 5), [None, 0, 8, 9, 100], 0.12),
        "action_time": _make_time_string(rng, timestamp),
        "city_id": _maybe_replace(rng, rng.randrange(12), [None, 99]),
    }
    if rng.random() < 0.3:
        row["search_keyword"] = rng.choice(KEYWORDS)
    if rng.random() < 0.5:
        row["click_category_id"] = _maybe_replace(
            rng, rng.randrange(14), [None, BIG_ID]
        )
        row["click_product_id"] = _maybe_replace(
            rng, rng.choice(PRODUCT_IDS), [None, 3, 3, 999], 0.4
        )
    for stage, probability in (("order", 0.15), ("pay", 0.08)):
        if rng.random() < probability:
            size = _maybe_replace(rng, rng.randrange(5), [50, 120])
            row[f"{stage}_category_ids"] = _make_id_list(
                rng, list(range(16)), rng.randrange(5)
            )
            row[f"{stage}_product_ids"] = _make_id_list(rng, PRODUCT_IDS, size)
    return row


def _make_actions(rng: random.Random) -> list[dict]:
    rows = []
    for session_index in range(250):
        user_id = _maybe_replace(
            rng, rng.choice(USER_IDS), [None, 777, 2, 2, 2, 2, 2, 2], 0.5
        )
        timestamp = datetime(
            2016, 10, rng.choice([2, 3, 14, 16, 17, 18, 19, 23, 27]), 23, 58
        )
        timestamp -= timedelta(hours=rng.choice([0, 0, 15]))
        for _ in range(rng.choice([1, 1, 2, 4, 7, 10, 31])):
            rows.append(_make_action(rng, f"s{session_index}", user_id, timestamp))
            timestamp += timedelta(
                seconds=rng.choice(
                    ACTION_GAP_SECONDS[: rng.choice([6, len(ACTION_GAP_SECONDS)])]
                )
            )
    timestamp = datetime(2016, 10, 17, 23, 59)
    for _ in range(1100):
        rows.append(_make_action(rng, "crawler", -5, timestamp))
        timestamp += timedelta(
            seconds=_maybe_replace(rng, rng.randrange(3), ACTION_GAP_SECONDS[:-1])
        )
    duplicate_row = _make_action(rng, "crawler", -5, timestamp) | {
        "action_time": "2016-10-18 0:01:00",
        "page_id": 3,
    }
    rows += [duplicate_row] * 400 + rng.sample(rows, 60) + [{}]
    rng.shuffle(rows)
    return rows


def _make_users(rng: random.Random) -> list[tuple]:
    return [
        (
            user_id,
            f"user{user_id % 7}",
            None,
            (
                30
                if user_id in (-5, 2)
                else rng.choice([None, -1, 9, 10, 25, 40, 50, 51, 255])
            ),
            rng.choice([None, "", "cook", "Cook", "pilot"]),
            rng.choice([None, "", "Figlipe", "Figlipe ", "a=b|c", "$1\\"]),
            rng.choice([None, "", "male", "female", "Female"]),
        )
        for user_id in USER_IDS[:-3]
    ]


def _make_products(rng: random.Random) -> list[tuple]:
    infos = [
        '{"product_status": 0}',
        '{"product_status": "0"}',
        '{"product_status": 1}',
        None,
        "",
    ]
    infos += [
        '{"a": {"product_status": 0}}',
        '{"product_status": 0, "a": "cut',
        "[0]",
        "{}",
    ]
    infos += [
        "{'product_status': 0}",
        '{"product_status": 0} x',
        '[{"product_status": 0}]',
    ]
    return [
        (p, rng.choice([None, "", f"item {p}"]), rng.choice(infos))
        for p in PRODUCT_IDS[:-4]
    ]


def _make_cities() -> list[tuple]:
    areas = [
        "China North",
        "China South",
        "West South",
        "West South ",
        "Outer Isles",
        None,
    ]
    names = ["Aa", "Aa", None, "", "B,c"]
    return [(city_id, names[city_id % 5], areas[city_id % 6]) for city_id in range(12)]


def _make_tasks() -> list[tuple]:
    def make_params(
        start: str = "2016-10-17", end: str = "2016-10-19", **extra_params
    ) -> str:
        params = {"startDate": start, "endDate": end, **extra_params}
        return json.dumps({key: [value] for key, value in params.items()})

    requests = [
        ("session", "waiting", make_params(startAge="10", endAge="50")),
        (
            "session",
            None,
            make_params("2015-01-01", "9999-12-31", keywords="kw1,,é", startAge=99),
        ),
        (
            "session",
            "finished",
            make_params(categoryIds="0,07,x", professionals="cook,", sex=""),
        ),
        ("session", "failed", make_params(cities=",", sex="female")),
        ("session", "running", make_params("2016-10-19", "2016-10-17")),
        ("session", "waiting", make_params(startAge="ten")),
        (
            "session",
            "waiting",
            '{"startDate": ["2016-10-01"], "endDate": ["2016-10-30"], "a": 1}',
        ),
        (
            "session",
            "finished",
            '{"startDate": ["2016-10-01"], "endDate": [], "sex": null}',
        ),
        ("page", "waiting", make_params(targetPageFlow="1,2,1,2,3,3")),
        (
            "page",
            "waiting",
            make_params("2016-10-01", "2016-10-17", targetPageFlow="+1,02,777,4"),
        ),
        (
            "page",
            "waiting",
            make_params("2017-01-01", "2017-01-02", targetPageFlow="1,2"),
        ),
        ("page", "waiting", make_params(targetPageFlow="1,2,")),
        ("page", "waiting", make_params(targetPageFlow="1")),
        ("page", "waiting", make_params()),
        ("product", "Finished", make_params("2016-10-03", "2016-10-18")),
        ("product", "waiting", make_params("2016-10-19", "2016-10-17")),
        ("product", "waiting", make_params("2016-09-31")),
        ("product", "waiting", make_params()[:-1]),
        ("Product", "waiting", make_params()),
        (None, None, None),
    ]
    ids = [BIG_ID, *range(-1, len(requests))]
    return [
        (task_id, "request", None, None, None, *request)
        for task_id, request in zip(ids, requests)
    ]


def _make_log_time(rng: random.Random) -> datetime:
    day = datetime(2016, 8, 29) + timedelta(rng.randrange(75))
    return day + timedelta(seconds=rng.choice([0, 32_400, 86_399]))


def _make_registrations(rng: random.Random) -> list[tuple]:
    names = [None, "", 'say "hi"\\', "张三\U0001f6d2", "two\nlines"]
    return [
        (user_id, rng.choice(names), _make_time_string(rng, _make_log_time(rng)))
        for user_id in USER_IDS[:-2]
    ]


def _make_log_entries(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _maybe_replace(rng, log_id, [5, BIG_ID]),
            _maybe_replace(
                rng, rng.choice(USER_IDS), [None, 777, 2, 2, 2, 2, 2, 2], 0.45
            ),
            _maybe_replace(
                rng,
                _make_time_string(rng, _make_log_time(rng)),
                ["1970-01-01 8:00:00"],
                0.01,
            ),
            rng.choice([0, 0, 0, 1, 1, 2, None]),
            rng.choice(AMOUNTS),
        )
        for log_id in range(2000)
    ]
    return rows + rows[:50]


def _make_feed_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for _ in range(600):
        entry = {
            "logId": _maybe_replace(rng, rng.randrange(1900, 2200), [5, BIG_ID], 0.3),
            "userId": rng.choice(USER_IDS),
            "actionTime": _make_time_string(rng, _make_log_time(rng)),
            "actionType": rng.randrange(3),
            "purchaseMoney": rng.choice([*AMOUNTS, 7]),
        }
        if rng.random() < 0.2:
            entry[rng.choice(list(entry))] = rng.choice(
                [None, "1", 1.5, True, [1], {}, 2**63, ""]
            )
        if rng.random() < 0.1:
            entry["client"] = {"userId": entry.pop(rng.choice(list(entry)))}
        text = json.dumps(entry)
        if "client" in entry and ("NaN" in text or "Infinity" in text):
            continue
        variants = [
            f" {text}\t",
            text[:-1],
            f"[{text}]",
            text + text,
            f"{text} x",
            text.lower(),
        ]
        lines.append(
            _maybe_replace(
                rng, text, [*variants, text.replace('"', "'"), None, "", "null"], 0.2
            )
        )
    return [(index * 3, line) for index, line in enumerate(lines)]


def _make_records(rng: random.Random) -> list[tuple]:
    fields = [
        "sessionid=s1",
        "searchKeywords=a,b",
        "clickCategoryIds=null",
        "stepLength=+3",
        "",
    ]
    fields += [
        "stepLength=x",
        "visitLength=12",
        "startTime=2016-09-01 7:05:09",
        "startTime=soon",
    ]
    fields += [
        "city=Old",
        "city=",
        "city",
        "city=x=y",
        "xcity=No",
        "cityx=No",
        "City=No",
        "=city",
    ]
    fields += ["sex=male", "age=41", "age= 41", "professional=two\nlines"]
    texts = ["|".join(rng.choices(fields, k=rng.randrange(12))) for _ in range(300)]
    user_ids = [None, 777, *USER_IDS, *[2] * 20]
    return [
        (record_id, rng.choice(user_ids), text)
        for record_id, text in enumerate([*texts, None])
    ]
