"""Tests for task-driven jobs: invalid requests, reruns, restarts and databases."""

import json
import re
from dataclasses import replace

import pytest
from shoptrail.plans import jobs
from shoptrail.sinks.results import (
    AREA_PRODUCTS,
    PAGE_RATES,
    ResultStore,
)
from shoptrail.sources.schemas import ACTIONS, CITIES, PRODUCTS, SCHEMAS, TASKS, USERS
from shoptrail.sources.tables import Warehouse
from tests.support import make_action, collect_sorted_rows, write_tables, written_plans


def task(
    task_id: int, task_type: str, status: str = "waiting", **overrides: str
) -> dict:
    params = {"startDate": "2016-10-18", "endDate": "2016-10-18", **overrides}
    params_json = json.dumps({key: [value] for key, value in params.items()})
    return {
        "task_id": task_id,
        "task_type": task_type,
        "task_status": status,
        "task_param": params_json,
    }


INPUT_TABLES = {
    TASKS: [
        task(1, "session"),
        task(2, "session", "finished"),
        task(3, "page", targetPageFlow="1,2"),
        task(4, "page", targetPageFlow="2,1,2"),
        task(5, "page", targetPageFlow="1"),
        task(6, "product"),
    ],
    ACTIONS: [
        make_action("s", 0, page_id=1, search_keyword="tea"),
        make_action(
            "s", 5, page_id=2, click_category_id=7, click_product_id=70, city_id=1
        ),
    ],
    USERS: [{"user_id": 1}],
    CITIES: [(1, "Aa", "China East")],
    PRODUCTS: [(70, "kettle", '{"product_status": 0}')],
}
EXPECTED_OUTCOMES = [
    (1, "session", "done", 8, None),
    (2, "session", "skipped", 0, None),
    (3, "page", "done", 1, None),
    (4, "page", "done", 1, None),
    (5, "page", "rejected", 0, "bad_page_flow"),
    (6, "product", "done", 1, None),
]
EXPECTED_CONVERSION_RATES = [(3, "1,2=1.0"), (4, "2,1=0.0|1,2=null")]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.from_folder(
        spark, write_tables(tmp_path / "shop", INPUT_TABLES), SCHEMAS
    )


@pytest.fixture
def store(spark, tmp_path):
    return ResultStore(spark, str(tmp_path / "results"))


def test_tasks_on_loaded_table_prune_partitions_without_dropping_clicks(
    spark, tmp_path
):
    click_fields = {"click_product_id": 70, "city_id": 1}
    edge_cases = [
        make_action("s", action_date="2016-10-25", **click_fields),
        make_action(None, **click_fields),
    ]
    edge_cases += [
        make_action("s", action_date="soon", **click_fields),
        make_action("s", action_time="now", **click_fields),
    ]
    data_dir = write_tables(
        tmp_path, {**INPUT_TABLES, ACTIONS: INPUT_TABLES[ACTIONS] + edge_cases}
    )
    with written_plans() as plans:
        rows = collect_sorted_rows(
            jobs.loaded_action_reports(spark, data_dir, task_ids=[1, 3])
        )
    scans = re.findall(r"FileScan parquet \S*loaded_actions.*", "".join(plans[None]))
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*2016-10-18", scan) for scan in scans
    )
    assert ("top10_category", 1, "1|7|1|0|0") in rows and (
        PAGE_RATES,
        3,
        "1,2=1.0",
    ) in rows
    assert collect_sorted_rows(
        jobs.loaded_action_reports(spark, data_dir, task_ids=[6])
    ) == [(AREA_PRODUCTS, 6, "China East|A Level|1|70|4|1:Aa|kettle|Self")]
