"""Test JSON feed profiling against Python's JSON parser. All input lines are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.functions.deep_json import extract_line_fields
from shoptrail.jobs import schema_drift
from shoptrail.plans import jobs
from shoptrail.sources.schemas import FEED_LINES
from tests.support import (
    create_df,
    query,
    collect_sorted_rows,
    stopping_at_commit,
    written_plans,
)

JSON_FRAGMENTS = [
    *'{}[],: \t"\\-.e0\x01',
    '"a"',
    '"\\u0061"',
    '"a":',
    "1",
    "1e2",
    "true",
    "null",
    "NaN",
]
EDGE_CASE_JSON = [
    '{"a":[1,2,0.0]}',
    '{"a.b":1,"a":{"b":2},"":{"":null},"A":true,"a[]":"x","\\u00e9 $/*":-0}',
    '{"a":{"gone":1},"\\u0061":[[],[{"b":1e2}],null]}',
    f"[{2**63 - 1},{-(2**63)}]",
    f" {2**63}\r",
    '"text"',
    "1e999",
    *[
        "1,2",
        "1 }",
        "[1] }",
        "1]",
        '{"a":1}{"a":1}',
        '{"a":1,}',
        "01",
        "NaN",
        "{'a':1}",
        "\ufeff1",
    ],
    '{"long":' + "9" * 1200 + "}",
    '{"cut":"' + "x" * 1200,
    "[" * 100_000,
]


def extract_path_type_pairs(text: str | None) -> set[tuple[str, str]]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        pairs, nodes = set(), [("$", json.loads(text, parse_constant=reject_constant))]
    except (TypeError, ValueError, RecursionError):
        return {("$", "invalid")}
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    for path, value in nodes:
        is_integer = type(value) is int and -(2**63) <= value < 2**63
        pairs.add(
            (path, type_names.get(type(value), "integer" if is_integer else "number"))
        )
        if isinstance(value, dict):
            nodes += [(f"{path}.{name}", member) for name, member in value.items()]
        if isinstance(value, list):
            nodes += [(f"{path}[]", element) for element in value]
    return pairs


def build_expected_report(lines) -> list[tuple]:
    line_ids_by_pair = defaultdict(list)
    for line_id, text in lines:
        for pair in extract_path_type_pairs(text):
            line_ids_by_pair[pair].append(line_id)
    return sorted(
        (*pair, len(ids), min(ids), max(ids)) for pair, ids in line_ids_by_pair.items()
    )


@pytest.fixture
def profile(spark, tmp_path):
    def run(*texts: str, **options) -> schema_drift.FeedProfile:
        lines = create_df(spark, FEED_LINES, enumerate(texts))
        return schema_drift.run(lines, str(tmp_path), **options)

    return run


def test_report_matches_python_parser(spark, any_dir, tmp_path):
    expected = build_expected_report(query(any_dir, "FROM action_log_lines"))
    with written_plans() as plans:
        assert (
            collect_sorted_rows(
                jobs.json_schema_drift_job(spark, any_dir, str(tmp_path))
            )
            == expected
        )
    assert not [
        plan for plan in plans[None] if "EvalPython" in plan and "line_text" in plan
    ]
    objects = schema_drift.latest_profile(spark, str(tmp_path)).objects()
    assert objects.count() == sum(
        row[2] for row in expected if row[:2] == ("$", "object")
    )


def test_profiles_edge_cases_and_deeply_nested_json(profile):
    nested_lines = [
        '{"d":' + "[" * depth + "7" + "]" * depth + "}"
        for depth in (40, 997, 999, 1100)
    ]
    result = profile(*EDGE_CASE_JSON, *nested_lines)
    assert collect_sorted_rows(result.report()) == build_expected_report(
        enumerate([*EDGE_CASE_JSON, *nested_lines])
    )
    unparsed = [
        text
        for _, text in collect_sorted_rows(result.objects(), "line_id", "unparsed_text")
    ]
    assert unparsed == [
        None,
        None,
        None,
        EDGE_CASE_JSON[-3],
        None,
        None,
        *nested_lines[2:],
    ]


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=9).map("".join)
    | st.sampled_from(EDGE_CASE_JSON[:-1])
)
def test_deep_json_parser_matches_python_parser(text):
    def decode_field(type_name: str, *segments: str) -> tuple[str, str]:
        parts = [
            "[]" if segment == "*" else f".{bytes.fromhex(segment).decode()}"
            for segment in segments
        ]
        return "".join(["$", *parts]), type_name.replace("long", "integer")

    for line in (text, f"[{text}]", f'{{"a":{text}}}'):
        assert {
            decode_field(*field.split("/")) for field in extract_line_fields(line)
        } == extract_path_type_pairs(line)


def test_merged_schema_preserves_all_values(profile):
    objects = [
        {
            "id": 2**62 + 1,
            "price": 1,
            "tags": [{"k": "a"}],
            "client": {"os": "x"},
            "any": 1,
        },
        {
            "id": 1.5,
            "price": 0.5,
            "tags": [{"v": True}],
            "client": {"v": {"n": 2**62}},
            "any": "1",
        },
        {"id": 3, "price": 2, "none": None, "empty": {}, "tags": []},
    ]
    result = profile(*map(json.dumps, objects), "[1]", "broken")
    assert {field.name: field.dataType.simpleString() for field in result.schema()} == {
        "id": "variant",
        "price": "double",
        "tags": "array<struct<k:string,v:boolean>>",
        "client": "struct<os:string,v:struct<n:bigint>>",
        "any": "variant",
        "none": "string",
        "empty": "variant",
    }
    del objects[2]["none"]
    json_df = result.objects().select(
        "line_id", F.to_json(F.struct(*result.schema().names))
    )
    assert [json.loads(text) for _, text in collect_sorted_rows(json_df)] == objects


def test_colliding_field_names_get_numeric_suffixes(profile):
    result = profile(
        '{"id":1,"ID":2,"":3,"line_id":4,"a.`b":{"x":5,"X":6}}', '{"id":7}'
    )
    column_names = {
        field.metadata["json_name"]: field.name for field in result.schema()
    }
    assert column_names == {
        "id": "id",
        "ID": "ID_2",
        "": "_2",
        "line_id": "line_id_2",
        "a.`b": "a.`b",
    }
    row = result.objects().filter("line_id = 0").first()
    assert (row.id, row.ID_2, row._2, row.line_id_2, row["a.`b"]) == (
        1,
        2,
        3,
        4,
        (6, 5),
    )


def test_objects_exceeding_max_fields_are_stored_as_variant(profile):
    by_user = {f"user{i}": {"n": i} for i in range(30)}
    result = profile(json.dumps({"id": 1, "by_user": by_user}), max_fields=10)
    assert result.schema().simpleString() == "struct<by_user:variant,id:bigint>"
    assert (
        profile(json.dumps(by_user), max_fields=10).objects().first().value.toPython()
        == by_user
    )


def test_rerun_replaces_outputs_atomically(spark, profile, tmp_path):
    before = profile('{"old":1}')
    with stopping_at_commit(2), pytest.raises(InterruptedError):
        profile('{"new":1}')
    assert schema_drift.latest_profile(spark, str(tmp_path)) == before
    after = profile('{"new":1}')
    assert schema_drift.latest_profile(spark, str(tmp_path)) == after
    assert after.schema().names == ["new"] and collect_sorted_rows(after.objects()) == [
        (0, 1, None)
    ]
    changes = collect_sorted_rows(
        schema_drift.detect_drift(before.report(), after.report()), "path", "change"
    )
    assert changes == [("$.new", "appeared"), ("$.old", "gone")]


def collect_typed_records(feed_profile: schema_drift.FeedProfile) -> list[dict]:
    assert feed_profile.objects().columns == [
        "line_id",
        *feed_profile.schema().names,
        "unparsed_text",
    ]
    json_df = feed_profile.objects().select("line_id", F.to_json(F.struct("*")))
    return [json.loads(text) for _, text in collect_sorted_rows(json_df)]


@pytest.mark.parametrize(
    ("texts", "max_fields"),
    [
        (
            [
                '{"n":1,"any":{"k":[1],"K":"x"},"later":null,"tags":[],"in":[{"a.b":1}],"id":1}',
                '{"n":0.5,"any":true,"later":{"x":1},"tags":["t"],"in":[{"c":2}],"ID":"2"}',
                '{"n":2}',
            ],
            100,
        ),
        (["broken", '{"a":1}', '{"b":2,"c":3}'], 2),
    ],
)
def test_incremental_profile_matches_full_run(
    spark, profile, tmp_path, texts, max_fields
):
    lines = create_df(spark, FEED_LINES, enumerate(texts))
    output_dir = str(tmp_path / "grown")
    for latest_id in range(len(texts)):
        # Overwrite already processed lines with a sentinel to verify they are not read again.
        text = F.when(F.col("line_id") == latest_id, F.col("line_text")).otherwise(
            '{"spoilt":1}'
        )
        available_lines = lines.filter(F.col("line_id") <= latest_id).withColumn(
            "line_text", text
        )
        incremental = schema_drift.extend(available_lines, output_dir, max_fields)
    full = profile(*texts, max_fields=max_fields)
    assert collect_sorted_rows(incremental.report()) == build_expected_report(
        enumerate(texts)
    )
    assert incremental.schema() == full.schema() and collect_typed_records(
        incremental
    ) == collect_typed_records(full)
    assert (
        schema_drift.extend(lines, output_dir, max_fields) == incremental
        and len(incremental.earlier) == 2
    )


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    texts = [json.dumps({"n": i}) for i in range(900)]
    for filename, file_lines in (("a", texts[:100]), ("b", texts[100:])):
        (tmp_path / filename).write_text("\n".join(file_lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    lines = schema_drift.read_numbered_lines(session, str(tmp_path))
    assert collect_sorted_rows(lines) == [*enumerate(texts, 1)]
