"""Test SimHash fingerprints and connected components against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from shoptrail.llm import queries, simhash
from tests.llm.support import (
    assert_columns_preserved,
    sort_rows,
    find_connected_components,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    table,
    write_corpus,
)
from tests.support import get_executed_plan, collect_sorted_rows


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_pairs_within_radius(fingerprints: dict[int, int], radius: int):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_report_matches_brute_force(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    rows += [(-1 - i, f"{text} edited") for i, text in rows[:200]]
    data_dir = write_corpus(spark, tmp_path, documents=rows)
    fingerprints = {i: fingerprint(text) for i, text in rows}
    groups = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )
    expected = sorted(
        (i, f"{bits:016x}", groups[i]) for i, bits in fingerprints.items()
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, data_dir)) == expected
    assert len(set(groups.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    ("radius", "tile_size", "count"),
    [(3, 1024, 600), (3, 4, 10**6), (3, 4, 10**11), (6, 16, 10**6)],
)
def test_components_match_brute_force_regardless_of_tiling_and_sharding(
    spark, radius, tile_size, count
):
    rng = random.Random(radius)
    values = [0, 2**64 - 1]
    while len(values) < 600:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2))
        )
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    fingerprints = dict(enumerate(values))
    fingerprints_df = table(
        spark, "node bigint, fingerprint bigint", enumerate(map(signed, values))
    )
    edges = collect_sorted_rows(
        simhash.build_similarity_edges(fingerprints_df, count, radius, tile_size)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_dense_group_is_connected_without_emitting_all_pairs(spark):
    values = [a << 40 | b for a in (0, 1) for b in (1 << bit for bit in range(40))]
    fingerprints_df = table(spark, "node bigint, fingerprint bigint", enumerate(values))
    edges = collect_sorted_rows(
        simhash.build_similarity_edges(fingerprints_df, len(values))
    )
    assert len(edges) < 3 * len(values)
    assert set(find_connected_components(range(len(values)), edges).values()) == {0}


def test_edge_case_rows_are_assigned_expected_groups(spark, as_if_large):
    rows = [*make_edge_case_rows(), (1, "one"), (None, " ONE ")]
    groups = {None: None, -7: -(2**63), -6: -(2**63), 2**63 - 1: 1}
    expected = [
        (i, signed(fingerprint(text)), groups.get(i, i)) for i, text in rows[:-1]
    ]
    expected.append((None, signed(fingerprint("one")), 1))
    assert collect_sorted_rows(
        simhash.near_duplicates(documents(spark, rows))
    ) == sort_rows(expected)
    assert collect_sorted_rows(simhash.near_duplicates(documents(spark, []))) == []


def test_dedup_keeps_one_document_per_group(spark, as_if_large):
    text = generate_text(1, 3000)
    docs = documents(
        spark, [*make_edge_case_rows(), *((n, f"{text} end{n % 3}") for n in range(90))]
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert [i for (i,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        -(2**63),
        -5,
        -4,
        -3,
        -2,
        0,
        2**63 - 1,
    ]
    assert_columns_preserved(deduped_df, docs)
    plan_above_first_scan = get_executed_plan(deduped_df).partition("Scan")[0]
    assert plan_above_first_scan.count("Exchange") == 1
