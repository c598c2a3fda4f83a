"""Test benchmark leak detection and exact Hamming radius search against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from shoptrail.llm import queries
from shoptrail.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from shoptrail.llm.hamming_index import HammingIndex
from tests.llm.support import (
    assert_columns_preserved,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    table,
    write_corpus,
)
from tests.support import collect_sorted_rows


def benchmark(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def shingles(words: list[str]) -> list[tuple]:
    return list(zip(*(words[start:] for start in range(5))))


def fingerprint(words: list[str]) -> int:
    hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


@pytest.mark.parametrize("radius", [0, 1, 4, 11, 20])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(60)], np.uint64)
    flip_masks = [
        sum(1 << b for b in rng.sample(range(64), radius + n % 2)) for n in range(3000)
    ]
    probes = np.repeat(fingerprints, 50) ^ np.array(flip_masks, np.uint64)
    groups = np.arange(60) % 3
    probe_groups = np.arange(3000) % 3
    distances = np.bitwise_count(probes[:, None] ^ fingerprints)
    is_match = (distances <= radius) & (probe_groups[:, None] == groups)
    matches = HammingIndex(groups, fingerprints, radius).within_radius(
        probe_groups, probes
    )
    assert matches.tolist() == np.argwhere(is_match).tolist() != []


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(radius=4, shard_words=150)]
)
def test_leaks_match_brute_force_sliding_window(spark, as_if_large, matching):
    rng = random.Random(5)
    template = "which of the following best describes the "
    items = [
        ((template if n % 2 else "") + generate_text(n, 12 + 5 * n)).split()
        for n in range(10)
    ]
    texts = []
    for n in range(60):
        item_copy = list(rng.choice(items))
        for _ in range(n % 4):
            position = rng.randrange(len(item_copy))
            item_copy[position : position + rng.randint(0, 1)] = [
                "changed"
            ] * rng.randint(0, 1)
        prefix = generate_text(100 + n, n % 3 * 20)
        suffix = generate_text(200 + n, n % 2 * 9)
        texts.append([*prefix.split(), *item_copy, *suffix.split()])
    item_frequency = Counter(
        shingle for item in items for shingle in set(shingles(item))
    )

    def compute_overlap_weight(words: list[str], other_words: list[str]) -> float:
        """Sum the weights of the words covered by shingles that also occur in ``other_words``."""
        other_shingles = set(shingles(other_words))
        max_weights = Counter()
        for offset, shingle in enumerate(shingles(words)):
            if shingle in other_shingles:
                max_weights |= Counter(
                    dict.fromkeys(
                        range(offset, offset + 5), 1 / item_frequency[shingle]
                    )
                )
        return max_weights.total()

    expected = []
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            matches = []
            for start in range(max(len(words) - len(item), 0) + 1):
                window = words[start : start + len(item)]
                overlap = min(
                    compute_overlap_weight(item, window),
                    compute_overlap_weight(window, item),
                )
                similarity = overlap and round(
                    overlap / compute_overlap_weight(item, item), 9
                )
                if similarity >= 0.8:
                    distance = (fingerprint(window) ^ fingerprint(item)).bit_count()
                    matches += [(-similarity, start, distance)] * (
                        distance <= matching.radius
                    )
            for similarity, start, distance in sorted(matches)[:1]:
                window = (
                    start,
                    min(len(item), len(words)),
                    distance,
                    pytest.approx(-similarity),
                )
                expected.append((doc_id, item_id, True, *window))
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    assert (
        collect_sorted_rows(find_leaks(docs, benchmark_df, matching)) == expected
        and 20 < len(expected) < 60
    )
    clean_ids = sorted(set(range(60)) - {leak[0] for leak in expected})
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df, matching), "doc_id"
    ) == [(n,) for n in clean_ids]


def test_drops_reformatted_and_partial_copies_and_keeps_edge_case_rows(spark):
    question = generate_text(1, 20)
    answer = generate_text(2, 30)
    items = [
        (None, f"{question}?\n{answer}."),
        (2, None),
        (3, ""),
        (4, "?!"),
        (4, "?!"),
    ]
    contaminated_rows = [
        (
            1,
            f"{generate_text(3, 50_000)} ({question.upper()}:{answer.replace(' ', ',\n')})",
        ),
        (2, f"Quiz:{question}"),
    ]
    head, tail = question[:50].rsplit(" ", 1)
    clean_rows = [*make_edge_case_rows(), (3, head), (4, tail + question[50:])]
    docs = documents(spark, contaminated_rows + clean_rows).coalesce(1)
    decontaminated = drop_contaminated(docs, benchmark(spark, items))
    assert collect_sorted_rows(decontaminated, "doc_id", "text") == sort_rows(
        clean_rows
    )
    assert_columns_preserved(decontaminated, docs)
    leaks = collect_sorted_rows(
        find_leaks(docs, benchmark(spark, items)), "doc_id", "whole_item", "first_word"
    )
    assert leaks == [
        (1, False, 50_000),
        (1, False, 50_020),
        (1, True, 50_000),
        (2, False, 1),
    ]


def test_detects_standalone_and_embedded_truncated_copies(spark):
    items = [generate_text(n, 40) for n in range(200)]
    truncated = [" ".join(item.split()[:36]) for item in items]
    embedded = [
        f"{generate_text(1000 + n, 30)} {text} {generate_text(2000 + n, 30)}"
        for n, text in enumerate(truncated)
    ]
    docs = documents(spark, enumerate(truncated + embedded))
    leaks = find_leaks(docs, benchmark(spark, enumerate(items)))
    matches = collect_sorted_rows(leaks, "doc_id", "item_id", "n_words")
    assert matches[:200] == [(n, n, 36) for n in range(200)]
    assert (
        set(matches[200:]) <= {(200 + n, n, 40) for n in range(200)}
        and len(matches[200:]) >= 198
    )


@pytest.mark.parametrize("shard_words", [10, 1000])
def test_detects_short_items_and_unsegmented_text(spark, shard_words):
    question = "中华人民共和国的首都是哪一座城市？答案：北京。"
    items = [
        "Zanzibar",
        "prime time",
        "the third planet",
        "what is two cubed",
        question,
    ]
    texts = [
        f"{generate_text(n, 9)} {item.upper()} {generate_text(n, 5)}"
        for n, item in enumerate(items[:4])
    ]
    texts += [
        f"今天的问题是{question.replace('？', '?')}谢谢",
        "what is two",
        "prime, not time 北京",
    ]
    docs = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    leaks = find_leaks(docs, benchmark_df, MatchConfig(shard_words=shard_words))
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "similarity") == [
        (n, n, 1.0) for n in range(5)
    ]
    decontaminated = drop_contaminated(
        docs, benchmark_df, MatchConfig(min_item_words=3, shard_words=shard_words)
    )
    assert collect_sorted_rows(decontaminated, "doc_id") == [(0,), (1,), (5,), (6,)]
    assert_columns_preserved(decontaminated, docs)


def test_recall_is_at_least_90_percent_for_single_word_edits(spark, large_dir):
    rng = random.Random(0)
    items = read_rows(large_dir, "benchmark", "item_id", "text")
    texts = []
    for n_removed, replacement in ((1, ["changed"]), (0, ["inserted"]), (1, [])):
        for _, item in items:
            words = item.split()
            position = rng.randrange(len(words))
            words[position : position + n_removed] = replacement
            texts.append(
                f"{generate_text(position, 30)} {' '.join(words)} {generate_text(position, 20)}"
            )
    leaks = find_leaks(documents(spark, enumerate(texts)), benchmark(spark, items))
    hits_by_edit = Counter(
        doc_id // len(items) for (doc_id,) in set(collect_sorted_rows(leaks, "doc_id"))
    )
    assert min(hits_by_edit[edit] for edit in range(3)) >= 0.9 * len(
        items
    ), hits_by_edit


def test_report_selects_most_similar_item_and_breaks_ties_by_highest_id(
    spark, tmp_path
):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    docs = [
        (1, f"{text_a} {text_b.rsplit(' ', 3)[0]}"),
        (2, "clean"),
        (None, text_b),
        (None, ""),
    ]
    items = [(5, text_a), (6, text_a), (7, text_b)]
    data_dir = write_corpus(spark, tmp_path, documents=docs, benchmark=items)
    expected = [
        *[(None, True, 1, 7, 1.0)] * 2,
        (1, True, 3, 6, 1.0),
        (2, False, 0, None, 0.0),
    ]
    assert collect_sorted_rows(queries.benchmark_leaks(spark, data_dir)) == expected


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, make_edge_case_rows()), benchmark(spark, [])
        ).count()
        == 10
    )
    assert (
        collect_sorted_rows(
            find_leaks(
                documents(spark, []), benchmark(spark, [(1, generate_text(1, 20))])
            )
        )
        == []
    )


def test_report_flags_exact_copies_and_requires_long_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(10))))

    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    items = [item for (item,) in read_rows(sample_dir, "benchmark", "text")]
    rows = collect_sorted_rows(queries.benchmark_leaks(spark, sample_dir))
    flagged_ids = {row[0] for row in rows if row[1]}
    item_ngrams = set().union(*map(extract_ngrams, items))
    assert [row[0] for row in rows] == sorted(texts)
    exact_match_ids = {
        i for i, text in texts.items() if any(item in text for item in items)
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(extract_ngrams(texts[i]) & item_ngrams for i in flagged_ids)
