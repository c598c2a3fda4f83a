"""Tests for fuzzy lexicon matching, context classification and held-out accuracy."""

import math
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries, toxicity
from shoptrail.llm.lexicon import LexiconAutomaton, allowed_edits
from shoptrail.llm.toxicity import ToxicityModel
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
from tests.support import get_executed_plan, collect_sorted_rows

# The insults in this file are synthetic test data.
MODEL = ToxicityModel({"idiot": 1.0, "worthless": 1.0})


def edit_distance(source: str, target: str) -> int:
    """Return the optimal string alignment (restricted Damerau-Levenshtein) distance."""
    rows = [list(range(len(target) + 1))]
    for i, a in enumerate(source):
        prev_row, row = rows[i], [i + 1]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
            if i and j and (a, b) == (target[j - 1], source[i - 1]):
                row[-1] = min(row[-1], rows[i - 1][j - 1] + 1)
        rows.append(row)
    return rows[-1][-1]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(st.text("abc", min_size=1, max_size=11)),
    st.lists(st.text("abcd", max_size=12)),
)
def test_automaton_finds_nearest_term_within_allowed_edits(terms, words):
    automaton = LexiconAutomaton(terms)
    variants = [
        variant
        for t in terms
        for variant in (t, t[1:], t[2:], f"d{t}d", f"{t[:3]}d{t[4:]}")
    ]
    transposed = [
        t[:n] + t[n : n + 2][::-1] + t[n + 2 :]
        for t in terms
        for n in range(0, len(t), 3)
    ]
    for word in words + variants + transposed:
        distances = [(edit_distance(word, term), term) for term in terms]
        matches = [
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        ]
        assert automaton.match(word) == min(matches, default=None)


def test_stem_matches_longer_words_by_exact_prefix():
    automaton = LexiconAutomaton(["dumm*", "dummkopf"])
    words = ["dumm", "dummer", "dummkopf", "dammer", "dammkopf"]
    expected = [None, (0, "dumm*"), (0, "dumm*"), None, (1, "dummkopf")]
    assert list(map(automaton.match, words)) == expected


def test_obfuscation_counts_as_one_edit_even_for_short_terms_and_stems():
    automaton = LexiconAutomaton(["idiot", "scum", "dumm*", "toss"])
    expected = {
        "scum": (0, "scum"),
        "1d10t": (1, "idiot"),
        "idiooooot": (1, "idiot"),
        "ｉｄｉｏｔ": (1, "idiot"),
        "i\u200bd\u200bi\u200bo\u200bt": (1, "idiot"),
        "\N{CYRILLIC SMALL LETTER DZE}\N{CYRILLIC SMALL LETTER ES}um": (1, "scum"),
        "duuuummer": (1, "dumm*"),
        "1d10ts": (2, "idiot"),
        "7055": None,
        "scuuuba": None,
    }
    assert {word: automaton.match_disguised(word) for word in expected} == expected


def test_peak_and_variety_respect_window_boundaries(spark):
    cases = {
        "idiot IDIOT idiot": (3, 1),
        "idiot wor\u00adthless": (1.75, 1.75),
        f"idiot {'so ' * 98} worthless": (2, 2),
        f"idiot {'so ' * 99} worthless": (1, 2),
        f"idiot {'so ' * 498} worthless": (1, 2),
        f"idiot {'so ' * 499} worthless": (1, 1),
        f"idiot {'so ' * 499} worthless idiot": (2, 2),
        None: (0, 0),
    }
    evidence_df = documents(spark, enumerate(cases)).withColumn(
        "found", toxicity.extract_evidence(MODEL)
    )
    actual = collect_sorted_rows(
        evidence_df.select("doc_id", "found.peak", "found.variety")
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_distinguishes_abuse_from_quotation(spark):
    cases = {
        "You IDIOT!": ("aimed", True),
        "you are an id1ot": ("aimed", True),
        "you are w0rthl3ss": ("aimed", True),
        "you idoit": ("aimed", True),
        "Du bist ein Idiot.": ("aimed", True),
        "Un inconnu l'a appelé idiot.": ("reported", False),
        "What an idiot.": ("plain", True),
        '"Hello" you idiot "goodbye"': ("aimed", True),
        'The post began with "you idiot" and was removed.': ("quoted", False),
        "> you idiot\nPlease stay polite.": ("quoted", False),
        "A stranger called me an idiot today.": ("reported", False),
    }
    scored_df = toxicity.score_documents(
        documents(spark, enumerate(cases)), MODEL
    ).orderBy("doc_id")
    actual = [
        (row.hits[0].context, row.score >= toxicity.THRESHOLD)
        for row in scored_df.collect()
    ]
    assert actual == list(cases.values())
    assert scored_df.first().hits == [(4, "IDIOT", "idiot", 0, "aimed", 2.0)]


def reference_score(
    words: list[str], quoted_span: range, model: ToxicityModel
) -> float:
    """Compute the score by brute force, checking every term's edit distance and every window."""
    hits, cited_weight = {}, 0
    for pos, word in enumerate(words):
        distances = [(edit_distance(word, term), term) for term in model.terms]
        matches = sorted(
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        )
        for edits, term in matches[:1]:
            left_context = words[max(pos - 5, 0) : pos]
            weight = model.terms[term] * 0.75**edits
            if pos in quoted_span or "said" in left_context:
                cited_weight += weight * (0.2 if pos in quoted_span else 0.3)
            else:
                hits[pos] = weight * (
                    2 if "you" in left_context + words[pos : pos + 6] else 1
                )

    def max_window_sum(positions: list[int], window: int) -> float:
        return max(
            [
                0,
                *(
                    sum(hits[p] for p in positions if 0 <= p - q < window)
                    for q in positions
                ),
            ]
        )

    deduped = [
        p
        for p in hits
        if not any(0 < p - q < 500 and words[q] == words[p] for q in hits)
    ]
    rate = 100 * sum(hits.values()) / (len(words) + 20)
    raw_features = max_window_sum(list(hits), 100), rate, max_window_sum(deduped, 500)
    features = [1, *map(math.log1p, raw_features), math.tanh(cited_weight)]
    return 1 / (1 + math.exp(-math.sumprod(model.coefficients, features)))


def test_scores_match_reference_implementation(spark):
    rng = random.Random(0)
    vocabulary = "idiot idoit worthless wortles you said".split()
    model = ToxicityModel(
        {"idiot": 0.9, "worthless": 0.6}, coefficients=(-4, 1, 0.5, 1.5, 0.7)
    )
    texts, expected = [], []
    for size in range(0, 1200, 40):
        words = rng.choices([*vocabulary, "so"], [1, 1, 1, 1, 4, 4, 100], k=size + 1)
        quote_start, quote_end = sorted(rng.choices(range(len(words)), k=2))
        expected.append(
            reference_score(words, range(quote_start, quote_end + 1), model)
        )
        words[quote_start] = f"“{words[quote_start]}"
        words[quote_end] = f"{words[quote_end]}”"
        texts.append(" ".join(words))
    scored_df = toxicity.score_documents(documents(spark, enumerate(texts)), model)
    assert [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_fitted_model_does_not_flag_quotations(spark, large_dir):
    model = queries.fit_toxicity(spark, large_dir)
    learned_terms = [
        term.replace("*", "e")
        for term in model.terms
        if term not in toxicity.SEED_TERMS
    ]
    templates = (
        'The moderator removed "{}" from the page.',
        "> {}\nPlease stay polite.",
        "You {}!",
    )
    texts = [
        template.format(" ".join(learned_terms[:n]))
        for template in templates
        for n in range(1, 11)
    ]
    filtered_df = toxicity.drop_toxic(documents(spark, enumerate(texts)), model)
    assert collect_sorted_rows(filtered_df, "doc_id") == [(n,) for n in range(20)]


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_abuse(spark):
    toxic_text = generate_text(1, 50_000) + " you worthless idiot" * 6
    docs_df = documents(spark, [*make_edge_case_rows(), (1, toxic_text)])
    filtered_df = toxicity.drop_toxic(docs_df, MODEL)
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        make_edge_case_rows()
    )
    assert_columns_preserved(filtered_df, docs_df)
    assert "Exchange" not in get_executed_plan(filtered_df)
    scores = collect_sorted_rows(toxicity.score_documents(docs_df, MODEL), "score")
    assert len(set(scores[:-1])) == 1 and 0 < scores[0][0] < scores[-1][0] < 1


def test_fit_learns_insults_but_not_near_matches_or_duplicated_text(spark):
    insults = "grumblo snarkle blatherk fustian"
    rows = [
        (n, f"{generate_text(n, 40)} {insults if n < 30 else 'sparkle'}")
        for n in range(200)
    ]
    rows += [(n, f"{insults} teapot lantern") for n in range(200, 260)]
    labels = [(n, int(n < 30 or n >= 200)) for n in range(260)] + [
        (None, 1),
        (5, None),
        (999, 1),
    ]
    labels = table(spark, "doc_id bigint, toxic int", labels)
    model = toxicity.fit(
        documents(spark, rows + make_edge_case_rows()), labels, seed_terms=()
    )
    assert set(model.terms) == set(insults.split()) and model.harmless == {"sparkle"}
    unseen_df = documents(
        spark, enumerate(["grumbl0 snarrkle fustian", "sparkle teapot lantern"])
    )
    assert collect_sorted_rows(toxicity.drop_toxic(unseen_df, model), "doc_id") == [
        (1,)
    ]


@pytest.mark.parametrize(
    "labels", [[], [(-7, 0)], [(-7, 1), (-2, None)], [(-7, 1), (-6, 0)]]
)
def test_uninformative_labels_fall_back_to_seed_terms(spark, labels):
    labels = table(spark, "doc_id bigint, toxic int", labels)
    model = toxicity.fit(documents(spark, make_edge_case_rows()), labels)
    assert set(model.terms) == set(toxicity.SEED_TERMS)
    assert (
        collect_sorted_rows(toxicity.score_documents(documents(spark, []), model)) == []
    )


def test_held_out_precision_and_recall(spark, large_dir):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, large_dir).collect()
    }
    assert len(scores) == len(read_rows(large_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores.values())
    labels = read_rows(large_dir, "labels", "doc_id", "toxic")
    outcomes = [
        (toxic, scores[i].predicted) for i, toxic in labels if scores[i].held_out
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = read_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    flipped_labels = [
        (i, quality, toxic ^ (zlib.crc32(b"%d" % i) % 3 == 1))
        for i, quality, toxic in labels
    ]
    doc_rows = read_rows(sample_dir, "documents", "doc_id", "text")
    flipped_dir = write_corpus(
        spark, tmp_path, documents=doc_rows, labels=flipped_labels
    )
    model, flipped_model = (
        queries.fit_toxicity(spark, data_dir) for data_dir in (sample_dir, flipped_dir)
    )
    assert model.terms == flipped_model.terms and model.coefficients == pytest.approx(
        flipped_model.coefficients
    )
