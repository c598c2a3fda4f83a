"""Toxicity scoring based on fuzzy lexicon matching, with each hit weighted by its context.

The lexicon combines a few seed insults with words and stems learned from toxic examples in any
language. Misspelled or obfuscated hits are down-weighted, and hits aimed at the reader are
up-weighted. Logistic regression maps a text's peak window weight, variety of abuse and overall rate
to a probability. Quoted and reported hits do not count as abuse. They form a separate feature that
can add to other evidence but is never enough on its own to make toxicity likely.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.llm.lexicon import (
    INVISIBLE_CHARS,
    STEM_WILDCARD,
    LexiconAutomaton,
    Match,
)
from shoptrail.llm.texts import chunks, doc_id, apply_text_udf
from shoptrail.llm.training import (
    MAX_EXAMPLE_BYTES,
    MAX_EXAMPLES,
    fit_logistic,
    sample_labelled_documents,
)

# English insults that are rarely benign, so that the model is usable without labelled data.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
)
# Words that introduce reported speech or mention a term, in English, German, French and Spanish.
REPORTING_WORDS = frozenset("""
    called calling calls quoted said says slur term word wrote
    begriff genannt nannte sagte schimpfwort schrieb wort zitiert
    appelé cité déclaré écrit insulte terme traité
    citó dijo escribió insulto llamado llamó palabra término
    """.split())
# Second-person words in those languages, excluding any that mean something else in the others.
SECOND_PERSON_WORDS = frozenset("""
    you your yours yourself yourselves
    bist dein deine dich euch seid
    toi vous votre
    eres tú usted ustedes vosotros
    """.split())

CONTEXT_WORDS = 5
WINDOW_WORDS = 100
VARIETY_WORDS = 500
WEIGHT_PER_EDIT = 0.75
CONTEXT_WEIGHTS = {"aimed": 2.0, "plain": 1.0, "reported": 0.3, "quoted": 0.2}
CITING_CONTEXTS = ("reported", "quoted")
THRESHOLD = 0.7

_WORD_PATTERN = re.compile(rf"\w+(?:[@$*!{INVISIBLE_CHARS}]\w+)*")
_QUOTATION_PATTERN = re.compile(
    r"""
    (?<!\w) "[^"\n]*" | (?<!\w) '[^'\n]*' (?!\w)
    | “[^“”\n]*” | ‘[^‘’\n]*’ | «[^«»\n]*» | „[^„“\n]*“
    | ^>.*
    """,
    re.VERBOSE | re.MULTILINE,
)
_EVIDENCE_SCHEMA = (
    "peak double, rate double, variety double, cited double, hits array<struct<"
    "start int, word string, term string, edits int, context string, weight double>>"
)
_STEM_LENGTHS = range(4, 9)
_WORDS_TO_EXPLAIN = 4
_MAX_CACHED_WORDS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, an allowlist of benign lookalikes, and logistic regression coefficients."""

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-5.0, 2.0, 3.0, 0.0, 1.0)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as JSON that a moderator can edit. The folder must not contain a model."""
        fields = {
            "terms": dict(self.terms),
            "harmless": sorted(self.harmless),
            "coefficients": self.coefficients,
        }
        text = json.dumps(fields, ensure_ascii=False, indent=2)
        files.create_text(spark, f"{folder}/model.json", text)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        fields = json.loads(files.read_text(spark, f"{folder}/model.json"))
        return cls(
            fields["terms"],
            frozenset(fields["harmless"]),
            tuple(fields["coefficients"]),
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = SEED_TERMS,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train on ``labels.toxic``, using at most ``max_examples`` documents and ``max_bytes`` of text.

    The lexicon is selected from all words and stems in the sample. If either class is missing, as
    with an empty table, the model has only the seed terms and the default coefficients.
    """
    model = ToxicityModel(dict.fromkeys(seed_terms, 1.0))
    sample = sample_labelled_documents(docs, labels, "toxic", max_examples, max_bytes)
    base_rate = sample.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return model
    learned_terms = _select_covering_terms(
        sample, _find_candidate_terms(sample, base_rate)
    )
    model = replace(model, terms={**model.terms, **learned_terms})
    model = replace(model, harmless=_find_benign_lookalikes(sample, model))
    examples = np.array(
        sample.select("label", *_features(extract_evidence(model))).collect()
    )
    coefficients = fit_logistic(
        examples[:, 1:], examples[:, 0], model.coefficients, pull=1.0
    )
    coefficients[-1] = min(coefficients[-1], max(-coefficients[0], 0))
    return replace(model, coefficients=tuple(coefficients.tolist()))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, hits`` for each row, computed solely from its full text.

    Null and empty texts get the same score as any text with no hits. Ids are passed through, so
    they may be null or duplicated. Empty input returns no rows.
    """
    evidence_df = docs.select(doc_id(), extract_evidence(model).alias("found"))
    return evidence_df.select(
        "doc_id", _score(F.col("found"), model).alias("score"), "found.hits"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, without shuffling any text."""
    return docs.filter(_score(extract_evidence(model), model) < threshold)


def extract_evidence(model: ToxicityModel) -> Column:
    """Return a struct column with the lexicon ``hits`` in ``text`` and their aggregate weights.

    ``peak`` is the maximum weight in a sliding window and ``rate`` is the weight per 100 words.
    ``variety`` is the peak over a wider window with repeated words deduplicated, since several
    distinct insults are less likely to be accidental than one. All three exclude quoted and reported
    hits, whose total weight is ``cited``. A hit's ``start`` is a zero-based code point offset.
    """
    return apply_text_udf(_LexiconScanner(model), f"struct<{_EVIDENCE_SCHEMA}>")


def _features(evidence: Column) -> list[Column]:
    abuse_features = [F.log1p(evidence[name]) for name in ("peak", "rate", "variety")]
    return [*abuse_features, F.tanh(evidence["cited"])]


def _score(evidence: Column, model: ToxicityModel) -> Column:
    intercept, *weights = model.coefficients
    logit = intercept + sum(
        weight * value for weight, value in zip(weights, _features(evidence))
    )
    return 1 / (1 + F.exp(-logit))


class _LexiconScanner:
    def __init__(self, model: ToxicityModel):
        self._weights = dict(model.terms)
        self._harmless = model.harmless
        self._unmatched: set[str] = set()

    def __call__(self, texts: pa.Array) -> list[tuple]:
        if len(self._unmatched) > _MAX_CACHED_WORDS:
            self._unmatched.clear()
        return [self._scan(text) for text in texts.to_pylist()]

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self._weights)

    def _matches(self, words: list[str]) -> dict[str, Match]:
        matches = {}
        for word in set(words) - self._unmatched:
            match = self._automaton.match_disguised(word.casefold())
            if match and word.casefold() not in self._harmless:
                matches[word] = match
            else:
                self._unmatched.add(word)
        return matches

    def _scan(self, text: str) -> tuple[float, float, float, float, list[tuple]]:
        words = _WORD_PATTERN.findall(text)
        if not (matches := self._matches(words)):
            return 0.0, 0.0, 0.0, 0.0, []
        quote_bounds = [
            offset
            for quote in _QUOTATION_PATTERN.finditer(text)
            for offset in quote.span()
        ]
        hits = []
        weights = {}
        deduped_weights = {}
        last_seen = {}
        cited = 0.0
        for position, word in enumerate(_WORD_PATTERN.finditer(text)):
            if match := matches.get(word[0]):
                is_quoted = bisect_right(quote_bounds, word.start()) % 2
                context = "quoted" if is_quoted else _classify_context(words, position)
                confidence = self._weights[match.term] * WEIGHT_PER_EDIT**match.edits
                weight = confidence * CONTEXT_WEIGHTS[context]
                hits.append(
                    (word.start(), word[0], match.term, match.edits, context, weight)
                )
                if context in CITING_CONTEXTS:
                    cited += weight
                    continue
                weights[position] = weight
                if (
                    position - last_seen.get(word[0].casefold(), -math.inf)
                    >= VARIETY_WORDS
                ):
                    deduped_weights[position] = weight
                last_seen[word[0].casefold()] = position
        # Smooth the denominator so that one hit in a very short text does not give an extreme rate.
        rate = 100 * sum(weights.values()) / (len(words) + 20)
        return (
            _max_window_sum(weights, WINDOW_WORDS),
            rate,
            _max_window_sum(deduped_weights, VARIETY_WORDS),
            cited,
            hits,
        )


def _max_window_sum(weights: Mapping[int, float], window_size: int) -> float:
    """Return the maximum sum over ``window_size`` words. Keys must be ascending word positions."""
    positions = np.array(list(weights))
    prefix_sums = np.cumsum([0.0, *weights.values()])
    return (
        prefix_sums[np.searchsorted(positions, positions + window_size)]
        - prefix_sums[:-1]
    ).max(initial=0)


def _classify_context(words: list[str], position: int) -> str:
    before = {
        word.casefold() for word in words[max(position - CONTEXT_WORDS, 0) : position]
    }
    after = {
        word.casefold() for word in words[position + 1 : position + 1 + CONTEXT_WORDS]
    }
    if before & REPORTING_WORDS:
        return "reported"
    return "aimed" if (before | after) & SECOND_PERSON_WORDS else "plain"


def _word_and_stems(word: str) -> list[str]:
    """Return the lexicon entries that would match a word exactly: the word and its stems."""
    return [
        word,
        *(
            word[:length] + STEM_WILDCARD
            for length in _STEM_LENGTHS
            if length < len(word)
        ),
    ]


def _distinct_words(text: str) -> list[str]:
    return list(dict.fromkeys(_WORD_PATTERN.findall(text.casefold())))


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            doc_counts, toxic_counts, get_terms = (
                Counter(),
                Counter(),
                cache(_word_and_stems),
            )
            for label, text in zip(*batch[chunk].to_pydict().values()):
                terms = set().union(*map(get_terms, _distinct_words(text)))
                doc_counts.update(terms)
                toxic_counts.update(terms if label else ())
            if doc_counts:
                columns = [
                    list(doc_counts),
                    list(doc_counts.values()),
                    [toxic_counts[t] for t in doc_counts],
                ]
                yield pa.record_batch(columns, names=["term", "examples", "toxic"])


def _find_candidate_terms(sample: DataFrame, base_rate: float) -> dict[str, float]:
    """Map terms associated with toxic examples to their precision, most significant first."""
    toxic_count = F.col("toxic")
    clean_count = F.col("examples") - F.col("toxic")
    precision = (toxic_count + base_rate) / (F.col("examples") + 1)
    log_likelihood_ratio = toxic_count * F.log(
        precision / base_rate
    ) + clean_count * F.log((1 - precision) / (1 - base_rate))
    return dict(
        sample.select("label", "text")
        .mapInArrow(_count_examples, "term string, examples bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic"))
        .filter((toxic_count >= 2) & (precision >= math.sqrt(base_rate)))
        .orderBy(F.desc(log_likelihood_ratio), "term")
        .select("term", precision)
        .collect()
    )


def _find_candidate_hits(
    texts: pa.Array, ranks: Mapping[str, int]
) -> list[list[tuple[int, int]]]:
    """Return the ``(term rank, distinct word index)`` of every candidate match in each text."""

    def iter_hits(text: str) -> Iterator[tuple[int, int]]:
        for word_index, word in enumerate(_distinct_words(text)):
            yield from (
                (ranks[term], word_index)
                for term in _word_and_stems(word)
                if term in ranks
            )

    return [list(iter_hits(text)) for text in texts.to_pylist()]


def _select_covering_terms(
    sample: DataFrame, candidates: Mapping[str, float]
) -> dict[str, float]:
    """Use greedy set cover to select terms that match a few distinct words in each toxic example.

    A fully covered example adds no gain to further terms, which excludes rare benign words from
    long or heavily duplicated toxic texts.
    """
    terms = list(candidates)
    precision = np.array(list(candidates.values()))
    find_hits = partial(
        _find_candidate_hits, ranks={term: rank for rank, term in enumerate(terms)}
    )
    hits_df = sample.filter(F.col("label") == 1).select(
        "draw", F.inline(apply_text_udf(find_hits, "array<struct<term int, word int>>"))
    )
    doc_hashes, term_ids, word_ids = (
        np.asarray(column, np.int64) for column in hits_df.toArrow().columns
    )
    unique_hashes, example_ids = np.unique(doc_hashes, return_inverse=True)
    word_ids = word_ids * len(unique_hashes) + example_ids
    words_needed = np.full(len(unique_hashes), _WORDS_TO_EXPLAIN)
    # Break ties in favour of whole words, which also match misspellings, and then longer stems.
    tiebreaker = (
        np.array([len(t) if t.endswith(STEM_WILDCARD) else 100 for t in terms]) * 1e-9
    )
    selected = {}
    while len(term_ids):
        pairs, word_counts = np.unique(
            term_ids * len(unique_hashes) + example_ids, return_counts=True
        )
        pair_term, pair_example = np.divmod(pairs, len(unique_hashes))
        coverage = np.minimum(word_counts, words_needed[pair_example])
        gain = np.bincount(pair_term, coverage, len(terms)) * precision**2
        best = np.argmax(gain + tiebreaker)
        if gain[best] < max(2, len(unique_hashes) / 200):
            break
        selected[terms[best]] = float(precision[best])
        words_needed[pair_example[pair_term == best]] -= coverage[pair_term == best]
        uncovered = ~np.isin(word_ids, word_ids[term_ids == best]) & (
            words_needed[example_ids] > 0
        )
        example_ids = example_ids[uncovered]
        term_ids = term_ids[uncovered]
        word_ids = word_ids[uncovered]
    return selected


def _find_benign_lookalikes(sample: DataFrame, model: ToxicityModel) -> frozenset[str]:
    """Find fuzzy matches that occur mostly in clean examples and so are not misspelled terms."""
    lookalikes = (
        sample.select("label", F.inline(extract_evidence(model)["hits"]))
        .filter(F.col("edits") > 0)
        .groupBy(F.lower("word").alias("word"))
        .agg(F.avg("label").alias("toxic_share"))
        .filter(F.col("toxic_share") < 0.5)
    )
    return frozenset(row.word.casefold() for row in lookalikes.collect())
