"""Classify URLs with curated rules, falling back to association rules mined from labelled URLs.

FP-growth finds token sets that frequently co-occur with a verdict. Those with enough support and
confidence become rules, which are matched to URLs through an inverted index from tokens to rules.
No Python runs on the executors.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.blocks import skewed_left_join
from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.002
MIN_EXAMPLES = 5
MIN_CONFIDENCE = 0.9
HOLDOUT_FOLDS = 3
MIN_HELD_OUT_EXAMPLES = 5
# FP-growth enumerates every frequent subset, so each basket is capped at this many of the URL's
# most informative tokens. Longer URLs get an exact second pass, so the cap never changes the rules.
TOKENS_PER_BASKET = 8

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host() -> Column:
    """Extract the ASCII-lowercased host of ``url``, from the first ``://`` to ``/``, ``?`` or ``#``."""
    return F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path() -> Column:
    """Extract the path of ``url``, up to ``?`` or ``#``. Host and path are empty without ``://``."""
    return _extract_url_part(2)


def url_tokens() -> Column:
    """Split ``url`` into sorted, distinct alphabetic tokens, such as ``host:com`` and ``path:de``."""

    def tokenize_part(tag: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{tag}:"), word))

    tokens = [
        tokenize_part(tag, _extract_url_part(group))
        for group, tag in enumerate(("host", "path", "query"), 1)
    ]
    return F.sort_array(F.array_distinct(F.concat(*tokens)))


def create_curated_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A curated list from pairs such as ``("block", "example.org/es/")``."""
    pairs = F.array(*(F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules))
    typed_pairs = pairs.cast("array<struct<verdict string, rule string>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed_pairs))


def apply_curated_rules(pages: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Return ``url, rule, verdict`` for each distinct URL that matches a curated rule.

    A rule matches its host and all subdomains when the URL path starts with the rule's path. The
    longest rule wins. Ties go to a blocking rule, then to the last rule in code point order.
    """
    rules, metrics = materialize_with_metrics(
        curated_rules.select("verdict", "rule")
        .dropna()
        .select(
            "*",
            F.lower(F.regexp_extract("rule", "^[^/]*", 0)).alias("domain"),
            F.regexp_replace("rule", "^[^/]*", "").alias("prefix"),
        ),
        depth=F.max(F.size(F.split("domain", r"\."))),
    )
    depths = range(1, (metrics["depth"] or 1) + 1)
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in depths))
    )
    urls = pages.select("url", url_host().alias("host"), url_path().alias("path"))
    url_domains = urls.select("url", "path", F.explode(domains).alias("domain"))
    return (
        skew_join(url_domains, rules, HotKeys(url_domains, "domain"))
        .filter(F.startswith("path", "prefix"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_examples: int = MIN_EXAMPLES,
) -> DataFrame:
    """Mine ``antecedent, anchor, verdict, support, confidence`` rules from ``url, verdict`` rows.

    A rule must correctly classify at least a ``min_support`` fraction of the distinct examples,
    and at least ``min_examples`` of them. It is dropped if a subset of its tokens gives the same
    verdict with equal or higher confidence. ``anchor`` is the rule's rarest token. Rows with a
    null URL or an unknown verdict are ignored.
    """
    examples, metrics = materialize_with_metrics(
        _prepare_examples(labelled_urls).select(
            url_tokens().alias("tokens"), "verdict"
        ),
        count=F.count("*"),
        blocked=F.count_if(F.col("verdict") == BLOCK),
    )
    total = max(metrics["count"], 1)
    min_count = max(min_examples, math.ceil(min_support * total))
    example_counts = materialize(examples.groupBy("tokens", "verdict").count())
    frequent_tokens = materialize(
        _find_frequent_tokens(example_counts, min_count, metrics["blocked"] / total)
    )
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / total, 1.0),
        numPartitions=get_shuffle_partitions(labelled_urls.sparkSession),
    )
    ranked_tokens, size_metrics = materialize_with_metrics(
        _rank_tokens(example_counts, frequent_tokens),
        long=F.count_if(_exceeds_basket_size("ranked")),
    )
    antecedents = _extract_antecedents(
        fp_growth.fit(materialize(_build_baskets(examples, ranked_tokens))).freqItemsets
    )
    if size_metrics["long"]:
        for extra_antecedents in _mine_long_url_antecedents(
            example_counts, ranked_tokens, min_count
        ):
            antecedents = antecedents.union(extra_antecedents)
    candidates = materialize(_add_anchor_token(antecedents, frequent_tokens))
    rule_stats = (
        join_matching_rules(example_counts, candidates)
        .groupBy("antecedent", "anchor")
        .agg(*_verdict_aggregates())
    )
    correct_count = F.col("right")
    rules = rule_stats.filter(
        (correct_count >= min_count) & (correct_count / F.col("fits") >= min_confidence)
    ).select(
        "antecedent",
        "anchor",
        F.when(correct_count == F.col("blocked"), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict"),
        (correct_count / total).alias("support"),
        (correct_count / F.col("fits")).alias("confidence"),
    )
    return materialize(_drop_redundant_rules(materialize(rules)))


def learn_rules(labelled_urls: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Mine and validate rules for URLs that no curated rule matches.

    Only unmatched URLs are used for training, since the mined rules would otherwise generalize the
    curated ones beyond their scope. One in ``HOLDOUT_FOLDS`` of these URLs is held out, and a rule
    must also reach the minimum confidence on that set. Returns no rules if the labels are missing
    or unrelated to the URLs.
    """
    examples = materialize(_prepare_examples(labelled_urls))
    unmatched = materialize(
        examples.join(apply_curated_rules(examples, curated_rules), "url", "left_anti")
    )
    is_held_out = F.crc32("url") % HOLDOUT_FOLDS == 0
    holdout = (
        unmatched.filter(is_held_out)
        .select(url_tokens(), "verdict")
        .toDF("tokens", "label")
    )
    rules = mine_rules(unmatched.filter(~is_held_out))
    correct_count = F.count_if(F.col("label") == F.col("verdict"))
    is_valid = (correct_count >= MIN_HELD_OUT_EXAMPLES) & (
        correct_count / F.count("*") >= MIN_CONFIDENCE
    )
    evaluated_rules = (
        join_matching_rules(holdout, rules)
        .groupBy(*rules.columns)
        .agg(is_valid.alias("holds"))
    )
    return materialize(evaluated_rules.filter("holds").drop("holds"))


def join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``antecedent`` is a subset of its ``tokens``.

    Rules are indexed only by their anchor token, which limits the join fan-out on common tokens.
    """
    exploded = df.withColumn("anchor", F.explode("tokens"))
    candidates = skew_join(exploded, rules, HotKeys(exploded, "anchor"))
    return candidates.filter(
        F.forall("antecedent", lambda token: F.array_contains("tokens", token))
    )


def classify_urls(
    pages: DataFrame, curated_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, mined_rule, confidence`` for every row.

    A matching curated ``rule`` takes precedence. Otherwise the mined rule with the highest
    confidence applies, with ties going to higher support and then to a blocking rule. All other
    URLs are allowed, including null and malformed ones. IDs are passed through, so they may be
    null or duplicated. Empty input produces no rows.
    """
    urls = materialize(pages.select("page_id", "url", url_tokens().alias("tokens")))
    best_rule = F.max(F.struct("confidence", "support", "verdict", "antecedent")).alias(
        "mined"
    )
    mined_matches = (
        join_matching_rules(urls.select("tokens").distinct(), mined_rules)
        .groupBy("tokens")
        .agg(best_rule)
    )
    classified = skewed_left_join(urls, materialize(mined_matches), "tokens")
    curated_matches = materialize(apply_curated_rules(urls, curated_rules))
    return skew_join(classified, curated_matches, HotKeys(urls, "url"), "left").select(
        "page_id",
        url_host().alias("host"),
        url_path().alias("path"),
        "rule",
        F.coalesce("verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("mined.antecedent", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _prepare_examples(labelled_urls: DataFrame) -> DataFrame:
    examples = labelled_urls.select("url", "verdict").dropna()
    return examples.filter(F.col("verdict").isin(ALLOW, BLOCK)).distinct()


def _count_blocked() -> Column:
    return F.sum(F.when(F.col("verdict") == BLOCK, F.col("count")).otherwise(0))


def _verdict_aggregates() -> list[Column]:
    """Return aggregates for the total (``fits``), ``blocked`` and majority (``right``) counts."""
    match_count = F.sum("count")
    blocked_count = _count_blocked()
    majority_count = F.greatest(blocked_count, match_count - blocked_count)
    return [
        match_count.alias("fits"),
        blocked_count.alias("blocked"),
        majority_count.alias("right"),
    ]


def _find_frequent_tokens(
    example_counts: DataFrame, min_count: int, block_rate: float
) -> DataFrame:
    """Return tokens with at least ``min_count`` uses, scored by deviation from ``block_rate``."""
    frequency = F.sum("count")
    score = F.abs(_count_blocked() - block_rate * frequency) / F.sqrt(frequency)
    by_token = example_counts.select(
        F.explode("tokens").alias("token"), "verdict", "count"
    ).groupBy("token")
    return by_token.agg(frequency.alias("uses"), score.alias("telling")).filter(
        F.col("uses") >= min_count
    )


def _rank_tokens(example_counts: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return each set of ``tokens`` with its frequent tokens ``ranked`` by descending score."""
    tokens = example_counts.select("tokens", F.explode("tokens").alias("token"))
    ranked = F.sort_array(F.collect_set(F.struct("telling", "token")), asc=False)[
        "token"
    ]
    scored_tokens = skew_join(tokens, frequent_tokens, HotKeys(tokens, "token"))
    return scored_tokens.groupBy("tokens").agg(ranked.alias("ranked"))


def _exceeds_basket_size(tokens_col: str) -> Column:
    return F.size(tokens_col) > TOKENS_PER_BASKET


def _build_baskets(examples: DataFrame, ranked_tokens: DataFrame) -> DataFrame:
    top_tokens = F.slice(F.coalesce("ranked", F.array()), 1, TOKENS_PER_BASKET)
    items = F.array_append(top_tokens, F.col("verdict"))
    return skewed_left_join(examples, ranked_tokens, "tokens").select(
        items.alias("items")
    )


def _extract_antecedents(itemsets: DataFrame) -> DataFrame:
    """Extract the token sets from the frequent itemsets that contain a verdict."""
    verdicts = F.lit([ALLOW, BLOCK])
    antecedent = F.sort_array(F.array_except("items", verdicts)).alias("antecedent")
    return materialize(
        itemsets.filter(F.arrays_overlap("items", verdicts)).select(antecedent)
    )


def _mine_long_url_antecedents(
    example_counts: DataFrame, ranked_tokens: DataFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield the frequent token sets that FP-growth may have undercounted, one length at a time.

    Each such set occurs in a URL whose basket was truncated. Candidates are extended one token at
    a time and counted over all examples. A candidate is pruned once every extension would be
    redundant: either its last token excluded no examples, or all its examples share a verdict.
    """
    example_counts = materialize(
        skew_join(example_counts, ranked_tokens, HotKeys(example_counts, "tokens"))
        .groupBy(F.sort_array("ranked").alias("tokens"), "verdict")
        .agg(F.sum("count").alias("count"))
    )
    next_token = F.explode(F.filter("tokens", lambda token: token > F.col("anchor")))
    is_narrower = F.col("fits") != F.col("before")
    has_mixed_verdicts = F.col("right") < F.col("fits")
    matches = example_counts.withColumns(
        {
            "antecedent": F.array().cast("array<string>"),
            "anchor": F.lit(""),
            "before": F.lit(0),
        }
    )
    while True:
        candidates, metrics = materialize_with_metrics(
            matches.withColumn("token", next_token)
            .groupBy(
                F.array_append("antecedent", F.col("token")).alias("antecedent"),
                "before",
            )
            .agg(
                *_verdict_aggregates(),
                F.bool_or(_exceeds_basket_size("tokens")).alias("in_long_url"),
            )
            .filter(F.col("in_long_url") & is_narrower & (F.col("right") >= min_count)),
            mixed=F.count_if(has_mixed_verdicts),
        )
        yield candidates.select("antecedent")
        if not metrics["mixed"]:
            return
        last_token = F.array_max("antecedent").alias("anchor")
        frontier = candidates.filter(has_mixed_verdicts).select(
            "antecedent", last_token, F.col("fits").alias("before")
        )
        matches = join_matching_rules(example_counts, frontier)


def _add_anchor_token(antecedents: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return each distinct antecedent with its rarest token as ``anchor``."""
    tokens = antecedents.withColumn("token", F.explode("antecedent"))
    token_counts = skew_join(tokens, frequent_tokens, HotKeys(tokens, "token"))
    return token_counts.groupBy("antecedent").agg(
        F.min(F.struct("uses", "token")).token.alias("anchor")
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    specific_rules = rules.select(
        F.col("antecedent").alias("tokens"),
        F.struct("verdict", "confidence").alias("own"),
    )
    redundant_rules = join_matching_rules(specific_rules, rules).filter(
        (F.col("antecedent") != F.col("tokens"))
        & (F.col("verdict") == F.col("own.verdict"))
        & (F.col("confidence") >= F.col("own.confidence"))
    )
    redundant_antecedents = redundant_rules.select(
        F.col("tokens").alias("antecedent")
    ).distinct()
    return rules.join(redundant_antecedents, "antecedent", "left_anti")
