"""Mix possibly overlapping data sources according to target weights.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow
allocates each pattern's words to the source quotas while minimizing repetition. Each pattern then
contributes full passes over its documents, plus a seeded sample to cover the remainder.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.blocks import skewed_left_join
from shoptrail.llm.flow import Pattern, Source, capped_targets, min_cost_max_flow
from shoptrail.llm.subset_sum import solve_copy_counts
from shoptrail.llm.texts import row_key, unique_column_name, sanitized_text
from shoptrail.runtime import materialize

MAX_PASSES = 3
TOLERANCE = 0.01
# The flow is solved on the driver. Exceeding this limit raises an error; patterns are never dropped.
MAX_PATTERNS = 200_000

_MIN_DOCUMENTS_PER_BUCKET = 200
_PICKS_SCHEMA = "sources array<string>, draw bigint, picked bigint"


@dataclass(frozen=True)
class CorpusStats:
    """Materialized ``row, sources, size`` for all documents, plus totals per pattern."""

    rows: DataFrame
    sizes: Mapping[Pattern, int]
    documents: Mapping[Pattern, int]

    def source_sizes(self) -> Counter[Source]:
        sizes: Counter[Source] = Counter()
        for pattern, size in self.sizes.items():
            sizes.update(dict.fromkeys(pattern, size))
        return sizes


@dataclass(frozen=True)
class MixPlan:
    """Target size per source, and the words allocated from each pattern to each of its sources."""

    targets: Mapping[Source, float]
    flow: Mapping[Pattern, Counter[Source]]
    max_passes: int = MAX_PASSES


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(sanitized_text(), F.lit(r"[^\x20\x09-\x0D]+"))


def compute_corpus_stats(
    docs: DataFrame, sources: Column, size: Column | None = None
) -> CorpusStats:
    """Compute document sizes (in words by default) and totals per pattern.

    ``sources`` is an array of source names, in which null is a valid name. A row whose array is
    null or empty belongs to no source.
    """
    size = F.coalesce(word_count() if size is None else size, F.lit(0)).cast("bigint")
    rows = materialize(
        docs.select(
            row_key().alias("row"),
            _source_combination(sources).alias("sources"),
            size.alias("size"),
        )
    )
    patterns = (
        rows.groupBy("sources").agg(F.sum("size"), F.count("*")).orderBy("sources")
    )
    totals = patterns.take(MAX_PATTERNS + 1)
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"the sources overlap in more than {MAX_PATTERNS} ways; merge some"
        )
    return CorpusStats(
        rows,
        {tuple(pattern): size for pattern, size, _ in totals},
        {tuple(pattern): num_docs for pattern, _, num_docs in totals},
    )


def plan_mix(
    stats: CorpusStats,
    weights: Mapping[Source, float],
    total: int | None = None,
    max_passes: int = MAX_PASSES,
) -> MixPlan:
    """Allocate ``total`` (default: the corpus size) across the sources by weight.

    Each target is capped at ``max_passes`` times its source's size, and the excess is redistributed
    to the other sources. Overlapping sources can still miss their targets; the plan's ``flow``
    holds the actual allocation.
    """
    caps = {source: max_passes * size for source, size in stats.source_sizes().items()}
    targets = capped_targets(
        sum(stats.sizes.values()) if total is None else total, weights, caps
    )
    quotas = {source: round(target) for source, target in targets.items()}
    return MixPlan(
        targets, min_cost_max_flow(stats.sizes, quotas, max_passes), max_passes
    )


def select_documents(stats: CorpusStats, plan: MixPlan, seed: int = 0) -> DataFrame:
    """Return every row of ``stats.rows`` with the number of ``copies`` to include in the mix.

    A pattern's total usually matches its flow exactly, with copy counts that differ by at most one.
    They differ by more only if no such selection is within ``TOLERANCE``, e.g. with few documents.
    Documents of size 0 are not selected. Duplicate rows (same id, text and sources) all count
    towards the total and get the same number of copies. The result is deterministic for a given
    input and seed. Empty input returns no rows.

    The remainder is sampled without sorting a whole pattern: documents are assigned to buckets (the
    ``lot`` column) by a seeded hash, whole buckets are taken in order, and only the boundary bucket
    needs per-document selection.
    """
    sample_hash = F.xxhash64(F.lit(seed), "row")
    bucketed = skewed_left_join(
        stats.rows, _allocate_quotas(stats, plan), "sources"
    ).withColumns({"draw": sample_hash, "lot": F.pmod(sample_hash, F.col("lots"))})
    cumulative_size = F.sum("lot_size").over(
        Window.partitionBy("sources").orderBy("lot")
    )
    remaining_quota = F.col("remainder") - (cumulative_size - F.col("lot_size"))
    buckets = materialize(
        bucketed.groupBy("sources", "lot", "remainder")
        .agg(F.sum("size").alias("lot_size"))
        .select("sources", "lot", "lot_size", remaining_quota.alias("room"))
    )
    with_quota = bucketed.join(buckets, ["sources", "lot"])
    bucket_fits = F.col("room") >= F.col("lot_size")
    boundary_copies = materialize(
        with_quota.filter((F.col("room") > 0) & ~bucket_fits)
        .groupBy("sources", "room", "passes", "slack", "draw")
        .agg(F.sum("size").alias("size"), F.lit(plan.max_passes).alias("max_passes"))
        .groupBy("sources")
        .applyInArrow(_fill_remaining_quota, _PICKS_SCHEMA)
    )
    copies = F.coalesce("picked", F.col("passes") + bucket_fits.cast("bigint"))
    return skewed_left_join(with_quota, boundary_copies, "sources", "draw").select(
        "row",
        "sources",
        "size",
        F.when(F.col("size") > 0, copies).otherwise(0).alias("copies"),
    )


def replicate_documents(
    docs: DataFrame, sources: Column, selection: DataFrame
) -> DataFrame:
    """Build the mix by repeating each row of ``docs`` by its ``copies`` in ``selection``."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    selected = selection.filter(F.col("copies") > 0).select(
        F.struct("row", "sources"), "copies"
    )
    return (
        docs.withColumn(
            key_col,
            F.struct(
                row_key().alias("row"), _source_combination(sources).alias("sources")
            ),
        )
        .join(
            selected.toDF(key_col, copies_col).distinct().hint("shuffle_hash"), key_col
        )
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(key_col, copies_col)
    )


def _source_combination(sources: Column) -> Column:
    return F.sort_array(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )


def _allocate_quotas(stats: CorpusStats, plan: MixPlan) -> DataFrame:
    """Return each pattern's full passes, remaining words, bucket count and tolerance.

    The bucket count is chosen to be roughly equal to the number of documents per bucket.
    """
    quotas = []
    for pattern, size in stats.sizes.items():
        num_docs = stats.documents[pattern]
        num_buckets = max(
            min(math.isqrt(num_docs), num_docs // _MIN_DOCUMENTS_PER_BUCKET), 1
        )
        flow = plan.flow[pattern].total()
        quotas.append(
            (list(pattern), *divmod(flow, max(size, 1)), num_buckets, flow * TOLERANCE)
        )
    schema = "sources array<string>, passes bigint, remainder bigint, lots bigint, slack double"
    return materialize(stats.rows.sparkSession.createDataFrame(quotas, schema))


def _fill_remaining_quota(lot: pa.Table) -> pa.Table:
    """Choose the boundary bucket's copy counts: the most uniform within tolerance, else the closest."""
    lot = lot.sort_by("draw")
    sizes = lot["size"].to_pylist()
    limit_cols = ("room", "passes", "max_passes", "slack")
    remaining_quota, passes, max_passes, tolerance = (
        lot[name][0].as_py() for name in limit_cols
    )
    target_size = passes * sum(sizes) + remaining_quota
    copies_by_error = {}
    for spread in range(max_passes):
        min_copies = max(passes - spread, 0)
        max_copies = min(passes + 1 + spread, max_passes)
        copies = solve_copy_counts(sizes, target_size, min_copies, max_copies)
        copies_by_error.setdefault(
            abs(math.sumprod(sizes, copies) - target_size), copies
        )
        if min(copies_by_error) <= tolerance:
            break
    return lot.select(["sources", "draw"]).append_column(
        "picked", [copies_by_error[min(copies_by_error)]]
    )
