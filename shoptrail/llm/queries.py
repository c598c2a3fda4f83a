"""Predefined reports that run each operator with production settings on a data folder's tables."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import (
    alignment,
    decontamination,
    embedding_dedup,
    language_model,
    line_dedup,
    mixing,
    prefix_trie,
    quality,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from shoptrail.llm.blocks import skewed_left_join
from shoptrail.llm.tables import read_corpus_table
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.training import in_fold
from shoptrail.llm.url_filter import ALLOW, BLOCK
from shoptrail.runtime import materialize, new_run_dir

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
FILE_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 512
QUALITY_THRESHOLD = 0.3
# Holdout folds excluded from classifier training, as (number of folds, fold index).
TOXICITY_HOLDOUT = (3, 1)
QUALITY_HOLDOUT = (5, 0)
SOURCE_WEIGHTS = (1, 2, 3)
CURATED_URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    Pass a ``cache`` folder to reuse counts from earlier runs; otherwise a new cache is created.
    """
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file or _tokenizer_path(TOKENIZER),
        cache or new_run_dir(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, using a model trained without the holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = toxicity.score_documents(docs, fit_toxicity(spark, data_dir))
    prediction_cols = _prediction_columns(TOXICITY_HOLDOUT, toxicity.THRESHOLD)
    return scores.select(
        *prediction_cols, F.size("hits").cast("bigint").alias("n_hits")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the curated or mined rule applied.

    Rules are mined from the URLs of labelled documents. A page's path ends in its document's id,
    and URLs of documents labelled toxic or low quality are used as examples to block.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    curated_rules = url_filter.create_curated_rules(spark, CURATED_URL_RULES)
    should_block = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id",
        F.when(should_block, BLOCK).when(~should_block, ALLOW).alias("verdict"),
    )
    url_doc_id = F.regexp_extract(
        url_filter.url_path(), r"/(\d+)(?:/|\.html)?\z", 1
    ).try_cast("bigint")
    urls = pages.select("url", url_doc_id.alias("doc_id")).distinct()
    mined_rules = url_filter.learn_rules(
        skewed_left_join(urls, labels, "doc_id"), curated_rules
    )
    return url_filter.classify_urls(pages, curated_rules, mined_rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, using a model trained without the holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit(docs, _read_training_labels(spark, data_dir, QUALITY_HOLDOUT))
    scores = quality.score_documents(docs, model)
    return scores.select(*_prediction_columns(QUALITY_HOLDOUT, QUALITY_THRESHOLD))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether to keep it."""
    return embedding_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and most similar item.

    Similarity ties are broken by longest item, then by largest id. Rows with the same id, including
    a null id, are treated as one document.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaking")).agg(
        F.count_distinct("item_id").alias("n_items"),
        F.max(F.struct("similarity", "n_words", "item_id")).alias("closest"),
    )
    return docs.join(leaks_by_doc, F.expr("doc_id <=> leaking"), "left").select(
        "doc_id",
        F.col("closest").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        F.coalesce("closest.similarity", F.lit(0.0)).alias("similarity"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    stats = mixing.compute_corpus_stats(
        read_corpus_table(spark, data_dir, "documents"), F.array("source")
    )
    sizes = stats.source_sizes()
    plan = mixing.plan_mix(stats, source_weights(sizes))
    sources = spark.createDataFrame(
        [([source], size, plan.targets[source]) for source, size in sizes.items()],
        "sources array<string>, source_size bigint, target double",
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    selection = skewed_left_join(
        mixing.select_documents(stats, plan), materialize(sources), "sources"
    )
    return selection.select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return language_model.score_leave_one_out(
        read_corpus_table(spark, data_dir, "documents")
    )


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and its deduplicated text's SHA-256."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return line_dedup.dedup_lines(docs, line_dedup.build_index(docs)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("bigint").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the amount of text saved by sharing it."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return summarize_trie(prefix_trie.build_trie(turns))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the documents to token files and read back each document's offset, length and CRC-32.

    Pass a new ``folder`` to keep the files there.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    folder = folder or new_run_dir(spark, "token-files")
    tokenizer_file = tokenizer_file or _tokenizer_path(FILE_TOKENIZER)
    token_files.write_token_files(docs, tokenizer_file, folder, END_ID)
    tokenized_docs = token_files.read_token_files(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tokenizer_agreement(
    spark: SparkSession,
    data_dir: str,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Return per-document alignment and link frequency statistics for two tokenizers."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pair = alignment.TokenizerPair(
        spark,
        a_file or _tokenizer_path(TOKENIZER),
        b_file or _tokenizer_path(PIECE_TOKENIZER),
    )
    size_cols = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_cuts",
        "n_links": "b_cuts",
    }
    return alignment.score_alignments(
        docs, pair, alignment.count_links(docs, pair)
    ).select(
        "doc_id",
        *[
            F.size(column).cast("bigint").alias(name)
            for name, column in size_cols.items()
        ],
        "n_best",
        "count_sum",
        F.when(F.col("groups") != "", F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
    )


def summarize_trie(trie: prefix_trie.Trie) -> DataFrame:
    """Return the trie's nodes, keyed by depth and smallest ``conv_id`` instead of by digest."""
    # A parent with a single conversation has the same conv_id as its child, so it needs no lookup.
    parents = trie.nodes.filter(F.col("n_convs") > 1).select("node", "conv_id")
    return (
        skewed_left_join(trie.nodes, parents.toDF("parent", "first_above"), "parent")
        .join(prefix_trie.terminal_node_digests(trie), "node", "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.least("first_above", "conv_id")).alias(
                "parent_conv_id"
            ),
            "n_convs",
            "n_children",
            "n_leaves",
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on a data folder's labelled documents, excluding the holdout fold."""
    labels = _read_training_labels(spark, data_dir, TOXICITY_HOLDOUT)
    return toxicity.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def source_weights(sources: Iterable[str | None]) -> dict[str | None, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with null last."""
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return dict(zip(sorted_sources, cycle(SOURCE_WEIGHTS)))


def _tokenizer_path(tokenizer: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)


def _read_training_labels(
    spark: SparkSession, data_dir: str, holdout: tuple[int, int]
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~in_fold(*holdout))


def _prediction_columns(
    holdout: tuple[int, int], threshold: float
) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", in_fold(*holdout).alias("held_out"), "score", predicted]
