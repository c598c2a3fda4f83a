"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark, and processes the full output of the previous stage. All stages preserve
the input columns. Null or empty texts and null or duplicate ids are handled as documented by the
operators in ``shoptrail.llm``. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.llm import (
    decontamination,
    line_dedup,
    mixing,
    queries,
    simhash,
    toxicity,
)
from shoptrail.llm.tables import read_corpus_table
from shoptrail.runtime import build_session, new_run_dir, scratch_scope
from shoptrail.sources.tables import get_table_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity model classifies as toxic.

    Null and empty texts are scored like any text with no toxic terms. Duplicate rows get the same
    result.
    """
    return toxicity.drop_toxic(docs, queries.fit_toxicity(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document, and recompute ``n_chars`` if present.

    Rows are never dropped, even if all their lines are removed. Null texts stay null.
    """
    deduplicated = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null, empty and blank texts form a single group. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the words.

    Null is treated as its own source. Texts with no words are dropped; duplicate rows all count.
    """
    sources = F.array("source")
    corpus_stats = mixing.compute_corpus_stats(docs, sources)
    plan = mixing.plan_mix(
        corpus_stats, queries.source_weights(corpus_stats.source_sizes())
    )
    return mixing.replicate_documents(
        docs, sources, mixing.select_documents(corpus_stats, plan)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result under ``output``.

    Passing the ``output`` of an interrupted run resumes it after the last completed stage.
    Raises ValueError if ``output`` was created from different input.
    """
    output = output or new_run_dir(spark, "corpus")
    _check_input_manifest(spark, sf_dir, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:

        def write_stage(path: str) -> None:
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(path)

        docs = spark.read.parquet(
            files.write_once(spark, f"{output}/{name}", write_stage)
        )
    return docs


def _check_input_manifest(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write a manifest of input table paths and sizes, or validate against the existing one."""
    paths = [get_table_path(sf_dir.rstrip("/"), table) for table in INPUT_TABLES]
    manifest = json.dumps({path: files.size_in_bytes(spark, path) for path in paths})
    manifest_path = f"{output}/_inputs.json"
    if not files.exists(spark, manifest_path):
        files.create_text(spark, manifest_path, manifest)
    if (stored_manifest := files.read_text(spark, manifest_path)) != manifest:
        raise ValueError(f"{output} was made from other input: {stored_manifest}")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    arguments = parser.parse_args()
    session = build_session("corpus-pipeline")
    documents = run(session, arguments.sf_dir, arguments.output).count()
    folder = files.latest_version(session, f"{arguments.output}/{STAGES[-1][0]}")
    print(f"the mix of {documents} documents is in {folder}")
