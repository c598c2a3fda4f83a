"""Schemas and reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))
