"""Run a corpus report: ``python -m shoptrail.llm NAME --data-dir FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.llm import queries
from shoptrail.runtime import build_session

REPORTS = (
    queries.token_counts,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.quality_scores,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.language_model_scores,
    queries.line_dedup_digests,
    queries.conversation_prefixes,
    queries.token_file_index,
    queries.tokenizer_agreement,
)
_OPTION_HELP = {
    "tokenizer_file": "by default one in TOKENIZER_DIR",
    "a_file": "the first tokenizer; by default one in TOKENIZER_DIR",
    "b_file": "the second tokenizer; by default one in TOKENIZER_DIR",
    "cache": "the folder that keeps counts between runs",
    "folder": "a new folder for the token files",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shoptrail.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder with the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new Parquet folder for the result"
        )
        for param_name in list(inspect.signature(report).parameters)[2:]:
            subparser.add_argument(
                f"--{param_name.replace('_', '-')}", help=_OPTION_HELP[param_name]
            )
    options = vars(parser.parse_args(argv))
    report = options.pop("report")
    output = options.pop("output")
    spark = SparkSession.getActiveSession() or build_session(report.__name__)
    report(spark, **options).write.parquet(output)


if __name__ == "__main__":
    main()
