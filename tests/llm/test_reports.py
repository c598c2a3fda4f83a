"""Test that every report returns the expected row count for edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.llm import queries
from shoptrail.llm.__main__ import REPORTS
from tests.llm.support import make_edge_case_rows, write_corpus


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_every_report_returns_expected_row_count(spark, tmp_path, rows):
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows,
        pages=rows,
        benchmark=[row for row in rows if len(row[1] or "") < 100],
        labels=[(i, n % 2, [0, 1, None][n % 3]) for n, (i, _) in enumerate(rows)],
        embeddings=[
            (n, [float(len(text))] if text else None)
            for n, (_, text) in enumerate(rows)
        ],
        conversations=[(1, None, None, text) for _, text in rows],
    )

    def count_rows(report) -> int:
        return report(spark.newSession(), data_dir).toArrow().num_rows

    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(zip(REPORTS, pool.map(count_rows, REPORTS)))
    counts_with_trie_root = {queries.conversation_prefixes: len(rows) + bool(rows)}
    assert row_counts == dict.fromkeys(REPORTS, len(rows)) | counts_with_trie_root
