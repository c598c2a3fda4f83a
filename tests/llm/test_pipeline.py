"""Test that each pipeline stage is applied, clean documents are retained, and interrupted runs resume."""

import pytest

import corpus_pipeline
from shoptrail import files
from shoptrail.llm.tables import read_corpus_table
from shoptrail.runtime import materialize
from tests.llm.support import (
    assert_columns_preserved,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows


def test_resumed_pipeline_filters_documents_at_expected_stages(
    spark, tmp_path, monkeypatch
):
    passage = generate_text(100, 60)
    benchmark_text = generate_text(101, 30)
    long_text = generate_text(102, 4000)
    texts = {n: generate_text(n, 80) for n in range(20)}
    # The insults are synthetic test data.
    texts[20] = f"You idiot, you m0ron, you cretin!\n{passage}"
    texts |= {
        21: f"{passage}\n{generate_text(21, 50)}",
        22: f"{generate_text(22, 50)}\n{passage}",
    }
    texts |= {
        23: long_text,
        24: f"{long_text} more",
        25: f"{generate_text(25, 50)} {benchmark_text} {generate_text(26, 9)}",
    }
    rows = [
        (i, text, "en", f"source{i % 2}") for i, text in texts.items()
    ] + make_edge_case_rows()
    data_dir = write_corpus(
        spark, tmp_path / "data", documents=rows, benchmark=[(1, benchmark_text)]
    )
    output_dir = str(tmp_path / "output")
    stages = corpus_pipeline.STAGES

    def interrupt(*_):
        raise InterruptedError("a stop made up for the test")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    fail_on_rerun_stages = [(name, interrupt) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", fail_on_rerun_stages + stages[2:])
    mixed_df = corpus_pipeline.run(spark, data_dir, output_dir)
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path / "other"), output_dir)

    tables = [read_corpus_table(spark, data_dir, "documents")]
    tables += [
        spark.read.parquet(files.latest_version(spark, f"{output_dir}/{name}"))
        for name, _ in stages
    ]
    assert all(df.dtypes == mixed_df.dtypes for df in tables)
    doc_ids = [{i for (i,) in collect_sorted_rows(df, "doc_id")} for df in tables]
    assert [before - after for before, after in zip(doc_ids[:4], doc_ids[1:])] == [
        {20},
        set(),
        {24, -7, -6},
        {25},
    ]
    deduped_rows = collect_sorted_rows(
        tables[2].filter("doc_id IN (21, 22)"), "doc_id", "text", "n_chars"
    )
    assert deduped_rows == [
        (21, texts[21], len(texts[21])),
        (22, generate_text(22, 50), len(generate_text(22, 50))),
    ]
    assert doc_ids[5] <= doc_ids[4] and mixed_df.filter("doc_id = 0").count() == 3


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_preserves_conflicting_columns_and_handles_edge_cases(
    spark, tmp_path, name, stage
):
    rows = make_edge_case_rows()
    blank_rows, nonblank_rows = rows[:3], rows[3:]
    expected = {
        "simhash_near_dedup": {blank_rows[0], *nonblank_rows},
        "source_mixing": nonblank_rows,
    }
    docs = documents(spark, rows)
    data_dir = write_corpus(spark, tmp_path, benchmark=[(1, None)])
    result_df = materialize(stage(spark, docs, data_dir))
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        expected.get(name, rows)
    )
    assert_columns_preserved(result_df, docs)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path)))
        == []
    )
