"""Test that the CLI runs a report with the given options."""

from shoptrail.llm.__main__ import main


def test_writes_report_and_populates_cache(spark, data_root, tmp_path):
    path_args = f"--data-dir {data_root}/sf0.001 --cache {tmp_path}/cache --output {tmp_path}/out"
    main(f"token_counts {path_args}".split())
    cache_count, output_count = (
        spark.read.parquet(f"{tmp_path}/{n}").count() for n in ("cache", "out")
    )
    assert 0 < cache_count <= output_count
