"""Test save/load round trips for fitted models and indexes."""

import numpy as np
import pytest

from shoptrail.llm import line_dedup, quality
from shoptrail.llm.toxicity import ToxicityModel
from tests.llm.support import documents
from tests.support import collect_sorted_rows


def test_toxicity_model_round_trips_and_rejects_overwrite(spark, tmp_path):
    # The terms are synthetic test data.
    model = ToxicityModel(
        {"grümblo": 0.9, "snark*": 1.0}, frozenset({"crümblo"}), (-4.1, 3.5, 0.1)
    )
    model.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        ToxicityModel({}).save(spark, str(tmp_path))
    assert ToxicityModel.load(spark, str(tmp_path)) == model


@pytest.mark.parametrize("features", [0, 1000])
def test_quality_model_round_trips(spark, tmp_path, features):
    rng = np.random.default_rng(0)
    size = 1 << quality.FEATURE_BITS
    arrays = np.zeros((2, size), np.float32)
    arrays[:, rng.choice(size, features)] = rng.normal(size=(2, features))
    quality.QualityModel(*arrays, 0.1, (-0.2, 2.5)).save(spark, str(tmp_path))
    loaded = quality.QualityModel.load(spark, str(tmp_path))
    assert np.array_equal([loaded.ratios, loaded.weights], arrays)
    assert (loaded.bias, loaded.calibration) == (0.1, (-0.2, 2.5))


def test_saved_line_index_deduplicates_new_documents(spark, tmp_path):
    footer = "All rights reserved."
    indexed_docs = documents(spark, [(1, f"first\n{footer}"), (2, f"second\n{footer}")])
    line_dedup.build_index(indexed_docs).save(str(tmp_path))
    new_docs = documents(
        spark, [(3, f"a line that is new\n{footer.upper()}"), (4, None)]
    )
    deduped_df = line_dedup.drop_repeated_lines(
        new_docs, line_dedup.LineIndex.load(spark, str(tmp_path))
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (3, "a line that is new"),
        (4, None),
    ]
