"""The preview shows the first rows of the modelling input, unchanged."""

import os

from tenure.plans import dataset_profile as D


def test_preview_is_the_head_of_the_processed_dataset(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = sorted(D.preprocess_contributor_dataset(spark, folder).collect(), key=lambda r: r["user_id"])
    assert len(rows) > 5
    assert D.preview_processed_dataset(spark, folder).collect() == rows[:5]
    assert D.preview_processed_dataset(spark, folder, n=len(rows) + 1).collect() == rows
