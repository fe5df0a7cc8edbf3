"""The command-line entry runs a job and refuses to overwrite an existing path."""

import os

import pytest

from tenure.__main__ import jobs, main


def test_lists_jobs():
    names = jobs()
    assert "build_contributor_dataset" in names and "final_model" not in names


def test_runs_a_job(spark, data_dir, tmp_path, capsys):
    out = str(tmp_path / "balance")
    main(["label_balance", os.path.join(data_dir, "sf0.001"), "--write", out])
    assert spark.read.parquet(out).count() == 2
    with pytest.raises(Exception):
        main(["label_balance", os.path.join(data_dir, "sf0.001"), "--write", out])


def test_csv_with_inferred_types(spark, tmp_path):
    from tenure.sources import csv as csvio

    df = spark.createDataFrame([(1, "a,b", 2.5), (2, None, None)], "id int, t string, x double")
    path = str(tmp_path / "c")
    csvio.write_csv(df, path)
    back = csvio.read_csv(spark, path)
    assert back.count() == 2 and dict(back.dtypes)["x"] == "double"
    with pytest.raises(Exception):
        csvio.write_csv(df, path)
