"""What counts as an empty stored table, histogram edges, and labels of very active entities."""

import pytest

from tenure.operators.profile import histogram, preview
from tenure.plans.modelling import _write_once
from tenure.sources.tables import read_if_written


def test_only_a_missing_table_is_empty(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "bad"))


def test_values_on_an_edge_open_the_next_bin(spark):
    df = spark.createDataFrame([(0.0,), (16.5,), (22.0,)], "v double")
    found = [r for r in histogram(df, "v").collect() if r["count"]]
    assert [r["lower"] for r in found][1] == 16.5
    assert all(r["lower"] <= v for r, v in zip(found, (0.0, 16.5, 22.0)))
    assert [r["v"] for r in preview(df, "v", 2).collect()] == [0.0, 16.5]


def test_stored_tables_are_planned_once(spark, tmp_path):
    made = []

    def make():
        made.append(spark.range(3))
        return made[-1]

    assert [_write_once(spark, str(tmp_path / "table"), make).count() for _ in range(3)] == [3, 3, 3]
    assert len(made) == 1
