"""CSV from other tools, in which words stand for missing values."""

from pyspark.sql import types as T

from tenure.sources.csv import read_csv_with_null_words

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("share", T.DoubleType())
])


def test_only_whole_words_are_missing_values(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        'id,text,share\n1,NA,0.5\n2,"NA",nan\n3,Na,NULL\n4," NA ",\n5,"",1\nNone,"a\r\nNA\n""q"", \\",2\n6,é NA,-1.#IND\n'.encode()
    )
    got = [tuple(r) for r in read_csv_with_null_words(spark, str(tmp_path / "in.csv"), SCHEMA).collect()]
    assert got == [
        (1, None, 0.5), (2, None, None), (3, "Na", None), (4, " NA ", None), (5, None, 1.0),
        (None, 'a\r\nNA\n"q", \\', 2.0), (6, "é NA", None),
    ]
    text = T.StructType([T.StructField(name, T.StringType()) for name in SCHEMA.names])
    words = read_csv_with_null_words(spark, str(tmp_path / "in.csv"), text, ["Na", "None"])
    assert [r["text"] for r in words.collect()][:3] == ["NA", "NA", None]
