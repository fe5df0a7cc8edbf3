"""CSV exchange that keeps every value.

Free text can hold newlines, carriage returns, quotes, commas, backslashes,
tabs and leading or trailing spaces, and null must stay distinct from the empty
string. The writer quotes fields that need it, doubles quotes inside them,
keeps surrounding spaces, writes the empty string as ``""`` and null as an
empty field. The reader parses multi-line records and reads an empty field as
null and ``""`` as the empty string (its null token is a NUL character, which
the writer never emits for a null). Nested values are written as JSON text;
times are written with microseconds and their zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.functions.columns import q

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": NTZ_FORMAT,
    "encoding": "UTF-8",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, maps, structs) as JSON text; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(q(f.name)).alias(f.name))
        else:
            cols.append(q(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header; ``mode="overwrite"`` replaces earlier output."""
    csv_ready(df).write.mode(mode).options(**_COMMON).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv`.

    With a declared ``schema`` no inference pass runs and every value comes
    back exactly; without one, column types are inferred from the data (an
    extra pass over the files).
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", "true")
    return (
        reader
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


#: Words that other tools write for a missing value; the empty text is one of them.
NULL_WORDS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_csv_with_null_words(
    spark: SparkSession, path: str, schema: T.StructType, null_words: Sequence[str] = NULL_WORDS
) -> DataFrame:
    """Read CSV in which any of ``null_words`` stands for a missing value, quoted or not.

    Only a field that is exactly such a word becomes null: case and spaces
    count. Other text is returned unchanged. Fields are read as text first, so
    the words are recognised in columns of every type; a field that then does not
    fit its type is an error.
    """
    text = read_csv(spark, path, T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    return text.select(*[
        F.when(~q(f.name).isin(*null_words), q(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def csv_schema(df: DataFrame) -> T.StructType:
    """Schema of ``csv_ready(df)``: nested types become strings."""
    return T.StructType([
        T.StructField(
            f.name,
            T.StringType() if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else f.dataType,
        )
        for f in df.schema.fields
    ])
