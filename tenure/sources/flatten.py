"""Expand nested records into flat columns, keeping arrays whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from tenure.functions.columns import q


def flat_columns(schema: T.StructType, sep: str = "_") -> list[Column]:
    """One column per leaf of ``schema``; struct fields become ``parent<sep>child``.

    Columns keep the input order, each struct replaced in place by its fields.
    A null struct gives null in every column under it.
    """
    out: list[Column] = []

    def walk(col: Column, name: str, dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(col.getField(f.name), f"{name}{sep}{f.name}", f.dataType)
        else:
            out.append(col.alias(name))

    for f in schema.fields:
        walk(q(f.name), f.name, f.dataType)
    return out


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """``df`` with every nested struct expanded into ``parent<sep>child`` columns."""
    return df.select(*flat_columns(df.schema, sep))
