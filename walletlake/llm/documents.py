"""Helpers for keying documents and adding operator outputs to the input columns.

A document table has an integer ``doc_id`` and a ``text`` column. Both may contain duplicates or nulls, so
operators use the composite key ``DOC_KEY``: the id (with nulls sorted last) and a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOC_KEY = ["id", "digest"]
_MAX_ID = 2**63 - 1


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY``, the text bytes as ``data``, and all input columns in a ``row`` struct.

    Nesting the input columns prevents name collisions with intermediate columns.
    """
    return docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("id"),
        xxhash64(to_utf8_bytes("text")).alias("digest"),
        to_utf8_bytes("text").alias("data"),
        struct("*").alias("row"),
    )


def restore_columns(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``output_columns``, replacing input columns of the same name."""
    passthrough_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in output_columns
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in passthrough_columns],
        *[column.alias(name) for name, column in output_columns.items()],
    )
