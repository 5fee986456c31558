"""Column expressions and DataFrame transformations shared by the operators. None runs Python on executors."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    size,
    split,
    struct,
)

from ledgerflow.operators.skew import join_lookup

# Regex patterns for ASCII whitespace and whitespace-delimited words.
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"
WORD = f"{NON_SPACE}+"

# Broadcast join threshold; larger tables use a shuffle join.
BROADCAST_BYTES = 32 << 20


def sanitized_text(column: Column | str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    return size(extract_words(text)).cast("long")


def constant_array(values: Iterable[int]) -> Column:
    """Build an integer array from a single string literal. One literal per element would bloat the query plan."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting columns of the same name."""
    existing_names = {name.lower() for name in df.columns}
    temp_name = next(
        name
        for name in (f"_fields{suffix}" for suffix in count())
        if name not in existing_names
    )
    temp_df = df.withColumn(temp_name, struct_col)
    return temp_df.withColumns(
        {
            name: col(temp_name)[name]
            for name in temp_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def nest_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added ``extra_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unnest_row(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the struct created by ``nest_row`` and add ``result_columns``, overwriting columns of the same name."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int | None,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup``, broadcasting the lookup table if its size is at most ``BROADCAST_BYTES``.

    Otherwise both sides are shuffled, and hot keys are salted by the ``spread_by`` column.
    """
    if (lookup_bytes or 0) <= BROADCAST_BYTES:
        return df.join(broadcast(lookup), keys, how)
    return join_lookup(df, lookup, keys, how, spread_by=[spread_by])


def bounded_sample(
    df: DataFrame, n_rows: int, max_rows: int, row_hash: Column
) -> DataFrame:
    """Sample up to ``max_rows`` of the ``n_rows`` input rows by hash. Pre-filtering keeps the final sort small."""
    sample_key = pmod(row_hash, lit(1 << 40)) / (1 << 40)
    return (
        df.filter(sample_key * n_rows <= 1.2 * max_rows + 16)
        .orderBy(sample_key)
        .limit(min(max_rows, n_rows))
    )
