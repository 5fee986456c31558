"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names of the temporary columns that operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "_fields0",
    "key",
    "count",
    "start",
    "site",
    "digest",
    "doc",
    "fold",
    "group",
    "lists",
    "a.b",
)
SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "se", "na", "ko", "shi"],
    "bb": ["sch", "ung", "ein", "ber", "keit", "ö", "ver", "lich"],
    "cc": ["по", "ра", "сти", "ни", "ко", "ве", "ло", "ть"],
}


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling any missing trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in dict.fromkeys((*INTERNAL_COLUMN_NAMES, *output_columns))
        ),
    )


def assert_conflicting_columns_preserved(row) -> None:
    assert {row[name] for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_unique_words(prefix: str, start: int, end: int) -> str:
    """Return a space-separated string of unique words, each ``prefix`` followed by a number."""
    return " ".join(f"{prefix}{number}" for number in range(start, end))
