"""Recover rejected lines that have only formatting errors. Values are never imputed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    get,
    lit,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

from ledgerflow.functions.delimited import SEPARATOR, split_line, unquote
from ledgerflow.functions.fields import is_integer, is_time
from ledgerflow.operators.conform import conform_lines, is_rejected, rejected
from ledgerflow.plans.staging import Load, stage_accepted
from ledgerflow.schema import Feed, Field
from ledgerflow.scratch import materialize
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.table import collect_partition_days
from ledgerflow.sources.warehouse import Warehouse

_WRITER = "replay_rejects"


def repair_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse like ``conform_lines``, but allow comma delimiters, a trailing separator, padded integers and ISO timestamps."""
    return conform_lines(
        lines,
        fields,
        split=partial(_split_leniently, width=len(fields)),
        tidy=_normalize_field,
    )


def _split_leniently(line: Column, width: int) -> Column:
    parts = split_line(
        when(line.contains(SEPARATOR), line).otherwise(translate(line, ",", SEPARATOR))
    )
    has_trailing_separator = (array_size(parts) == width + 1) & (
        unquote(get(parts, width)) == ""
    )
    return when(has_trailing_separator, F.slice(parts, 1, width)).otherwise(parts)


def _normalize_field(field: Field, text: Column) -> Column:
    if is_integer(field):
        return trim(text)
    if is_time(field):
        return regexp_replace(text, r"(?s)\A(.{10})T", "$1 ")
    return text


def replay_rejects(warehouse: Warehouse, feed: Feed) -> None:
    """Stage the rejects that can be repaired, and keep the rest with their original text and reject reason.

    Only reject partitions with repaired lines are rewritten. The staging commit records the reject
    table version it replayed, so after a failure between the two writes, the next replay removes
    those lines without staging them twice.
    """
    rejects = warehouse[feed.rejects]
    version = rejects.version()
    replayed_version = int(warehouse[feed.staging].last_token(_WRITER) or 0)

    def repair_rejects(df: DataFrame) -> DataFrame:
        original = struct(*feed.rejects.columns).alias("original")
        return repair_lines(
            df.select("line_id", "file_name", "raw_line", original), feed.fields
        )

    new_lines_df = repair_rejects(rejects.read(since=replayed_version)).withColumn(
        "is_new", lit(True)
    )
    all_lines_df = new_lines_df.unionByName(
        repair_rejects(rejects.read(until=replayed_version)), allowMissingColumns=True
    )
    repaired_df = materialize(all_lines_df.filter(~is_rejected()))
    stage_accepted(
        warehouse,
        feed,
        repaired_df.filter("is_new"),
        Load(CommitMarker(_WRITER, str(version))),
    )
    if days := collect_partition_days(repaired_df.select("original.*"), feed.rejects):
        rejects.replace_days(
            days, rejected(repair_rejects(rejects.read(days))).select("original.*")
        )
        rejects.reclaim()
