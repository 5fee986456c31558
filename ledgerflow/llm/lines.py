"""Removing boilerplate: lines that appear on a large share of one site's pages. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    btrim,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    get,
    lit,
    log2,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerflow.llm.columns import nest_row, join_lookup_table, unnest_row
from ledgerflow.operators.skew import join_lookup
from ledgerflow.scratch import materialize, materialize_with_metric

_TRIM_CHARS = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame, site: Column, max_ratio: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Drop from ``text`` the lines found on more than ``max_ratio`` of the pages of its ``site``.

    ``site`` is a page's host, or whatever else groups pages of one origin. Adds ``n_lines`` and
    ``n_removed_lines``. Lines end at line feeds and are compared, by 64-bit hash, without the
    white space around them. A line counts once per page, and must be on ``min_pages`` pages, so
    that small sites keep their content. A share of exactly ``max_ratio`` stays, as do blank lines.

    Every row is a page: repeated rows count again, and so do null and empty texts, which come back
    unchanged with no lines. Null sites form one site. Texts may have any length, an empty table
    stays empty, and input columns named like the two counts are replaced.

    Only hashes are shuffled as long as all sites' boilerplate can be broadcast. Beyond
    that the pages are joined to it, and those of a hot site are spread over many tasks.
    """
    # Structs are equal if their fields are null, so the null site joins like any other.
    pages = nest_row(
        docs,
        site=struct(site.cast("string").alias("name")),
        text=col("text").cast("string"),
    )
    row_bytes = 64 + zeroifnull(octet_length("site.name")) + 8 * F.size("boilerplate")
    by_site, size = materialize_with_metric(
        _boilerplate_by_site(pages, max_ratio, min_pages), F.sum(row_bytes)
    )
    pages = join_lookup_table(
        pages, by_site, size, ["site"], spread_by="text", how="left"
    )

    split = pages.select("row", "text", "boilerplate", _split_lines().alias("lines"))
    split = split.withColumn(
        "kept",
        F.filter(
            "lines",
            lambda line: ~_sorted_array_contains(col("boilerplate"), _line_hash(line)),
        ),
    )
    return unnest_row(
        split,
        text=when(col("text").isNotNull(), array_join("kept", "\n")),
        n_lines=F.size("lines").cast("long"),
        n_removed_lines=(F.size("lines") - F.size("kept")).cast("long"),
    )


def _split_lines() -> Column:
    return when(col("text") != "", F.split("text", "\n")).otherwise(array())


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))


def _boilerplate_by_site(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """The sorted hashes of each site's boilerplate: no more than the lines of ``1 / max_ratio`` average pages."""
    # Every page is given a blank line, whose count is then the site's number of pages.
    blank = _line_hash(lit(""))
    hashes = array_union(transform(_split_lines(), _line_hash), array(blank))
    counted = (
        pages.select("site.name", explode(hashes).alias("line"))
        .groupBy("name", "line")
        .count()
    )
    counts = materialize(
        counted.filter(col("count") >= min_pages).withColumn("site", struct("name"))
    )
    totals = counts.filter(col("line") == blank).select(
        "site", col("count").alias("pages")
    )
    shared = join_lookup(counts.filter(col("line") != blank), totals, ["site"])
    frequent = shared.filter(col("count") / col("pages") > max_ratio)
    return frequent.groupBy("site").agg(
        sort_array(collect_list("line")).alias("boilerplate")
    )


def _sorted_array_contains(ascending: Column, value: Column) -> Column:
    """Binary search, since a site of a few very long pages can have very many boilerplate lines."""

    def advance(at: Column, power: Column) -> Column:
        further = at + call_function("shiftleft", lit(1), power)
        return when(get(ascending, further) <= value, further).otherwise(at)

    powers = sequence(ceil(log2(F.size(ascending))).cast("int"), lit(0))
    return ascending.isNotNull() & (
        get(ascending, aggregate(powers, lit(0), advance)) == value
    )
