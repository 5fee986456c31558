"""Allowing and blocking pages by URL, without joining the pages to the lists. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from ledgerflow.llm.cascade import build_cascade
from ledgerflow.llm.columns import BROADCAST_BYTES, nest_row, unnest_row

ALLOW, BLOCK = "allow", "block"
_DOMAIN = "domain"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What follows the first "://": the host, and then the path.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return _ascii_lower(coalesce(regexp_extract(url, _URL_PATTERN, 1), lit("")))


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the ``rule`` that decides it, if any, and a ``verdict``.

    ``rules`` have a ``host``, a ``path`` and a ``verdict``, ``allow`` or ``block``. A rule fits its
    host and all subdomains where the URL's path starts with its own. The longest rule wins, then
    the one with the longer host, and then ``block``. Without a rule, a URL is blocked if its host is
    a ``domain`` of ``blocked_domains`` or lies under one, and is allowed otherwise.

    Each URL is expanded into the few entries that would fit it. These form the universe of one
    Bloom filter cascade of at most ``max_bytes``, which then says exactly which of them are listed.
    Pages are never shuffled, so a hot host costs nothing extra.

    A null URL, or one without ``://``, has an empty host and path and is allowed. List entries with
    a null, an empty host or another verdict are ignored. Repeated rows and entries change nothing,
    URLs may have any length, any of the tables may be empty, and input columns with these four
    names are replaced.
    """
    decided = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "host", "path", col("verdict").alias("kind")
    )
    entries = decided.union(blocked_domains.select("domain", lit(""), lit(_DOMAIN)))
    entries = (
        entries.dropna()
        .filter(col("host") != "")
        .withColumn("host", _ascii_lower(col("host")))
    )

    url = col("url").cast("string")
    parsed = nest_row(pages, host=extract_host(url), path=extract_path(url)).withColumn(
        "fitting", _candidate_rule_keys(entries)
    )
    cascade = build_cascade(
        entries.select(_key(struct("host", "path", "kind")).alias("key")),
        parsed.select(explode(transform("fitting", _key)).alias("key")),
        max_bytes,
    )

    def ranked(entry: Column) -> Column:
        rule = concat(entry["host"], entry["path"])
        is_rule = entry["kind"] != _DOMAIN
        return struct(
            is_rule.alias("is_rule"),
            length(rule).alias("length"),
            length(entry["host"]).alias("host_length"),
            when(entry["kind"] == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
            when(is_rule, rule).alias("rule"),
        )

    listed = F.filter("fitting", lambda entry: cascade.contains(_key(entry)))
    return unnest_row(
        parsed.withColumn("winner", array_max(transform(listed, ranked))),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(ALLOW)),
    )


def _key(entry: Column) -> Column:
    return concat_ws("#", entry["kind"], entry["host"], entry["path"])


def _candidate_rule_keys(entries: DataFrame) -> Column:
    """For each shape of entry in use (its kind, host labels and path length), the one that fits a URL."""
    shape = struct(
        "kind",
        size(split("host", r"\.")).alias("labels"),
        length("path").alias("length"),
    )
    # A list of any size has few shapes: at most three times its deepest host times its longest path.
    described = entries.select(to_json(collect_set(shape))).first()[0]
    shapes = from_json(
        lit(described), "array<struct<kind string, labels int, length int>>"
    )
    return transform(
        shapes,
        lambda of: struct(
            call_function(
                "substring_index", col("host"), lit("."), -of["labels"]
            ).alias("host"),
            left("path", of["length"]).alias("path"),
            of["kind"].alias("kind"),
        ),
    )
