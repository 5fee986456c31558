"""Audit stored tables against their declared constraints, which Parquet doesn't enforce.

The load jobs reject invalid rows. This audit finds those written by other means, such as a migration.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    zeroifnull,
)

from ledgerflow.functions.fields import cast_value, fault_of, parse_value
from ledgerflow.functions.predicates import any_null
from ledgerflow.schema import Field, TableSpec


def audit_constraints(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return one row per table with its ``row_count`` and constraint violation counts.

    ``null_rows`` counts rows with a null in a required column, ``misfit_rows`` those with a value that staging
    would have rejected or changed, and ``surplus_rows`` the duplicates beyond the first row per primary key.
    """
    return reduce(
        DataFrame.unionByName, (_audit_table(spec, df) for spec, df in tables.items())
    )


def _audit_table(spec: TableSpec, df: DataFrame) -> DataFrame:
    has_invalid_value = greatest(*map(_is_invalid_value, spec.fields))
    key_counts_df = df.groupBy(*spec.key).agg(
        count("*").alias("row_count"),
        count_if(any_null(spec.required)).alias("null_rows"),
        count_if(has_invalid_value).alias("misfit_rows"),
        (count("*") - 1 if spec.key else lit(0)).alias("surplus_rows"),
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name)
        for name in key_counts_df.drop(*spec.key).columns
    )
    return key_counts_df.agg(lit(spec.name).alias("table_name"), *totals)


def _is_invalid_value(field: Field) -> Column:
    value = col(field.name)
    parsed_value = (
        parse_value(field, nullif(value, lit("")))
        if field.dtype == "string"
        else cast_value(field, value)
    )
    return value.isNotNull() & (
        fault_of(field, value, parsed_value).isNotNull() | (parsed_value != value)
    )
