"""Quality checks for input file deliveries and their rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    least,
    regexp_extract,
    row_number,
    zeroifnull,
)

from ledgerflow.functions.money import share
from ledgerflow.functions.times import to_day
from ledgerflow.operators.conform import conform_lines, rejected
from ledgerflow.operators.skew import join_lookup
from ledgerflow.schema import Feed
from ledgerflow.scratch import materialize

_DELIVERY_KEY = ["file_name", "received_at"]
_FILE_DATE_PATTERN = r"_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"


def audit_deliveries(lines: DataFrame) -> DataFrame:
    """Report each file delivery's delay and the lines added or removed since the previous delivery.

    A file is due the day after the date in its name. Lines are compared as multisets, and only for
    files that were delivered more than once.
    """
    file_window = Window.partitionBy("file_name").orderBy("received_at")
    deliveries = materialize(
        lines.groupBy(*_DELIVERY_KEY)
        .agg(count("*").alias("line_count"))
        .withColumns(
            {
                "delivery_number": row_number().over(file_window),
                "previous_at": lag("received_at").over(file_window),
                "previous_count": lag("line_count", default=0).over(file_window),
            }
        )
    )
    redelivered = join_lookup(
        lines,
        deliveries.filter(col("delivery_number") == 2),
        ["file_name"],
        "left_semi",
    )
    common_count = zeroifnull("common_lines")
    file_date = regexp_extract("file_name", _FILE_DATE_PATTERN, 1).try_cast("date")
    return deliveries.join(
        _count_common_lines(redelivered), [*_DELIVERY_KEY, "previous_at"], "left"
    ).select(
        *_DELIVERY_KEY,
        "delivery_number",
        "line_count",
        (datediff(to_day("received_at"), file_date) - 1).alias("days_late"),
        (col("line_count") - common_count).alias("added_lines"),
        (col("previous_count") - common_count).alias("removed_lines"),
    )


def _count_common_lines(lines: DataFrame) -> DataFrame:
    """Count the lines in each delivery that last appeared in the delivery received at ``previous_at``.

    Identical lines are pre-aggregated, so each window partition has at most one row per file delivery.
    """
    line_window = Window.partitionBy("file_name", "line").orderBy("received_at")
    line_counts = lines.groupBy(*_DELIVERY_KEY, "line").count()
    with_previous = line_counts.withColumns(
        {
            "previous_at": lag("received_at").over(line_window),
            "previous_copies": lag("count").over(line_window),
        }
    )
    common_count = F.sum(least("count", "previous_copies"))
    return with_previous.groupBy(*_DELIVERY_KEY, "previous_at").agg(
        common_count.alias("common_lines")
    )


def summarize_rejects(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count rejected lines by file, reason and column, with their share of the file and an example line ID.

    The reject table lists individual lines. This summary distinguishes isolated bad records from
    systematic errors that the file's producer must fix.
    """
    outcome_counts = (
        conform_lines(lines.withColumnRenamed("line", "raw_line"), feed.fields)
        .groupBy("file_name", "reason", "column_name")
        .agg(
            count("*").alias("rejected_lines"), F.min("line_id").alias("first_line_id")
        )
    )
    total_lines = F.sum("rejected_lines").over(Window.partitionBy("file_name"))
    return rejected(
        outcome_counts.withColumn(
            "share_of_file", share(col("rejected_lines"), total_lines)
        )
    )
