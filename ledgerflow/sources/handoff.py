"""Hand-off files: headerless, semicolon-separated UTF-8 with one record per line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    from_json,
    left,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    to_json,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from ledgerflow.days import EVERY_DAY, DayRange, Days
from ledgerflow.functions.delimited import format_line, has_line_break
from ledgerflow.schema import Feed, FileLayout
from ledgerflow.sources.folder import Folder, ManagedFolder
from ledgerflow.sources.table import Watch

# A delivery written as part files is a folder whose name contains the hex-encoded original file name.
_DELIVERY_FOLDER_PATTERN = r"/delivery=[0-9]+-([0-9A-F]*)/[^/]*\z"
# Longer names don't fit in a folder name, so they are replaced by a digest and stored in a lookup table.
_MAX_NAME_BYTES = 100
_LONG_NAMES_PATH = "_long_names/names"
# Readers drop a byte-order mark at the start of a file, so a restored line that begins with one is escaped.
_BYTE_ORDER_MARK, _ESCAPE = "\ufeff", "\x1b"


class FeedExport:
    """The exported files of one feed, partitioned as ``<root>/<feed>/day=<day>``.

    Rows containing line breaks don't fit on one line and are quarantined as JSON in ``<root>/<feed>_set_aside``.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed) -> None:
        self.spark, self.feed = spark, feed
        self._root = Folder(spark, root)
        self._set_aside = f"{feed.name}_set_aside"

    def folders(self, days: Days = EVERY_DAY) -> list[str]:
        """List the partition folders that contain data for ``days``."""
        return [
            f"{self._root.path}/{name}"
            for name in _day_names(self._root, self.feed.name, days)
        ]

    def lines(self, days: Days = EVERY_DAY) -> DataFrame:
        """Return the ``day`` and ``line`` of every record exported for ``days``."""
        return self._read(self.feed.name, days)

    def set_aside(self, days: Days = EVERY_DAY) -> DataFrame:
        """Return the ``day`` and ``line`` of quarantined rows, with line breaks preserved."""
        return self._read(self._set_aside, days).withColumn(
            "line", from_json("line", "array<string>")[0]
        )

    def write(
        self,
        df: DataFrame,
        days: DayRange,
        regroup: bool = True,
        observer: Watch | None = None,
    ) -> None:
        """Export the source rows for ``days`` in one pass, overwriting only those partitions.

        Files are written to a temporary folder, then swapped in one partition at a time. A day that no longer
        has rows ends up with no folder. Old files exported by this application are deleted; any others are
        archived under ``<root>/_replaced``, which loads ignore. If interrupted, rerun the export for the same days.
        """
        source = self.feed.source
        line = format_line(df.schema)
        is_multiline = has_line_break(
            concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
        )
        export_df = df.filter(days.covers(source.time_column)).select(
            when(is_multiline, self._set_aside)
            .otherwise(self.feed.name)
            .alias("output"),
            source.day,
            when(is_multiline, to_json(array(line))).otherwise(line).alias("line"),
        )
        if self.feed.staging.layout is FileLayout.SINGLE_FILE:
            export_df = export_df.repartition(
                self.spark.sparkContext.defaultParallelism, "day"
            )
        elif regroup:
            export_df = export_df.hint("rebalance", "day")

        temp = ManagedFolder(self.spark, self._root.path, "_draft-")
        try:
            (observer(export_df) if observer else export_df).write.mode(
                "append"
            ).partitionBy("output", "day").text(temp.path)
            for output in (self.feed.name, self._set_aside):
                self._exchange(temp, output, days)
        finally:
            temp.remove()

    def _exchange(self, temp: ManagedFolder, output: str, days: DayRange) -> None:
        for name in _day_names(self._root, output, days):
            ManagedFolder.retire(self._root, name)
        for name in _day_names(temp, f"output={output}", days):
            temp.hand_over(name, self._root, name.removeprefix("output="))

    def _read(self, output: str, days: Days) -> DataFrame:
        folders = [
            f"{self._root.path}/{name}" for name in _day_names(self._root, output, days)
        ]
        if not folders:
            return self.spark.sql(
                "SELECT NULL::date AS day, NULL::string AS line LIMIT 0"
            )
        reader = self.spark.read.schema("line string, day date").option(
            "basePath", f"{self._root.path}/{output}"
        )
        return reader.text(folders).select("day", "line")


def _day_names(root: Folder, output: str, days: Days) -> list[str]:
    names = (name for name in sorted(root.names(output)) if name.startswith("day="))
    return [
        f"{output}/{name}"
        for name in names
        if date.fromisoformat(name.removeprefix("day=")) in days
    ]


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all files under ``path`` into ``file_name`` and ``raw_line`` columns, as a batch or a stream."""
    metadata = col("_metadata")
    line = col("value")
    is_restored = metadata.file_path.rlike(_DELIVERY_FOLDER_PATTERN)
    original_name = unhex(
        regexp_extract(metadata.file_path, _DELIVERY_FOLDER_PATTERN, 1)
    ).cast("string")
    file_name = url_decode(replace(metadata.file_name, lit("+"), lit("%2B")))
    return reader.text(path, recursiveFileLookup=True).select(
        when(is_restored, original_name).otherwise(file_name).alias("file_name"),
        when(line.startswith(_ESCAPE) & is_restored, substr(line, lit(2)))
        .otherwise(line)
        .alias("raw_line"),
    )


def with_long_names(lines: DataFrame, path: str) -> DataFrame:
    """Replace file name digests with the original long names in a batch of lines read from ``path``."""
    if not Folder(lines.sparkSession, path).exists(_LONG_NAMES_PATH):
        return lines
    name_lookup = lines.sparkSession.read.parquet(
        f"{path}/{_LONG_NAMES_PATH}"
    ).distinct()
    joined_df = lines.join(name_lookup, "file_name", "left")
    return joined_df.select(
        coalesce("long_name", "file_name").alias("file_name"), "raw_line"
    )


def restore_deliveries(archived_lines: DataFrame, path: str) -> None:
    """Restore archived lines to files for reloading, adding one folder per delivery.

    Large deliveries are split into several part files. All lines and file names round-trip unchanged.
    """
    name, line = col("file_name"), col("line")
    received_at = regexp_replace(col("received_at").cast("string"), "[^0-9]", "")
    escaped = when(
        left(line, lit(1)).isin(_BYTE_ORDER_MARK, _ESCAPE), concat(lit(_ESCAPE), line)
    )
    lines = archived_lines.withColumn(
        "delivery", concat_ws("-", received_at, F.hex(_shorten_name(name)))
    )
    is_long = _shorten_name(name) != name
    observation = Observation()
    rebalanced_df = lines.hint("rebalance", "delivery").observe(
        observation, count_if(is_long).alias("long")
    )
    sorted_df = rebalanced_df.sortWithinPartitions("delivery", "line_id")
    sorted_df.select("delivery", escaped.otherwise(line)).write.mode(
        "append"
    ).partitionBy("delivery").text(path)
    if observation.get["long"]:
        long_names = (
            archived_lines.filter(is_long)
            .select(_shorten_name(name), name)
            .toDF("file_name", "long_name")
        )
        long_names.distinct().write.parquet(f"{path}/{_LONG_NAMES_PATH}", "append")


def _shorten_name(name: Column) -> Column:
    return when(
        octet_length(name) > _MAX_NAME_BYTES, concat(lit("/"), md5(name))
    ).otherwise(name)
