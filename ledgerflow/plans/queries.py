"""Sandboxed runs of the warehouse jobs against a directory of input tables.

Each function copies the tables its job modifies into a temporary warehouse, runs the job there
and returns the stored result. The input directory is never modified.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)

from ledgerflow.days import BUSINESS_DAYS, EVERY_DAY, DayRange
from ledgerflow.functions.money import CONVERTED_AMOUNT_TYPE
from ledgerflow.operators.ordered import assign_ids
from ledgerflow.plans import compaction, daily, detail, mart, retention, rollback
from ledgerflow.plans.catch_up import catch_up
from ledgerflow.plans.operation_state import (
    read_operation_state,
    update_operation_state,
)
from ledgerflow.plans.purge import purge_loaded
from ledgerflow.plans.repair import replay_rejects
from ledgerflow.schema import (
    CDM_GLOBAL_METRICS,
    CURRENCY_LINES,
    DDS_CURRENCIES,
    DDS_OPERATIONS,
    ERROR_FIELDS,
    PAYMENT_COLUMNS,
    PAYMENT_FEED,
    PAYMENT_KEY,
    PAYMENT_VALUES,
    RATE_FEED,
    SRC_TRANSACTIONS,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    OPERATIONS_WITH_LINEAGE,
    TRANSACTIONS_WITH_LINEAGE,
    TRANSACTION_LINES,
    TRANSACTION_REJECTS,
    WAREHOUSE_TABLES,
    Feed,
    TableSpec,
)
from ledgerflow.scratch import materialize, create_scratch_folder
from ledgerflow.sources.handoff import FeedExport, restore_deliveries
from ledgerflow.sources.keyed import insert_new
from ledgerflow.sources.warehouse import Warehouse, load, create_sandbox


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five tables, populate them from ``data_dir``, and return row counts per table and day."""
    warehouse = create_sandbox(spark, data_dir)
    warehouse.create({spec: load(spark, data_dir, spec) for spec in WAREHOUSE_TABLES})
    table_dfs = (
        warehouse[spec].read().select(lit(spec.name).alias("table_name"), spec.day)
        for spec in WAREHOUSE_TABLES
    )
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("table_name", "day")
        .agg(count("*").alias("row_count"))
    )


def filter_day(
    spark: SparkSession, data_dir: str, days: DayRange = BUSINESS_DAYS
) -> DataFrame:
    """Partition the staged payments by day and read back ``days``, pruning all other partitions."""
    return create_sandbox(spark, data_dir, STG_TRANSACTIONS)[STG_TRANSACTIONS].read(
        days
    )


def export_daily_files(
    spark: SparkSession, data_dir: str, days: DayRange = EVERY_DAY
) -> DataFrame:
    """Export source payments as hand-off files, and return each written line with its day."""
    export = FeedExport(spark, create_scratch_folder(spark, "export"), PAYMENT_FEED)
    export.write(load(spark, data_dir, SRC_TRANSACTIONS), days)
    return export.lines()


def assign_surrogate_ids(
    spark: SparkSession, data_dir: str, last_id: int = 0
) -> DataFrame:
    """Assign consecutive surrogate IDs to all staged payments in load order, starting after ``last_id``."""
    sort_columns = ["loaded_at", "transaction_dt", "operation_id", *PAYMENT_VALUES]
    return assign_ids(load(spark, data_dir, STG_TRANSACTIONS), sort_columns, last_id)


def cleanse_transactions(
    spark: SparkSession, data_dir: str, days: DayRange = EVERY_DAY
) -> DataFrame:
    """Load staged payments into the detail table and return the full table."""
    warehouse = create_sandbox(spark, data_dir, DDS_OPERATIONS)
    detail.load_operations(warehouse, load(spark, data_dir, STG_TRANSACTIONS), days)
    return warehouse[DDS_OPERATIONS].read()


def cleanse_rates(
    spark: SparkSession, data_dir: str, days: DayRange = EVERY_DAY
) -> DataFrame:
    """Load staged rates into the detail table and return the full table."""
    warehouse = create_sandbox(spark, data_dir, DDS_CURRENCIES)
    detail.load_rates(warehouse, load(spark, data_dir, STG_CURRENCIES), days)
    return warehouse[DDS_CURRENCIES].read()


def append_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and atomically append each staged day to the detail table, and return the violations per attempt."""
    warehouse = create_sandbox(spark, data_dir, DDS_OPERATIONS)
    return detail.load_validated_daily_batches(
        warehouse, load(spark, data_dir, STG_TRANSACTIONS)
    )


def apply_payment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resent payments into the detail table and return the full table with each row's ``change_kind``."""
    warehouse = create_sandbox(spark, data_dir, DDS_OPERATIONS)
    changes_df = detail.apply_corrections(
        warehouse, load(spark, data_dir, STG_TRANSACTIONS)
    )
    merged_df = warehouse[DDS_OPERATIONS].read().join(changes_df, PAYMENT_KEY, "left")
    return merged_df.fillna({"change_kind": "unchanged"}).select(
        *PAYMENT_COLUMNS, "change_kind"
    )


def operation_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state table from detail, merge the staged payments into it, and return it."""
    warehouse = create_sandbox(spark, data_dir, DDS_OPERATIONS)
    update_operation_state(warehouse)
    detail.load_operations(warehouse, load(spark, data_dir, STG_TRANSACTIONS))
    update_operation_state(warehouse)
    return read_operation_state(warehouse)


def refresh_mart(
    spark: SparkSession, data_dir: str, days: DayRange = BUSINESS_DAYS
) -> DataFrame:
    """Recompute the daily metrics, upsert them into the mart, and return the full mart."""
    warehouse = create_sandbox(spark, data_dir, CDM_GLOBAL_METRICS)
    mart.merge_metrics(
        warehouse,
        load(spark, data_dir, DDS_OPERATIONS),
        load(spark, data_dir, DDS_CURRENCIES),
        days,
    )
    return warehouse[CDM_GLOBAL_METRICS].read()


def reprocess_late_days(
    spark: SparkSession, data_dir: str, first_open_day: date = date(2023, 1, 1)
) -> DataFrame:
    """Load late-arriving payments and rates for closed days, and return the affected mart rows."""
    warehouse = create_sandbox(
        spark, data_dir, DDS_OPERATIONS, DDS_CURRENCIES, CDM_GLOBAL_METRICS
    )
    payments_df = load(spark, data_dir, STG_TRANSACTIONS)
    rates_df = load(spark, data_dir, STG_CURRENCIES)
    return mart.reprocess_late_days(
        warehouse, payments_df, rates_df, DayRange.before(first_open_day)
    )


def resume_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a catch-up run twice, resume it from stored state, and return daily control totals to verify recovery."""
    root = create_sandbox(spark, data_dir, *WAREHOUSE_TABLES).root
    for stop_after in ("operations recorded", "mart written", None):
        catch_up(Warehouse(spark, root), stop_after)
    return _compute_control_totals(Warehouse(spark, root))


def _compute_control_totals(warehouse: Warehouse) -> DataFrame:
    def aggregate_by_day(
        spec: TableSpec, count_alias: str, *sum_columns: str
    ) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in sum_columns)
        return (
            warehouse[spec]
            .read()
            .groupBy(spec.day)
            .agg(count("*").alias(count_alias), *sums)
        )

    totals_df = (
        aggregate_by_day(DDS_OPERATIONS, "operation_rows")
        .join(aggregate_by_day(DDS_CURRENCIES, "rate_rows"), "day", "full")
        .join(
            aggregate_by_day(
                CDM_GLOBAL_METRICS, "mart_rows", "amount_total", "cnt_transactions"
            ),
            "day",
            "full",
        )
    )
    return totals_df.fillna(0).withColumn(
        "amount_total", col("amount_total").cast(CONVERTED_AMOUNT_TYPE)
    )


def purge_loaded_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete staged payments that exactly match a detail row, and return the remaining rows."""
    warehouse = create_sandbox(spark, data_dir, STG_TRANSACTIONS)
    purge_loaded(warehouse, load(spark, data_dir, DDS_OPERATIONS))
    return warehouse[STG_TRANSACTIONS].read()


def compact_by_age(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 2, 1)
) -> DataFrame:
    """Compact the detail table into daily, monthly and yearly partitions, and return the stored result."""
    warehouse = create_sandbox(spark, data_dir, DDS_OPERATIONS)
    return compaction.compact_by_age(
        warehouse, DDS_OPERATIONS, compaction.AgeTiers(as_of)
    ).read()


def age_live_warehouse(
    spark: SparkSession,
    data_dir: str,
    first_as_of: date = date(2023, 1, 15),
    as_of: date = date(2023, 3, 1),
) -> DataFrame:
    """Compact the five tables by age in place, load and refresh them, compact again, and return totals per partition."""
    warehouse = create_sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    tiers = compaction.AgeTiers(as_of)
    compaction.compact_by_age_in_place(warehouse, compaction.AgeTiers(first_as_of))
    detail.load_detail(warehouse, EVERY_DAY)
    mart.refresh_mart(warehouse, BUSINESS_DAYS)
    compaction.compact_by_age_in_place(warehouse, tiers)

    period = regexp_extract(input_file_name(), "/day=([^/]*)/[^/]*$", 1).try_cast(
        "date"
    )
    totals_df = _compute_table_totals(
        {
            spec: warehouse[spec].read().withColumn("period", period)
            for spec in WAREHOUSE_TABLES
        },
        "period",
    )
    tier = when(col("period").isNotNull(), tiers.labels("period")["tier"])
    return totals_df.select(
        "table_name", tier.alias("tier"), "period", "row_count", "value_sum"
    )


def archive_expired_days(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2022, 11, 15),
    restore_day: date = date(2022, 10, 18),
) -> DataFrame:
    """Archive the days before ``cutoff``, restore ``restore_day``, and return totals per table, location and day."""
    warehouse = create_sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    archive = retention.Archive(spark, create_scratch_folder(spark, "archive"))
    retention.archive_days(warehouse, archive, DayRange.before(cutoff))
    retention.restore_days(warehouse, archive, {restore_day})

    def read_live_and_archived(spec: TableSpec) -> DataFrame:
        live_df = warehouse[spec].read()
        archived_df = archive.read(spec)
        combined_df = live_df.withColumn("place", lit("live")).union(
            archived_df.withColumn("place", lit("archive"))
        )
        return combined_df.withColumn("day", spec.day)

    return _compute_table_totals(
        {spec: read_live_and_archived(spec) for spec in WAREHOUSE_TABLES},
        "place",
        "day",
    )


def _compute_table_totals(tables: dict[TableSpec, DataFrame], *keys: str) -> DataFrame:
    """Return the row count and the sum of amounts or rates, grouped by table and ``keys``."""

    def select_values(spec: TableSpec) -> DataFrame:
        (value_column,) = {"amount", "currency_with_div", "amount_total"}.intersection(
            spec.columns
        )
        return tables[spec].select(
            lit(spec.name), *keys, col(value_column).cast(CONVERTED_AMOUNT_TYPE)
        )

    values_df = reduce(DataFrame.union, map(select_values, tables)).toDF(
        "table_name", *keys, "value"
    )
    value_sum = zeroifnull(F.sum("value")).cast(CONVERTED_AMOUNT_TYPE)
    return values_df.groupBy("table_name", *keys).agg(
        count("*").alias("row_count"), value_sum.alias("value_sum")
    )


def roll_back_loads(
    spark: SparkSession,
    data_dir: str,
    load_days: DayRange = DayRange(date(2023, 1, 14), date(2023, 1, 15)),
) -> DataFrame:
    """Load all staged payments, roll back the loads from ``load_days``, and return the mart before and after."""
    warehouse = create_sandbox(
        spark, data_dir, STG_TRANSACTIONS, DDS_OPERATIONS, DDS_CURRENCIES
    )
    detail.load_rates(warehouse, load(spark, data_dir, STG_CURRENCIES))
    staging = warehouse[STG_TRANSACTIONS]
    insert_new(
        warehouse[OPERATIONS_WITH_LINEAGE],
        staging.read(),
        rollback.earliest_payments,
        staging.days(),
    )
    mart.refresh_mart(warehouse, EVERY_DAY)

    key_columns = list(CDM_GLOBAL_METRICS.key)
    before_df = materialize(
        warehouse[CDM_GLOBAL_METRICS]
        .read()
        .select(*key_columns, "amount_total", "cnt_transactions")
    )
    rollback.withdraw_loads(warehouse, load_days.covers("loaded_at"))
    return before_df.toDF(*key_columns, "amount_before", "cnt_before").join(
        warehouse[CDM_GLOBAL_METRICS].read(), key_columns, "full"
    )
