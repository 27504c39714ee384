"""Reports on the corrections made by past website refreshes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, lag, when

from stockloom.functions.amounts import total
from stockloom.functions.clock import SECOND, micros_between
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup
from stockloom.operators.ordering import number_rows
from stockloom.settings import REFRESH_SECONDS
from stockloom.warehouse.refreshes import WEBSITE_MEASURE
from stockloom.warehouse.state import Warehouse
from stockloom.warehouse.validation import has_status

CADENCE_TOLERANCE = 6 * SECOND // 10


def refresh_history(
    warehouse: Warehouse, interval_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Summarize the discrepancies each refresh corrected and flag whether scheduled runs were on cadence."""
    discrepancy = col("before_qty") - col("after_qty")
    corrections = (
        warehouse.refresh_lines.where(has_status("loaded"))
        .groupBy("sync_no")
        .agg(
            count_if(discrepancy != 0).alias("website_numbers_corrected"),
            count_if(discrepancy > 0).alias("products_too_high"),
            count_if(discrepancy < 0).alias("products_too_low"),
            total(discrepancy, where=discrepancy > 0).alias("units_overstated"),
            total(-discrepancy, where=discrepancy < 0).alias("units_understated"),
        )
    )
    run_window = Window.orderBy("sync_id")
    elapsed_micros = micros_between(lag("run_at").over(run_window), "run_at")
    is_scheduled = col("triggered_by") == "scheduled"
    is_on_time = F.abs(elapsed_micros - interval_seconds * SECOND) <= CADENCE_TOLERANCE
    runs = warehouse.refresh_runs.select(
        "sync_id",
        "sync_no",
        "run_at",
        "triggered_by",
        "events_processed",
        (elapsed_micros / SECOND).alias("seconds_since_previous"),
        when(is_scheduled & lag(is_scheduled).over(run_window), is_on_time).alias(
            "on_cadence"
        ),
    )
    metric_columns = corrections.drop("sync_no").columns
    return (
        runs.join(corrections, "sync_no", "left")
        .fillna(0, metric_columns)
        .select(*runs.columns, *metric_columns)
    )


def changed_numbers(warehouse: Warehouse, sync_id: int | None = None) -> DataFrame:
    """Return the website and store quantities changed by a refresh (the latest by default), largest change first."""
    runs = warehouse.finished_refreshes.select("sync_no", "sync_id", "run_at")
    candidate_runs = (
        runs.orderBy(desc("sync_id"))
        if sync_id is None
        else runs.where(col("sync_id") == sync_id)
    )
    target_run = candidate_runs.select("sync_no").first()
    if target_run is None and sync_id is not None:
        raise ValueError(f"No refresh with sync_id {sync_id} is recorded")

    changes = warehouse.refresh_changes(target_run.sync_no if target_run else 0).where(
        "changed"
    )
    changes = changes.join(broadcast(candidate_runs.limit(1)), "sync_no")
    changes = changes.withColumn("difference", col("after_qty") - col("before_qty"))
    order_by = [
        col("measure") != WEBSITE_MEASURE,
        F.abs("difference").desc(),
        "product_code",
        "store_code",
        "measure",
    ]
    ranked_changes = number_rows(changes, order_by, "list_position").join(
        warehouse.products, "product_code"
    )
    return lookup(
        ranked_changes, warehouse.stores, ["store_code"], max_bytes=FIXED_TABLE_BYTES
    ).select(
        "sync_id",
        "run_at",
        "events_processed",
        "store_code",
        "store_name",
        "product_code",
        "product_name",
        "measure",
        "before_qty",
        "after_qty",
        "difference",
        "list_position",
    )
