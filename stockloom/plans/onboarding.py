"""Onboard new stores into an existing warehouse: apply a data steward's code approvals and backfill their history."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, isnull, lit, row_number, when

from stockloom.functions.amounts import zero_if_null
from stockloom.quality.reconciliation import reconcile_stock
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import STOCK_KEY
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import TableSet
from stockloom.warehouse import balances, load
from stockloom.warehouse.dimensions import upsert_stores
from stockloom.warehouse.state import StoredWarehouse

REJECTED_APPROVALS = "refused_store_codes"

SOURCE_CODE_KEY = ["source_system", "source_code"]


def validate_approvals(store_codes: DataFrame, approvals: DataFrame) -> DataFrame:
    """Return each approval (`source_system`, `source_code`, `store_code`) with a `refusal` reason, null if valid.

    Warehouse codes are unique per source system. If several approvals target one, the lowest source code is accepted.
    """
    target_key = ["source_system", "store_code"]
    requested = approvals.select(*SOURCE_CODE_KEY, "store_code").dropna().distinct()
    known_codes = store_codes.selectExpr(
        *SOURCE_CODE_KEY, "store_code IS NULL AS is_waiting"
    )
    used_codes = store_codes.selectExpr(*target_key, "true AS is_in_use").distinct()
    rejection_reason = (
        when(isnull("is_waiting"), "unknown_code")
        .when(~col("is_waiting"), "already_approved")
        .when(
            count("*").over(Window.partitionBy(*SOURCE_CODE_KEY)) > 1,
            "conflicting_approvals",
        )
        .when(col("is_in_use"), "store_code_in_use")
    )
    validated = (
        requested.join(known_codes, SOURCE_CODE_KEY, "left")
        .join(used_codes, target_key, "left")
        .withColumn("refusal", rejection_reason)
    )
    is_duplicate_target = (
        row_number().over(
            Window.partitionBy(*target_key, "refusal").orderBy("source_code")
        )
        > 1
    )
    rejection_reason = coalesce(
        "refusal", when(is_duplicate_target, "store_code_in_use")
    )
    return validated.select(
        *SOURCE_CODE_KEY, "store_code", rejection_reason.alias("refusal")
    )


def onboard_stores(
    tables: TableSet,
    sources: Extracts,
    approvals: DataFrame,
    approved_by: str,
    approved_at: datetime,
) -> DataFrame:
    """Approve store codes in a loaded warehouse, backfill their pending records and update balances in one commit.

    Returns each store/item pair with its backfilled event count and its reconciliation status before and after.
    """
    warehouse_before = StoredWarehouse(tables, sources)
    previous_watermark = load.last_event_id(tables)
    previous_statuses = reconcile_stock(warehouse_before).select(
        *STOCK_KEY, col("status").alias("previous_status")
    )

    audit_cols = {"approved_by": lit(approved_by), "approved_at": lit(approved_at)}
    validated = materialize(
        validate_approvals(
            warehouse_before.sources["store_codes"], approvals
        ).withColumns(audit_cols)
    )
    tables.append(
        load.APPROVED_CODES, validated.where("refusal IS NULL").drop("refusal")
    )
    tables.replace(REJECTED_APPROVALS, validated.where("refusal IS NOT NULL"))
    warehouse_after = StoredWarehouse(tables, sources)
    upsert_stores(tables, warehouse_after.sources)
    load.load_pending_records(
        tables, warehouse_after.sources, "new stores", starts_at=approved_at
    )
    balances.apply_events(tables, warehouse_after.events)
    tables.commit()

    new_events = warehouse_after.events.where(col("event_id") > previous_watermark)
    backfill_counts = new_events.groupBy(
        "store_code", col("product_code").alias("item_no")
    ).count()
    return (
        reconcile_stock(warehouse_after)
        .join(previous_statuses, STOCK_KEY)
        .join(backfill_counts, ["store_code", "item_no"], "left")
        .select(
            *STOCK_KEY,
            "store_code",
            zero_if_null("count").alias("released_events"),
            "warehouse_in_store",
            "warehouse_reserved",
            "previous_status",
            "status",
        )
    )
