"""Conform staged records to warehouse codes and assign each a load status.

An invalid record is rejected with the first matching reason. There is no trimming, fuzzy matching or imputation:
the record stays rejected until a data steward corrects the master data.
"""

from datetime import timedelta
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stockloom.functions.clock import business_date, start_of_business_day
from stockloom.functions.text import format_template, translate_code
from stockloom.operators.frames import merge_by_key
from stockloom.operators.joins import (
    FIXED_TABLE_BYTES,
    catalogue_broadcast_limit,
    fits_broadcast,
    lookup,
)
from stockloom.operators.parallel import run_concurrently
from stockloom.sources.extracts import Extracts
from stockloom.sources.scratch import materialize
from stockloom.warehouse.dimensions import FIRST_DATE, LAST_DATE, physical

UNKNOWN_ITEM_NOTE = "Unknown item {item_no}: not on the warehouse product list"
SKIP_NOTE = "The record moves no stock and is no blocked checkout"

CALENDAR_START = start_of_business_day(FIRST_DATE)
CALENDAR_END = start_of_business_day(LAST_DATE + timedelta(days=1))


class RejectionRule(NamedTuple):
    """A SQL predicate that rejects a record, and the message template shown to the data steward."""

    applies: str
    note: str


# Rules keyed by rejection reason, in evaluation order.
REJECTION_RULES = {
    "unknown_item": RejectionRule("is_listed IS NULL", UNKNOWN_ITEM_NOTE),
    "unmapped_store": RejectionRule(
        "store_code IS NULL",
        "{source_system} code {source_code} has no approved warehouse store",
    ),
    "item_not_in_dimension": RejectionRule(
        "is_product IS NULL",
        "Item {item_no} is listed but missing from the store catalogue",
    ),
    "store_not_in_dimension": RejectionRule(
        "is_store IS NULL", "Store {store_code} is not known to the store system"
    ),
    "unmapped_pickup": RejectionRule(
        "order_ref IS NOT NULL AND pickup_is_store IS NULL",
        "{source_system} pickup code {pickup_source_code} leads to no physical store",
    ),
    "bad_quantity": RejectionRule(
        "units IS NULL OR units < 1", "Quantity {units} is not a positive number"
    ),
    "missing_time": RejectionRule(
        "event_ts IS NULL", "The record does not say when it happened"
    ),
    "date_out_of_range": RejectionRule(
        f"event_ts < TIMESTAMP '{CALENDAR_START}' OR event_ts >= TIMESTAMP '{CALENDAR_END}'",
        "Business date {business_date} is outside the calendar",
    ),
}

# Rejection reasons that depend only on the record's item.
ITEM_REJECTION_REASONS = ("unknown_item", "item_not_in_dimension")


def _build_item_lookup(item_list: DataFrame, products: DataFrame) -> DataFrame:
    surrogate_key = {"product_key"}.intersection(products.columns)
    known_products = products.selectExpr(
        "product_code AS item_no", "true AS is_product", *surrogate_key
    )
    return merge_by_key(
        item_list.selectExpr("item_no", "true AS is_listed"),
        known_products,
        key=["item_no"],
    )


def _build_store_lookup(store_codes: DataFrame, stores: DataFrame) -> DataFrame:
    surrogate_key = {"store_key"}.intersection(stores.columns)
    known_stores = physical(stores).selectExpr(
        "store_code", "true AS is_store", *surrogate_key
    )
    return store_codes.select("source_system", "source_code", "store_code").join(
        known_stores, "store_code", "left"
    )


def validate(
    records: DataFrame,
    sources: Extracts,
    products: DataFrame,
    stores: DataFrame,
    reused: bool = False,
) -> DataFrame:
    """Add warehouse store codes, the business date, `load_status`, `reason` and `note` to staged records.

    Surrogate keys are included if the dimensions have them. If `reused` is set and the item lookup is too large to
    broadcast, the join result is materialized so the records are shuffled only once.
    """
    # Materialize the lookups so each evaluation of the result scans them instead of recomputing their plans.
    item_lookup, store_lookup = run_concurrently(
        sources.spark,
        lambda: materialize(_build_item_lookup(sources["item_list"], products)),
        lambda: materialize(_build_store_lookup(sources["store_codes"], stores)),
    )
    broadcast_limit = catalogue_broadcast_limit(sources.spark)
    enriched = lookup(
        records,
        item_lookup,
        ["item_no"],
        spread_by=["source_ref"],
        max_bytes=broadcast_limit,
    )
    if reused and not fits_broadcast(item_lookup, broadcast_limit):
        enriched = materialize(enriched, compact=True)
    return _apply_validation_rules(enriched, store_lookup)


def validate_for_totals(
    records: DataFrame, sources: Extracts, products: DataFrame, stores: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate records without the item rules, and return them along with the valid product codes.

    Jobs that aggregate by product complete validation by joining their totals to those codes. This avoids shuffling
    individual records for the item lookup, regardless of catalogue size.
    """
    is_rejected = " OR ".join(
        REJECTION_RULES[reason].applies for reason in ITEM_REJECTION_REASONS
    )
    valid_items = _build_item_lookup(sources["item_list"], products).where(
        f"NOT ({is_rejected})"
    )
    store_lookup = materialize(_build_store_lookup(sources["store_codes"], stores))
    validated = _apply_validation_rules(
        records.selectExpr("*", "true AS is_listed", "true AS is_product"), store_lookup
    )
    return validated, valid_items.selectExpr("item_no AS product_code")


def _apply_validation_rules(records: DataFrame, store_lookup: DataFrame) -> DataFrame:
    pickup_lookup = store_lookup.withColumnsRenamed(
        {
            name: f"pickup_{name}"
            for name in store_lookup.columns
            if name != "source_system"
        }
    )
    for lookup_df, code_column in (
        (store_lookup, "source_code"),
        (pickup_lookup, "pickup_source_code"),
    ):
        records = lookup(
            records,
            lookup_df,
            ["source_system", code_column],
            spread_by=["source_ref"],
            max_bytes=FIXED_TABLE_BYTES,
        )

    reason_cases = " ".join(
        f"WHEN {rule.applies} THEN '{reason}'"
        for reason, rule in REJECTION_RULES.items()
    )
    validated = records.selectExpr(
        "* EXCEPT (is_listed, is_product, is_store, pickup_is_store)",
        f"CASE WHEN event_type IS NULL THEN NULL {reason_cases} END AS reason",
        "CASE WHEN event_type IS NULL THEN 'skipped' WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END load_status",
    )
    return validated.withColumn("business_date", business_date("event_ts")).withColumn(
        "note", _validation_note()
    )


@cache
def _validation_note() -> Column:
    rejection_note = translate_code(
        "reason",
        {
            reason: format_template(rule.note)
            for reason, rule in REJECTION_RULES.items()
        },
    )
    return when(has_status("skipped"), SKIP_NOTE).otherwise(rejection_note)


def has_status(status: str) -> Column:
    """Return a predicate matching the given `load_status`: `loaded`, `rejected` or `skipped`."""
    return col("load_status") == status
