"""Master data and source record factories for a synthetic three-store retail chain.

Stores A, B and C lie in that order along a line, with B close to A. Item P003 is in the catalogue but not in
`item_list`.
"""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockloom.orders.lifecycle import STATUS_TIMESTAMP_COLUMNS
from stockloom.sources.schemas import SOURCE_SCHEMAS

LATITUDES = {"A": Decimal("-33.80"), "B": Decimal("-33.85"), "C": Decimal("-34.20")}
LONGITUDE = Decimal("151.00")


def at(hours):
    """Return the timestamp `hours` hours after Monday 2026-04-20 00:00 UTC."""
    return datetime(2026, 4, 20, tzinfo=UTC) + timedelta(hours=hours)


def make_store_rows(store, latitude=None, store_code=None):
    """Build a store's code mappings for the three source systems, e.g. `0A`, `DOCK-A` and `CP-A` to `SA`."""
    common_fields = {
        "store_code": store_code or f"S{store}",
        "store_no": f"0{store}",
        "site_name": f"Store {store}",
    }
    coordinates = {"latitude": latitude or LATITUDES[store], "longitude": LONGITUDE}
    return [
        common_fields
        | {
            "source_system": "STORE",
            "source_code": f"0{store}",
            "suburb": store,
            "postcode": "2000",
        },
        common_fields | {"source_system": "SUPPLY", "source_code": f"DOCK-{store}"},
        common_fields
        | {"source_system": "ONLINE", "source_code": f"CP-{store}"}
        | coordinates,
    ]


def product(item_no, hours=-2000, price="10.00", **changes):
    row = {
        "item_no": item_no,
        "changed_at": at(hours),
        "description": f"Item {item_no}",
        "category": "Food",
    }
    return (
        row
        | {
            "shelf_price": Decimal(price),
            "supplier_id": "SUP-01",
            "units_per_carton": 4,
        }
        | changes
    )


def listed(item_no, hours=-2000):
    return {"item_no": item_no, "added_by": "steward", "added_at": at(hours)}


def sale(sale_no, store, item_no, quantity, hours, line_no=1, **changes):
    row = {
        "sale_no": sale_no,
        "line_no": line_no,
        "store_no": f"0{store}",
        "item_no": item_no,
        "quantity": quantity,
    }
    return row | {"sold_at": at(hours), "captured_at": at(hours)} | changes


def make_docket(number, store, lines, hours, **changes):
    row = {
        "delivery_no": number,
        "location_code": f"DOCK-{store}",
        "supplier_order_no": f"PO-{number}",
    }
    row |= {
        "supplier_id": "SUP-01",
        "supplier_name": "Acme",
        "item_nos": list(lines),
        "cartons": list(lines.values()),
    }
    return (
        row
        | {"delivered_at_utc": at(hours).replace(tzinfo=None), "captured_at": at(hours)}
        | changes
    )


def make_order_line(
    order_no, source_store, pickup_store, item_no, quantity, line_no=1, **status_hours
):
    """Build the change records for an order line, one per status transition in `status_hours`."""
    row = {
        "reservation_no": order_no * 10 + line_no,
        "web_order_ref": str(order_no),
        "web_line_no": line_no,
    }
    row |= {
        "store_no": f"0{source_store}",
        "pickup_store_no": f"0{pickup_store}",
        "item_no": item_no,
        "quantity": quantity,
    }
    records = []
    for status, hours in status_hours.items():
        row = row | {
            "status": status,
            STATUS_TIMESTAMP_COLUMNS[status]: at(hours),
            "captured_at": at(hours),
        }
        records.append(
            row | {"cancel_reason": "Changed mind" if status == "cancelled" else None}
        )
    return records


def make_stock_check(attempt_no, store, item_no, quantity, hours, **changes):
    row = {
        "attempt_no": attempt_no,
        "basket_id": attempt_no,
        "pickup_cp_code": f"CP-{store}",
        "item_no": item_no,
    }
    row |= {"quantity": quantity, "outcome": "blocked", "item_result": "unavailable"}
    return row | {"attempted_at": at(hours), "captured_at": at(hours)} | changes


def make_basket(basket_id, nearest_store, lines, **changes):
    row = {
        "basket_id": basket_id,
        "customer_postcode": "2000",
        "latitude": LATITUDES[nearest_store],
        "longitude": LONGITUDE,
    }
    edits = [
        {"item_no": item_no, "quantity": quantity}
        for item_no, quantity in lines.items()
    ]
    return (
        row
        | {"status": "open", "created_at": at(basket_id), "bag_edits": edits}
        | changes
    )


def shelf(store, item_no, units, reserved=0):
    row = {"store_no": f"0{store}", "item_no": item_no, "in_store_quantity": units}
    return row | {"reserved_quantity": reserved, "updated_at": at(0)}


def make_web_item(item_no, quantity):
    return {
        "item_no": item_no,
        "title": item_no,
        "web_price": Decimal("10.00"),
        "available_quantity": quantity,
    }


def make_sync_run(sync_no, hours, **changes):
    return {
        "sync_no": sync_no,
        "run_at": at(hours),
        "triggered_by": "manual",
        "status": "done",
    } | changes


def make_sync_line(sync_no, item_no, before_qty, after_qty):
    return {
        "sync_no": sync_no,
        "item_no": item_no,
        "before_qty": before_qty,
        "after_qty": after_qty,
    }


def cancellation(request_no, order_no, hours, reason="Changed mind"):
    row = {"request_no": request_no, "web_order_ref": order_no and str(order_no)}
    return row | {"reason": reason, "requested_at": at(hours)}


def choice(basket_id, store, hours):
    return {
        "basket_id": basket_id,
        "cp_code": store and f"CP-{store}",
        "chosen_at": at(hours),
    }


MASTER_DATA = {
    "store_codes": [row for store in LATITUDES for row in make_store_rows(store)],
    "product_changes": [
        product("P001"),
        product("P002", price="2.50"),
        product("P003"),
    ],
    "item_list": [listed("P001"), listed("P002")],
}


def write_table(path, table, records):
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_extracts(folder, **tables):
    """Write all source tables as Parquet. Tables not provided default to `MASTER_DATA` or are left empty."""
    for table in SOURCE_SCHEMAS:
        write_table(
            folder / f"{table}.parquet",
            table,
            tables.get(table, MASTER_DATA.get(table, [])),
        )
    return str(folder)
