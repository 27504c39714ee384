"""Generate small random extracts with every data quality issue the sources allow.

The malformed codes, barcodes and names are synthetic. Timestamps are drawn from a small set so that ties are
common, and fall on business-day, daylight saving time, calendar and reporting-period boundaries.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests import chain

EDGE_CASE_TIMESTAMPS = [
    datetime.fromisoformat(f"2026-{timestamp}Z")
    for timestamp in (
        "03-31T13:00",
        "04-01T00:00",
        "04-04T15:30",
        "04-04T16:00",
        "04-23T08:00",
        "04-23T14:00",
        "04-24T00:00",
        "04-27T00:00",
        "04-27T08:00",
        "04-30T07:57",
    )
]
EXTREME_TIMESTAMPS = [
    datetime.fromisoformat(f"{timestamp}Z")
    for timestamp in (
        "1969-12-31T23:59:59.5",
        "2019-12-31T12:59:59.999999",
        "2019-12-31T13:00",
        "2026-03-08T02:30",
        "2035-12-31T12:59:59.999999",
        "2035-12-31T13:00",
    )
]
ITEMS = [f"P{number:03d}" for number in range(1, 10)]
NAMES = [
    'Say "AL", twice',
    " padded ",
    "line\nbreak",
    "two\r\nbreaks\r",
    "a\\b\\",
    "",
    "Größe 猫 🐾",
    "null",
    "#1",
]
BARCODES = [
    "4006381333931",
    "4006381333932",
    "4006381333931\n",
    " 400638133393",
    "４００６３８１３３３９３１",
    "",
    None,
]


class _DirtyDataGenerator(Random):
    def moment(self):
        return self.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            microseconds=self.choice([-1, 0, 0, 1, 179_400_000, 3_600_500_000])
        )

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def clock(self):
        return self.mostly(self.moment(), None, *EXTREME_TIMESTAMPS)

    def item(self):
        return self.mostly(
            self.choice(["P001"] * 4 + ITEMS),
            "p001",
            "P001 ",
            "P404",
            "Pé🐾",
            "",
            "P\n1",
            None,
        )

    def store(self, prefix):
        return self.mostly(
            prefix + self.choice("AAAABBCCDEF"), "A", f"{prefix}A ", None
        )

    def quantity(self):
        return self.mostly(self.randint(1, 4), 0, -2, None, 1000)

    def feed(self, records, *key):
        """Return the records shuffled, adding exact duplicates and re-sent keys whose values may differ."""
        variants = [
            self.choice(records) | {column: record[column] for column in key}
            for record in self.sample(records, 12)
        ]
        distinct = list(
            {
                (*(row[column] for column in key), row["captured_at"]): row
                for row in records + variants
            }.values()
        )
        return self.sample(distinct + distinct[:8], len(distinct) + 8)


def _build_store_code_mappings():
    """Build mappings where D has no STORE code, E no ONLINE code or location, F maps to ONLINE and A has extra codes."""
    mappings = [
        *chain.make_store_rows("A", store_code="S21"),
        *chain.make_store_rows("B"),
        *chain.make_store_rows("C"),
    ]
    mappings += [
        row
        for letter in "DE"
        for row in chain.make_store_rows(letter, chain.LATITUDES["B"])
    ]
    mappings += chain.make_store_rows("F", Decimal("33.80"), store_code="ONLINE")
    unapproved_overrides = {
        "0D": {"store_code": None, "postcode": None},
        "CP-E": {"store_code": None, "latitude": None},
    }
    extra_mappings = [
        mappings[0] | {"source_code": "100", "site_name": "Annex"},
        mappings[2] | {"source_code": "CP-A2"},
    ]
    return [
        row | unapproved_overrides.get(row["source_code"], {}) for row in mappings
    ] + extra_mappings


def _generate_catalogue_rows(rng):
    changes = {
        (item_no, changed_at): chain.product(
            item_no, price=rng.choice(["9.99", "9.99", "0.00", "-1.50"])
        )
        | {
            "changed_at": changed_at,
            "description": rng.mostly(name, "Renamed"),
            "barcode": rng.choice(BARCODES),
        }
        | {
            "category": rng.mostly("Food", "food", ""),
            "units_per_carton": rng.mostly(3, 0, -1, None),
        }
        | {
            "supplier_id": rng.mostly("SUP-01", "sup-1", None),
            "gtin14": rng.mostly("0" * 14, "12", None),
        }
        for item_no, name in zip([*ITEMS, "Pé🐾"], [*NAMES, "Paw"], strict=True)
        for changed_at in [chain.at(-2000), rng.moment(), rng.moment(), rng.moment()]
    }
    return [*changes.values(), *list(changes.values())[:5]]


def _generate_feed_tables(rng):
    till_lines = [
        {
            "sale_no": sale_no,
            "line_no": line_no,
            "store_no": rng.mostly(store, "0B"),
            "item_no": rng.item(),
        }
        | {
            "quantity": rng.quantity(),
            "sold_at": rng.clock(),
            "captured_at": rng.moment(),
        }
        for sale_no, store in enumerate(rng.store("0") for _ in range(150))
        for line_no in range(1, rng.mostly(rng.randint(2, 4), 13))
    ]
    dockets = [
        {
            "delivery_no": delivery_no,
            "location_code": rng.store("DOCK-"),
            "supplier_id": f"SUP-0{delivery_no % 2}",
        }
        | {
            "supplier_name": rng.mostly("Acme", None),
            "supplier_order_no": f"PO line {delivery_no // 2}",
        }
        | {
            "item_nos": rng.mostly([rng.item() for _ in range(3)], None, [], ["P001"]),
            "captured_at": rng.moment(),
        }
        | {
            "cartons": rng.mostly(
                [rng.mostly(2, 0, -1, None) for _ in range(3)], None, []
            )
        }
        | {
            "delivered_at_utc": (delivered_at := rng.clock())
            and delivered_at.replace(tzinfo=None)
        }
        for delivery_no in range(120)
    ]
    status_sequences = [
        ["held", "collected"],
        ["held", "cancelled"],
        ["held", "in_transit", "arrived", "collected", "cancelled"],
    ]
    order_lines = [
        {
            "reservation_no": order * 3 + line_no,
            "web_order_ref": str(order),
            "web_line_no": line_no,
        }
        | {
            "store_no": rng.choice([pickup, rng.store("0")]),
            "pickup_store_no": pickup,
            "item_no": rng.item(),
        }
        for order, pickup in enumerate(rng.store("0") for _ in range(90))
        for line_no in range(1, rng.randint(2, 3))
    ]
    reservation_changes = [
        line
        | rng.mostly(
            {},
            {"item_no": rng.item()},
            {"pickup_store_no": rng.store("0")},
            {"reservation_no": 0},
        )
        | {
            "status": rng.mostly(status, "HELD", "arrived"),
            "quantity": rng.quantity(),
            "captured_at": rng.moment(),
        }
        | {
            "reserved_at": rng.clock(),
            "dispatched_at": rng.clock(),
            "cancel_reason": rng.mostly(None, "Why\nnot"),
        }
        | {
            "arrived_at": rng.choice([None, rng.clock(), rng.clock()]),
            "closed_at": rng.mostly(rng.clock(), None),
        }
        for line in order_lines
        for status in rng.choice(status_sequences)[: rng.choice([1, 1, 2, 3, 5])]
    ]
    checkout_items = [
        {
            "attempt_no": attempt,
            "basket_id": rng.mostly(attempt // 3, 999),
            "pickup_cp_code": rng.store("CP-"),
        }
        | {
            "attempted_at": rng.clock(),
            "outcome": rng.choice(["paid", "blocked", "blocked", None]),
        }
        | {
            "order_no": rng.choice([None, attempt + 30]),
            "item_no": rng.item() or "",
            "quantity": rng.quantity(),
        }
        | {
            "item_result": rng.mostly(
                rng.choice(["available", "unavailable"]), None, "Unavailable"
            )
        }
        | {"website_qty_shown": rng.quantity(), "captured_at": rng.moment()}
        for attempt in [*range(80), *range(80)]
    ]
    return {
        "till_lines": rng.feed(till_lines, "sale_no", "line_no"),
        "delivery_dockets": rng.feed(dockets, "supplier_id", "supplier_order_no"),
        "reservation_changes": rng.feed(
            reservation_changes, "web_order_ref", "web_line_no", "status"
        ),
        "checkout_items": rng.feed(checkout_items, "attempt_no", "item_no"),
    }


def _generate_pending_requests(rng):
    cancellations = [
        chain.cancellation(
            request_no,
            rng.mostly(rng.randint(1, 70), None, " 3"),
            0,
            rng.choice(["Too late", "", None]),
        )
        | {"requested_at": rng.moment()}
        for request_no in range(120)
    ]
    choices = [
        chain.choice(basket_id, rng.choice([*"AABBCDEFa", None, None]), hours)
        for basket_id in range(10, 125)
        for hours in rng.sample(range(6), rng.randint(1, 2))
    ]
    return {
        "cancellation_requests": cancellations + cancellations[:9],
        "pickup_choices": choices + choices[:9],
    }


def generate_messy_tables(seed):
    """Generate rows for every source table, keyed by table name."""
    rng = _DirtyDataGenerator(seed)

    def generate_bag_edits():
        entries = [
            {"item_no": rng.item(), "quantity": rng.quantity()}
            for _ in range(rng.randint(1, 5))
        ]
        return rng.mostly([rng.mostly(entry, None) for entry in entries], None, [])

    sync_lines = [
        chain.make_sync_line(sync_no, item_no, rng.randint(0, 3), rng.randint(0, 3))
        for sync_no in range(1, 17)
        for item_no in rng.sample(ITEMS, 6)
    ]
    return _generate_feed_tables(rng) | {
        "store_codes": _build_store_code_mappings(),
        "product_changes": _generate_catalogue_rows(rng),
        "item_list": [
            chain.listed(item, rng.choice([-2000, -2000, 50, 168]))
            for item in [*ITEMS[:8], "P404", "Pé🐾"]
        ],
        "web_products": [
            chain.make_web_item(item_no, rng.randint(0, 5))
            for item_no in [*ITEMS[:6], "P009", "P404"]
        ],
        "store_stock": [
            chain.shelf(
                store, item_no, rng.mostly(rng.randint(0, 7), -3), rng.randint(0, 1)
            )
            for store in "ABCDEFG"
            for item_no in ["P001", *rng.sample(ITEMS[1:], 5)]
        ],
        "baskets": [
            chain.make_basket(
                basket_id,
                rng.choice("ABC"),
                {},
                bag_edits=generate_bag_edits(),
                created_at=rng.moment(),
            )
            | {"status": rng.mostly("open", "checked_out", "Open")}
            for basket_id in range(120)
        ],
        "sync_runs": [
            {
                "sync_no": sync_no,
                "run_at": min(rng.moment(), EDGE_CASE_TIMESTAMPS[-2]),
                "status": rng.mostly("done", "running"),
            }
            | {"triggered_by": rng.choice(["scheduled", "scheduled", "manual"])}
            for sync_no in range(1, 16)
        ],
        "sync_lines": sync_lines + sync_lines[:7],
        **_generate_pending_requests(rng),
    }
