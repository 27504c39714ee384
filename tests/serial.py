"""Brute-force reference implementations of the order-dependent jobs, processing all records sequentially."""

from collections import Counter, defaultdict
from math import asin, cos, radians, sin, sqrt

import pyarrow.parquet as pq

from tests.support import run_sql_definition


def _haversine_distance_km(origin, destination):
    delta_lat, delta_lon = (
        radians(destination[axis] - origin[axis]) for axis in ("latitude", "longitude")
    )
    lon_term = (
        cos(radians(origin["latitude"]))
        * cos(radians(destination["latitude"]))
        * sin(delta_lon / 2) ** 2
    )
    return round(2 * 6371 * asin(sqrt(sin(delta_lat / 2) ** 2 + lon_term)), 2)


class ShopState:
    """Open baskets in processing order, collection points and stock levels, loaded from a directory of extracts."""

    def __init__(self, source_dir):
        def read_rows(name):
            return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()

        self.points = run_sql_definition("collection_points", source_dir)
        self.shelves = Counter(
            {
                (row["store_no"], row["item_no"]): row["in_store_quantity"]
                for row in read_rows("store_stock")
            }
        )
        self.bags = sorted(
            read_rows("baskets"),
            key=lambda basket: (basket["created_at"], basket["basket_id"]),
        )
        self.lines = defaultdict(dict)
        for line in run_sql_definition("open_bag_lines", source_dir):
            self.lines[line["basket_id"]][line["item_no"]] = line["quantity"]

    def nearest_first(self, origin):
        return sorted(
            self.points,
            key=lambda point: (
                point is not origin,
                _haversine_distance_km(origin, point),
                _get_collection_point_code(point),
            ),
        )

    def holds(self, point, item_no, quantity):
        return self.shelves[point["store_no"], item_no] >= quantity

    def source(self, pickup, item_no, quantity):
        return next(
            (
                point
                for point in self.nearest_first(pickup)
                if self.holds(point, item_no, quantity)
            ),
            None,
        )

    def take(self, point, item_no, quantity):
        self.shelves[point["store_no"], item_no] -= quantity
        return self.shelves[point["store_no"], item_no]


def _get_collection_point_code(point):
    return point and point["cp_code"]


def allocations(source_dir):
    state, decisions = ShopState(source_dir), []
    for basket in state.bags:
        pickup = next(iter(state.nearest_first(basket)), None)
        for line in state.lines[basket["basket_id"]].items():
            source = state.source(pickup, *line)
            remaining_stock = source and state.take(source, *line)
            decisions.append(
                (
                    basket["basket_id"],
                    *line,
                    _get_collection_point_code(pickup),
                    _get_collection_point_code(source),
                    remaining_stock,
                )
            )
    return sorted(decisions)


def _check_out(state, basket, points):
    lines = state.lines[basket["basket_id"]].items()
    in_stock_counts = [
        (sum(state.holds(point, *line) for line in lines), point) for point in points
    ]
    _, pickup = max(
        in_stock_counts, key=lambda candidate: candidate[0], default=(0, None)
    )
    sources = {line: state.source(pickup, *line) for line in lines}
    outcome = "paid" if all(sources.values()) else "blocked"
    for line, source in sources.items():
        if outcome == "paid":
            state.take(source, *line)
        yield basket["basket_id"], *line, _get_collection_point_code(
            pickup
        ), _get_collection_point_code(source), (
            "available" if source else "unavailable"
        ), outcome


def checkouts(source_dir):
    state = ShopState(source_dir)
    return sorted(
        decision
        for basket in state.bags
        for decision in _check_out(state, basket, state.nearest_first(basket))
    )


def chosen_checkouts(source_dir):
    state, decisions = ShopState(source_dir), []
    open_baskets = {
        basket["basket_id"]: basket
        for basket in state.bags
        if basket["status"] == "open"
    }
    choices = (
        pq.read_table(f"{source_dir}/pickup_choices.parquet")
        .sort_by("chosen_at")
        .to_pylist()
    )
    latest_choices = {
        choice["basket_id"]: (
            choice["chosen_at"],
            choice["basket_id"],
            choice["cp_code"],
        )
        for choice in choices
    }
    for _, basket_id, cp_code in sorted(latest_choices.values()):
        basket, lines = open_baskets.get(basket_id), state.lines[basket_id].items()
        offered_points = [
            point
            for point in state.points
            if _get_collection_point_code(point) == cp_code
            and any(state.holds(point, *line) for line in lines)
        ]
        if not (basket and lines) or cp_code is not None and not offered_points:
            rejection_reason = (
                "not_open" if not basket else "not_offered" if lines else "empty_bag"
            )
            decisions.append(
                (
                    basket_id,
                    None,
                    None,
                    cp_code,
                    None,
                    None,
                    None,
                    "refused",
                    rejection_reason,
                )
            )
        else:
            points = offered_points or state.nearest_first(basket)
            decisions += [
                (*line[:3], cp_code, *line[3:], None)
                for line in _check_out(state, basket, points)
            ]
    return sorted(decisions)


def refused_receipts(source_dir):
    events_by_document = defaultdict(list)
    for event in sorted(
        run_sql_definition("load_stock_events", source_dir),
        key=lambda event: event["event_id"],
    ):
        document_ref = (
            int(event["source_ref"].split()[1])
            if event["event_type"] == "store_sale"
            else event["source_ref"]
        )
        events_by_document[event["store_code"], document_ref].append(event)

    stock_levels, rejected = Counter(), []
    for (store_code, document_ref), events in events_by_document.items():
        changes = Counter()
        for event in events:
            changes[store_code, event["product_code"]] += event["quantity_change"]
        n_shortages = sum(
            stock_levels[stock_key] + change < 0
            for stock_key, change in changes.items()
        )
        if n_shortages and events[0]["event_type"] == "store_sale":
            rejected.append(
                (
                    store_code,
                    document_ref,
                    events[0]["event_id"],
                    len(events),
                    -changes.total(),
                    n_shortages,
                )
            )
        else:
            stock_levels.update(changes)
    return sorted(rejected)
