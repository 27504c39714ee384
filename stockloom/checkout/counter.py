"""Executor-side stock allocation: each task processes the bags in its queues sequentially.

A set of collection points is an integer bitmask with one bit per point, serialized as hexadecimal between tasks. A
bag's `tiers` are a list of these masks: its candidate points, those that can supply at least one of its lines, those
that can supply at least two, and so on.
"""

import sys
from collections import deque, namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from stockloom.functions.geo import EARTH_RADIUS_KM

MAX_CACHED_POINTS = 1_000_000

ALLOCATION_COLUMNS = (
    "holders",
    "pickup",
    "source",
    "taken_from",
    "shelf_left",
    "holders_changed",
    "taking_changed",
)
BAG_STATE_COLUMNS = ("other_tiers", "others_available", "is_due")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ItemStock:
    """Per-store stock of one item. Availability masks are cached until a deduction may have invalidated them."""

    def __init__(
        self, units: Iterable[tuple[str, int]], points_by_store: dict[str, list[int]]
    ):
        self.units = dict(units)
        self._points_of = points_by_store
        self._holders: dict[int, int] = {}
        self._most_asked = 0

    def holders(self, quantity: int) -> int:
        """Return the bitmask of points whose store has at least `quantity` units."""
        if quantity not in self._holders:
            stores = (
                store_no for store_no, units in self.units.items() if units >= quantity
            )
            self._holders[quantity] = sum(
                1 << point
                for store in stores
                for point in self._points_of.get(store, ())
            )
            self._most_asked = max(self._most_asked, quantity)
        return self._holders[quantity]

    def take(self, store_no: str, quantity: int) -> int:
        """Deduct `quantity` from a store's stock and return the remaining units."""
        self.units[store_no] -= quantity
        if self.units[store_no] < self._most_asked:
            self._holders, self._most_asked = {}, 0
        return self.units[store_no]


class StockAllocator:
    """Allocates stock to queued requests, given each collection point's store and coordinates in radians."""

    def __init__(self, points: Sequence[tuple[str, float, float]]):
        self.store_nos = [store_no for store_no, _, _ in points]
        self.north, self.east = (
            np.array([position for _, *position in points]).reshape(-1, 2).T
        )
        self.points_of: dict[str, list[int]] = {}
        for point, store_no in enumerate(self.store_nos):
            self.points_of.setdefault(store_no, []).append(point)

    def serve_queues(
        self,
        queue_cols: Sequence[str],
        bag_cols: Sequence[str],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator:
        """Allocate stock to rows sorted by `queue_cols`. Each queue must list its stock rows, then its bags in order."""
        for batch in _rewrite_columns(
            batches,
            ALLOCATION_COLUMNS,
            partial(self._served, attrgetter(*queue_cols), attrgetter(*bag_cols)),
        ):
            yield batch.drop_columns("shelves").filter(batch["shelves"].is_null())

    def inform_lines(
        self, bag_cols: Sequence[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator:
        """Update rows sorted by `bag_cols` with the state of their bag's other lines, and flag any changes."""
        return _rewrite_columns(
            batches, BAG_STATE_COLUMNS, partial(self._informed, attrgetter(*bag_cols))
        )

    def _served(
        self, queue_key: Callable, bag_key: Callable, rows: Iterator[tuple]
    ) -> Iterator[tuple]:
        allocate_bag = partial(
            self._serve_bag,
            self._remembered(_parse_candidates),
            self._remembered(self._asking_order),
        )
        empty_stock = ItemStock((), self.points_of)
        for _, queue_rows in groupby(rows, queue_key):
            stock = {}
            for bag, group in groupby(
                queue_rows, lambda row: bag_key(row) if row.shelves is None else None
            ):
                lines = list(group)
                if bag is None:
                    stock |= {
                        line.item_no: ItemStock(line.shelves, self.points_of)
                        for line in lines
                    }
                    yield from [(None,) * len(ALLOCATION_COLUMNS)] * len(lines)
                else:
                    yield from allocate_bag(
                        lines, [stock.get(line.item_no, empty_stock) for line in lines]
                    )

    def _serve_bag(
        self,
        parse_candidates: Callable,
        rank_sources: Callable,
        lines: list,
        item_stocks: list[ItemStock],
    ) -> Iterator:
        """Allocate a bag's lines in one queue, using the last known state of its lines in other queues."""
        bag = lines[0]
        stock_masks = [
            stock.holders(line.quantity) for line, stock in zip(lines, item_stocks)
        ]
        candidates, candidate_mask = parse_candidates(bag.candidates)
        tiers = _increment_tiers(
            [int(tier, 16) for tier in bag.other_tiers.split()] or [candidate_mask],
            stock_masks,
        )
        pickup = (
            None
            if bag.insists and len(tiers) == 1
            else _first_point_in_mask(candidates, tiers[-1])
        )
        can_fulfil = pickup is not None and bag.others_available and all(stock_masks)

        for line, stock, stock_mask in zip(lines, item_stocks, stock_masks):
            source = (
                _first_point_in_mask(rank_sources(pickup), stock_mask)
                if stock_mask and pickup is not None
                else None
            )
            taken_from = self.store_nos[source] if can_fulfil else None
            remaining = stock.take(taken_from, line.quantity) if can_fulfil else None
            mask_hex = f"{stock_mask:x}"
            yield mask_hex, pickup, source, taken_from, remaining, mask_hex != line.holders, taken_from != line.taken_from

    def _informed(self, bag_key: Callable, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the `BAG_STATE_COLUMNS` values for each line.

        A line promotes a point by at most one tier, so it only needs the top two tiers of the bag's other lines.
        """
        parse_candidates = self._remembered(_parse_candidates)
        for _, group in groupby(rows, bag_key):
            lines = list(group)
            stock_masks = [int(line.holders, 16) for line in lines]
            tiers, unavailable_count = _increment_tiers(
                [parse_candidates(lines[0].candidates)[1]], stock_masks
            )[-3:], stock_masks.count(0)
            for line, stock_mask in zip(lines, stock_masks):
                other_tiers = [
                    tier & ~stock_mask | next_tier
                    for tier, next_tier in zip(tiers, [*tiers[1:], 0])
                ]
                state = " ".join(
                    [f"{tier:x}" for tier in other_tiers if tier][-2:]
                ), unavailable_count == (stock_mask == 0)
                yield *state, state != (line.other_tiers, line.others_available)

    def _asking_order(self, point: int) -> list[int]:
        """Return the sourcing order: `point` itself, then all points by ascending distance, matching `geo.distance`."""
        longitude_term = (
            np.cos(self.north[point])
            * np.cos(self.north)
            * np.sin((self.east - self.east[point]) / 2) ** 2
        )
        half_chord = np.sqrt(
            np.minimum(
                np.sin((self.north - self.north[point]) / 2) ** 2 + longitude_term, 1
            )
        )
        distances = np.floor(2 * EARTH_RADIUS_KM * 100 * np.arcsin(half_chord) + 0.5)
        return [point, *np.argsort(distances, kind="stable").tolist()]

    def _remembered(self, func: Callable) -> Callable:
        return lru_cache(MAX_CACHED_POINTS // (len(self.store_nos) + 1))(func)


def _parse_candidates(listed: str) -> tuple[list[int], int]:
    points = [int(point) for point in listed.split()]
    return points, sum(1 << point for point in points)


def _increment_tiers(tiers: list[int], stock_masks: Iterable[int]) -> list[int]:
    """Return the tiers after promoting the points in each line's stock mask by one tier."""
    for stock_mask in stock_masks:
        tiers = [
            tier | prev_tier & stock_mask
            for tier, prev_tier in zip([*tiers, 0], [0, *tiers])
        ]
        if not tiers[-1]:
            tiers.pop()
    return tiers


def _first_point_in_mask(points: Iterable[int], mask: int) -> int | None:
    for point in points:
        if mask >> point & 1:
            return point
    return None


def _rewrite_columns(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], transform: Callable
) -> Iterator[pa.RecordBatch]:
    """Replace `columns` in each batch. `transform` must yield one tuple of values per row, and may read ahead."""
    pending_batches = deque()

    def iter_rows() -> Iterator[tuple]:
        for batch in filter(len, batches):
            pending_batches.append(batch)
            yield from map(
                namedtuple("Row", batch.schema.names)._make,
                zip(*map(_column_to_list, batch.columns)),
            )

    results = transform(iter_rows())
    for first_result in results:
        batch = pending_batches.popleft()
        new_columns = dict(
            zip(columns, zip(first_result, *islice(results, len(batch) - 1)))
        )
        yield pa.RecordBatch.from_pydict(
            dict(zip(batch.schema.names, batch.columns)) | new_columns, batch.schema
        )


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Null integers and timestamps become 0 to avoid NumPy's lossy cast to float."""
    if pa.types.is_map(column.type):
        return column.to_pylist()
    if pa.types.is_timestamp(column.type) or pa.types.is_integer(column.type):
        column = column.cast(pa.int64()).fill_null(0)
    return column.to_numpy(zero_copy_only=False).tolist()
