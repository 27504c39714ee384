"""First-come, first-served allocation of scarce stock to single-item requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockloom.checkout.bags import get_open_bag_lines
from stockloom.checkout.points import sort_by_distance, with_candidates
from stockloom.checkout.queues import QUEUE_ORDER, allocate_in_order
from stockloom.sources.extracts import Extracts

DECISION_COLUMNS = (
    "basket_id",
    "item_no",
    "quantity",
    "pickup_cp_code",
    "source_cp_code",
    "shelf_left",
)


def allocate(sources: Extracts) -> DataFrame:
    """Allocate each open bag line separately, from the store nearest its pickup point that has enough stock left.

    Returns `DECISION_COLUMNS` plus `taken_from`, the store that supplied the units.
    """
    nearest_point = F.slice(
        sort_by_distance(col("points"), col("customer"))["point"], 1, 1
    )
    lines = with_candidates(
        get_open_bag_lines(sources["baskets"]), sources, nearest_point, "customer"
    )
    requests = lines.select(
        *QUEUE_ORDER, "item_no", "quantity", "candidates", lit(False).alias("insists")
    )
    return allocate_in_order(sources, requests, whole_bags=False).select(
        *DECISION_COLUMNS, "taken_from"
    )
