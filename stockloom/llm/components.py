"""Label each connected component with its minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from stockloom.llm.corpus import stored
from stockloom.operators.graph import find_component_roots
from stockloom.operators.joins import lookup


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to nodes (`node`, `least_id`, ...): the minimum `least_id` reachable via edges (`a`, `b`)."""
    node_roots = stored(
        find_component_roots(edges).join(nodes.select("node", "least_id"), "node")
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    labelled = lookup(node_roots, component_ids, ["root"], "inner").select(
        "node", "component_id"
    )
    return nodes.join(labelled, "node", "left").withColumn(
        "component_id", coalesce("component_id", "least_id")
    )
