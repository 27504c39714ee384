"""Self-join rows by bucket without materializing a bucket's pairs or sending a large bucket to a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from stockloom.llm.corpus import stored
from stockloom.operators.joins import lookup

TILE_ROWS = 256


def build_tiles(
    entries: DataFrame, payload: DataFrame | None = None, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Build tiles that pair every entry (`bucket`, `node`, `at_home`) with each home entry of its bucket exactly once.

    Returns one row per tile with its `bucket`, `visitors` (probe side) and `residents` (build side). Each side is an
    array of up to roughly `tile_rows` structs holding the `node` and its `payload` columns. A large bucket is
    hash-partitioned into a grid of tiles, which are distributed across tasks. Buckets with no candidate pairs are
    dropped before the payload is joined.
    """
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("n_all"), count_if("at_home").alias("n_home")
    )
    grids = bucket_sizes.where("n_all > 1 AND n_home > 0").select(
        "bucket",
        ceil(col("n_all") / tile_rows).alias("rows"),
        ceil(col("n_home") / tile_rows).alias("columns"),
    )
    candidates = lookup(entries, stored(grids), ["bucket"], "inner", spread_by=["node"])
    candidates = (
        candidates.repartition("node")
        if payload is None
        else candidates.join(payload, "node")
    )

    # Replicate each entry across its grid row (probe side), and each home entry down its grid column (build side).
    row, column = (
        pmod(xxhash64("node"), col(dimension)) for dimension in ("rows", "columns")
    )
    probe_tiles = transform(
        _index_range("columns"),
        lambda idx: struct(row.alias("row"), idx.alias("column")),
    )
    home_tiles = transform(
        _index_range("rows"),
        lambda idx: struct(idx.alias("row"), column.alias("column")),
    )
    home_tiles = F.filter(
        home_tiles, lambda tile: col("at_home") & (tile["row"] != row)
    )
    replicated = candidates.select("*", inline(concat(probe_tiles, home_tiles))).select(
        "bucket",
        "row",
        "column",
        (col("row") == row).alias("visits"),
        (col("at_home") & (col("column") == column)).alias("lives"),
        struct(*(["node"] if payload is None else payload.columns)).alias("member"),
    )
    tile_keys = ["bucket", "row", "column"]
    tiles = (
        replicated.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_list(when(col("visits"), col("member"))).alias("visitors"),
            collect_list(when(col("lives"), col("member"))).alias("residents"),
        )
    )
    return tiles.select("bucket", "visitors", "residents")


def _index_range(count_column: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_column) - 1)
