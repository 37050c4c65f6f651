"""Find the shortest conversion path through spot pairs from each asset to a target asset.

Uses breadth-first search with one Spark pass per level.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import adaptive_join
from marketlake.session import BoundedDataFrame, checkpoint, checkpoint_and_count

# Checkpoint the union of BFS levels at this interval to keep the query plan small.
LEVELS_PER_CHECKPOINT = 16


def find_conversion_routes(catalog: DataFrame, target: str = "USDT") -> DataFrame:
    """Return `hops` to `target`, `next_asset` and `via_symbol` for each asset in a spot pair.

    All three are null if `target` is unreachable. Ties are broken lexicographically by next asset,
    then by symbol.
    """
    edges = checkpoint(_links(catalog))
    assets = edges.select("asset").distinct()
    start = assets.where(F.col("asset") == target).selectExpr(
        "asset",
        "0L AS hops",
        "string(NULL) AS next_asset",
        "string(NULL) AS via_symbol",
    )
    frontier = previous = checkpoint_and_count(start)
    routes = frontier.rows
    for hops in count(1):
        previous, frontier = frontier, _expand_frontier(edges, frontier, previous, hops)
        if not frontier.count:
            break
        routes = routes.unionByName(frontier.rows)
        if hops % LEVELS_PER_CHECKPOINT == 0:
            routes = checkpoint(routes)
    return assets.join(routes, "asset", "left")


def _expand_frontier(
    edges: DataFrame, frontier: BoundedDataFrame, previous: BoundedDataFrame, hops: int
) -> BoundedDataFrame:
    # The graph is undirected, so any visited neighbour is in the current or previous frontier.
    visited = frontier.rows.union(previous.rows).select("asset")
    frontier_assets = BoundedDataFrame(
        frontier.rows.selectExpr("asset AS next_asset"), frontier.count
    )
    return checkpoint_and_count(
        adaptive_join(edges, frontier_assets, ["next_asset"])
        .select("asset", F.struct("next_asset", "via_symbol").alias("route"))
        .unionByName(visited, allowMissingColumns=True)
        .groupBy("asset")
        .agg(
            F.min("route").alias("route"),
            F.bool_and(F.col("route").isNotNull()).alias("new"),
        )
        .where("new")
        .select("asset", F.lit(hops).cast("bigint").alias("hops"), "route.*")
    )


def _links(catalog: DataFrame) -> DataFrame:
    """Return an edge in each direction for every spot pair of two different assets."""
    base = F.col("base_asset")
    quote = F.col("quote_asset")
    pairs = catalog.where(
        (F.col("trade_type") == "spot") & (base != "") & (quote != "") & (base != quote)
    )
    endpoints = F.stack(F.lit(2), base, quote, quote, base)
    return pairs.select(
        endpoints.alias("asset", "next_asset"), F.col("symbol").alias("via_symbol")
    )
