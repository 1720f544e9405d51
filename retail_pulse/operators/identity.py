"""Household identity groups: loyalty accounts and customer ids that appear on
the same transactions, linked into connected components.

Components are found with the alternating large-star / small-star edge
rewriting of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014).  Every round is two aggregations and two joins over the edge
list, the number of rounds grows with the logarithm of the component size, and
no component is ever gathered into one task: a node's neighbourhood is reduced
with ``min`` (map-side combined), and hot nodes are handled by the adaptive
skew join.  Each round's edges are checkpointed to the shared checkpoint
folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..profiles import SENTINEL_CARD
from ..session import checkpoint_dir

log = logging.getLogger(__name__)

# Rounds after which the search stops with an error instead of looping; each
# round at least halves the distance to the component minimum in practice.
MAX_ROUNDS = 64


def identity_edges(header: DataFrame, card: DataFrame) -> DataFrame:
    """Distinct (account node, customer node) links; NULLs and the sentinel card never link."""
    h = header.where(
        F.col("cust_id").isNotNull() & F.col("card_key").isNotNull() & (F.col("card_key") != F.lit(SENTINEL_CARD))
    ).select("card_key", "cust_id").distinct()
    c = card.where(F.col("account_key").isNotNull()).select("card_key", "account_key").distinct()
    links = h.join(c, "card_key")
    return links.select(
        F.concat(F.lit("account:"), F.col("account_key")).alias("a"),
        F.concat(F.lit("customer:"), F.col("cust_id")).alias("b"),
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the minimum of u's closed neighbourhood."""
    both = edges.select(F.col("u"), F.col("v")).unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the minimum of those neighbours."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    out = oriented.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        mins.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()


def _unsettled(edges: DataFrame) -> int:
    """Nodes that still point to more than one node or point to a non-root."""
    oriented = edges.select(F.greatest("u", "v").alias("leaf"), F.least("u", "v").alias("root"))
    multi = oriented.groupBy("leaf").agg(F.count_distinct("root").alias("n")).where(F.col("n") > 1)
    roots = oriented.select(F.col("root").alias("leaf")).distinct()
    chained = oriented.select("leaf").distinct().join(roots, "leaf")
    return multi.count() + chained.count()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, root) for every node on an edge; ``root`` is the smallest node of its component."""
    checkpoint_dir(edges.sparkSession)
    current = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    current = current.checkpoint(eager=True)
    for round_no in range(1, max_rounds + 1):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        remaining = _unsettled(current)
        log.info("identity components: round %d, %d unsettled nodes", round_no, remaining)
        if remaining == 0:
            break
    else:
        raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return leaves.unionByName(roots)


def identity_components(header: DataFrame, card: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """One row per linked node: node_type, node_id, group_id (smallest ``type:id``) and group_size."""
    members = connected_components(identity_edges(header, card), max_rounds)
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    out = members.join(sizes, "root")
    parts = F.split(F.col("node"), ":", 2)
    return out.select(
        parts[0].alias("node_type"),
        parts[1].alias("node_id"),
        F.col("root").alias("group_id"),
        "group_size",
    )
