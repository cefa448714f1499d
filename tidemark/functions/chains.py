"""Follow "next" pointers from each group's first node, in parallel.

Some stream state machines reduce to a chain: the first create of an order
starts a timer, and the next create that starts one is a function of the
current one only.  Given that pointer for every node, the nodes on the chain
are found by pointer doubling: after round ``r`` the reached set holds every
node within ``2**r`` steps of the head and each pointer jumps ``2**r``
steps, so a chain of length ``L`` needs ``log2(L)`` rounds of equi-joins on
``(group, node)``.  No group is gathered into one task, however long its
chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.reuse import reuse


def reuse_required(df):
    """Each doubling round joins the previous round with itself, so its
    plan must be cut every round (a checkpoint, never just a cache)."""
    return reuse(df, required=True)

# Groups with at most this many nodes are cheap to fold in one task; the
# operators here send only larger groups through pointer doubling.
FOLD_LIMIT = 50_000
# Largest number of oversized keys whose list is broadcast to split a table
# without a shuffle; beyond it every group takes the pointer-doubling path.
BROADCAST_KEYS = 100_000


def split_by_group_size(df, keys, size_of, limit: int | None = None, broadcast_keys: int = BROADCAST_KEYS):
    """Split ``df`` into (rows of small groups, rows of big groups).

    ``size_of`` is a DataFrame of ``keys`` plus ``_n`` (nodes per group, or
    the place of each node in its group).  The big groups' keys are counted
    first; when there are none everything is small, when their list is at
    most ``broadcast_keys`` long it is broadcast into a semi-join and an
    anti-join (no shuffle of ``df``), and otherwise everything is treated as
    big.  Returns ``(small, big)``; either may be ``None``.
    """
    limit = FOLD_LIMIT if limit is None else limit
    big_keys = size_of.where(F.col("_n") > limit).select(*keys).distinct()
    n_big = big_keys.count()
    if n_big == 0:
        return df, None
    if n_big > broadcast_keys:
        return None, df
    big_keys = F.broadcast(big_keys)
    return df.join(big_keys, list(keys), "left_anti"), df.join(big_keys, list(keys), "left_semi")


def chain_members(nodes: DataFrame, group: str, node: str, nxt: str, max_rounds: int = 64) -> DataFrame:
    """Nodes on the chain that starts at each group's smallest ``node``.

    ``nodes`` has one row per ``(group, node)`` with ``nxt`` the node the
    chain moves to from there (null at the end); ``nxt`` must point to a
    larger node of the same group.  Returns ``group, node`` of the members.
    """
    jumps = reuse_required(nodes.select(group, node, F.col(nxt).alias("_to")))
    heads = nodes.groupBy(group).agg(F.min(node).alias(node))
    reached = reuse_required(heads)
    frontier = reached
    for _ in range(max_rounds):
        # Nodes 2**r steps ahead of every reached node.
        ahead = (
            frontier.join(jumps, [group, node], "inner")
            .where(F.col("_to").isNotNull())
            .select(group, F.col("_to").alias(node))
        )
        ahead = reuse_required(ahead)
        if ahead.isEmpty():
            break
        frontier = reuse_required(frontier.unionByName(ahead))
        reached = frontier
        # Double every pointer: to = to(to).
        j2 = jumps.select(F.col(group).alias("_g2"), F.col(node).alias("_mid"), F.col("_to").alias("_to2"))
        cond = (F.col(group) == F.col("_g2")) & (F.col("_to") == F.col("_mid"))
        jumps = reuse_required(jumps.join(j2, cond, "left").select(group, node, F.col("_to2").alias("_to")))
    return reached.select(group, node).distinct()
