"""Join-based graph algorithms whose iteration count is logarithmic in the longest path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns, total
from hinterland.functions.components import lowest_connected_nodes
from hinterland.operators.joins import join_lookup
from hinterland.runtime import Measured, as_dataframe, materialize, ensure_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a ``component``, the id of one of its members.

    Uses randomised contraction: in each iteration, every node picks a leader from itself and its
    neighbours, and nodes with the same leader are merged, roughly halving the graph. Once the remaining
    edges fit in a single task, they are resolved there. Nodes with only self-loops are omitted.
    """
    remaining = materialize(_normalize_edges(edges), columnar=True)
    leader_mappings: list[Measured] = []
    while not remaining.fits_task:
        leaders = materialize(
            _choose_leaders(remaining.frame, seed=len(leader_mappings))
        )
        leader_mappings.append(leaders)
        contracted = _replace_with_leaders(
            _replace_with_leaders(remaining.frame, "a", leaders), "b", leaders
        )
        remaining = materialize(_normalize_edges(contracted), columnar=True)

    base_labels = remaining.frame.toDF("node", "leader")
    if remaining.rows:
        base_labels = remaining.frame.coalesce(1).mapInArrow(
            lowest_connected_nodes, base_labels.schema
        )
    labels = remaining.derive(base_labels, 2)
    for mapping in reversed(leader_mappings):
        labels = mapping.derive(_replace_with_leaders(mapping.frame, "leader", labels))
    return labels.frame.select("node", F.col("leader").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").select(
        *alias_columns(a=F.least("a", "b"), b=F.greatest("a", "b"))
    )
    return ordered.distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    a = F.col("a")
    b = F.col("b")
    salt = F.lit(str(seed))
    min_hash_node = F.when(F.xxhash64(salt, a) <= F.xxhash64(salt, b), a).otherwise(b)
    return (
        edges.select(
            F.explode(F.array(a, b)).alias("node"), min_hash_node.alias("candidate")
        )
        .groupBy("node")
        .agg(F.min_by("candidate", F.xxhash64(salt, "candidate")).alias("leader"))
    )


def _replace_with_leaders(rows: DataFrame, column: str, leaders: Measured) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.derive(
        leaders.frame.select(*alias_columns(**{column: "node", "_next": "leader"}))
    )
    joined = join_lookup(rows, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def summarize_forest(nodes: DataFrame) -> DataFrame:
    """Compute ``root``, ``depth`` and ``subtree_weight`` for each ``(node, parent, weight)`` row.

    Uses pointer doubling: before an iteration with stride s, a node points to its ancestor s levels
    up, or to its root if that is nearer. ``rising`` is the weight still to be propagated to its
    ancestors s, 2s, 3s and so on levels up. Large forests first prune their leaves (nodes with no
    incoming pointer) so that each iteration rewrites fewer rows. The roots of pruned leaves are
    resolved at the end, with one lookup each.
    """
    initial_columns = alias_columns(
        root=F.coalesce("parent", "node"),
        depth=F.isnotnull("parent").cast("int"),
        subtree_weight="weight",
        rising="weight",
    )
    pointers = nodes.select("node", "parent", *initial_columns)
    stride = 1
    pruned = []
    while True:
        is_active = F.col("depth") == stride
        forest = materialize(pointers, columnar=True, climbing=F.count_if(is_active))
        if not forest.metrics["climbing"]:
            break
        if not forest.fits_task:
            leaves, forest = _prune_leaves(forest, is_active)
            pruned.append((leaves.derive(leaves.frame.drop("rising")), is_active))
        pointers = _propagate_weights(
            _jump_pointers(forest, forest, is_active), forest, is_active
        )
        pointers = pointers.withColumn(
            "rising", F.expr("rising + coalesce(received, 0)")
        )
        pointers = pointers.select(*forest.frame.columns)
        stride = stride * 2

    resolved = forest.derive(forest.frame.drop("rising"))
    for leaves, is_active in reversed(pruned):
        internal_nodes = ensure_measured(resolved)
        resolved = internal_nodes.frame.unionByName(
            _jump_pointers(leaves, internal_nodes, is_active)
        )
    return as_dataframe(resolved)


def _prune_leaves(forest: Measured, is_active: Column) -> tuple[Measured, Measured]:
    """Propagate all ``rising`` weights, then split into leaves and the internal nodes that received them."""
    propagated = _propagate_weights(forest.frame, forest, is_active)
    propagated = propagated.drop("rising").withColumnRenamed("received", "rising")
    materialized = materialize(propagated, columnar=True, inner=F.count("rising"))
    is_leaf = F.isnull("rising")
    internal_count = materialized.metrics["inner"]
    return (
        Measured(
            materialized.frame.filter(is_leaf),
            materialized.rows - internal_count,
            materialized.content_bytes,
        ),
        Measured(
            materialized.frame.filter(~is_leaf),
            internal_count,
            materialized.content_bytes,
        ),
    )


def _propagate_weights(
    rows: DataFrame, forest: Measured, is_active: Column
) -> DataFrame:
    """Add the weight each node ``received`` from the active nodes pointing to it to its subtree weight.

    ``received`` is null if no active node points to it.
    """
    by_ancestor = forest.frame.filter(is_active).groupBy(F.col("root").alias("node"))
    incoming_weights = forest.derive(by_ancestor.agg(total("rising").alias("received")))
    return rows.join(incoming_weights.join_side, "node", "left").withColumn(
        "subtree_weight", F.expr("subtree_weight + coalesce(received, 0)")
    )


def _jump_pointers(rows: Measured, ancestors: Measured, is_active: Column) -> DataFrame:
    """Replace each active node's pointer with its ancestor's pointer, and update its depth."""
    next_pointers = ancestors.frame.select(
        *alias_columns(root="node", next_root="root", more_depth="depth")
    )
    active = rows.derive(rows.frame.filter(is_active))
    advanced = join_lookup(
        active, ancestors.derive(next_pointers), ["root"]
    ).withColumns(
        {"root": F.col("next_root"), "depth": F.col("depth") + F.col("more_depth")}
    )
    return rows.frame.filter(~is_active).unionByName(
        advanced.select(*rows.frame.columns)
    )
