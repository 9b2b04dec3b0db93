"""Roll up values through a parent-child hierarchy of any depth, which may contain cycles.

Uses pointer doubling. After k iterations, each node stores its ancestor 2^k edges up and the total
of its descendants fewer than 2^k edges down. The state has one row per node and the iteration count
is logarithmic in the depth; the transitive closure is never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize, materialize_with_metrics


def roll_up(nodes: DataFrame) -> DataFrame:
    """Compute ``root``, ``depth``, ``subtree_size`` and ``subtree_value`` for each ``node``.

    ``nodes`` has one row per ``node`` with its ``parent`` and a non-null ``value``. A node with a
    null or unknown parent is a root. Root and depth are null if a node's ancestors lead to a cycle.
    The subtree of a node on a cycle includes every node that reaches the cycle, counted once.
    """
    state = _initialize_state(materialize(nodes))
    previous_reached = None
    while True:
        state, metrics = materialize_with_metrics(
            _pointer_jump(state),
            climbing=count("ancestor"),
            reached=count_if("is_reached"),
            unsettled=count_if(col("is_reached") & col("least_fell")),
        )
        # Each iteration reaches fewer nodes, until only nodes on cycles remain.
        only_cycles_left = (
            metrics["reached"] == previous_reached and not metrics["unsettled"]
        )
        if only_cycles_left or not metrics["climbing"]:
            return _correct_cycle_totals(state)
        previous_reached = metrics["reached"]


def _initialize_state(nodes: DataFrame) -> DataFrame:
    joined = lookup(
        nodes, project(nodes, parent="node", ancestor="node"), ["parent"], "left"
    )
    is_root = isnull("ancestor")
    return project(
        joined,
        "node",
        "value",
        "ancestor",
        root=when(is_root, col("node")),
        depth=when(is_root, 0).otherwise(1).cast("bigint"),
        least="node",
        subtree_size=lit(1).cast("decimal(38,0)"),
        subtree_value="value",
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Add each node's totals to its ancestor, and advance its pointer to that ancestor's ancestor.

    ``least`` is the minimum node ID on the path so far. It converges to the same value for all
    nodes on a cycle, so it serves as the cycle ID for every node that points into the cycle.
    """
    pointers = project(
        state, via="node", onward=struct("ancestor", "root", "depth", "least")
    )
    has_ancestor = isnotnull("ancestor")
    # Nodes that have reached their root join to themselves to avoid skew on the null key.
    joined = lookup(
        state.withColumn("via", coalesce("ancestor", "node")), pointers, ["via"], "left"
    )
    descendant_totals = aggregate_by(
        state.filter(has_ancestor),
        ["ancestor"],
        size_below=F.sum("subtree_size"),
        value_below=F.sum("subtree_value"),
    ).withColumnRenamed("ancestor", "node")
    return project(
        joined.join(descendant_totals, "node", "left"),
        "node",
        "value",
        ancestor="onward.ancestor",
        root="onward.root",
        depth=col("depth") + when(has_ancestor, col("onward.depth")).otherwise(0),
        least=least("least", "onward.least"),
        least_fell=col("onward.least") < col("least"),
        cycle="onward.least",
        is_reached=isnotnull("size_below"),
        subtree_size=col("subtree_size") + zeroifnull("size_below"),
        subtree_value=col("subtree_value") + zeroifnull("value_below"),
    )


def _correct_cycle_totals(state: DataFrame) -> DataFrame:
    """Recompute the totals of nodes on a cycle, which repeated traversal has overcounted."""
    is_rootless = isnotnull("ancestor")
    on_cycle = is_rootless & col("is_reached")
    cycle_totals = aggregate_by(
        state.filter(is_rootless),
        ["cycle"],
        subtree_size=count("*"),
        subtree_value=F.sum("value"),
    )
    corrected = lookup(
        state.filter(on_cycle).drop("subtree_size", "subtree_value"),
        cycle_totals,
        ["cycle"],
    )
    return project(
        state.filter(~on_cycle).unionByName(corrected),
        "node",
        "root",
        depth=when(~is_rootless, col("depth")),
        subtree_size=col("subtree_size").cast("bigint"),
        subtree_value="subtree_value",
    )
