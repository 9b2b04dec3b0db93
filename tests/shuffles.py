"""Helpers for reading shuffle write metrics from an executed query plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def measure_shuffle_write(df: DataFrame, unit: str) -> int:
    """Execute a DataFrame and return the total ``Records`` or ``Bytes`` its shuffles wrote."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    exchanges = (node for node in nodes if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply(f"shuffle{unit}Written").value() for node in exchanges
    )


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))
