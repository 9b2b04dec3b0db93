"""Tests that a grouped shuffle keeps rows with the same IDs adjacent so they compress well."""

from tallyhouse.operators.grouping import Grouping
from tests.shuffles import measure_shuffle_write


def test_repeated_long_ids_compress_in_grouped_shuffle(spark):
    ref_expr = (
        "concat(sha2(string(id % 200), 512), sha2(string(id % 200 + 200), 512)) AS ref"
    )
    facts = spark.range(20_000, numPartitions=1).selectExpr(
        "'a' AS owner", "id", ref_expr
    )
    dimension = spark.range(200, numPartitions=1).selectExpr(
        "'a' AS owner", ref_expr, "id AS name"
    )
    joined = Grouping.of(facts, ["owner", "id"]).resolve(
        facts, [(dimension, ["owner", "ref"])]
    )
    assert 0 < measure_shuffle_write(joined, "Bytes") < 20_000 * 64
