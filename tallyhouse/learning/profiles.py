"""Segment budgets by their spending distribution over category groups, using k-means.

Group names are free-form, so their cardinality may be too high for a dense vector. MLlib first
clusters the profiles using fixed-width feature hashing. Lloyd iterations, implemented as joins
and aggregations, then refine the clusters on the full sparse profiles until convergence.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    getbit,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.operators.frames import literal_frame, project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

NUM_HASH_FEATURES = 256
SEEDS = (1, 2, 3, 4, 5)

# Clustering has converged when at most this fraction of budgets is closer to another centroid.
CONVERGENCE_THRESHOLD = 0.005

# Differences in squared distance below this are treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-14

_SEGMENTS_SCHEMA = "budget_id string, top_share double, cluster int, distance double"


def build_spending_profiles(expenses: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each group ``name``'s ``share`` of positive spend, one row per budget and name.

    Unknown and unnamed groups are combined into a single share.
    """
    group_keys = ["budget_id", "category_group_id"]
    by_group = aggregate_by(
        expenses.filter("spend > 0"), group_keys, spend=F.sum("spend")
    )
    name = coalesce(concat(lit("named "), "category_group_name"), lit("unnamed"))
    named = lookup(by_group, groups, group_keys, "left").withColumn("name", name)
    by_name = materialize(
        aggregate_by(named, ["budget_id", "name"], spend=F.sum("spend"))
    )
    budget_totals = aggregate_by(by_name, ["budget_id"], all_spend=F.sum("spend"))
    shares = lookup(by_name, budget_totals, ["budget_id"])
    return project(shares, "budget_id", "name", share=safe_divide("spend", "all_spend"))


def cluster_profiles(
    profiles: DataFrame, clusters: int, hashed_width: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Assign each budget to a ``cluster`` and compute its ``distance`` to the centroid.

    No cluster is empty. There are fewer than requested only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return literal_frame(profiles.sparkSession, [], _SEGMENTS_SCHEMA)

    sq_dist = get("squared", "cluster")
    min_sq_dist = array_min("squared")
    is_misassigned = sq_dist > min_sq_dist + _ROUNDING_TOLERANCE
    assignments = _fit_initial_clusters(profiles, hashed_width, clusters)
    while True:
        distances, num_nonempty = _compute_centroid_distances(profiles, assignments)
        distances, metrics = materialize_with_metrics(
            distances,
            misplaced=avg(is_misassigned.cast("double")),
            spread=F.max(sq_dist),
            farthest=max_by("fingerprint", sq_dist),
        )
        if metrics["misplaced"] > CONVERGENCE_THRESHOLD:
            new_cluster = when(
                is_misassigned, (array_position("squared", min_sq_dist) - 1).cast("int")
            )
        elif num_nonempty < clusters and metrics["spread"] > _ROUNDING_TOLERANCE:
            new_cluster = when(col("fingerprint") == metrics["farthest"], num_nonempty)
        else:
            return project(
                distances, "budget_id", "top_share", "cluster", distance=sqrt(sq_dist)
            )
        assignments = project(
            distances, "budget_id", cluster=coalesce(new_cluster, "cluster")
        )


def build_hashed_features(profiles: DataFrame, width: int) -> DataFrame:
    """Build each budget's ``features`` vector from its shares by signed hashing of group names."""
    bucket = pmod(xxhash64("name"), lit(width)).cast("int")
    sign = 1 - 2 * getbit(xxhash64("name"), lit(63))
    hashed = project(profiles, "budget_id", place=bucket, share=sign * col("share"))
    bucket_sums = aggregate_by(hashed, ["budget_id", "place"], share=F.sum("share"))
    shares = map_from_entries(collect_list(struct("place", "share")))
    dense = expr(
        f"transform(sequence(0, {width - 1}), place -> nvl(shares[place], 0D))"
    )
    budgets = aggregate_by(bucket_sums, ["budget_id"], shares=shares)
    return project(budgets, "budget_id", features=array_to_vector(dense))


def _fit_initial_clusters(profiles: DataFrame, width: int, clusters: int) -> DataFrame:
    """Assign clusters using the best of several k-means fits to :func:`build_hashed_features`."""
    vectors = materialize(build_hashed_features(profiles, width))

    def fit(seed: int) -> KMeansModel:
        # The default solver fails on dense data that has fewer distinct points than clusters.
        return KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-6, solver="row").fit(
            vectors
        )

    models = map_concurrently(profiles.sparkSession, fit, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return project(best_model.transform(vectors), "budget_id", cluster="prediction")


def _compute_centroid_distances(
    profiles: DataFrame, assignments: DataFrame
) -> tuple[DataFrame, int]:
    """Return each budget's ``squared`` distances to all centroids, and the number of clusters.

    Empty clusters are dropped and the rest are renumbered consecutively from 0.
    """
    sizes = dict(sorted(assignments.groupBy("cluster").count().collect()))
    entries = lookup(profiles, assignments, ["budget_id"])
    means = {
        f"mean_{cluster}": total(when(col("cluster") == cluster, col("share"))) / size
        for cluster, size in sizes.items()
    }
    centroids, squared_norms = materialize_with_metrics(
        aggregate_by(entries, ["name"], **means),
        **{mean: F.sum(F.pow(mean, 2)) for mean in means},
    )

    def squared_distance(mean_col: str) -> Column:
        # Names missing from the budget contribute the remainder of the centroid's squared norm.
        missing = squared_norms[mean_col] - F.sum(F.pow(mean_col, 2))
        present = F.sum(F.pow(col("share") - col(mean_col), 2))
        return present + when(missing > _ROUNDING_TOLERANCE, missing).otherwise(0.0)

    distances = aggregate_by(
        lookup(entries, centroids, ["name"]),
        ["budget_id"],
        cluster=(array_position(lit(list(sizes)), F.max("cluster")) - 1).cast("int"),
        top_share=F.max("share"),
        fingerprint=bit_xor(xxhash64("name", "share")),
        squared=array(*map(squared_distance, means)),
    )
    return distances, len(sizes)
