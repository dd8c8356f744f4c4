"""Segment branches by product mix using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from tillbook.operators.ranking import with_global_row_number
from tillbook.sales.demand import BRANCH_PRODUCT_KEY, compute_demand
from tillbook.sources.scratch import materialize
from tillbook.threads import run_concurrently

_MAX_KMEANS_RUNS = 20
# K-means samples initial centroids per partition, so a fixed count is reproducible on any cluster.
# Each branch is one short vector, so this is enough for millions of branches.
_NUM_PARTITIONS = 8


def segment_branches(
    orders: DataFrame,
    items: DataFrame,
    num_segments: int = 4,
    min_units: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Return the segment and centroid distance of each branch with at least `min_units` sold."""
    mixes = compute_product_mixes(
        compute_demand(orders, items, BRANCH_PRODUCT_KEY), min_units
    )
    segments = assign_segments(mixes, num_segments, seed)
    segmented_mixes = mixes.join(segments, "branch_id")

    segment_sizes = segments.groupBy("segment").count()
    centroid, share = col("centre"), col("share")
    centroids = materialize(
        segmented_mixes.groupBy("segment", "product_id")
        .agg(F.sum("share").alias("shares"))
        .join(segment_sizes, "segment")
        .withColumn("centre", col("shares") / col("count"))
        .withColumn(
            "norm", F.sum(centroid * centroid).over(Window.partitionBy("segment"))
        )
    )
    # Start from the centroid's squared norm to account for products that a branch does not sell.
    squared_distance = F.max("norm") + F.sum(
        (share - centroid) * (share - centroid) - centroid * centroid
    )
    return (
        segmented_mixes.join(centroids, ["segment", "product_id"])
        .groupBy("branch_id", col("branch_units").alias("units"), "segment")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )


def compute_product_mixes(demand: DataFrame, min_units: int = 1) -> DataFrame:
    """Compute each product's `share` of `branch_units` from demand per branch and product."""
    # There is one row per branch and product, so each window partition is bounded by menu size.
    branch_units = F.sum("units").over(Window.partitionBy("branch_id"))
    return materialize(
        demand.withColumn("branch_units", branch_units)
        .filter(col("branch_units") >= min_units)
        .select(
            *BRANCH_PRODUCT_KEY,
            "branch_units",
            (col("units") / col("branch_units")).alias("share"),
        )
    )


def assign_segments(
    mixes: DataFrame, num_segments: int, seed: int, num_runs: int = 3
) -> DataFrame:
    """Assign each branch a `segment` from 1 to `num_segments`, using the best of several runs.

    All segments are non-empty if there are at least `num_segments` distinct product mixes.
    """
    vectors = _build_mix_vectors(mixes).persist()
    try:
        k = vectors.select("features").distinct().limit(num_segments).count()
        if k < 2:
            return materialize(vectors.select("branch_id", lit(1).alias("segment")))

        def count_nonempty_clusters(model: KMeansModel) -> int:
            return sum(size > 0 for size in model.summary.clusterSizes)

        def fit_kmeans(run: int) -> KMeansModel:
            return KMeans(k=k, seed=seed + run, maxIter=100, tol=1e-9).fit(vectors)

        models: list[KMeansModel] = []
        while (
            len(models) < _MAX_KMEANS_RUNS
            and max(map(count_nonempty_clusters, models), default=0) < k
        ):
            fit_tasks = {
                run: partial(fit_kmeans, len(models) + run) for run in range(num_runs)
            }
            models += run_concurrently(mixes.sparkSession, fit_tasks).values()
        best_model = min(
            models,
            key=lambda model: (
                -count_nonempty_clusters(model),
                model.summary.trainingCost,
            ),
        )
        if count_nonempty_clusters(best_model) < k:
            raise RuntimeError(
                f"k-means left a segment empty in all of {len(models)} starts"
            )
        segment = (col("prediction") + 1).alias("segment")
        return materialize(best_model.transform(vectors).select("branch_id", segment))
    finally:
        vectors.unpersist()


def _build_mix_vectors(mixes: DataFrame) -> DataFrame:
    """Build one sparse vector per branch, in a deterministic row order based on branch IDs."""
    product_index = with_global_row_number(
        mixes.select("product_id").distinct(), [asc("product_id")]
    )
    entry = struct((col("position") - 1).alias("index"), "share")
    return (
        mixes.join(product_index, "product_id")
        .repartition(_NUM_PARTITIONS, "branch_id")
        .groupBy("branch_id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .sortWithinPartitions("branch_id")
        .select(
            "branch_id",
            _build_sparse_vector(product_index.count(), col("entries")).alias(
                "features"
            ),
        )
    )


def _build_sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector via a JSON round trip, the only way to avoid a Python UDF."""
    vector = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["share"].alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector.alias("vector"))), schema)["vector"]
