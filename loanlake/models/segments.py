"""Cluster countries into segments with a similar mix of loan types.

A country's *profile* is the share of its loans in each loan type. Records with shifted columns
introduce invalid types, so their cardinality is unbounded. Profiles are therefore sparse: one row
per observed country and loan type pair.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.functions.labels import is_non_empty
from loanlake.operators.running import with_running_total
from loanlake.operators.skew import join_lookup, with_group_aggregates
from loanlake.operators.statements import latest_statements
from loanlake.sources.scratch import checkpoint_dataframe, materialize_to_parquet

CODE, TYPE = "country_code", "loan_type"
QUICK_ITERATIONS = 100

# Differences in squared distance below this are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-14


def _compute_loan_type_shares(df: DataFrame) -> DataFrame:
    counts_df = (
        latest_statements(df, CODE, TYPE)
        .filter(is_non_empty(CODE) & is_non_empty(TYPE))
        .groupBy(CODE, TYPE)
        .count()
    )
    totals_df = with_group_aggregates(
        counts_df, [CODE], [TYPE], loans=(F.sum, F.col("count"))
    )
    return materialize_to_parquet(
        totals_df.selectExpr(CODE, TYPE, "loans", "count / loans AS share")
    )


def _initialize_clusters(shares_df: DataFrame, num_segments: int) -> DataFrame:
    """Assign each country a ``cluster`` by k-means, which may stop early or leave one empty."""
    types_df = shares_df.select(TYPE, F.lit(1).alias("one")).distinct()
    type_index_df, num_types = with_running_total(types_df, "number", "one", TYPE)
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("number") - 1).alias("at"), "share"))
    )
    # The serialized form of a sparse vector. A JSON round trip builds one without leaving the JVM.
    sparse_sql = f"struct(0 AS type, {num_types} AS size, entries.at AS indices, entries.share AS values)"
    vector = F.from_json(
        F.expr(f"to_json(struct({sparse_sql} AS features))"),
        StructType().add("features", VectorUDT()),
    )
    profiles_df = (
        join_lookup(shares_df, type_index_df, [TYPE])
        .groupBy(CODE)
        .agg(entries.alias("entries"))
    )
    features_df = checkpoint_dataframe(
        profiles_df.select(CODE, vector["features"].alias("features"))
    )
    model = KMeans(k=num_segments, seed=0, tol=1e-10, maxIter=QUICK_ITERATIONS).fit(
        features_df
    )
    return model.transform(features_df).select(
        CODE, F.col("prediction").alias("cluster")
    )


def _with_centroid_distances(
    shares_df: DataFrame, assignments_df: DataFrame, cluster_sizes: dict[int, int]
) -> DataFrame:
    """Compute each country's squared distance to its ``own`` centroid and the ``nearest`` one."""
    clustered_df = join_lookup(
        shares_df, assignments_df.select(CODE, "cluster"), [CODE]
    )
    centroids_df = clustered_df.groupBy(TYPE).agg(
        *(
            F.expr(f"sum(if(cluster = {c}, share, 0)) / {n} AS centre_{c}")
            for c, n in cluster_sizes.items()
        )
    )
    squared_norms = centroids_df.agg(
        *(F.sum(F.col(f"centre_{cluster}") ** 2) for cluster in cluster_sizes)
    ).first()
    squared_distances = {
        cluster: F.expr(f"sum(share * (share - 2 * centre_{cluster}))") + squared_norm
        for cluster, squared_norm in zip(cluster_sizes, squared_norms)
    }
    candidates = (
        F.struct(dist.alias("square"), F.lit(c).alias("cluster"))
        for c, dist in squared_distances.items()
    )
    own_distance = F.coalesce(
        *(F.when(F.col("cluster") == c, dist) for c, dist in squared_distances.items())
    )
    by_country = join_lookup(clustered_df, centroids_df, [TYPE]).groupBy(
        CODE, "loans", "cluster"
    )
    nearest = F.array_min(F.array(*candidates))
    return materialize_to_parquet(
        by_country.agg(own_distance.alias("own"), nearest.alias("nearest"))
    )


def refine_clusters(
    shares_df: DataFrame, assignments_df: DataFrame, num_segments: int
) -> DataFrame:
    """Reassign countries to the nearest centroid until none move and no cluster can be reseeded.

    An empty cluster is reseeded with the profile farthest from its centroid. Every reassignment
    lowers the sum of squared distances, which guarantees convergence.
    """
    while True:
        cluster_sizes = dict(assignments_df.groupBy("cluster").count().collect())
        assignments_df = _with_centroid_distances(
            shares_df, assignments_df, cluster_sizes
        )
        is_misassigned = F.col("own") > F.col("nearest.square") + _ROUNDING_TOLERANCE
        num_misassigned, farthest = assignments_df.agg(
            F.count_if(is_misassigned), F.max(F.struct("own", CODE))
        ).first()
        if num_misassigned:
            new_cluster = F.when(is_misassigned, F.col("nearest.cluster"))
        elif len(cluster_sizes) < num_segments and farthest.own > _ROUNDING_TOLERANCE:
            new_cluster = F.when(
                F.col(CODE) == farthest[CODE],
                min(set(range(num_segments)) - set(cluster_sizes)),
            )
        else:
            return assignments_df
        assignments_df = assignments_df.withColumn(
            "cluster", new_cluster.otherwise(F.col("cluster"))
        )


def country_segments(df: DataFrame, segments: int = 4) -> DataFrame:
    """Cluster country codes into segments by the share of their loans in each loan type.

    ``distance`` is the Euclidean distance from a country to its segment's centroid, which is always
    the nearest one. Segments are numbered in order of their smallest country code.
    """
    shares_df = _compute_loan_type_shares(df)
    if shares_df.isEmpty():
        return shares_df.selectExpr(CODE, "loans", "1 AS segment", "0D AS distance")
    assignments_df = refine_clusters(
        shares_df, _initialize_clusters(shares_df, segments), segments
    )
    ordered_clusters = (
        assignments_df.groupBy("cluster")
        .agg(F.min(CODE).alias(CODE))
        .orderBy(CODE)
        .collect()
    )
    segment = F.array_position(
        F.lit([row.cluster for row in ordered_clusters]), F.col("cluster")
    )
    distance = F.sqrt(F.greatest("own", F.lit(0.0))).alias("distance")
    return assignments_df.select(
        CODE, "loans", segment.cast("int").alias("segment"), distance
    )
