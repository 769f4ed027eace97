"""User segmentation by activity, points and spending."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.functions.money import safe_divide
from pointledger.operators import activity
from pointledger.operators.frames import create_local_df, with_columns_evaluated_once
from pointledger.session import concurrently, materialize
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sources.tables import read_staged

TRAITS = ["active_days", "points", "purchases", "revenue"]
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
SEEDS = (1, 2, 3)

_MODEL = (
    "number int, means array<double>, deviations array<double>, centre array<double>"
)
_USERS_PER_TASK = 100_000
# Fitted parameters are rounded so that task completion order cannot change a user's segment.
_DECIMALS = 8


class Segment(NamedTuple):
    """A row of the stored model: scaling parameters for the log `TRAITS`, and a cluster centre."""

    number: int
    means: list[float]
    deviations: list[float]
    centre: list[float]


def segment_users(
    spark: SparkSession,
    data_dir: str,
    output_root: OutputRoot = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster users by k-means on standardised log features, numbered by ascending mean revenue."""
    totals = activity.aggregate_user_totals(*read_staged(spark, data_dir))
    users = materialize(totals.select("user_id", *TRAITS))
    model = create_local_df(spark, fit_segments(users, segments), _MODEL)
    saved_model = Lake(spark, output_root).keep("segments", model)
    return assign_segments(users, [Segment(*row) for row in saved_model.collect()])


def fit_segments(users: DataFrame, segments: int) -> list[Segment]:
    """Fit up to `segments` clusters, numbered by their users' mean revenue, then mean points."""
    means, stddevs = (
        F.array(
            *(F.round(agg_fn(_safe_log1p(feature)), _DECIMALS) for feature in TRAITS)
        )
        for agg_fn in (F.mean, F.stddev_pop)
    )
    user_count, *scaling = users.agg(F.count("*"), means, stddevs).first()
    if not user_count:
        return []
    # K-means samples initial centres by row position, so partitioning and order must be stable.
    num_partitions = max(
        user_count // _USERS_PER_TASK + 1,
        users.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = users.repartition(num_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    features_df = partitioned_df.select(
        array_to_vector(_standardise_features(*scaling)).alias("features")
    )
    clusters = [
        Segment(i, *scaling, centre)
        for i, centre in enumerate(_fit_centres(features_df, segments))
    ]
    cluster_stats = (
        assign_segments(users, clusters)
        .groupBy("segment")
        .agg(
            safe_divide(F.sum("revenue"), F.count("*")).alias("revenue"),
            F.mean(F.col("points").cast("decimal(20,0)")).alias("points"),
        )
    )
    ranked = sorted(
        cluster_stats.collect(), key=lambda row: (row.revenue, row.points, row.segment)
    )
    return [
        clusters[row.segment]._replace(number=rank)
        for rank, row in enumerate(ranked, 1)
    ]


def assign_segments(users: DataFrame, segments: Sequence[Segment]) -> DataFrame:
    """Add a `segment` column with the number of the nearest cluster centre."""
    if not segments:
        return users.withColumn("segment", F.lit(None).cast("int"))

    def build_distance_struct(segment: Segment) -> Column:
        squared_distance = sum(
            (F.col("position")[i] - x) ** 2 for i, x in enumerate(segment.centre)
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(segment.number).alias("number")
        )

    scaled_df = with_columns_evaluated_once(
        users, position=_standardise_features(segments[0].means, segments[0].deviations)
    )
    nearest = F.array_min(F.array(*map(build_distance_struct, segments)))
    return scaled_df.withColumn("segment", nearest["number"]).drop("position")


def _fit_centres(points: DataFrame, count: int) -> list[list[float]]:
    # The default solver fails when there are fewer distinct points than centres.
    estimators = [
        KMeans(k=count, seed=seed, maxIter=50, tol=0.005, solver="row")
        for seed in SEEDS
    ]
    with concurrently(points.sparkSession) as submit:
        futures = [submit(estimator.fit, points) for estimator in estimators]
    best_model = min(
        (f.result() for f in futures), key=lambda model: model.summary.trainingCost
    )
    return sorted(
        centre.round(_DECIMALS).tolist() for centre in best_model.clusterCenters()
    )


def _safe_log1p(col_name: str) -> Column:
    return F.log1p(F.greatest(F.col(col_name).cast("double"), F.lit(0.0)))


def _standardise_features(means: list[float], stddevs: list[float]) -> Column:
    scaling = zip(TRAITS, means, stddevs)
    return F.array(
        *((_safe_log1p(c) - mean) / sd if sd else F.lit(0.0) for c, mean, sd in scaling)
    )
