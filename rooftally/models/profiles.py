"""Nearest-neighbour search and k-means clustering of tracts by housing profile."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, forall, xxhash64

from rooftally import schemas
from rooftally.codes import TRACT
from rooftally.functions.measures import estimate_of
from rooftally.operators.clustering import k_means
from rooftally.operators.dedup import aggregate_by_key
from rooftally.operators.neighbours import nearest_in_other_groups
from rooftally.sources.extracts import filter_observations
from rooftally.sources.versioned import VersionedTable
from rooftally.workspace import checkpoint

# The percentage variables that make up a tract's profile vector.
PROFILE_VARIABLES = {
    "vacant": "DP04_0003P",
    "built_before_1940": "DP04_0023P",
    "owner_occupied": "DP04_0046P",
    "moved_in_lately": "DP04_0051P",
    "high_value": "DP04_0087P",
    "severely_rent_burdened": "DP04_0142P",
}
MEAN_PROFILES_SCHEMA = schemas.schema(
    tract_type=schemas.INT, **dict.fromkeys(PROFILE_VARIABLES, schemas.DOUBLE)
)


def tract_profiles(observations: DataFrame, release: int) -> DataFrame:
    """Return a ``county`` key and ``point`` vector per tract with a complete, in-range profile."""
    shares_df = filter_observations(
        observations,
        releases=[release],
        levels=[TRACT],
        variables=list(PROFILE_VARIABLES.values()),
    )
    profiles_df = aggregate_by_key(
        shares_df.filter(col("estimate").between(0, 100)),
        ["geoid", "state_fips"],
        xxhash64("state_fips", F.max("county_fips")).alias("county"),
        array(*(estimate_of(code) for code in PROFILE_VARIABLES.values())).alias(
            "point"
        ),
    )
    is_complete = forall("point", lambda share: share.isNotNull())
    return checkpoint(
        profiles_df.filter(is_complete).select("geoid", "county", "point")
    )


def find_peers(profiles_df: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each tract's nearest neighbours by profile among the tracts of other counties."""
    neighbours_df = nearest_in_other_groups(
        profiles_df.toDF("id", "group", "point"), num_peers
    )
    return neighbours_df.toDF("geoid", "peer_rank", "peer_geoid", "distance")


def cluster_tracts(
    profiles_df: DataFrame, output_dir: str, num_clusters: int = 6
) -> DataFrame:
    """Return each tract's cluster and centroid distance, writing centroids to ``output_dir``."""
    spark = profiles_df.sparkSession
    clustered_df, centroids = k_means(profiles_df, num_clusters)
    columns = {
        "tract_type": range(len(centroids)),
        **dict(zip(PROFILE_VARIABLES, centroids.T)),
    }
    if len(centroids):
        mean_profile_table(spark, output_dir).replace(
            spark.createDataFrame(pa.table(columns))
        )
    return clustered_df.select("geoid", col("cluster").alias("tract_type"), "distance")


def mean_profile_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned table that stores the centroid of each neighbourhood type."""
    return VersionedTable(spark, f"{output_dir}/mean_profiles", MEAN_PROFILES_SCHEMA)
