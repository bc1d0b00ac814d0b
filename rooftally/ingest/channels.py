"""Merge the two ingestion channels for a release: CSV extracts and API responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, size

from rooftally.ingest.csv_extracts import ExtractTables, parse_extracts
from rooftally.ingest.responses import ResponseTables, explode_responses
from rooftally.ingest.store import ObservationStore
from rooftally.operators.dedup import max_row_per_key
from rooftally.schemas import OBSERVATION_KEY, OBSERVATIONS
from rooftally.sources.extracts import filter_observations, get_distinct_releases
from rooftally.workspace import checkpoint


@dataclass(frozen=True)
class IngestResult:
    """Each channel's valid and quarantined records, plus the merged observations."""

    spark: SparkSession
    folder: str

    @property
    def extracts(self) -> ExtractTables:
        return ExtractTables(self.spark, f"{self.folder}/extracts")

    @property
    def responses(self) -> ResponseTables:
        return ResponseTables(self.spark, f"{self.folder}/responses")

    @property
    def store(self) -> ObservationStore:
        """The latest fetched observation per key across both channels; extracts win ties."""
        return ObservationStore(self.spark, f"{self.folder}/observations")

    def load(self, extract_files: DataFrame, responses: DataFrame) -> DataFrame:
        """Ingest both channels, quarantine invalid input and return the merged observations."""
        self.extracts.load(extract_files)
        self.responses.rebuild(responses)
        extract_df, response_df = (
            table.read().select(
                *OBSERVATIONS.names, "fetched_at", lit(wins_ties).alias("wins_ties")
            )
            for table, wins_ties in (
                (self.extracts.accepted, True),
                (self.responses.decoded, False),
            )
        )
        combined_df = extract_df.union(response_df)
        self.store.load(
            max_row_per_key(combined_df, OBSERVATION_KEY, ["fetched_at", "wins_ties"])
        )
        return self.store.read()


def compute_ingest_progress(
    extract_files: DataFrame, responses: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compare delivered geographies with the prior release, per release, state, table and level.

    A geography counts as delivered once any valid CSV line or response array has a value for it.
    """
    group_cols = ["acs_year", "state_fips", "table_id", "geo_level"]
    arrays_df = explode_responses(responses).filter(size("variables") > 0)
    extract_df, response_df = (
        df.filter(col("reason").isNull()).select(*group_cols, "geoid")
        for df in (parse_extracts(extract_files), arrays_df)
    )
    delivered_df = checkpoint(extract_df.union(response_df).distinct())
    prior_releases = [release - 1 for release in get_distinct_releases(delivered_df)]
    expected_df = filter_observations(observations, releases=prior_releases).withColumn(
        "acs_year", col("acs_year") + 1
    )
    return (
        delivered_df.withColumn("is_delivered", lit(True))
        .join(
            expected_df.select(
                *delivered_df.columns, lit(True).alias("is_expected")
            ).distinct(),
            delivered_df.columns,
            "full",
        )
        .groupBy(*group_cols)
        .agg(
            count("is_expected").alias("expected"),
            count("is_delivered").alias("delivered"),
            count_if(isnull("is_delivered")).alias("outstanding"),
            count_if(isnull("is_expected")).alias("unexpected"),
        )
    )
