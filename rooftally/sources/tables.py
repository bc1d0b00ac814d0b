"""Read the input tables in a data directory using their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from rooftally import files
from rooftally.schemas import (
    CODE_SETS,
    INDICATOR_HISTORY,
    INPUT_SCHEMAS,
    OBSERVATIONS,
    TEXT,
)


@dataclass(frozen=True)
class Tables:
    """The tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` with its columns in schema order."""
        schema = INPUT_SCHEMAS[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    @property
    def observations(self) -> DataFrame:
        """Estimates by release, geography and variable, with duplicates from repeated fetches."""
        return self.read("observations")

    @property
    def catalog(self) -> DataFrame:
        """The variable catalog, with one label per release and variable."""
        return self.read("variable_catalog")

    @property
    def state_names(self) -> DataFrame:
        """The name and abbreviation of each state."""
        return self.read("state_names")

    @property
    def corrections(self) -> DataFrame:
        """The publisher's feed of revised and late-arriving estimates."""
        return self.read("corrections")

    @property
    def dashboards(self) -> DataFrame:
        """The county and places that each local dashboard covers."""
        return self.read("dashboards")

    @property
    def responses(self) -> DataFrame:
        """Stored survey API responses, including any fetched to cross-check extracts."""
        survey_responses = self.read("survey_responses")
        if files.exists(self.spark, self.path("crosscheck_responses")):
            return survey_responses.union(self.read("crosscheck_responses"))
        return survey_responses

    @property
    def history(self) -> DataFrame:
        """Rows published by earlier refreshes; empty if the history table does not exist yet."""
        if not files.exists(self.spark, self.path("indicator_history")):
            return self.spark.createDataFrame([], INDICATOR_HISTORY).limit(0)
        return self.read("indicator_history")


def read_observations(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read observations from ``path`` as Parquet, ORC, JSON Lines or CSV with a header."""
    reader = spark.read.schema(OBSERVATIONS).format(file_format)
    if file_format == "csv":
        reader = reader.options(header=True, enforceSchema=False, escape='"')
    return reader.option("mode", "FAILFAST").load(path).to(OBSERVATIONS)


def create_code_sets_df(
    spark: SparkSession, code_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Create a ``code_sets`` DataFrame from a mapping of labels to variable codes."""
    structs = [
        struct(lit(set_id), lit(label), lit(list(variables)))
        for set_id, (label, variables) in enumerate(code_sets.items(), start=1)
    ]
    exploded = inline(array(*structs)).alias(*CODE_SETS.names)
    return spark.range(1, numPartitions=1).select(exploded).to(CODE_SETS)


def validate_geoid_type(spark: SparkSession, path: str) -> None:
    """Reject Parquet files with a non-string GEOID, since numeric types lose leading zeros."""
    for field in spark.read.parquet(path).schema:
        if field.name.lower() == "geoid" and field.dataType != TEXT:
            raise TypeError(
                f"GEOID must be text, but {path} stores it as {field.dataType}"
            )
