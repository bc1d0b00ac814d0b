"""Labelled, pivoted and classified views of the observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    left,
    length,
    min_by,
    when,
)

from rooftally.codes import HOUSING_PROFILE, TRACT
from rooftally.functions import geography
from rooftally.functions.labels import DIMENSION_SEGMENTS, is_percent, segment
from rooftally.functions.measures import (
    lenient_sum,
    zero_if_null,
    strict_sum,
    value_where,
)
from rooftally.operators.dedup import distinct_observations
from rooftally.operators.joins import (
    broadcast_if_small,
    join_skewed,
    join_variables,
    with_state_names,
)
from rooftally.operators.shuffles import repartition_by_geography
from rooftally.schemas import OBSERVATION_KEY, VARIABLE_KEY
from rooftally.sources.extracts import filter_observations
from rooftally.workspace import checkpoint


def with_label_parts(
    observations: DataFrame, catalog: DataFrame, release: int
) -> DataFrame:
    """Join each observation to its own release's label and split the label into dimensions.

    ``differs_from_<release>`` flags rows whose label differs in the catalog for ``release``.
    """
    label = col("label")
    reference_labels = catalog.filter(col("acs_year") == release).select(
        "variable", label.alias("other")
    )
    labels = catalog.join(reference_labels, "variable", "left").select(
        *VARIABLE_KEY,
        "dataset",
        "concept",
        "label",
        *(
            segment(label, position).alias(f"segment_{position}")
            for position in DIMENSION_SEGMENTS
        ),
        is_percent(label).alias("is_percent"),
        (~label.eqNullSafe(col("other"))).alias(f"differs_from_{release}"),
    )
    labelled = join_variables(
        distinct_observations(observations, "estimate"), labels, "left"
    )
    return labelled.select(
        *OBSERVATION_KEY, "estimate", *labels.drop(*VARIABLE_KEY).columns
    )


def pivot_counts_and_percents(observations: DataFrame) -> DataFrame:
    """Pivot each housing profile count and its ``P``-suffixed percentage into one row."""
    variable = col("variable")
    is_percentage = variable.endswith("P")
    base_code = when(is_percentage, left(variable, length(variable) - 1)).otherwise(
        variable
    )
    return (
        filter_observations(observations, tables=[HOUSING_PROFILE])
        .groupBy("acs_year", "geoid", base_code.alias("line"))
        .agg(
            value_where(~is_percentage).alias("units"),
            value_where(is_percentage).alias("percentage"),
            value_where(~is_percentage, "moe").alias("units_moe"),
            value_where(is_percentage, "moe").alias("percentage_moe"),
        )
        .withColumn(
            "complete", col("units").isNotNull() & col("percentage").isNotNull()
        )
        .withColumns(
            {name: zero_if_null(col(name)) for name in ("units", "percentage")}
        )
    )


def build_code_class_lookup(code_sets: DataFrame) -> DataFrame:
    """Map each variable code to the label of the set with the lowest ``set_id`` containing it."""
    return (
        code_sets.withColumn("variable", explode(array_compact("variables")))
        .groupBy("variable")
        .agg(min_by("label", "set_id").alias("label"))
    )


def sum_by_class(observations: DataFrame, code_sets: DataFrame) -> DataFrame:
    """Sum estimates per geography and class, with null-skipping and null-propagating totals."""
    classified = observations.join(
        broadcast_if_small(build_code_class_lookup(code_sets)), "variable"
    )
    return (
        distinct_observations(repartition_by_geography(classified), "label", "estimate")
        .groupBy("acs_year", "geoid", "label")
        .agg(
            count("*").alias("members"),
            lenient_sum(col("estimate")).alias("total"),
            strict_sum(col("estimate")).alias("strict_total"),
        )
    )


def build_geography_display_names(
    observations: DataFrame, state_names: DataFrame
) -> DataFrame:
    """Build the dashboard label and a safer, anchored label for every name a geography has had.

    ``shared_by`` counts the counties and places that have the same dashboard label.
    """
    names = checkpoint(
        observations.groupBy("geoid", "geo_name", "geo_level", "state_fips").agg(
            F.min("acs_year").alias("first_year"), F.max("acs_year").alias("last_year")
        )
    )
    name_cols = (col("geo_name"), col("state_name"), col("state_abbr"))
    is_tract = col("geo_level") == TRACT
    tract_label = when(is_tract, geography.tract_name(col("geo_name")))
    labelled = with_state_names(names, state_names).withColumns(
        {
            "label": tract_label.otherwise(geography.dashboard_name(*name_cols)),
            "safe_label": tract_label.otherwise(geography.anchored_name(*name_cols)),
        }
    )
    non_tracts = labelled.filter(~is_tract)
    label_counts = non_tracts.groupBy("label").agg(
        count_distinct("geoid").alias("shared_by")
    )
    return (
        join_skewed(non_tracts, label_counts, ["label"], spread_by="geoid")
        .unionByName(labelled.filter(is_tract), allowMissingColumns=True)
        .select(
            "geoid",
            "geo_name",
            "first_year",
            "last_year",
            "label",
            "safe_label",
            "shared_by",
        )
    )
