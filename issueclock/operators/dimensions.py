"""Build dimension tables from accepted events and upsert them into the stored dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from issueclock.functions.columns import null_safe_not_equal
from issueclock.operators.keyed import greatest_per_key, least_per_key
from issueclock.schemas import (
    DIM_ISSUE,
    DIM_ORG,
    DIM_REPO,
    DIM_USER,
    EVENT_ORDER,
    Table,
)

# The raw line breaks ties between versions of an event that have the same timestamp.
_OBSERVATION_ORDER = (*EVENT_ORDER, "line")


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's source column mapping and its rule for selecting one observation per id."""

    sources: Mapping[str, str]
    pick: Callable[..., DataFrame] = greatest_per_key

    def sightings(self, accepted: DataFrame, *extra_cols: str) -> DataFrame:
        columns = [col(source).alias(name) for name, source in self.sources.items()]
        return accepted.select(*columns, *EVENT_ORDER, *extra_cols).filter(
            col("id").isNotNull()
        )

    def standing(self, observations: DataFrame) -> DataFrame:
        return self.pick(observations, ["id"], _OBSERVATION_ORDER)

    def build(self, accepted: DataFrame) -> DataFrame:
        return self.standing(self.sightings(accepted, "line")).select(*self.sources)


_DIMENSION_SPECS = {
    DIM_REPO.name: DimensionSpec(
        {"id": "repo_id", "name": "repo_name", "url": "repo_url"}
    ),
    DIM_ORG.name: DimensionSpec({"id": "org_id", "name": "org_name", "url": "org_url"}),
    DIM_USER.name: DimensionSpec(
        {"id": "user_id", "login": "user_login", "url": "user_url"}
    ),
    DIM_ISSUE.name: DimensionSpec(
        {
            "id": "issue_id",
            "repo_id": "repo_id",
            "creator_id": "creator_id",
            "created_at": "issue_created_at",
        },
        least_per_key,
    ),
}


def get_dimension_spec(table: Table) -> DimensionSpec:
    return _DIMENSION_SPECS[table.name]


def build_dim_repo(accepted: DataFrame) -> DataFrame:
    """Return one row per repository, with its latest name."""
    return get_dimension_spec(DIM_REPO).build(accepted)


def build_dim_org(accepted: DataFrame) -> DataFrame:
    """Return one row per organization, with its latest name."""
    return get_dimension_spec(DIM_ORG).build(accepted)


def build_dim_user(accepted: DataFrame) -> DataFrame:
    """Return one row per event actor, with their latest login."""
    return get_dimension_spec(DIM_USER).build(accepted)


def build_dim_issue(accepted: DataFrame) -> DataFrame:
    """Return one row per issue as first seen, ignoring later transfers to other repositories."""
    return get_dimension_spec(DIM_ISSUE).build(accepted)


def dedup_dimension(dimension: DataFrame) -> DataFrame:
    """Deduplicate a dimension with an unenforced key, keeping the row that sorts last per id."""
    return greatest_per_key(
        dimension, ["id"], [name for name in dimension.columns if name != "id"]
    )


def merge_dimension(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, returning one row per id with its merge ``outcome``.

    Incoming rows whose ``replaces`` column is false are insert-only. Both sides go through a
    single aggregation, which also deduplicates stored ids.
    """
    values = struct(*(name for name in stored.columns if name != "id"))
    replaces = col("replaces") if "replaces" in incoming.columns else lit(True)
    updates = incoming.select("id", values.alias("new"), replaces.alias("replaces"))
    combined = stored.select("id", values.alias("old")).unionByName(
        updates, allowMissingColumns=True
    )
    merged = combined.groupBy("id").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    current_values = coalesce(when(col("replaces"), col("new")), "old", "new")
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(null_safe_not_equal("old", current_values), "updated")
        .otherwise("unchanged")
    )
    current = merged.select("id", current_values.alias("now"), outcome.alias("outcome"))
    return current.select("id", "now.*", "outcome")
