"""Lookup tables for country, league and team names."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup_join

# Composite join key: a match belongs to a league only if their countries also match.
LEAGUE_KEY = ("league_id", "country_id")


@dataclass(frozen=True)
class Names:
    """Three lookup tables, each with one row per ID.

    They are ``countries`` (country_id, country), ``leagues`` (league_id, country_id, league) and
    ``teams`` (team_id, team).
    """

    countries: DataFrame
    leagues: DataFrame
    teams: DataFrame

    @classmethod
    def from_tables(
        cls, countries: DataFrame, leagues: DataFrame, teams: DataFrame
    ) -> Self:
        """Build the lookups from three tables, each with its own ID column and a ``name``."""
        return cls(
            countries.selectExpr("country_id", "name AS country"),
            leagues.selectExpr("league_id", "country_id", "name AS league"),
            teams.selectExpr("team_id", "name AS team"),
        )

    @classmethod
    def from_stacked(cls, names: DataFrame) -> Self:
        """Split a combined table into the three lookups by its ``kind`` column."""

        def select_kind(kind: str, *extra_columns: str) -> DataFrame:
            filtered = names.where(f"kind = '{kind}'")
            return filtered.selectExpr(
                f"entity_id AS {kind}_id", *extra_columns, f"name AS {kind}"
            )

        return cls(
            select_kind("country"),
            select_kind("league", "country_id"),
            select_kind("team"),
        )


def with_names(matches: DataFrame, names: Names) -> DataFrame:
    """Add league and country names to each match, or null where the lookup has no entry."""
    enriched = lookup_join(
        lookup_join(matches, names.leagues, LEAGUE_KEY), names.countries, ["country_id"]
    )
    return enriched.select(*matches.columns, "league", "country")
