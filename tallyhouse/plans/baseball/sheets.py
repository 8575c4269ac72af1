"""Game sheets: a denormalized view of team appearances with park, manager and lineup names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.schemas import LINEUP_SLOTS
from tallyhouse.sources.store import TableStore

GAME_SHEETS = "game_sheets"

_SHEET_KEY = ["game_id", "team_id"]
_APPEARANCE_TYPES_BY_LIST = {
    "managers": ["MM"],
    "lineup": [f"O{slot}" for slot in LINEUP_SLOTS],
}


def build_game_sheets(store: TableStore) -> DataFrame:
    """Build one row per team appearance in ``store``, and register the ``game_sheets`` temp view.

    Name arrays are sorted by appearance type, then by person ID. A missing name falls back to the
    person ID.
    """
    games = store.read("game").select("game_id", "played_on", "park_id")
    sheets = (
        store.read("team_appearance")
        .select(*_SHEET_KEY, "home", "score")
        .join(games, "game_id")
    )
    sheets = sheets.join(_collect_person_names(store), _SHEET_KEY, "left")
    sheets = lookup_join(
        sheets, store.read("park").selectExpr("park_id", "name AS park"), ["park_id"]
    )
    sheets = lookup_join(
        sheets, store.read("team").select("team_id", "nickname"), ["team_id"]
    )
    name_arrays = (
        coalesce(column, array()).alias(column) for column in _APPEARANCE_TYPES_BY_LIST
    )
    sheets = sheets.select(
        *_SHEET_KEY, "played_on", "park", "nickname", "home", "score", *name_arrays
    )
    sheets.createOrReplaceTempView(GAME_SHEETS)
    return sheets


def _collect_person_names(store: TableStore) -> DataFrame:
    def collect_names(types: list[str]) -> Column:
        entry = struct("appearance_type_id", "person_id", "name")
        entries = collect_set(when(col("appearance_type_id").isin(types), entry))
        return sort_array(entries)["name"]

    has_name = coalesce("first_name", "last_name").isNotNull()
    display_name = coalesce(
        when(has_name, concat_ws(" ", "first_name", "last_name")), "person_id"
    )
    persons = store.read("person").select("person_id", display_name.alias("name"))
    type_filter = col("appearance_type_id").isin(
        [code for types in _APPEARANCE_TYPES_BY_LIST.values() for code in types]
    )
    appearances = lookup_join(
        store.read("person_appearance").where(type_filter),
        persons,
        ["person_id"],
        "inner",
    )
    return appearances.groupBy(*_SHEET_KEY).agg(
        *(
            collect_names(types).alias(column)
            for column, types in _APPEARANCE_TYPES_BY_LIST.items()
        )
    )
