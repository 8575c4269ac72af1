"""Import the CSV game log into a catalog table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.plans.baseball.games import with_game_id
from tallyhouse.sources import catalog, schemas
from tallyhouse.sources.csv_files import read_csv

log = logging.getLogger(__name__)


def import_game_log(
    spark: SparkSession,
    csv_path: str,
    root: str,
    table: str = "imported_game_log",
    append: bool = False,
) -> DataFrame:
    """Save all game log columns plus ``game_id`` as a catalog table under ``root``.

    If the file already has a ``game_id`` column, only its nulls are filled. The table is
    overwritten unless ``append`` is set. Returns the saved table.
    """
    required_columns = StructType.fromDDL(schemas.GAME_LOG).names
    game_log = with_game_id(
        read_csv(
            spark, csv_path, f"{schemas.GAME_LOG}, game_id string", required_columns
        )
    )
    saved_table = catalog.save_table(game_log, table, root, append)
    log.info("stored tables: %s", ", ".join(catalog.list_tables(spark)))
    return saved_table
