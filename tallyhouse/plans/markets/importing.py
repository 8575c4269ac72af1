"""Import survey answers from CSV files with varying column layouts."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from tallyhouse.reporting import report
from tallyhouse.sources import schemas
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.store import TableStore

ANSWERS_TABLE = "answers"
MALFORMED_ANSWERS_TABLE = "answers.unreadable"


def import_answers(
    store: TableStore,
    path: str,
    schema: str = schemas.CODER_SURVEY,
    required_columns: Collection[str] = ("respondent_id",),
) -> DataFrame:
    """Overwrite the typed answers table from CSV files and return it.

    Columns are matched by name, and an invalid header in any file fails the whole import. Records
    that don't match their header or column types are quarantined in a separate table as raw text,
    along with their source file.
    """
    df = read_csv(
        store.spark, path, schema, required_columns, extra=["source_file", "unreadable"]
    )
    with store.transaction():
        store.drop(ANSWERS_TABLE)
        store.create(ANSWERS_TABLE, schema)
        store.create(MALFORMED_ANSWERS_TABLE, "source_file string, unreadable string")
        target_table = when(isnull("unreadable"), ANSWERS_TABLE).otherwise(
            MALFORMED_ANSWERS_TABLE
        )
        store.replace_split([ANSWERS_TABLE, MALFORMED_ANSWERS_TABLE], df, target_table)
    if store.has_files(MALFORMED_ANSWERS_TABLE):
        report(
            "unreadable records", store.read(MALFORMED_ANSWERS_TABLE).groupBy().count()
        )
    return store.read(ANSWERS_TABLE)
