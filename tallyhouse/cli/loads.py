"""Subcommands that write files, load tables and inspect the table store."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.arguments import (
    FORMAT_ARG,
    NUMBER_LINES_ARG,
    OUTPUT_ARGS,
    Commands,
    argument,
    flag,
    read,
    map_input_paths,
)
from tallyhouse.plans.baseball import sheets
from tallyhouse.plans.baseball.database import (
    build_database,
    build_from_files,
    row_counts,
)
from tallyhouse.plans.baseball.importing import import_game_log
from tallyhouse.plans.markets import importing
from tallyhouse.plans.messages.export import export_text
from tallyhouse.plans.playlists import building
from tallyhouse.plans.warehouse import ingest, load, raw, reports
from tallyhouse.plans.warehouse.extract import (
    extract_and_land,
    get_request_landing_zone,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.store import TableStore

commands = Commands()

_LANDING_ARG = argument("landing", "the folder of the landing zone")
_STORE_ARG = argument("store", "the folder of the stored tables")
_STAR_REPORTS = {
    "backlog": reports.backlog,
    "resolution-times": reports.resolution_times,
    "top-locations": reports.top_locations,
}


@commands.job(
    argument("source", "the service requests"),
    _LANDING_ARG,
    argument("first", "the run date, as yyyy-mm-dd", type=date.fromisoformat),
    argument(
        "last", "the last of a range of run dates", type=date.fromisoformat, nargs="?"
    ),
    FORMAT_ARG,
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract requests closed the day before each run date into the landing zone."""
    source_df = read(spark, args, args.source, schemas.SERVICE_REQUESTS)
    landing_zone = get_request_landing_zone(spark, args.landing)
    extract_and_land(source_df, landing_zone, args.first, args.last or args.first)


@commands.job(
    argument("files", "a folder of files that each hold a JSON array of requests"),
    _STORE_ARG,
    flag("--newest-only", "take only the most recently modified files"),
)
def raw_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the typed raw table with records from JSON array files."""
    raw.load_json_arrays(TableStore(spark, args.store), args.files, args.newest_only)


@commands.job(
    _LANDING_ARG,
    _STORE_ARG,
    argument("--until", "the last run date", type=date.fromisoformat),
)
def full_load(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema from all requests in the landing zone."""
    load.full_load(
        TableStore(spark, args.store),
        get_request_landing_zone(spark, args.landing),
        args.until,
    )


@commands.job(
    _LANDING_ARG,
    _STORE_ARG,
    argument("run_date", "as yyyy-mm-dd", type=date.fromisoformat),
)
def daily_load(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed requests for one run date into the star schema."""
    landing_zone = get_request_landing_zone(spark, args.landing)
    load.daily_load(TableStore(spark, args.store), landing_zone, args.run_date)


@commands.job(
    argument(
        "files",
        "JSON arrays of requests, with a time like 20240305T021500 in their paths",
    ),
    _LANDING_ARG,
    _STORE_ARG,
    flag("--merge", "merge them into the stored star instead of building it anew"),
)
def load_extracts(spark: SparkSession, args: Namespace) -> None:
    """Load extract files through the landing, raw and staging layers and publish the star schema."""
    landing_zone = get_request_landing_zone(spark, args.landing)
    ingest.load_extracts(
        TableStore(spark, args.store), landing_zone, args.files, args.merge
    )


@commands.job(
    argument("report", "which one", choices=_STAR_REPORTS), _STORE_ARG, *OUTPUT_ARGS
)
def star_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report against the production tables of a stored star schema."""
    store = TableStore(spark, args.store)
    return _STAR_REPORTS[args.report](
        load.read_requests(store), load.read_locations(store)
    )


@commands.job(
    argument("files", "the answers to the questionnaire, as CSV in any mix of layouts"),
    _STORE_ARG,
    argument(
        "--schema", "the columns to import, such as 'respondent_id bigint, age int'"
    ),
    argument(
        "--required",
        "columns that each file needs",
        nargs="*",
        default=["respondent_id"],
    ),
)
def import_answers(spark: SparkSession, args: Namespace) -> None:
    """Import survey responses into one typed table, matching columns by name."""
    schema = args.schema or schemas.CODER_SURVEY
    importing.import_answers(
        TableStore(spark, args.store), args.files, schema, args.required
    )


@commands.job(
    argument("log", "the game log, as CSV"),
    argument("root", "the folder for the table's files"),
    argument("--table", "its name in the catalog", default="imported_game_log"),
    flag("--append", "add to the table instead of replacing it"),
)
def import_games(spark: SparkSession, args: Namespace) -> None:
    """Import the game log as a catalog table and populate its game key."""
    import_game_log(spark, args.log, args.root, args.table, args.append)


@commands.job(
    argument("log", "the game log"),
    argument(
        "codes",
        "persons, parks, teams, appearance types: stacked, or four paths",
        nargs="+",
    ),
    _STORE_ARG,
    FORMAT_ARG,
    NUMBER_LINES_ARG,
    flag("--strict", "fail on a broken reference instead of quarantining the row"),
    *OUTPUT_ARGS,
)
def build_baseball(spark: SparkSession, args: Namespace) -> DataFrame:
    """Normalize the game log into an eight-table database and return the row counts."""
    store = TableStore(spark, args.store)
    if len(args.codes) == 1:
        game_log_df = read(spark, args, args.log, schemas.GAME_LOG)
        codes_df = read(spark, args, args.codes[0], schemas.BASEBALL_CODES)
        build_database(store, game_log_df, codes_df, args.strict)
    else:
        paths = map_input_paths(args.codes, schemas.BASEBALL_CODE_FILES)
        build_from_files(
            store, args.log, paths, args.format, args.number_lines, args.strict
        )
    return row_counts(store)


@commands.job(_STORE_ARG, *OUTPUT_ARGS)
def game_sheets(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each team's games in the baseball database, with park, manager and lineup names."""
    return sheets.build_game_sheets(TableStore(spark, args.store))


@commands.job(
    argument("messages", "the message table"),
    argument("folder", "where to write the text files"),
    FORMAT_ARG,
    argument("--conversation", "one handle_id, in place of all", type=int),
    flag("--append", "add the new messages to an earlier export"),
)
def export_messages(spark: SparkSession, args: Namespace) -> None:
    """Export conversations as human-readable text files."""
    messages_df = read(spark, args, args.messages, schemas.TEXT_MESSAGES)
    export_text(messages_df, args.folder, args.conversation, args.append)


@commands.job(
    argument("pages", "the fetched pages of liked videos"),
    argument("catalog", "the track catalog"),
    argument("folder", "a new folder for the request bodies and the rejects"),
    FORMAT_ARG,
)
def build_playlists(spark: SparkSession, args: Namespace) -> None:
    """Write the API request bodies for each account's playlist without sending them."""
    pages_df = read(spark, args, args.pages, schemas.LIKED_VIDEO_PAGES)
    catalog_df = read(spark, args, args.catalog, schemas.TRACK_CATALOG)
    building.build_playlists(pages_df, catalog_df, args.folder)


@commands.job(_STORE_ARG)
def list_tables(spark: SparkSession, args: Namespace) -> None:
    """Print the names of the stored tables."""
    for name in TableStore(spark, args.store).names():
        print(name)


@commands.job(argument("folder", "a store or a landing zone"))
def list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print obsolete paths, which are safe to delete while no job is running."""
    store = TableStore(spark, args.folder)
    storage = store if store.names() else get_request_landing_zone(spark, args.folder)
    for path in storage.obsolete_paths():
        print(path)


@commands.job(
    _STORE_ARG,
    argument("statement", "such as 'SELECT * FROM prod_dim_agency'"),
    *OUTPUT_ARGS,
)
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL against the stored tables. Dots in table names become underscores."""
    TableStore(spark, args.store).create_views()
    return spark.sql(args.statement)


@commands.job(_STORE_ARG)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all stored tables, merging upserts into their base files to speed up reads."""
    store = TableStore(spark, args.store)
    with store.transaction():
        for name in store.names():
            store.compact(name)
