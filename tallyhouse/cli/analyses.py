"""Analysis subcommands that read input files and return a DataFrame."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.arguments import (
    FORMAT_ARG,
    NAMES_ARG,
    NUMBER_LINES_ARG,
    OUTPUT_ARGS,
    Commands,
    argument,
    flag,
    read,
    read_names,
)
from tallyhouse.functions.statistics import AlternativeHypothesis
from tallyhouse.operators.profile import approximate_profile, column_profile
from tallyhouse.plans.appointments.rates import no_show_report
from tallyhouse.plans.experiment import cleaning, resampling, significance
from tallyhouse.plans.markets import spending
from tallyhouse.plans.messages.word_counts import top_message_words
from tallyhouse.plans.named import named_queries
from tallyhouse.plans.soccer import standings, trends
from tallyhouse.scratch import materialize
from tallyhouse.sources import schemas

commands = Commands()

_VISIT_ARGS = (argument("visits", "the visit log"), FORMAT_ARG, NUMBER_LINES_ARG)
_SEED_ARG = argument(
    "--seed", "of the random draws", type=int, default=resampling.DEFAULT_SEED
)
_MATCH_ARGS = (argument("matches", "the match table"), NAMES_ARG, FORMAT_ARG)


@commands.job(
    argument("name", "one of %(choices)s", choices=named_queries(), metavar="name"),
    argument("data_dir", "a folder with one Parquet table for each input"),
    *OUTPUT_ARGS,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a data directory."""
    return named_queries()[args.name](spark, args.data_dir)


@commands.job(
    argument("table", "any flat Parquet table"),
    flag("--approximate", "estimate the distinct counts, which is much cheaper"),
    *OUTPUT_ARGS,
)
def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the nulls and distinct values in each column of a table."""
    df = spark.read.parquet(args.table)
    return approximate_profile(df) if args.approximate else column_profile(df)


@commands.job(
    *_VISIT_ARGS,
    argument("--level", "the significance level", type=float, default=0.05),
    argument(
        "--alternative",
        "what to show about the control rate",
        choices=[alternative.value for alternative in AlternativeHypothesis],
        default=AlternativeHypothesis.SMALLER.value,
    ),
    *OUTPUT_ARGS,
)
def ab_test(spark: SparkSession, args: Namespace) -> DataFrame:
    """Test whether the new page converts better than the old one."""
    visits_df = read(spark, args, args.visits, schemas.AB_VISITS)
    return significance.decision_report(visits_df, args.level, args.alternative)


@commands.job(
    *_VISIT_ARGS,
    argument("--draws", "how many", type=int, default=10_000),
    _SEED_ARG,
    *OUTPUT_ARGS,
)
def ab_null_draws(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate the experiment's p-value by sampling from the null distribution."""
    cleaned_df = cleaning.clean_visits(
        read(spark, args, args.visits, schemas.AB_VISITS)
    )
    return resampling.null_summary(
        resampling.sample_null_distribution(cleaned_df, args.draws, args.seed)
    )


@commands.job(
    *_VISIT_ARGS,
    argument("--resamples", "how many", type=int, default=500),
    _SEED_ARG,
    *OUTPUT_ARGS,
)
def ab_bootstrap(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bootstrap a confidence interval for the conversion rate difference by resampling users."""
    cleaned_df = cleaning.clean_visits(
        read(spark, args, args.visits, schemas.AB_VISITS)
    )
    return resampling.bootstrap_interval(cleaned_df, args.resamples, args.seed)


@commands.job(
    argument("answers", "the answers to the questionnaire"),
    FORMAT_ARG,
    argument(
        "--markets", "the candidate countries", nargs="+", default=spending.MARKETS
    ),
    argument(
        "--price", "of a month's subscription", type=float, default=spending.PRICE
    ),
    *OUTPUT_ARGS,
)
def best_markets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank candidate markets by monthly spend and select two."""
    survey_df = read(
        spark,
        args,
        args.answers,
        schemas.CODER_SURVEY,
        required=spending.RANKING_INPUT_COLUMNS,
    )
    return spending.market_report(survey_df, args.markets, args.price)


@commands.job(argument("export", "the appointment export"), FORMAT_ARG, *OUTPUT_ARGS)
def no_shows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report no-show rates by gender, age group, reminder, and health and welfare flags."""
    return no_show_report(
        read(spark, args, args.export, schemas.APPOINTMENTS, by_position=True)
    )


@commands.job(
    *_MATCH_ARGS,
    flag("--include-away-only", "also list teams that never hosted"),
    *OUTPUT_ARGS,
)
def league_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the final standings for each league and season."""
    matches_df = read(spark, args, args.matches, schemas.SOCCER_MATCHES)
    return standings.build_league_tables(
        matches_df, read_names(spark, args), args.include_away_only
    )


@commands.job(
    *_MATCH_ARGS,
    argument("--teams", "names, in place of the leaders", nargs="+"),
    *OUTPUT_ARGS,
)
def team_trends(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute season-over-season trends for the top six teams in each league."""
    return trends.compute_leader_trends(
        _compute_standings(spark, args), teams=args.teams
    )


@commands.job(*_MATCH_ARGS, *OUTPUT_ARGS)
def points_regression(spark: SparkSession, args: Namespace) -> DataFrame:
    """Regress season points on goals for and against, with a full summary for each league."""
    standings_df = materialize(_compute_standings(spark, args))
    fits_df = trends.fit_points_regression(standings_df)
    summary_df = trends.summarize_regression(standings_df)
    return fits_df.join(summary_df, ["league_id", "predictor", "n"])


@commands.job(
    argument("messages", "the message table"),
    FORMAT_ARG,
    argument("--conversation", "one handle_id, in place of all", type=int),
    argument("--top", "how many words", type=int, default=20),
    argument("--stop-words", "more words to leave out", nargs="+", default=()),
    *OUTPUT_ARGS,
)
def top_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the most frequent words in conversations."""
    messages_df = read(spark, args, args.messages, schemas.TEXT_MESSAGES)
    return top_message_words(messages_df, args.conversation, args.top, args.stop_words)


def _compute_standings(spark: SparkSession, args: Namespace) -> DataFrame:
    totals_df = standings.aggregate_team_totals(
        read(spark, args, args.matches, schemas.SOCCER_MATCHES)
    )
    return standings.build_standings(totals_df, read_names(spark, args))
