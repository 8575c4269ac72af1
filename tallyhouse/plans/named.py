"""Registry of queries that can be run by name against a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.appointments import queries as appointments
from tallyhouse.plans.baseball import queries as baseball
from tallyhouse.plans.experiment import queries as experiment
from tallyhouse.plans.markets import queries as markets
from tallyhouse.plans.messages import queries as messages
from tallyhouse.plans.playlists import queries as playlists
from tallyhouse.plans.soccer import queries as soccer
from tallyhouse.plans.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    appointments,
    baseball,
    experiment,
    markets,
    messages,
    playlists,
    soccer,
    warehouse,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in each ``queries`` module, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
