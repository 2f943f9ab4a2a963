"""Commands that list and run the named queries."""

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.cli.batch import DATA, SAVE
from marketloom.cli.options import Command, deliver, option
from marketloom.clickstream import queries as clickstream
from marketloom.errors import MarketloomError
from marketloom.models import queries as models
from marketloom.plans import queries as plans
from marketloom.quality import queries as quality
from marketloom.streaming import queries as streaming
from marketloom.warehouse import queries as warehouse

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quality, warehouse, clickstream, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def queries(_spark: SparkSession) -> None:
    """List the named queries."""
    for name, function in QUERIES.items():
        print(f"{name:28} {function.__doc__.replace('``', '')}")


def query(
    spark: SparkSession, name: str, data: str, save: str | None, **settings: object
) -> None:
    """Run a named query over a directory of landed tables."""
    query_kwargs = {key: value for key, value in settings.items() if value is not None}
    if (
        unsupported := query_kwargs.keys()
        - inspect.signature(QUERIES[name]).parameters.keys()
    ):
        raise MarketloomError(f"{name} takes no --{', --'.join(sorted(unsupported))}")
    deliver(QUERIES[name](spark, data, **query_kwargs), save)


COMMANDS = (
    Command(queries),
    Command(
        query,
        option(
            "name",
            "one of those that the command 'queries' lists",
            choices=list(QUERIES),
            metavar="NAME",
        ),
        DATA,
        option(
            "--output",
            "folder for the tables that the query writes; scratch space otherwise",
            default=None,
        ),
        option(
            "--cutoff",
            "first date that a model may not learn from",
            type=date.fromisoformat,
            default=None,
        ),
        SAVE,
    ),
)
