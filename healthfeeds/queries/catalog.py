"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from healthfeeds.queries import (
    broker,
    claims,
    clinical,
    control,
    directory,
    exchange,
    ledger,
    members,
    rates,
    settlement,
    store,
    streams,
)

QUERY_MODULES = (
    claims,
    ledger,
    rates,
    members,
    broker,
    settlement,
    directory,
    clinical,
    store,
    exchange,
    control,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and function.__annotations__["return"] is DataFrame
    and not name.startswith("_")
}
