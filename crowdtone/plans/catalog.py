"""Registry of all named queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crowdtone.plans import (
    advice,
    estimates,
    learning,
    market,
    messages,
    network,
    posts,
    quality,
    scoring,
    streams,
)

_MODULES = (
    posts,
    messages,
    scoring,
    advice,
    market,
    quality,
    streams,
    network,
    estimates,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
