"""Registry and discovery of named queries."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.contacts import queries as contacts
from tallyhouse.plans.full_runs import queries as full_runs
from tallyhouse.plans.marks import queries as marks
from tallyhouse.plans.people import queries as people
from tallyhouse.plans.questions import queries as questions
from tallyhouse.plans.text import queries as text
from tallyhouse.plans.weather import queries as weather

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by function name."""
    return discover_queries(
        full_runs, text, contacts, marks, questions, weather, people
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, excluding imported ones."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
