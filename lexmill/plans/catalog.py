"""Job registry used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lexmill.plans import (
    books,
    chapter_topics,
    companies,
    cooccurrence,
    estimates,
    frequency,
    keywords,
    lookups,
    matrices,
    news,
    news_topics,
    phrases,
    report,
    sentiment,
    speeches,
    statements,
    streams,
)

Job = Callable[..., DataFrame]

MODULES = (
    books,
    lookups,
    frequency,
    keywords,
    sentiment,
    phrases,
    cooccurrence,
    matrices,
    speeches,
    news,
    companies,
    news_topics,
    chapter_topics,
    estimates,
    streams,
    statements,
    report,
)


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name. Jobs are the public functions defined in ``MODULES``."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
