"""Registry of predefined queries by name, used by the CLI."""

import inspect

from forecourt.plans import (
    collection,
    history,
    loading,
    markets,
    models,
    quality,
    questions,
    rankings,
    reports,
    statistics,
    streams,
)

_QUERY_MODULES = (
    questions,
    reports,
    collection,
    loading,
    rankings,
    statistics,
    history,
    markets,
    quality,
    models,
    streams,
)

# Register every public function defined in a query module.
QUERIES = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
