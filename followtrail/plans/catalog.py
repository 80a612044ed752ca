"""Catalog of the commands, queries and steps that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from followtrail.content import queries as content
from followtrail.history import queries as history
from followtrail.history import steps as history_steps
from followtrail.ingest import queries as ingest
from followtrail.ingest import steps as ingest_steps
from followtrail.models import queries as models
from followtrail.monitoring import queries as monitoring
from followtrail.network import queries as network
from followtrail.plans import commands
from followtrail.plans import queries as plans
from followtrail.registry import queries as registry
from followtrail.registry import steps as registry_steps
from followtrail.streaming import queries as streaming
from followtrail.trends import queries as trends


def _public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


COMMANDS = _public_functions(commands)
QUERIES = _public_functions(
    plans,
    registry,
    ingest,
    history,
    streaming,
    monitoring,
    trends,
    content,
    network,
    models,
)
STEPS = _public_functions(registry_steps, ingest_steps, history_steps)
