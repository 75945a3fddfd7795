"""Every query of the warehouse, ready to be called with a session and a landing folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import partial

from martwright.catalogue import discover_queries

# Made up for the tests; the SQL statements use the same.
SECRETS = {"scale_factor": "1.37", "salt": "demo-salt:"}


def _with_secrets(query: Callable) -> Callable:
    required = {
        name
        for name, given in inspect.signature(query).parameters.items()
        if given.default is given.empty
    }
    return partial(query, **{name: SECRETS[name] for name in SECRETS.keys() & required})


QUERIES = {name: _with_secrets(query) for name, query in discover_queries().items()}
