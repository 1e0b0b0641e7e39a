"""Registry of named queries and the reference SQL that defines their expected results.

A named query is a public function ``(spark, data_dir)`` in a package's ``queries`` module. The
package's ``sql`` folder holds reference implementations in DuckDB SQL. They favour simplicity
over scalability and give the tests an independent result to compare against.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL_REFERENCE_PATTERN = re.compile(r"\{([a-z_]+)\}")
_PACKAGES = (
    "cleaning",
    "features",
    "deliveries",
    "regions",
    "audit",
    "exploration",
    "models",
    "dashboard",
    "impact",
    "plans",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return all of the library's query functions, keyed by name."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Compile each SQL file into a standalone statement over the raw tables, keyed by file stem.

    A file may reference another as ``{name}``, which is inlined as a common table expression.
    """
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {path.stem: path.read_text("utf-8") for path in paths}
    refs = {
        name: set(_SQL_REFERENCE_PATTERN.findall(sql))
        for name, sql in templates.items()
    }
    bodies = {
        name: _SQL_REFERENCE_PATTERN.sub(r"\1", sql) for name, sql in templates.items()
    }
    statements, deps = {}, {}
    for name in TopologicalSorter(refs).static_order():
        deps[name] = refs[name].union(*[deps[ref] for ref in refs[name]])
        ctes = [
            f"{cte} AS (\n{bodies[cte]})" for cte in deps if cte in deps[name] | {name}
        ]
        statements[name] = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return statements
