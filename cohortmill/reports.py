"""Report discovery and lookup of reference SQL definitions.

A report is a public function that requires only a session and a source, and returns a DataFrame.
A report ``package.module.name`` may have a file ``package/sql/name.sql`` that defines the same
result in DuckDB SQL, written for clarity rather than scale. The tests check each report against
its definition.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Report = Callable[..., DataFrame]

REPORT_PACKAGES = ("plans", "lookups", "models", "jobs", "streaming")


def discover_reports() -> dict[str, Report]:
    """Return all reports in the library, keyed by function name."""
    reports = {}
    for name in REPORT_PACKAGES:
        package = import_module(f"cohortmill.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            reports.update(
                inspect.getmembers(import_module(module_info.name), _is_report)
            )
    return dict(sorted(reports.items()))


def get_sql_definition(report: Report) -> str | None:
    """Return the SQL definition of ``report``, or None if it has no exact SQL equivalent."""
    package = report.__module__.rpartition(".")[0]
    if not package:
        return None
    file = resources.files(package) / "sql" / f"{report.__name__}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def _is_report(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "source"] and signature.return_annotation == "DataFrame"
    )
