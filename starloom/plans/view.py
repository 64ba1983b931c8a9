"""Reports written in Spark SQL, so that they can be published as catalog views for dashboard tools."""

from __future__ import annotations

import re
from dataclasses import dataclass
from types import ModuleType


def extract_placeholders(query: str) -> set[str]:
    """Return the names of the `{name}` placeholders in a query."""
    return set(re.findall(r"\{(\w+)\}", query))


@dataclass(frozen=True)
class View:
    """A Spark SQL report. Each `{name}` placeholder refers to a table or a previously defined view in the same mart."""

    name: str
    purpose: str
    sql: str

    @property
    def inputs(self) -> set[str]:
        """The names of the tables and views that this view reads."""
        return extract_placeholders(self.sql)


def get_module_views(module: ModuleType) -> dict[str, View]:
    """Return a module's views, keyed by name in definition order."""
    return {view.name: view for view in vars(module).values() if isinstance(view, View)}
