"""Access to the SQL that states what a job returns."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame


def load_expected_sql(job: Callable[..., DataFrame]) -> str | None:
    """The DuckDB SQL beside ``job``, with ``{{name}}`` filled in from ``fragments``; ``None`` if it has none."""
    package = sys.modules[job.__module__].__package__
    if (
        not package
        or not (statement := files(package) / f"{job.__name__}.sql").is_file()
    ):
        return None

    def fragment(marker: re.Match[str]) -> str:
        return (
            (files(__package__) / "fragments" / f"{marker[1]}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )

    return re.sub(r"\{\{(\w+)\}\}", fragment, statement.read_text(encoding="utf-8"))
