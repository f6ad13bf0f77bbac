"""Load named sources from a settings file to avoid hardcoding addresses and credentials."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

from cohortmill.sources.jdbc import Database
from cohortmill.sources.tables import NamedSources


def load_sources(path: str | os.PathLike) -> NamedSources:
    """Read a JSON object that maps each source's name to a folder or to ``Database`` settings.

    ``${NAME}`` in a string value expands to that environment variable, which must be set.
    """
    settings = json.loads(
        Path(path).read_text(encoding="utf-8"), object_hook=_expand_env_vars
    )
    return NamedSources(
        {
            name: entry if isinstance(entry, str) else Database(**entry)
            for name, entry in settings.items()
        }
    )


def _expand_env_vars(entries: dict[str, object]) -> dict[str, object]:
    def expand(text: str) -> str:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], text)

    return {
        key: expand(value) if isinstance(value, str) else value
        for key, value in entries.items()
    }
