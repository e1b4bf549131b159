"""Reference SQL (DuckDB dialect) stating what a job returns, one file per job.

A file may name a shared definition as ``{name}``; :func:`load` replaces it with
that definition's SQL in parentheses, so each loaded text is one standalone query
over the archive's tables registered as views under their own names.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


@lru_cache(maxsize=None)
def load(name: str) -> str:
    """The standalone SQL text of ``name``."""
    text = (_DIR / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: "(" + load(m.group(1)) + ")", text)


def available() -> list[str]:
    """Names of all SQL files that state a job's result."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
