"""DuckDB statements that state what a job returns, kept beside the job's code.

Each ``<name>.sql`` file computes the same result as job ``<name>`` over the
input tables registered as views under their own names. Tests compare the
two, so every statement is written independently of the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def names() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(_files())


def statement(name: str) -> str:
    """The statement for job ``name``."""
    return _files()[name].read_text(encoding="utf-8")
