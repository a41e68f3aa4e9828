"""Quote identifiers and string literals for use in SQL expressions."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated SQL argument list."""
    return ", ".join(map(quoted, names))


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
