"""DuckDB reference queries for the jobs, stored in the `sql` directory next to each job.

They are written for clarity rather than scale, and tests compare job output against them. A
query reads its input tables by name and can include another query as `${package.name}`.
"""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load a SQL statement by `name`, such as 'plans.cleanse_sales', and expand its includes."""
    package, _, stem = name.partition(".")
    return expand_includes(
        (resources.files(f"loadwright.{package}") / "sql" / f"{stem}.sql").read_text()
    )


def expand_includes(sql: str) -> str:
    return re.sub(
        r"\$\{([\w.]+)\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
