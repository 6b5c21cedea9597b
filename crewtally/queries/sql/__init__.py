"""Reference implementations of the queries, written in DuckDB SQL over the input tables.

The SQL is deliberately naive, using fan-out joins, correlated subqueries and all-pairs
comparisons, so that it validates the optimisations in the Spark jobs. A file can query the
results of other files by declaring them as dependencies in a ``-- needs:`` line, and can inline
another file's SQL with ``$name`` to run it on different input.
"""

import re
from datetime import date
from importlib.resources import files

from crewtally.queries.defaults import REPORT_DATE


def statement(name: str, report_date: date = REPORT_DATE) -> str:
    """Build a self-contained statement from ``<name>.sql``, with its dependencies as CTEs."""
    ctes = {"report": f"SELECT DATE '{report_date.isoformat()}' AS report_date\n"}
    _add_step(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _add_step(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    body = _read_sql(name)
    for line in re.findall(r"^-- needs: (.+)$", body, re.MULTILINE):
        for dependency in line.split(", "):
            _add_step(dependency, ctes)
    ctes[name] = re.sub(r"\$(\w+)", lambda match: _read_sql(match[1]), body)


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
