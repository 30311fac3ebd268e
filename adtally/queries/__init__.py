"""Entry points that run each job in the library on a folder of input tables.

Each function takes a session and a folder laid out as :mod:`adtally.sources.dataset` describes,
and returns a DataFrame. Jobs that persist data write to a new store under the shared checkpoint
folder and return the rows read back from it; the input folder is never modified. Dates, watermarks
and other settings are keyword parameters.

``sql/`` holds equivalent DuckDB queries, which the tests run as an independent check.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?: with (\w+) as (\w+))?\}")


def load_expected_sql(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, which reads views named after the input tables.

    In these files ``${other}`` expands to another query, and ``${other with x as ad_events}``
    expands to that query reading ``x`` in place of the named table.
    """

    def expand_include(match: re.Match[str]) -> str:
        query_name, replacement, table = match.groups()
        subquery = load_expected_sql(query_name)
        return f"(\n{subquery.replace(table, replacement) if table else subquery})"

    statement = (
        files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(expand_include, statement)
