"""Reference SQL (DuckDB dialect) that states the result of a query.

Each statement lives beside its query's code; this module gathers them by
query name. Tables are referenced as views named after the tables.
"""

from __future__ import annotations

from matchday.plans import feed, listings, players, star, topic, warehouse

ORACLE_SQL: dict[str, str] = {
    name[: -len("_SQL")].lower(): sql
    for module in (feed, topic, listings, players, star, warehouse)
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and isinstance(sql, str)
}
