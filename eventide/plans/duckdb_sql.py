"""DuckDB SQL: each query's statement with the shared decoding prelude.

The statements sit beside the Spark code of their queries as ``<NAME>_SQL``
constants; tables are expected as views named after them (order_feed,
activity_feed, view_feed, products).
"""

from __future__ import annotations

from types import ModuleType

from eventide.plans import common, daily, feeds, live, orders, revenue, summaries, views, visits

MODULES: tuple[ModuleType, ...] = (feeds, summaries, revenue, visits, views, orders, daily, live)


def duckdb_queries() -> dict[str, str]:
    out = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                body = value.lstrip()
                if body.upper().startswith("WITH "):
                    body = ", " + body[5:]
                else:
                    body = "\n" + body
                out[name[:-4].lower()] = f"{common.DECODED_FEEDS_SQL}{body}"
    return out
