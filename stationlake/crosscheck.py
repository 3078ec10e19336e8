"""Independent DuckDB SQL implementations of the queries, used as references in tests.

Each package keeps them in its ``sql`` folder, one statement per file, over views named after the input
tables. A directive such as ``-- uses: weather_labels, hours=kept_hours`` lists the files that a statement
depends on, optionally under an alias. The outermost statement's binding for an alias applies throughout,
so the same gold statements can run over stored, loaded or freshly extracted rows.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_crosscheck_files(extra_roots: Iterable[Path] = ()) -> dict[str, Path]:
    """Map statement names to SQL files in this package and in ``extra_roots`` with the same layout."""
    roots = (Path(__file__).parent, *extra_roots)
    return {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}


def load_crosscheck_sql(name: str, extra_roots: Iterable[Path] = ()) -> str:
    """Return the SQL for statement ``name``, with all of its dependencies included as CTEs."""
    files = find_crosscheck_files(extra_roots)
    source_by_alias: dict[str, str] = {}
    ctes: dict[str, str] = {}

    def resolve(statement_name: str) -> str:
        sql = files[statement_name].read_text(encoding="utf-8")
        uses = [
            entry.strip().partition("=")
            for line in _USES_DIRECTIVE_RE.findall(sql)
            for entry in line.split(",")
        ]
        for alias, _, source in uses:
            source_by_alias.setdefault(alias, source or alias)
        for alias, _, _ in uses:
            if alias not in ctes:
                ctes[alias] = resolve(source_by_alias[alias])
        return sql

    ctes["result"] = resolve(name)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"
