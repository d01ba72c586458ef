"""Reference SQL for the warehouse queries, written independently of the Spark plans.

Each ``<name>.sql`` file beside this module states what one query returns, as
plain DuckDB-dialect SQL over the raw extracts (views named ``shop_*``).  The
files continue the WITH list of ``staged_sources.sql``; a ``-- uses: a, b``
header pulls other queries in as common table expressions.  The SQL spells
out the literal join chains (for example every line repeated per stock row in
the category revenue groups) so that the Spark rewrites are checked against
the plain definition.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent
PREFIX_FILE = "staged_sources.sql"


def _body(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    kept = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line.split(":", 1)[1].split(",") if u.strip()]
        else:
            kept.append(line)
    return uses, "\n".join(kept).strip()


def _as_subquery(body: str) -> str:
    return "WITH " + body[1:].lstrip() if body.startswith(",") else body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != PREFIX_FILE)


def reference_sql(name: str) -> str:
    """Complete SQL text for ``name``, dependencies included."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _body(n)[0]:
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    parts = [(SQL_DIR / PREFIX_FILE).read_text().strip()]
    for dep in order:
        parts.append(f", {dep} AS (\n{_as_subquery(_body(dep)[1])}\n)")
    body = _body(name)[1]
    parts.append(body if body.startswith(",") else "\n" + body)
    return "\n".join(parts)
