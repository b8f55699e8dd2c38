"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<name>.sql`` file is the body of a query over a CTE named ``typed_ledger``
(and over the raw input tables by name).  A body either starts with ``SELECT`` or with
``, more_ctes AS (...)`` followed by ``SELECT``.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("riskframe.jobs").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    folder = resources.files("riskframe.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "typed_ledger.sql")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _as_cte_body(name: str) -> str:
    body = _strip_comments(_read(name)).strip()
    return "WITH " + body[1:].lstrip() if body.startswith(",") else body


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for ``name``: the typed-ledger CTE, then CTEs of the queries it uses.

    A body may name other queries in a ``-- uses: a, b`` line; each becomes a CTE under its name.
    """
    text = _read(name)
    body = _strip_comments(text).strip()
    ctes = [f"typed_ledger AS (\n{_strip_comments(_read('typed_ledger')).strip()}\n)"]
    ctes += [f"{dep} AS (\n{_as_cte_body(dep)}\n)" for dep in _uses(text)]
    head = "WITH " + ",\n".join(ctes)
    return f"{head}\n{body}" if body.startswith(",") else f"{head}\n{body}"
