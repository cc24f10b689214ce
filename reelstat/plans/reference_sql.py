"""DuckDB reference SQL for queries whose result can be stated exactly.

The SQL is written independently of the Spark plans (window-function dedupe, decimal
parsing, ``string_split``) and runs over views named like the tables. The test-suite
compares each query with its reference on the same Parquet files.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``sql/<name>.sql`` shipped beside the plans."""
    return resources.files("reelstat.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def over(views: dict[str, str], body: str) -> str:
    """Prefix ``body`` with CTEs built from other reference statements."""
    ctes = ",\n".join(f"{alias} AS (\n{load_sql(source)}\n)" for alias, source in views.items())
    lines = body.splitlines()
    code = [i for i, line in enumerate(lines) if line.strip() and not line.lstrip().startswith("--")]
    first = lines[code[0]].lstrip() if code else ""
    for opener in ("WITH RECURSIVE ", "WITH "):
        if first.upper().startswith(opener):
            # Merge with the body's own CTE list.
            lines[code[0]] = first[len(opener):]
            return f"{opener}{ctes},\n" + "\n".join(lines)
    return f"WITH {ctes}\n{body}"


def over_catalog(name: str) -> str:
    """A statement over the analytically cleaned catalog, exposed as ``catalog``."""
    return over({"catalog": "analytic_catalog"}, load_sql(name))


def over_parts(name: str) -> str:
    """A statement over the analytic catalog's genre parts, exposed as ``parts``."""
    return over({"catalog": "analytic_catalog", "parts": "tag_parts"}, load_sql(name))
