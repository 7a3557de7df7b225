"""What each query returns, stated a second time in DuckDB SQL; the tests compare the two.

A file in ``sql/`` names what it builds on in lines such as ``-- uses: latest, pages=page_counts``.
Each named file becomes a common table expression, under the name before ``=`` if one is given, and
can itself read the ones named before it.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

# In the files, shelf_key(column) stands for a list of (text, number of digits, digits).
_SHELF_KEY_CALL = re.compile(r"shelf_key\(([\w.]+)\)")
_SHELF_KEY_SQL = r"""list_transform(regexp_extract_all(\1, '[^0-9]*[0-9]+|[^0-9]+'), lambda run: (
    rtrim(run, '0123456789'),
    length(regexp_extract(run, '0*([0-9]+)', 1)),
    regexp_extract(run, '0*([0-9]+)', 1)))"""


def list_sql_queries() -> list[str]:
    """The queries whose result SQL can state, which excludes estimates."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def load_query_sql(name: str) -> str:
    """One statement over the tables of a data folder that gives the query's result."""
    (file,) = _SQL_DIR.rglob(f"{name}.sql")
    text = _SHELF_KEY_CALL.sub(_SHELF_KEY_SQL, file.read_text(encoding="utf-8"))
    used = [
        entry.split("=")
        for line in _USES_DIRECTIVE.findall(text)
        for entry in line.split(", ")
    ]
    if not used:
        return text
    tables = ",\n".join(
        f"{names[0]} AS (\n{load_query_sql(names[-1])})" for names in used
    )
    return f"WITH {tables}\nSELECT * FROM (\n{text})\n"
