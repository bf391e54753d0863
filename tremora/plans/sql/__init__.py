"""DuckDB statements that state what several jobs return, used to test the Spark jobs.

Each ``NAME.sql`` reads the input tables as views under their own names. A line
``-- uses: panel=build_panel, b`` names other statements whose results the statement reads as
views (``panel`` is the result of ``build_panel.sql``, ``b`` that of ``b.sql``);
:func:`statement` inlines them as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str, folder: Path) -> str:
    return (folder / f"{name}.sql").read_text()


def _uses(text: str) -> list[tuple[str, str]]:
    m = re.search(r"^-- uses:(.*)$", text, flags=re.M)
    out = []
    for item in (m.group(1).split(",") if m else []):
        item = item.strip()
        if item:
            alias, _, source = item.partition("=")
            out.append((alias.strip(), (source or alias).strip()))
    return out


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip().rstrip(";")


def statement(name: str, folder: Path | str | None = None, extra_folders: tuple[Path, ...] = ()) -> str:
    """The self-contained SQL of ``name``, with every statement it uses inlined."""
    folders = [Path(folder) if folder else _HERE, *extra_folders, _HERE]

    def find(n: str) -> str:
        for f in folders:
            if (f / f"{n}.sql").exists():
                return _read(n, f)
        raise FileNotFoundError(n)

    order: list[tuple[str, str]] = []

    def visit(n: str) -> None:
        for alias, source in _uses(find(n)):
            if alias not in [a for a, _ in order]:
                visit(source)
                order.append((alias, source))

    visit(name)
    body = _strip_comments(find(name))
    if not order:
        return body
    ctes = ",\n".join(f"{alias} AS (\n{_strip_comments(find(source))}\n)" for alias, source in order)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
