"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file computes the same result as the Spark query of that
name over the same tables registered as views.  Tests run both and compare.
A file whose first line is ``-- with: <name>, ...`` builds on the common table
expressions in the files of those names, so each shared rule is stated once.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    shared: dict[str, str] = {}  # in the order in which they build on each other

    def read(name: str) -> str:
        text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
        if text.startswith("-- with:"):
            others, text = text.removeprefix("-- with:").split("\n", 1)
            for other in others.split(","):
                if (other := other.strip()) not in shared:
                    shared[other] = read(other)
        return text.removeprefix("with ") if name.startswith("_") else text

    query = read(name)
    if not shared:
        return query
    return "with " + ",\n".join(shared.values()) + ("\n" if query.lower().startswith("select") else ",\n") + query


def available() -> list[str]:
    names = []
    for entry in resources.files(__package__).iterdir():
        n = entry.name
        if n.endswith(".sql") and not n.startswith("_"):
            names.append(n[: -len(".sql")])
    return sorted(names)
