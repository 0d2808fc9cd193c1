"""Reference definitions of each job's output, in plain DuckDB SQL over its input tables.

The statements are stored in the ``sql`` directory next to each job's code and can reference each
other by name. They favor readability over scalability and serve as an independent check of the
Spark plans. Columns with unspecified values, such as surrogate keys, are omitted.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by file stem."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_definition_query(name: str) -> str:
    """Build a single query for the statement ``name``, with its transitive dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", statements()[current])
        dependencies[current] = [source for source in sources if source in statements()]
        pending += [
            source for source in dependencies[current] if source not in dependencies
        ]
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})" for cte_name in cte_order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
