"""DuckDB statements that state what some queries return, used to test them.

Each ``<name>.sql`` runs over views named like the landed tables.
"""

from pathlib import Path

ORACLES = tuple(sorted(p.stem for p in Path(__file__).parent.glob("*.sql")))
