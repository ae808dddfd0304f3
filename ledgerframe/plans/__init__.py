"""Ready-made jobs.

Each module offers DataFrame-level functions (tables in, result out) and,
for the jobs that read a folder of tables, a ``*_job(spark, base)`` wrapper
that reads them with their declared schemas and writes any new table
versions below ``spark.checkpoint.dir``.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """SQL text (DuckDB dialect, tables as views under their names) stating what job
    ``name`` returns; used to test the Spark plans against an independent engine."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a ``.sql`` file stating their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
