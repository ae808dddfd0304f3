"""Structured Streaming jobs built on the batch operators.

Every job reads a file stream, runs each micro-batch through the same
DataFrame operators as the batch jobs (``foreachBatch``) and writes its
outputs keyed by batch id, so a batch replayed after a failure rewrites
the same files instead of adding rows. Progress lives in the query's
checkpoint, so a restarted job resumes after the last committed batch.
Stateful steps (deduplication across batches, running aggregates) use
Spark's state store.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the final table of streaming job ``name`` (it equals the batch result)."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the streaming jobs that have a ``.sql`` file stating their final table."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
