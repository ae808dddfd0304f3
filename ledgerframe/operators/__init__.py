"""Reusable DataFrame operators.

Each operator takes and returns DataFrames and adds meaning to one or a few
Spark calls: the semantics are spelled out here once (NULL handling, ties,
deduplication) so the jobs in ``ledgerframe.plans`` can be composed from them.
"""
