"""Small typed tables built inside tests."""

from ledgerframe.sources.tables import SCHEMAS


def table(spark, name, rows):
    """A DataFrame with the declared schema of ``name``; rows are dicts, missing columns NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def null_safe(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=null_safe)
