"""Raw spreadsheet-style exports: headers with spaces or symbols, one table per year."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header names of the admissions export as it is delivered, and the column each becomes.
ADMISSIONS_HEADERS = {
    "Timestamp": "submitted_at",
    "Entering Grade Level": "entering_grade_level",
    "Overall Score": "overall_score",
    "School Preferences": "school_preferences",
    "School Assigned": "school_assigned",
}


def snake_case(name: str) -> str:
    """``'Entering Grade Level'`` -> ``'entering_grade_level'``; ``'G&T-score'`` -> ``'g_t_score'``;
    a name of only digits such as ``'1'`` -> ``'c_1'``."""
    out = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()
    return f"c_{out}" if not out or out[0].isdigit() else out


def quoted(name: str) -> str:
    """A column reference that accepts spaces, symbols and digit-only names."""
    return "`" + name.replace("`", "``") + "`"


def snake_case_columns(df: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to snake case (or to ``names[col]`` when given)."""
    names = names or {}
    return df.select(*[F.col(quoted(c)).alias(names.get(c, snake_case(c))) for c in df.columns])


def combine_years(frames: dict[str, DataFrame], year_col: str = "school_year") -> DataFrame:
    """Stack yearly tables into one with a ``year_col`` column (missing columns become NULL)."""
    out = None
    for year, frame in frames.items():
        tagged = frame.withColumn(year_col, F.lit(year))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no yearly tables given")
    return out


def write_by_year(df: DataFrame, path: str, year_col: str = "school_year") -> None:
    """Write the combined table partitioned by year, so a filter on the year prunes whole folders."""
    df.write.mode("overwrite").partitionBy(year_col).parquet(path)


def write_yearly_tables(
    df: DataFrame, folder: str, title: str, headers: dict[str, str], year_col: str = "school_year"
) -> dict[str, DataFrame]:
    """Write each year as a table named ``<title> <year>``, with the given headers, and read it back.

    ``headers`` maps each header, which may hold spaces or symbols, to the
    column below it. Every table also becomes a temporary view of the same name,
    so SQL can use it in backquotes.
    """
    tables = {}
    for (year,) in df.select(year_col).distinct().orderBy(year_col).collect():
        name = f"{title} {year}"
        headed = df.where(F.col(year_col) == year).select(*[F.col(c).alias(header) for header, c in headers.items()])
        headed.write.mode("overwrite").parquet(f"{folder}/{name}")
        tables[year] = df.sparkSession.read.schema(headed.schema).parquet(f"{folder}/{name}")
        tables[year].createOrReplaceTempView(quoted(name))
    return tables
