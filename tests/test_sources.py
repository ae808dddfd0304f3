import datetime as dt

from pyspark.sql import functions as F

from ledgerframe.plans import admissions
from ledgerframe.sources.exports import (
    ADMISSIONS_HEADERS,
    combine_years,
    quoted,
    snake_case,
    snake_case_columns,
    write_by_year,
)
from ledgerframe.sources.tables import SCHEMAS
from ledgerframe.sources.versioned import BatchLog, VersionedTable
from plans_text import plan_text


def test_snake_case_names():
    assert snake_case("Entering Grade Level") == "entering_grade_level"
    assert snake_case("G&T-score") == "g_t_score"
    assert snake_case("1") == "c_1"
    assert quoted("a`b") == "`a``b`"


def test_export_headers_and_yearly_tables(spark, scratch_dir):
    t = dt.datetime(2017, 9, 1)
    raw = "`Timestamp` timestamp_ntz, `Entering Grade Level` int, `Overall Score` int, " \
          "`School Preferences` string, `School Assigned` string, `1` int"
    y1 = spark.createDataFrame([(t, None, 99, "A/B", None, 7)], raw)
    y2 = spark.createDataFrame([(None, 2, 50, "C", "none", 8)], raw)
    frames = {
        "2017-18": snake_case_columns(y1, ADMISSIONS_HEADERS),
        "2018-19": snake_case_columns(y2, ADMISSIONS_HEADERS),
    }
    combined = combine_years(frames)
    assert "c_1" in combined.columns and "submitted_at" in combined.columns
    write_by_year(combined.drop("c_1"), f"{scratch_dir}/gt")
    results = spark.read.parquet(f"{scratch_dir}/gt").withColumn("student_id", F.lit(1).cast("long"))
    results = results.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["gt_results"]])
    cleaned = admissions.admissions_results_cleanup(results)
    assert [(r.school_year, r.school_assigned) for r in cleaned.collect()] == [("2017-18", "A/B")]
    pruned = spark.read.parquet(f"{scratch_dir}/gt").filter(F.col("school_year") == "2018-19")
    assert "PartitionFilters: [isnotnull(school_year" in plan_text(pruned, "formatted")


def test_versions_and_batch_logs(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/t")
    assert table.head() is None
    v1 = table.commit(spark.range(3), 1)
    table.publish(1)
    table.commit(v1.filter("id > 0"), 2)
    assert table.head() == 1 and table.read(2).count() == 2 and table.read(1).count() == 3
    log = BatchLog(spark, f"{scratch_dir}/log")
    assert log.read(spark.range(0).schema).count() == 0
    log.write(spark.range(2), 0)
    log.write(spark.range(2), 0)
    log.write(spark.range(1), 1)
    assert log.read().count() == 3
