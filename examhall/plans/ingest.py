"""Ingest raw tables: declared schemas, exact repeats dropped, rule breakers quarantined.

Each table is reduced to its distinct rows with their multiplicity in one
aggregation, the rule flags are added, and that staging result is written
once. Clean rows, quarantined rows (with the names of the rules they break)
and the counts are all read from the staged files, so the raw files are
scanned once. All snapshots are published in one commit after every table
has been written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examhall.operators.quality import broken_rules
from examhall.plans.warehouse import Warehouse
from examhall.sources.schemas import CORE_TABLES
from examhall.sources.tables import read_table


def ingest_tables(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                  tables: list[str] | None = None) -> DataFrame:
    """Load every raw table under ``root`` and publish clean snapshots; one row of counts per table."""
    wh = warehouse or Warehouse.default(spark)
    names = tables or list(CORE_TABLES)
    segments, stats = [], []
    for name in names:
        raw = read_table(spark, root, name)
        cols = raw.columns
        staged_df = (raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
                     .withColumn("broken_rules", broken_rules(name)))
        staging = wh.stage(f"{name}_staging", staged_df)
        staged = spark.read.parquet(staging.path)
        bad = F.size("broken_rules") > 0
        segments += [staging,
                     wh.stage(name, staged.where(~bad).select(*cols)),
                     wh.stage(f"{name}_quarantine", staged.where(bad).select(*cols, "broken_rules"))]
        stats.append(staged.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("repeats_dropped"),
            F.count_if(bad).alias("rows_quarantined")))
    report = stats[0]
    for s in stats[1:]:
        report = report.unionByName(s)
    report = report.withColumn(
        "rows_written", F.col("rows_read") - F.col("repeats_dropped") - F.col("rows_quarantined"))
    report_seg = wh.stage("ingest_report", report.coalesce(1))
    wh.commit(segments + [report_seg], job="ingest_tables")
    return spark.read.parquet(report_seg.path)


def _distinct_count(t: str) -> str:
    return f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}))"


# Rule-breaking condition per table, as DuckDB SQL over a row (mirrors operators.quality.rules).
_BROKEN_SQL = {
    "teacher": "is_admin NOT IN (0, 1) OR approval_status NOT IN (0, 1)",
    "student": "age NOT BETWEEN 6 AND 119",
    "question": ("is_deleted NOT IN (0, 1) OR octet_length(encode(question_body)) > 4000 OR "
                 "octet_length(encode(option_1)) > 255 OR octet_length(encode(option_2)) > 255 OR "
                 "octet_length(encode(option_3)) > 255 OR octet_length(encode(option_4)) > 255 OR "
                 "octet_length(encode(correct_answer)) > 255"),
    "question_set": "total_marks <= 0",
    "question_set_question": "mark_of_question <= 0",
    "exam": "exam_type NOT IN ('Scheduled', 'Practice')",
    "exam_answer": "octet_length(encode(given_answer)) > 4000",
}

# Expected-result SQL (DuckDB dialect) for the ingest report.
INGEST_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_read, COUNT(*) - {_distinct_count(t)} AS repeats_dropped, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}) WHERE COALESCE({_BROKEN_SQL.get(t, 'false')}, false)) "
    f"AS rows_quarantined, "
    f"{_distinct_count(t)} - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}) "
    f"WHERE COALESCE({_BROKEN_SQL.get(t, 'false')}, false)) AS rows_written FROM {t}"
    for t in CORE_TABLES)
