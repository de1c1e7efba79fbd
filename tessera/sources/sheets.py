"""Parsing of request sheets and owner-change files delivered as CSV lines.

Files arrive in folders; each line keeps its file name, line number and the
file's arrival time, so request order (arrival, file name, line number) is
explicit data rather than an accident of reading order.  Lines are parsed
with Spark's CSV parser (``from_csv``), so quoting such as ``"1,2"`` works
and every cell comes back as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells of a request-sheet line, in sheet order: a skill request (cells 1-4),
# the skill legend (5-7, ignored), a blank cell and a zip request (9-10).
REQUEST_CELLS = ("territory", "employee", "skills", "except_skills", "code", "skill_set", "skill_set_id",
                 "blank", "zip", "town")
REQUEST_FOLDER = "requests"
QUEUE_FOLDER = "queue"


def clean_cell(c: Column) -> Column:
    """Cell trimmed of white space; empty cells are null."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t != "", t)


def csv_cells(line: Column, n: int, prefix: str = "c") -> Column:
    """Struct of ``n`` text cells parsed from one CSV line; missing cells are null."""
    schema = ", ".join(f"{prefix}{i} STRING" for i in range(1, n + 1))
    return F.from_csv(line, schema, {"mode": "PERMISSIVE"})


def request_lines(inbox_line: DataFrame) -> DataFrame:
    """Data lines of the requests folder, one row per (file_name, line_no)."""
    rows = (inbox_line.where((F.col("folder") == REQUEST_FOLDER) & (F.col("line_no") >= 1)
                             & F.col("line").isNotNull())
            .select("file_name", "line_no", "line", "arrived_at"))
    return rows.dropDuplicates(["file_name", "line_no"])


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """Request lines with their ten cells trimmed, empty cells null."""
    parsed = lines.select("file_name", "line_no", "arrived_at", csv_cells(F.col("line"), 10).alias("_c"))
    return parsed.select("file_name", "line_no", "arrived_at",
                         *[clean_cell(F.col(f"_c.c{i + 1}")).alias(name) for i, name in enumerate(REQUEST_CELLS)])


def split_request_sheet(inbox_line: DataFrame) -> DataFrame:
    """Skill requests (cell 1 set) and zip requests (cells 9 and 10 set), one
    row per (kind, file_name, line_no); a line can be both."""
    cells = parse_request_lines(request_lines(inbox_line))
    null = F.lit(None).cast("string")
    skill = cells.where(F.col("territory").isNotNull()).select(
        F.lit("skill").alias("kind"), "file_name", "line_no", "arrived_at", "territory", "employee", "skills",
        "except_skills", null.alias("zip"), null.alias("town"))
    zips = cells.where(F.col("zip").isNotNull() & F.col("town").isNotNull()).select(
        F.lit("zip").alias("kind"), "file_name", "line_no", "arrived_at", null.alias("territory"),
        null.alias("employee"), null.alias("skills"), null.alias("except_skills"), "zip", "town")
    return skill.unionByName(zips)


def request_order() -> list[Column]:
    """Order in which requests are applied: arrival, then file name, then line."""
    return [F.col("arrived_at"), F.col("file_name"), F.col("line_no")]
