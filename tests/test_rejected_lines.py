"""Why a line is rejected, on small made-up files."""

from fareline.schemas import BRONZE_SCHEMAS
from fareline.sources.csv_formats import parse_lines

COLUMNS = BRONZE_SCHEMAS["monthly_target_trips"].fields[:3]


def rejected(spark, file_format, lines):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    parsed = parse_lines(spark.createDataFrame(rows, "file_path string, line_no long, line string"), file_format, COLUMNS)
    found = parsed.where("rejected is not null").select("line_no", "rejected.*").collect()
    return {r.line_no: (bytes(r.line).decode(), r.reason, r.column_name) for r in found}


def test_reasons_name_the_leftmost_column_of_the_file(spark):
    lines = ["total_target_trips,city_id,month", "n/a,MX01,Dec-2025", "5,MX01", " 5 ,MX01,2025-12-01"]
    assert rejected(spark, "CSV_FORMAT_WITH_HEADER", lines) == {
        2: ("n/a,MX01,Dec-2025", "value", "total_target_trips"),
        3: ("5,MX01", "field_count", None),
    }


def test_header_and_good_lines_are_not_rejected(spark):
    assert rejected(spark, "CSV_FORMAT", ["month,city_id,total_target_trips", "2025-12-01,MX01,5"]) == {}
