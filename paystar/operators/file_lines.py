"""Parse the lines of incoming employee files into validated records.

Parsing and validation process each line independently, so they work for both batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from paystar.functions.csv_fields import field_value, split_record
from paystar.functions.parsing import parse_integer
from paystar.operators.extracts import validate_employees
from paystar.operators.relational import union_all
from paystar.operators.screening import ValidatedRows
from paystar.settings import Settings
from paystar.sources.inputs import EXTRACT_COLUMNS

EMPLOYEE_FIELDS = tuple(EXTRACT_COLUMNS["employees"])
_ID_FIELDS = ("employee_id", "manager_id", "department_id")
_MAX_ID_DIGITS = 18


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split lines into string columns by position, skipping the first line of each file.

    A line without exactly the expected fields is flagged ``malformed``, and all its fields are null.
    """
    split_df = lines.filter("line_no <> 1").withColumn(
        "fields", split_record(col("line_text"), len(EMPLOYEE_FIELDS))
    )
    fields = col("fields")
    field_columns = {
        name: field_value(fields, position)
        for position, name in enumerate(EMPLOYEE_FIELDS)
    }
    return split_df.withColumns({**field_columns, "malformed": fields.isNull()}).drop(
        "fields"
    )


def validate_lines(parsed_df: DataFrame, settings: Settings) -> ValidatedRows:
    """Validate parsed lines as one employee extract, keeping their file name, line number and text.

    An id must be empty or all digits, which also catches a header in the middle of a file.
    """
    parsed_ids = {
        name: parse_integer(col(name), "bigint", _MAX_ID_DIGITS, signed=False)
        for name in _ID_FIELDS
    }
    has_bad_id = lit(False)
    for name, parsed_id in parsed_ids.items():
        has_bad_id |= (col(name) != "") & parsed_id.isNull()
    typed_df = parsed_df.withColumns({**parsed_ids, "bad_id": has_bad_id})
    priority_rules = {"malformed": col("malformed"), "bad_id": col("bad_id")}
    validated = validate_employees(typed_df, settings, priority_rules)
    output_columns = [
        "file_name",
        "line_no",
        "line_text",
        validated.key,
        "cleaned",
        "reason",
    ]
    return ValidatedRows(validated.rows.selectExpr(*output_columns), validated.key)


def count_line_outcomes(
    lines: DataFrame, validated: ValidatedRows, rejected_df: DataFrame
) -> DataFrame:
    """Count each file's ``lines`` by outcome: ``header``, ``loaded``, ``repeated`` or ``refused``.

    Among duplicate records, the first by file name and line number counts as loaded.
    """
    line_key = ["file_name", "line_no"]
    valid_df = validated.rows.select(*line_key, validated.key).join(
        rejected_df, line_key, "left_anti"
    )
    first_occurrences = valid_df.groupBy(validated.key).agg(
        expr("min(file_name) AS file_name")
    )
    lines_by_kind = {
        "line": lines,
        "header": lines.filter("line_no = 1"),
        "passed": valid_df,
        "first": first_occurrences,
        "refused": rejected_df,
    }
    tagged_df = union_all(
        df.selectExpr("file_name", f"'{kind}' AS kind")
        for kind, df in lines_by_kind.items()
    )
    return tagged_df.groupBy("file_name").agg(
        expr("count_if(kind = 'line') AS lines"),
        expr("count_if(kind = 'header') AS header"),
        expr("count_if(kind = 'first') AS loaded"),
        expr("count_if(kind = 'passed') - count_if(kind = 'first') AS repeated"),
        expr("count_if(kind = 'refused') AS refused"),
    )
