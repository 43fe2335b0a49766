"""Parse raw JSON Lines records and CSV observations line by line to isolate malformed records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField

from skyledger.functions import json_text
from skyledger.functions.parsing import matches
from skyledger.operators.cleaning import conform_to_schema
from skyledger.operators.rows import with_parsed
from skyledger.schemas import OBSERVATION_COLUMNS, RAW_RECORD_SCHEMA

_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_RECORD = f"{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(OBSERVATION_COLUMNS) - 1}}}"
_CSV_HEADER = ",".join(f'(?:{name}|"{name}")' for name in OBSERVATION_COLUMNS)


class ParsedLines(NamedTuple):
    """Rows parsed from well-formed lines, and the unmodified malformed lines."""

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str, text_column: str) -> DataFrame:
    """Read text files into rows of ``line_id``, ``file_name`` and line text, as input for the parsers below."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name AS file_name",
        f"value AS {text_column}",
    )


def _record_field(field: StructField) -> str:
    if field.dataType == DoubleType():
        return f"{json_text.json_number('document', f'$.{field.name}')} AS {field.name}"
    return f"{json_text.extract_raw_member('json_text', 'spelled', field.name)} AS {field.name}"


def parse_record_lines(lines: DataFrame) -> ParsedLines:
    """Parse each ``json_text`` that holds a single JSON object using the raw record schema.

    Coordinates must be JSON numbers. All other fields remain strings and are validated during cleaning.
    """
    documents = with_parsed(lines, document=json_text.json_object("json_text"))
    objects = with_parsed(
        documents.filter("document IS NOT NULL"),
        spelled=json_text.spelled_object("json_text"),
    )
    return ParsedLines(
        accepted=objects.selectExpr(
            "line_id", "file_name", *map(_record_field, RAW_RECORD_SCHEMA)
        ),
        rejected=documents.filter("document IS NULL").drop("document"),
    )


def parse_preview_lines(lines: DataFrame) -> ParsedLines:
    """Parse each ``csv_text`` with 19 properly quoted fields into ``line_id`` followed by the observation columns.

    Headers and empty lines are skipped. Fields that are empty or cannot be cast become null.
    Derived columns are not recomputed, so manual edits are preserved.
    """
    records = lines.filter(f"csv_text != '' AND NOT {matches('csv_text', _CSV_HEADER)}")
    well_formed = matches("csv_text", _CSV_RECORD)
    string_schema = ", ".join(f"{name} string" for name in OBSERVATION_COLUMNS)
    fields = with_parsed(
        records.filter(well_formed),
        fields=f"""from_csv(csv_text, '{string_schema}', map('escape', '"'))""",
    ).select("line_id", "fields.*")
    return ParsedLines(
        accepted=conform_to_schema(fields, keep=("line_id",)),
        rejected=records.filter(f"NOT {well_formed}"),
    )
