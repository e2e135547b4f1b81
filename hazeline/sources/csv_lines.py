"""Parse readings from individual CSV lines. Malformed lines never fail a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from hazeline.functions.frames import with_expensive_columns
from hazeline.functions.timestamps import parse_timestamp
from hazeline.sources.schemas import CLEAN_COLUMNS, READING_SCHEMA

# Matches a field and its trailing comma. Unlike from_csv, this allows any number of fields and exposes their count.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Valid numeric formats. A plain cast would also accept "0.2f" or "1d", which can come from a misaligned field.
_NUMBER_PATTERNS = {
    DoubleType(): r"^ *+([+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|(?i:[+-]?inf(inity)?|nan)) *+$",
    IntegerType(): r"^ *+[+-]?\d++ *+$",
}


def parse_lines(lines_df: DataFrame, text_col: str = "raw_line") -> DataFrame:
    """Parse each line into typed reading columns, setting ``reason`` if a strict reader would reject the line.

    Null, blank and header lines are dropped. Fields are mapped by position: extra fields are ignored, and those that
    are missing, empty or not of their declared type become null. ``reason`` is the first of ``field_count``,
    ``bad_number``, ``bad_timestamp`` and ``no_station`` that applies. Also supports streaming DataFrames.
    """
    data_lines_df = lines_df.filter(
        rf"{text_col} RLIKE r'\S' AND NOT startswith({text_col}, 'timestamp,')"
    )
    split_df = _with_fields(data_lines_df, text_col)
    typed_cols = {
        field.name: _cast_field(field)
        for field in READING_SCHEMA
        if field.name != "timestamp"
    }
    parsed_df = with_expensive_columns(
        split_df, {"ts": parse_timestamp(_field_text_sql("timestamp")), **typed_cols}
    )
    return parsed_df.withColumn("reason", _rejection_reason()).drop("_fields")


def with_validation_status(
    parsed_df: DataFrame, text_col: str = "raw_line"
) -> DataFrame:
    """Add a ``verdict`` column: ``accepted`` rows keep their parsed values, ``quarantine`` rows their raw text."""
    value_cols = {
        name: F.expr(f"if(reason IS NULL, {name}, NULL)") for name in CLEAN_COLUMNS
    }
    status = F.expr("if(reason IS NULL, 'accepted', 'quarantine')")
    return parsed_df.withColumns(
        {
            **value_cols,
            text_col: F.expr(f"if(reason IS NULL, NULL, {text_col})"),
            "verdict": status,
        }
    )


def _with_fields(lines_df: DataFrame, text_col: str) -> DataFrame:
    """Split each line into unquoted ``_fields``. Most lines have no quotes and use a much cheaper plain split."""
    unquote_sql = """if(field LIKE '"%"', replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    fields_sql = f"transform(regexp_extract_all({text_col} || ',', r'{_FIELD_PATTERN}'), field -> {unquote_sql})"
    # Spark skips codegen for a projection that contains a lambda, so quoted lines are split in a separate one.
    quoted_df = lines_df.withColumn(
        "_fields", F.expr(f"""if(contains({text_col}, '"'), {fields_sql}, NULL)""")
    )
    return with_expensive_columns(
        quoted_df, {"_fields": F.expr(f"coalesce(_fields, split({text_col}, ','))")}
    )


def _field_text_sql(name: str) -> str:
    return f"get(_fields, {READING_SCHEMA.names.index(name)})"


def _cast_field(field: StructField) -> Column:
    text_sql = _field_text_sql(field.name)
    if field.dataType not in _NUMBER_PATTERNS:
        return F.expr(f"nullif({text_sql}, '')")
    cast_sql = f"try_cast({text_sql} AS {field.dataType.simpleString()})"
    return F.expr(
        f"if({text_sql} RLIKE r'{_NUMBER_PATTERNS[field.dataType]}', {cast_sql}, NULL)"
    )


def _rejection_reason() -> Column:
    numeric_cols = [
        field.name for field in READING_SCHEMA if field.dataType in _NUMBER_PATTERNS
    ]
    invalid_number_sql = " OR ".join(
        f"({_field_text_sql(name)} <> '' AND {name} IS NULL)" for name in numeric_cols
    )
    return F.expr(f"""
        CASE WHEN size(_fields) <> {len(READING_SCHEMA)} THEN 'field_count'
             WHEN {invalid_number_sql} THEN 'bad_number'
             WHEN ts IS NULL THEN 'bad_timestamp'
             WHEN station_id IS NULL THEN 'no_station' END
    """)
