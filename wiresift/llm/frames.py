"""Input and output column conventions shared by all corpus operators.

An operator reads specific columns, such as ``doc_id`` and ``text``. All input columns are passed through
in a single struct, so their names cannot collide with intermediate columns. A result column replaces any
input column with the same name. Columns that an operator does not read may have duplicate names, as can
happen after a join.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from wiresift.functions.expressions import aliased_columns

ROW_COLUMN = "row"
# A salt that distributes even fully identical rows and is stable across task retries.
PARTITION_ID_EXPR = "spark_partition_id()"
# Appended to a duplicate column name inside the struct, once per earlier occurrence.
DUPLICATE_NAME_MARKER = "\x1f"


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate IDs, and sorts by ID with nulls last."""
    return struct(
        *aliased_columns(
            no_id="doc_id IS NULL",
            doc_id="doc_id",
            text_hash="xxhash64(text, text IS NULL)",
        )
    )


def _deduplicate_column_names(df: DataFrame) -> DataFrame:
    name_counts, names = Counter(), []
    for name in df.columns:
        names.append(name + DUPLICATE_NAME_MARKER * name_counts[name.lower()])
        name_counts[name.lower()] += 1
    return df if names == df.columns else df.toDF(*names)


def nest_columns(df: DataFrame, **derived_cols: Column) -> DataFrame:
    """Nest all input columns in the ``row`` struct and add ``derived_cols`` at the top level."""
    aliased_cols = (column.alias(name) for name, column in derived_cols.items())
    return _deduplicate_column_names(df).select(
        struct("*").alias(ROW_COLUMN), *aliased_cols
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns from the ``row`` struct, followed by ``result_cols``."""
    replaced_names = {name.lower() for name in result_cols}
    original_names = {
        field: field.rstrip(DUPLICATE_NAME_MARKER)
        for field in df.schema[ROW_COLUMN].dataType.names
    }
    passthrough = {
        field: name
        for field, name in original_names.items()
        if name.lower() not in replaced_names
    }
    if list(passthrough.values()) == list(original_names):
        return df.select(f"{ROW_COLUMN}.*", *result_cols)
    return df.select(
        *(col(ROW_COLUMN)[field].alias(name) for field, name in passthrough.items()),
        *result_cols,
    )


def nest_columns_without_text(df: DataFrame, **derived_cols: Column) -> DataFrame:
    """Like ``nest_columns``, for operators that consume the text: ``text`` is top-level and ``row.text`` is empty."""
    return nest_columns(df, text=sanitized_text(), **derived_cols).withColumn(
        ROW_COLUMN, col(ROW_COLUMN).withField("text", lit(""))
    )


def unnest_columns_without_text(df: DataFrame, *result_cols: str) -> DataFrame:
    """Like ``unnest_columns``, but drop ``text``. Use after ``nest_columns_without_text``."""
    return unnest_columns(df, *result_cols).drop("text")
