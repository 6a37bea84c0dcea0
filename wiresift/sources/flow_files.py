"""Read flow, matrix and prediction tables written as CSV or Parquet by an upstream job."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.functions.expressions import (
    array,
    columns,
    finite_or_default,
    literal,
    aliased_columns,
    quoted,
)
from wiresift.schemas import FLOW, Schema
from wiresift.sources.files import FILE_POSITION, Source, add_row_numbers
from wiresift.sources.labelled_csv import cast_cell
from wiresift.storage import exists, require_path

# Use a null marker that matches no cell, so unquoted empty cells read as null and quoted ones as empty strings.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\0", "enforceSchema": False}

# Size of the ID range reserved per origin for flows that have no IDs.
ORIGIN_ID_SPAN = 1 << 48


def is_parquet(spark: SparkSession, path: str) -> bool:
    return path.endswith(".parquet") or exists(spark, f"{path}/*.parquet")


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV, enabling ``multiLine`` only if there are quoted line breaks, since it makes files unsplittable."""
    unbalanced_quotes_df = spark.read.text(path).filter(
        """(length(value) - length(replace(value, '"'))) % 2 = 1"""
    )
    return spark.read.options(
        **CSV_OPTIONS, multiLine=not unbalanced_quotes_df.isEmpty()
    ).csv(path)


def read_keyed_table(
    spark: SparkSession,
    source: Source,
    key: str,
    schema: Schema | None,
    first_id: int = 0,
) -> DataFrame:
    """Read a table and conform it to ``schema`` by column name, filling missing columns with null.

    If the ``key`` column is missing, fall back to ``record_id`` and then to row position, which is how tables from
    single-machine tools are aligned. Without a schema, all non-key columns of a CSV table are read as doubles.
    """
    if isinstance(source, DataFrame):
        return source
    is_typed = is_parquet(spark, require_path(spark, source))
    df = spark.read.parquet(source) if is_typed else _read_csv(spark, source)
    source_cols = df.columns
    if schema and source_cols and not set(schema) & set(source_cols):
        raise InputError(
            f"{source} has none of the expected columns: {', '.join(schema)}."
        )
    source_key = next(
        (name for name in (key, "record_id") if name in source_cols), None
    )
    if source_key is None:
        df = add_row_numbers(
            df.select("*", *aliased_columns(**FILE_POSITION)), key, start=first_id
        )
    if schema is None:
        source_types = dict(df.dtypes) if is_typed else {}
        schema = {
            name: source_types.get(name, "double")
            for name in source_cols
            if name != source_key
        }

    def cast_column(name: str, data_type: str) -> str:
        if name not in source_cols:
            return f"cast(NULL AS {data_type})"
        return (
            f"try_cast({quoted(name)} AS {data_type})"
            if is_typed or data_type == "string"
            else cast_cell(quoted(name), data_type)
        )

    cast_exprs = {
        name: cast_column(name, data_type) for name, data_type in schema.items()
    }
    return df.select(
        *aliased_columns(**{key: f"bigint({source_key or key})"}, **cast_exprs)
    )


def read_flows_by_origin(
    spark: SparkSession, schema: Schema | None = FLOW, **origins: Source
) -> DataFrame:
    """Union flows from several origins, such as ``attack=`` and ``benign=``, into one table keyed by ``record_id``."""
    combined_df = None
    for index, (origin, source) in enumerate(origins.items()):
        flows_df = read_keyed_table(
            spark, source, "record_id", schema, index * ORIGIN_ID_SPAN
        )
        flows_df = flows_df.withColumns(columns(origin=literal(origin)))
        combined_df = (
            flows_df
            if combined_df is None
            else combined_df.unionByName(flows_df, allowMissingColumns=True)
        )
    return combined_df


def read_matrix(
    spark: SparkSession, source: Source, key: str = "record_id"
) -> DataFrame:
    """Read a feature matrix, assembling per-feature columns into a ``features`` array if it has none."""
    df = read_keyed_table(spark, source, key, None)
    if "features" in df.columns:
        return df
    return df.select(
        key,
        *aliased_columns(
            features=array(
                finite_or_default(quoted(name)) for name in df.columns if name != key
            )
        ),
    )
