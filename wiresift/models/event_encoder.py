"""Encode log events of any type as numeric features."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import (
    array,
    columns,
    literal,
    aliased_columns,
    inline_structs,
    struct,
)
from wiresift.models.scaling import QUARTILES, Scale, robust_scale
from wiresift.operators.joins import Lookup
from wiresift.operators.ordering import number_rows
from wiresift.operators.quantiles import compute_quantiles
from wiresift.session import run_concurrently
from wiresift.sources.sensor_log import NUMBER_COLUMNS, TEXT_COLUMNS, WIDE_COLUMNS
from wiresift.storage import read_json, backup_existing_path, write_json

MAX_INDICATOR_VALUES = 50
MISSING = "missing"

# Unpivot to one row per event and text field.
TEXT_CELLS = inline_structs(
    struct(field=literal(path), text=name) for path, name in TEXT_COLUMNS.items()
)


def _fit_text_encodings(
    events: DataFrame,
) -> tuple[dict[str, list[str]], dict[str, Lookup]]:
    """Return the categories of low-cardinality fields and a distributed lookup table for each high-cardinality field."""
    vocabulary = (
        events.selectExpr(TEXT_CELLS)
        .groupBy("field", *aliased_columns(value=f"coalesce(text, '{MISSING}')"))
        .agg(*aliased_columns(present="bool_or(text IS NOT NULL)"))
    )
    indexed_df = number_rows(vocabulary, ["field", "value"], "position")
    field_stats = (
        indexed_df.groupBy("field")
        .agg(*aliased_columns(start="min(position)", size="count_if(present)"))
        .collect()
    )
    low_cardinality_fields = sorted(
        row.field for row in field_stats if 0 < row.size <= MAX_INDICATOR_VALUES
    )
    high_cardinality_stats = sorted(
        row for row in field_stats if row.size > MAX_INDICATOR_VALUES
    )

    def build_lookup(field: str, start: int) -> Lookup:
        entries = indexed_df.filter(f"field = {literal(field)}")
        return Lookup.of(
            entries.selectExpr(
                f"value AS {WIDE_COLUMNS[field]}", f"position - {start} AS code"
            )
        )

    category_rows, *lookups = run_concurrently(
        events.sparkSession,
        indexed_df.filter(indexed_df.field.isin(low_cardinality_fields)).collect,
        *(
            partial(build_lookup, row.field, row.start)
            for row in high_cardinality_stats
        ),
    )
    indicators = {
        field: sorted(row.value for row in category_rows if row.field == field)
        for field in low_cardinality_fields
    }
    return indicators, {
        row.field: lookup for row, lookup in zip(high_cardinality_stats, lookups)
    }


@dataclass(frozen=True)
class EventEncoder:
    """Robust-scales numeric fields and one-hot encodes text, using sorted ordinal codes above 50 distinct values.

    Nulls are imputed with the median or with 'missing'; fields that were entirely null during fitting are dropped.
    Unseen categories are encoded as -1 (ordinal) or all zeros (one-hot).
    """

    numbers: dict[str, Scale]
    indicators: dict[str, list[str]]
    codes: dict[str, Lookup]

    @classmethod
    def fit(cls, events: DataFrame) -> "EventEncoder":
        """Fit on wide-format events. The input is scanned several times, so it should be materialized first."""
        quantiles, text_encodings = run_concurrently(
            events.sparkSession,
            lambda: compute_quantiles(events, NUMBER_COLUMNS, QUARTILES, filled=True),
            lambda: _fit_text_encodings(events),
        )
        return cls(
            {
                field: robust_scale(stats, filled=True)
                for field, stats in quantiles.items()
                if stats.count
            },
            *text_encodings,
        )

    def _prepared(self, events: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return the events with text imputed and codes joined, and a SQL expression per numeric or ordinal field."""
        feature_exprs = {
            field: scale.sql(
                f"coalesce(double({WIDE_COLUMNS[field]}), {literal(scale.centre)})"
            )
            for field, scale in self.numbers.items()
        }
        events = events.withColumns(columns(original="struct(*)")).fillna(
            MISSING, list(TEXT_COLUMNS.values())
        )
        for field, lookup in self.codes.items():
            name = WIDE_COLUMNS[field]
            events = lookup.attach_to(events, [name], "line_id").withColumnRenamed(
                "code", f"{name}_code"
            )
            feature_exprs[field] = f"double(coalesce({name}_code, -1))"
        return events, feature_exprs

    def transform(self, events: DataFrame) -> DataFrame:
        """Add a ``features`` column to the events."""
        prepared_df, feature_exprs = self._prepared(events)
        one_hot_exprs = [
            f"transform({literal(categories)}, text -> double(text = {WIDE_COLUMNS[field]}))"
            for field, categories in self.indicators.items()
        ]
        array_exprs = [
            f"cast({array(feature_exprs.values())} AS array<double>)",
            *one_hot_exprs,
        ]
        return prepared_df.select(
            "original.*", *aliased_columns(features=f"concat({', '.join(array_exprs)})")
        )

    def long_form(self, events: DataFrame) -> DataFrame:
        """Return one row per event and field with the feature name and value. One-hot fields use the active indicator."""
        prepared_df, feature_exprs = self._prepared(events)
        structs = [
            struct(field=literal(field), feature=literal(field), value=sql)
            for field, sql in feature_exprs.items()
        ] + [
            struct(
                field=literal(field),
                feature=f"concat('{field}_', {WIDE_COLUMNS[field]})",
                value="1D",
            )
            for field in self.indicators
        ]
        struct_type = "struct<field: string, feature: string, value: double>"
        return prepared_df.selectExpr(
            "line_id", f"inline(cast({array(structs)} AS array<{struct_type}>))"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        for field, lookup in self.codes.items():
            lookup.frame.write.parquet(
                backup_existing_path(spark, f"{model_dir}/codes/{field}")
            )
        metadata = {
            "numbers": self.numbers,
            "indicators": self.indicators,
            "coded": list(self.codes),
        }
        write_json(spark, f"{model_dir}/encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "EventEncoder":
        metadata = read_json(spark, f"{model_dir}/encoder.json")
        codes = {
            field: Lookup.of(spark.read.parquet(f"{model_dir}/codes/{field}"))
            for field in metadata["coded"]
        }
        return cls(
            {field: Scale(*scale) for field, scale in metadata["numbers"].items()},
            metadata["indicators"],
            codes,
        )
