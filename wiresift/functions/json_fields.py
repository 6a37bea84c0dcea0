"""Strict JSON parsing and typed field access on Spark's VARIANT type.

A field with the wrong type is read as null without invalidating the row, which ``from_json`` does not guarantee.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wiresift.functions.expressions import quoted, with_columns_evaluated_once

VARIANT = "variant"
INTEGER_PATTERN = r"^-?[0-9]+\z"
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)\z"


def parse_json_column(
    df: DataFrame, input_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``; null unless it is one JSON value of the struct or array ``schema``.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an array
    with its hash as a sentinel: the second element only matches the hash if the whole input was consumed.
    Duplicate keys resolve to the last value, which requires setting a session config.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = f"string(xxhash64({input_col}))"
    wrapped = f"""try_parse_json(concat('[', {input_col}, ',"', {sentinel}, '"]'))"""
    is_fully_parsed = f"try_variant_get(_sealed, '$[1]', 'string') = {sentinel}"
    document = (
        f"if({is_fully_parsed}, try_variant_get(_sealed, '$[0]', '{schema}'), NULL)"
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(df, _sealed=wrapped), **{output_col: document}
    ).drop("_sealed")


def _build_struct_type(paths: Sequence[str]) -> str:
    child_paths = defaultdict(list)
    for path in paths:
        key, _, rest = path.partition(".")
        child_paths[key] += [rest] if rest else []
    return f"struct<{', '.join(f'`{key}`: {_build_struct_type(rest) if rest else VARIANT}' for key, rest in child_paths.items())}>"


@dataclass(frozen=True)
class JsonFields:
    """Builds expressions that read dotted paths from a parsed JSON column with schema ``layout``.

    The schema extracts all ``paths`` in a single traversal, which is much faster than one lookup per path.
    """

    column: str
    paths: Sequence[str]

    @property
    def layout(self) -> str:
        return _build_struct_type(self.paths)

    def value(self, path: str, data_type: str = VARIANT) -> str:
        """Extract the value at a declared path, or at a field or array element nested under it."""
        base_path = next(
            declared
            for declared in self.paths
            if f"{path}.".startswith((f"{declared}.", f"{declared}["))
        )
        field = ".".join([self.column, *map(quoted, base_path.split("."))])
        subpath = path.removeprefix(base_path)
        return (
            f"try_variant_get({field}, '${subpath}', '{data_type}')"
            if subpath or data_type != VARIANT
            else field
        )

    def has(self, path: str) -> str:
        """Check whether the key exists, even if its value is null."""
        return f"({self.value(path)} IS NOT NULL)"

    def text(self, path: str) -> str:
        """Extract a JSON string as is; other types yield null."""
        return self._if_typed(path, "STRING", "string", "NULL")

    def number(self, path: str, data_type: str = "bigint") -> str:
        """Extract a quoted or unquoted integer that fits in ``data_type``."""
        return self._if_typed(
            path, "BIGINT", data_type, self._matching(path, INTEGER_PATTERN, data_type)
        )

    def instant(self, path: str) -> str:
        """Parse an ISO 8601 timestamp with an explicit UTC offset."""
        return self._matching(path, ISO_TIMESTAMP_PATTERN, "timestamp_ltz")

    def _if_typed(
        self, path: str, json_type: str, data_type: str, otherwise: str
    ) -> str:
        return f"if(schema_of_variant({self.value(path)}) = '{json_type}', {self.value(path, data_type)}, {otherwise})"

    def _matching(self, path: str, pattern: str, data_type: str) -> str:
        text = self.value(path, "string")
        return f"if({text} RLIKE r'{pattern}', try_cast({text} AS {data_type}), NULL)"
