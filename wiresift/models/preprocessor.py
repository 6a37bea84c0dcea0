"""Clean, encode and scale a flow table into a feature matrix."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession

from wiresift.functions.expressions import (
    array,
    finite_or_default,
    literal,
    aliased_columns,
    quoted,
    inline_structs,
    struct,
)
from wiresift.models.scaling import SCALERS, Scale, best_scaler, evaluate_scalers
from wiresift.operators.ordering import top_n_rows
from wiresift.operators.quantiles import compute_quantiles
from wiresift.session import run_concurrently
from wiresift.storage import materialize, read_json, write_json

NON_FEATURE_COLUMNS = ("record_id", "origin", "label")
MAX_MISSING_SHARE = 0.5
MAX_INDICATORS = 100
HASH_BUCKETS = 1000


def hash_bucket(string_expr: str) -> str:
    """Build a SQL expression that hashes a string to a bucket, deterministically across processes and runs."""
    return f"double(pmod(bigint(conv(left(md5({string_expr}), 8), 16, 10)), {HASH_BUCKETS}))"


def deduplicate_records(flows: DataFrame) -> DataFrame:
    """Deduplicate and materialize records, as fitting scans them repeatedly. Duplicates are combined map-side."""
    return materialize(flows.distinct())


@dataclass(frozen=True)
class Feature:
    """A feature matrix column. ``encoding`` is 'number', 'hash', or 'indicator' (a one-hot flag for ``value``)."""

    name: str
    column: str
    encoding: str
    centre: float
    spread: float
    value: str | None = None


def _profile_text_columns(flows: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Compute each string column's null fraction, mode, cardinality, first sorted values and hash bucket range."""
    if not columns:
        return {}
    long_df = flows.selectExpr(
        inline_structs(
            struct(name=literal(name), value=quoted(name)) for name in columns
        )
    )
    counts_df = materialize(
        long_df.groupBy("name", "value").agg(*aliased_columns(uses="count(*)"))
    )
    profiles_df = counts_df.groupBy("name").agg(
        *aliased_columns(
            missing_share="sum(if(value IS NULL, uses, 0)) / sum(uses)",
            commonest="min_by(value, struct(-uses, value)) FILTER (WHERE value IS NOT NULL)",
            distinct_values="count(value)",
            low=f"min({hash_bucket('value')})",
            high=f"max({hash_bucket('value')})",
        )
    )
    first_values_df = top_n_rows(
        counts_df.filter("value IS NOT NULL"), ["value"], MAX_INDICATORS, per=["name"]
    )
    categories_df = first_values_df.groupBy("name").agg(
        *aliased_columns(first_values="sort_array(collect_list(value))")
    )
    return {row.name: row for row in profiles_df.join(categories_df, "name").collect()}


@dataclass(frozen=True)
class FlowPreprocessor:
    """Drops mostly missing and constant columns, then imputes, encodes and scales; applied as a single projection."""

    dropped_columns: list[str]
    fill_values: dict[str, float | str]
    scaler: str
    features: list[Feature]

    @classmethod
    def fit(
        cls,
        flows: DataFrame,
        scaler: str = "minmax",
        exclude: Sequence[str] = NON_FEATURE_COLUMNS,
    ) -> "FlowPreprocessor":
        """Fit on distinct records. ``scaler`` is 'minmax', 'standard', 'robust', or 'auto' for the tightest range."""
        if scaler not in (*SCALERS, "auto"):
            raise ValueError(
                f"Unknown scaler '{scaler}'; choose from {', '.join(SCALERS)} and auto."
            )
        dtypes = {name: dtype for name, dtype in flows.dtypes if name not in exclude}
        numeric_stats, text_profiles = run_concurrently(
            flows.sparkSession,
            lambda: compute_quantiles(
                flows,
                {
                    name: quoted(name)
                    for name, dtype in dtypes.items()
                    if dtype != "string"
                },
                [0.5],
            ),
            lambda: _profile_text_columns(
                flows, [name for name, dtype in dtypes.items() if dtype == "string"]
            ),
        )
        fill_values, features = {}, []
        for name in dtypes:
            stats = numeric_stats.get(name)
            profile = text_profiles.get(name)
            if (
                stats
                and stats.count
                and stats.missing <= MAX_MISSING_SHARE * (stats.count + stats.missing)
            ):
                fill_values[name] = stats.quantile(0.5)
                features.append(
                    Feature(name, name, "number", stats.low, stats.high - stats.low)
                )
            elif profile and profile.missing_share <= MAX_MISSING_SHARE:
                fill_values[name] = profile.commonest
                if profile.distinct_values > MAX_INDICATORS:
                    features.append(
                        Feature(
                            f"{name}_hash",
                            name,
                            "hash",
                            profile.low,
                            profile.high - profile.low,
                        )
                    )
                elif profile.distinct_values > 1:
                    features += [
                        Feature(f"{name}_{value}", name, "indicator", 0.0, 1.0, value)
                        for value in profile.first_values
                    ]
        non_constant = [feature for feature in features if feature.spread]
        used_columns = {feature.column for feature in non_constant}
        preprocessor = cls(
            [name for name in dtypes if name not in used_columns],
            fill_values,
            "minmax",
            non_constant,
        )
        return (
            preprocessor
            if scaler == "minmax" or not non_constant
            else preprocessor._rescaled(flows, scaler)
        )

    def _rescaled(self, flows: DataFrame, scaler: str) -> "FlowPreprocessor":
        trials = evaluate_scalers(flows, self.encoded())
        best_trial = best_scaler(
            [trial for trial in trials if scaler in ("auto", trial.scaler)]
        )
        features = [
            replace(feature, **best_trial.scales[feature.name]._asdict())
            for feature in self.features
        ]
        return replace(self, scaler=best_trial.scaler, features=features)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def _encode(self, feature: Feature) -> str:
        column = quoted(feature.column)
        fill_value = self.fill_values[feature.column]
        if feature.encoding == "number":
            return finite_or_default(column, fill_value)
        imputed = f"coalesce({column}, {literal(fill_value)})"
        return (
            hash_bucket(imputed)
            if feature.encoding == "hash"
            else f"double({imputed} = {literal(feature.value)})"
        )

    def encoded(self) -> dict[str, str]:
        """Return SQL expressions for the imputed and encoded features, before scaling."""
        return {feature.name: self._encode(feature) for feature in self.features}

    def transform(
        self, flows: DataFrame, keep: Sequence[str] = ("record_id",)
    ) -> DataFrame:
        """Return ``keep`` columns and ``features``. Unseen categories set no indicator; values may be outside [0, 1]."""
        scaled = array(
            Scale(feature.centre, feature.spread).sql(self._encode(feature))
            for feature in self.features
        )
        return flows.select(
            *keep, *aliased_columns(features=f"cast({scaled} AS array<double>)")
        )

    def long_form(self, features_df: DataFrame) -> DataFrame:
        """Unpivot a transformed DataFrame to one row per record and feature name."""
        exploded_df = features_df.selectExpr(
            "record_id", "posexplode(features) AS (position, value)"
        )
        return exploded_df.select(
            "record_id",
            *aliased_columns(feature=f"string({literal(self.names)}[position])"),
            "value",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FlowPreprocessor":
        saved = read_json(spark, path)
        return cls(
            **saved
            | {"features": [Feature(**feature) for feature in saved["features"]]}
        )
