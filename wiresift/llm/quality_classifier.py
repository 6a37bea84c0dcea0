"""Document quality classifier: histogram gradient-boosted trees trained on full-text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from wiresift.functions.expressions import array, columns, aliased_columns, safe_divide
from wiresift.llm.boosted_trees import BoostingConfig, FlatTrees, fit_boosted_trees
from wiresift.llm.frames import ROW_COLUMN, unnest_columns, nest_columns
from wiresift.llm.text_statistics import text_statistics
from wiresift.operators.sampling import sample_rows
from wiresift.storage import materialize_with_metrics

FEATURES = {
    "log_words": "log1p(n_words)",
    "word_length": safe_divide("word_chars", "n_words"),
    "line_length": safe_divide("n_words", "n_lines"),
    "symbols": safe_divide("n_symbols", "word_chars"),
    "capitals": safe_divide("n_capitals", "word_chars"),
    "digits": safe_divide("n_digits", "word_chars"),
    "punctuation": safe_divide("n_punctuation", "word_chars"),
    "non_ascii": safe_divide("n_non_ascii", "word_chars"),
    "stops": safe_divide("n_stops", "n_words"),
    "duplicate_lines": safe_divide("n_dup_lines", "n_lines"),
    "distinct_words": safe_divide("n_distinct_words", "n_words"),
    "top_word": safe_divide("n_top_word", "n_words"),
    "repeated_words": safe_divide("n_repeat_words", "n_words"),
}
IMPUTED_FEATURES_EXPR = array(
    f"coalesce(nanvl(get(features, {index}), 0D), 0D)" for index in range(len(FEATURES))
)
MAX_TRAINING_ROWS = 100_000


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), len(FEATURES))


def with_quality_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` array of ``FEATURES`` computed on the full text. All values are 0 for null or empty text."""
    stats = nest_columns(docs, counts=text_statistics()).select(ROW_COLUMN, "counts.*")
    return unnest_columns(
        stats.withColumns(columns(features=array(FEATURES.values()))), "features"
    )


def fit_quality_classifier(
    features_df: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingConfig = BoostingConfig(),
) -> FlatTrees:
    """Fit a model of ``labels.quality`` (0 or 1) from ``features`` on a seeded sample of up to ``max_rows`` labelled ids.

    Labels that are null, have a null id or match no document are ignored. Rows are deduplicated by id, using the
    mean label and the minimum feature array. With no labels, the model scores every text 0.5.
    """
    labels_by_id = (
        labels.filter("int(quality) IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="avg(int(quality))"))
    )
    features_by_id = features_df.groupBy("doc_id").agg(
        *aliased_columns(features=f"min({IMPUTED_FEATURES_EXPR})")
    )
    examples, metrics = materialize_with_metrics(
        features_by_id.join(labels_by_id, "doc_id"), rows="count(*)"
    )
    sample = sample_rows(examples, "doc_id", max_rows, metrics["rows"]).toArrow()
    return fit_boosted_trees(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy(),
        settings,
    )


def score_quality(features_df: DataFrame, model: FlatTrees) -> DataFrame:
    """Add or overwrite ``score``, the predicted probability of good quality.

    The score depends only on ``features``, so identical texts and duplicate rows get the same score, and null and
    empty texts are scored as texts with no words. Null, NaN and missing features are imputed as 0, as in training.
    Empty input returns no rows.
    """

    def predict(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_feature_matrix(features)))

    return features_df.withColumn(
        "score", arrow_udf(predict, "double")(expr(IMPUTED_FEATURES_EXPR))
    )
