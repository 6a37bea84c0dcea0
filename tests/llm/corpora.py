"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "ka": ["ka", "ku", "ri", "to", "shi", "mo", "na", "ya"],
    "el": ["el", "ión", "os", "que", "lla", "ar", "ñe", "do"],
    "zw": ["zw", "sch", "ung", "ä", "keit", "pf", "ei", "ß"],
}
# Names of the operators' intermediate columns, added to inputs to test for column name collisions.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "ticket",
    "block",
    "counts",
    "rank",
    "Score",
    "spans",
    "n_words",
    "kept",
    "ids",
    "a.b`c",
]


def generate_text(seed: int, num_words: int = 120, lang: str = "ka") -> str:
    """Generate text in a synthetic language, twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    records = [
        dict(zip(DOCUMENTS.names, (*row, *("ka", "web")[len(row) - 2 :])))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).repartition(
        partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


EDGE_CASE_ROWS = [
    (9000, None, None, None),
    (9001, "", "ka", None),
    (9002, " \t\r\n\x0b\x0c ", None, "web"),
    (9003, "One", "ka", "web"),
    (9004, "  Ünï cødé ▁▁x▁ 😀😀 \x00 <s> İ\u0085   two  spaces   ", "el", "web"),
    (9005, generate_text(1), "ka", "web"),
    (9005, generate_text(1), "ka", "web"),
    (9006, generate_text(2), "ka", "web"),
    (9006, generate_text(3), "ka", "web"),
    (None, generate_text(4), "ka", "web"),
    (None, None, None, None),
    (-7, generate_text(5, 120_000), "ka", "web"),
    (9007, "x" * 70_000, "ka", "web"),
]
