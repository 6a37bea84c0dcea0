"""Tests for PII detection and masking. All addresses, numbers and identifiers are synthetic."""

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wiresift.llm.pii import (
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
    mask_personal_data,
)
from wiresift.llm.pii_mentions import PII_TYPES, find_base_spans, find_mentions
from wiresift.llm.queries import personal_data_spans

CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@@..-+ (a1é😀٣",
    "b.c",
    "0.",
    "25.",
    "256",
    "0007",
    "+1 202",
    "55501",
    CARD,
]


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match):
    weighted_digits = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        14 <= len(weighted_digits) <= 19
        and sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))


def collect_identifiers(docs, config=BootstrapConfig()):
    rows = find_personal_data(docs, config).collect()
    return sorted(
        row.text[start:end]
        for row in rows
        for pii_type, start, end in row.spans
        if pii_type == "identifier"
    )


@settings(max_examples=1500, database=None, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_base_spans_match_reference_regexes(fragments):
    assert sorted(find_base_spans("".join(fragments))) == sorted(
        reference_spans("".join(fragments))
    )


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "1 ", "+1", "(1", "a.", "1-"):
        list(
            find_mentions(
                fragment * 100_000 + "@ 9" + "0" * 5000 + ".1.1.1", frozenset()
            )
        )
    assert time.process_time() - start_time < 10


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    spark, either_join
):
    texts = [f"Contact: user{i}@example.org" for i in range(60)]
    texts += [f"Contact: AB-7{i}-X9" for i in range(9)]
    texts += [f"badge AB-7{i}-X9" for i in range(9)] + [
        f"badge 192.0.2.{i}" for i in range(5)
    ]
    texts += [
        "badge ZZ-00-Q1",
        "seen alone, AB-70-X9, elsewhere",
        "Contact: 2024-05-06",
        "Contact: somebody",
    ]
    texts += [f"model GX-{i}-200" for i in range(20)] + [
        f"model 192.0.2.{i}" for i in range(9)
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    first_iteration_matches = [f"AB-7{i}-X9" for i in [0, *range(9), *range(9)]]
    assert collect_identifiers(docs, BootstrapConfig(iterations=1)) == sorted(
        first_iteration_matches
    )
    assert collect_identifiers(docs) == sorted([*first_iteration_matches, "ZZ-00-Q1"])
    assert {row.pattern for row in learn_patterns(docs).collect()} == {
        "contact: <>",
        "badge <>",
    }


def test_bootstrapping_counts_duplicates_once_and_uses_configured_seeds(spark):
    texts = ["ticket a@example.org"] * 50 + [f"ticket QQ-55{i}-1" for i in range(9)]
    docs = make_documents_df(spark, list(enumerate(texts)))
    assert collect_identifiers(docs) == []
    assert (
        len(
            collect_identifiers(
                docs, BootstrapConfig(seeds=[f"QQ-55{i}-1" for i in range(8)])
            )
        )
        == 9
    )


def test_detects_and_masks_pii_in_edge_case_rows(spark, either_join):
    cases = [
        (1, "😀 to 192.0.2.1@example.org.", "😀 to [EMAIL]."),
        (1, "call +1 (202) 555-0143 now", "call [PHONE] now"),
        (None, f"192.0.2.7 {CARD}", "[IP] [IDENTIFIER]"),
        (4, "+1 (202) 555-0143 192.0.2.200", "[IDENTIFIER] [IP]"),
        (5, "4111111111111111 4111111111111111", "[IDENTIFIER]"),
        (
            6,
            'Password = "made-up-1", token: none',
            'Password = "[IDENTIFIER]", token: none',
        ),
        *[
            (
                2,
                f"{generate_text(0, 50_000)} {CARD}",
                f"{generate_text(0, 50_000)} [CARD]",
            )
        ]
        * 2,
        (3, *["999.1.1.1 and 4111 1111 1111 1112 in version 2.0"] * 2),
    ]
    rows = [case[:2] for case in cases] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    span_rows = find_personal_data(docs).select("doc_id", "spans").collect()
    base_spans = [
        (doc_id, [tuple(span) for span in spans if span.kind != "identifier"])
        for doc_id, spans in span_rows
    ]
    assert_same_rows(base_spans, [(row[0], reference_spans(row[1])) for row in rows])
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert_same_rows(
        masked_df,
        with_conflicting_columns(
            make_documents_df(spark, [case[::2] for case in cases] + EDGE_CASE_ROWS)
        ),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        find_personal_data(empty_df).collect()
        == mask_personal_data(empty_df).collect()
        == []
    )


def test_full_dataset_spans_match_reference(spark, data_dir):
    texts_by_id = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts_by_id)
    for row in rows:
        spans = reference_spans(texts_by_id[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts_by_id[row.doc_id])
