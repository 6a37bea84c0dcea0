"""Tests for payload similarity, piecewise hashes and the payload store. All payloads are synthetic."""

import gzip
import json
import random
import re
from functools import reduce
from itertools import combinations
from operator import xor

import pytest

from tests.building import body_event, make_log_df, make_near_duplicates, write_files
from tests.comparing import assert_same_rows, collect_rows, run_reference_sql
from wiresift.functions.piecewise_hash import (
    BASE64_ALPHABET,
    PIECE_PRIME,
    PIECE_START,
    edit_distances,
    piecewise_hashes,
)
from wiresift.plans.payloads import (
    ingest_payloads,
    match_payload_hashes,
    match_similar_payloads,
)
from wiresift.queries import payloads as queries


def _deduplicate_texts(texts: list[str]) -> dict[int, str]:
    return {texts.index(text) + 1: text for text in texts}


def all_similar_pairs(
    texts: list[str], threshold: float
) -> list[tuple[int, int, float]]:
    shingles = {
        n: {text[i : i + 5] for i in range(max(len(text) - 4, 1))}
        for n, text in _deduplicate_texts(texts).items()
    }
    pairs = [
        (b, a, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(shingles, 2)
    ]
    return [pair for pair in pairs if pair[2] >= threshold]


@pytest.mark.parametrize("threshold", [0.5, 0.3])
def test_exact_search_finds_all_similar_pairs(spark, either_join, out, threshold):
    texts = make_near_duplicates()
    actual_df = match_similar_payloads(
        spark, make_log_df(spark, list(map(body_event, texts))), out, threshold
    )
    assert_same_rows(actual_df.drop("place"), all_similar_pairs(texts, threshold))


def test_approximate_search_has_high_recall_and_no_false_positives(
    spark, data_dir, out
):
    texts = make_near_duplicates()
    matches_df = match_similar_payloads(
        spark, make_log_df(spark, list(map(body_event, texts))), out, approximate=True
    ).drop("place")
    reference_pairs = collect_rows(
        run_reference_sql("payload_similarity_matches", data_dir).drop_columns("place")
    )
    for actual_df, expected_pairs in (
        (matches_df, all_similar_pairs(texts, 0.5)),
        (queries.payload_similarity_approx(spark, data_dir), reference_pairs),
    ):
        actual_pairs = set(collect_rows(actual_df))
        assert (
            {pair for pair in expected_pairs if pair[2] >= 0.8}
            <= actual_pairs
            <= set(expected_pairs)
        )
        assert len(actual_pairs) >= 0.9 * len(expected_pairs)


def _reference_edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for first_char in first:
        prev_row, row = row, [row[0] + 1]
        for i, second_char in enumerate(second):
            row.append(
                prev_row[i]
                if first_char == second_char
                else 1 + min(prev_row[i + 1], row[-1])
            )
    return row[-1]


def _reference_hash_similarity(first: str, second: str) -> int:
    first, second = (
        re.sub(r"([^:])\1{3,}", r"\1\1\1", text).split(":") for text in (first, second)
    )
    first_sigs, second_sigs = (
        {int(block_size): sig, 2 * int(block_size): double_sig}
        for block_size, sig, double_sig in (first, second)
    )
    scores = [100 * (first == second)]
    for block_size in first_sigs.keys() & second_sigs.keys():
        a, b = first_sigs[block_size], second_sigs[block_size]
        if any(a[i : i + 7] in b for i in range(len(a) - 6)):
            scaled_distance = _reference_edit_distance(a, b) * 64 // (len(a) + len(b))
            scores.append(
                min(
                    100 - 100 * scaled_distance // 64,
                    block_size // 3 * min(len(a), len(b)),
                )
            )
    return max(scores)


def test_edit_distance():
    rng = random.Random(2)
    first, second = (
        ["".join(rng.choices("abc", k=rng.randrange(65))) for _ in range(400)]
        for _ in range(2)
    )
    assert edit_distances(first, second).tolist() == list(
        map(_reference_edit_distance, first, second)
    )


def piecewise_hash(data: bytes) -> str:
    """Compute the reference piecewise hash of a single payload, byte by byte."""
    rolling_hashes = []
    for stop in range(1, len(data) + 1):
        window = list(enumerate(reversed(data[max(stop - 7, 0) : stop])))
        shift_hash = reduce(xor, (byte << 5 * lag for lag, byte in window))
        rolling_hashes.append(
            (sum(byte * (8 - lag) for lag, byte in window) + shift_hash) % 2**32
        )

    def find_boundaries(block_size: int) -> list[int]:
        return [
            stop
            for stop, value in enumerate(rolling_hashes, 1)
            if value % block_size == block_size - 1
        ]

    def compute_signature(block_size: int, max_length: int) -> str:
        ends = find_boundaries(block_size) + [len(data)] * bool(rolling_hashes[-1])
        ends[max_length - 1 : -1] = []
        pieces = (data[start:end] for start, end in zip([0, *ends], ends))
        states = (
            reduce(
                lambda state, byte: (state * PIECE_PRIME ^ byte) % 2**32,
                piece,
                PIECE_START,
            )
            for piece in pieces
        )
        return "".join(BASE64_ALPHABET[state % 64] for state in states)

    block_sizes = [
        3 << power for power in range(30) if not power or 32 * (3 << power) < len(data)
    ]
    block_size = max(
        size for size in block_sizes if size == 3 or len(find_boundaries(size)) >= 32
    )
    return f"{block_size}:{compute_signature(block_size, 64)}:{compute_signature(2 * block_size, 32)}"


def test_batch_hashes_match_reference_implementation():
    rng = random.Random(3)
    payloads = [
        rng.randbytes(rng.choice([1, 2, 7, 8, 192, 193, 3000])) for _ in range(150)
    ]
    payloads += [bytes(50), b"x" + bytes(9), b"ab" * 900]
    assert piecewise_hashes(payloads) == list(map(piecewise_hash, payloads))
    assert piecewise_hashes([bytes(3)]) == ["3::"]


def test_incremental_load_matches_hashes_from_previous_load(spark, out):
    texts = [
        f"Also called fuzzy hashes, {name} can match inputs that have homologies."
        for name in ("Ctph", "CTPH")
    ]
    match_payload_hashes(
        spark,
        make_log_df(spark, [{}, {"fileinfo": {"magic": texts[0], "sha256": "ab12"}}]),
        out,
    )
    for _ in range(2):
        matches_df = match_payload_hashes(
            spark, make_log_df(spark, list(map(body_event, texts[::-1]))), out
        )
    actual_df = matches_df.select(
        "load_no", "line_id", "sha256", "earlier_load_no", "earlier_line_id", "score"
    )
    assert_same_rows(
        actual_df, [(0, 2, "ab12", None, None, None), (1, 1, None, 0, 2, 22)]
    )


def test_hashes_and_score_match_published_example(spark, out):
    texts = [
        f"Also called fuzzy hashes, {name} can match inputs that have homologies."
        for name in ("Ctph", "CTPH")
    ]
    actual_df = match_payload_hashes(
        spark, make_log_df(spark, list(map(body_event, texts + texts[:1]))), out
    )
    assert_same_rows(
        actual_df.select("line_id", "copies", "fuzzy_hash", "earlier_line_id", "score"),
        [
            (1, 2, "3:AXGBicFlgVNhBGcL6wCrFQEv:AXGHsNhxLsr2C", None, None),
            (2, 1, "3:AXGBicFlIHBGcL6wCrFQEv:AXGH6xLsr2C", 1, 22),
        ],
    )


def test_fuzzy_hash_join_matches_brute_force_comparison(
    spark, either_join, data_dir, out
):
    texts = make_near_duplicates()
    matches_df = match_payload_hashes(
        spark, make_log_df(spark, list(map(body_event, texts))), out
    )
    stored_payloads = dict(
        sorted(collect_rows(run_reference_sql("distinct_payloads", data_dir)))
    )
    for actual_df, payloads in (
        (matches_df, _deduplicate_texts(texts)),
        (queries.payload_fuzzy_hash_match(spark, data_dir), stored_payloads),
    ):
        hashes = {
            line_id: piecewise_hash(text.encode()) for line_id, text in payloads.items()
        }
        scores = [
            (b, a, _reference_hash_similarity(hashes[a], hashes[b]))
            for a, b in combinations(hashes, 2)
        ]
        assert_same_rows(
            actual_df.select("line_id", "earlier_line_id", "score").dropna(),
            [row for row in scores if row[2]],
        )


def test_store_continues_numbering_and_ignores_uncommitted_batches(
    spark, tmp_path, out
):
    events = [body_event("x"), {}, body_event("x"), body_event("🐚y")]
    ingest_payloads(spark, make_log_df(spark, events[:2]), out)
    ingest_payloads(spark, make_log_df(spark, events[2:], first_id=3), out)
    (tmp_path / "out/payloads/batch=1/_SUCCESS").unlink()
    for _ in range(2):
        store_df = ingest_payloads(spark, make_log_df(spark, events), out)
    assert_same_rows(
        store_df.select("line_id", "payload_no", "size"),
        [(1, 1, 1), (3, 2, 1), (4, 3, 2)],
    )


def test_store_ingests_each_line_once_when_logs_grow_rotate_and_move(
    spark, tmp_path, out
):
    def make_log_text(*bodies: str) -> str:
        return "\n" + "".join(f"{json.dumps(body_event(body))}\n" for body in bodies)

    old_log = make_log_text("a", "b", "b")
    new_log = make_log_text("c", "b", "d")
    snapshots = [
        ({"events.json": make_log_text("a", "b")}, "ab"),
        ({"events.json": old_log}, "abb"),
        ({"events.json": new_log, "events.json.1": old_log}, "abbcbd"),
        (
            {"march/2.log": new_log, "march/1.log.gz": gzip.compress(old_log.encode())},
            "abbcbd",
        ),
    ]
    for i, (files, expected) in enumerate(snapshots):
        store_df = ingest_payloads(
            spark, write_files(tmp_path / f"in{i // 3}", files), out
        )
        assert_same_rows(
            store_df.select("payload_no", "payload"), enumerate(expected, 1)
        )
