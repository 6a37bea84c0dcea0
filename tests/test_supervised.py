"""Tests for the supervised detectors, evaluated on holdout data. Small ensembles keep the tests fast."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.building import make_packet, table
from tests.comparing import assert_gradient_matches_numerical, assert_same_rows
from wiresift.models.byte_classifier import (
    WEIGHT_SHAPES,
    ByteClassifier,
    cross_entropy_gradient,
)
from wiresift.plans.payloads import train_byte_classifier
from wiresift.sources.tables import read_table
from wiresift.streaming.scoring import stream_verdicts


def holdout_auc(predictions: pd.DataFrame) -> float:
    ranks = predictions[predictions.held_out].attack_probability.rank()
    attack_ranks = ranks[predictions.binary_label == 1]
    return (attack_ranks.mean() - (len(attack_ranks) + 1) / 2) / (
        len(ranks) - len(attack_ranks)
    )


@pytest.fixture(scope="module")
def flows(spark, data_dir):
    return read_table(spark, data_dir, "labelled_flows")


def test_stream_verdicts_limits_codegen_method_size(out, method_limit_within):
    assert (
        method_limit_within("follow", stream_verdicts, f"{out}/in", f"{out}/model", out)
        == 8000
    )


def test_byte_classifier_gradient_matches_finite_differences():
    rng = np.random.default_rng(6)
    payloads = np.array(
        [rng.bytes(length) for length in (0, 3, 40, 1499, 2000)], object
    )
    weights = rng.normal(0, 0.2, sum(map(np.prod, WEIGHT_SHAPES)))
    assert_gradient_matches_numerical(
        cross_entropy_gradient, weights, [payloads, np.array([0, 1, 1, 0, 1])]
    )


def test_byte_classifier_detects_pattern_at_any_offset(spark, out):
    rng = np.random.default_rng(7)
    # Synthetic payloads: random bytes, with a marker embedded in the attack payloads.
    markers = {"attack": b"\x90" * 6, "benign": b""}
    rows = [
        make_packet(
            n,
            n,
            origin=origin,
            payload=rng.bytes(rng.integers(80))
            + markers[origin]
            + rng.bytes(rng.integers(80)),
        )
        for n, origin in enumerate(list(markers) * 1500)
    ]
    packets_df = table(
        spark,
        "packets",
        rows
        + [make_packet(-1, 0, payload=None), make_packet(-2, 0, payload=bytes(8000))],
    )
    scored_df = train_byte_classifier(spark, packets_df, None, out)
    assert scored_df.count() == len(rows) + 1
    assert holdout_auc(scored_df.toPandas()) > 0.98
    reloaded_probability = ByteClassifier.load(
        spark, f"{out}/model.npz"
    ).attack_probability()
    assert_same_rows(
        packets_df.dropna(subset="payload").select("packet_id", reloaded_probability),
        scored_df.select("packet_id", "attack_probability"),
    )
