"""Tests that queries with reference SQL return the same rows and use scalable query plans."""

import inspect

import pytest

from tests.building import write_table
from tests.events import UNSCALABLE_OPERATORS, recorded
from wiresift.queries import flows, logs, payloads, sql
from wiresift.schemas import TABLES
from wiresift.storage import materialize


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(input_dir / f"{name}.parquet", name, [])
    return str(input_dir)


def test_detects_cross_join_upstream_of_checkpoint(spark, tmp_path):
    with recorded(spark, tmp_path) as recording:
        materialize(spark.range(2).crossJoin(spark.range(2))).collect()
    assert recording.plan_steps & UNSCALABLE_OPERATORS


def test_log_filter_is_pushed_down_and_json_is_parsed_once(spark, data_dir, capsys):
    logs.log_alert_events(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert 'StringContains(line_text,"alert")' in plan
    assert plan.count("parseJson") == 1
