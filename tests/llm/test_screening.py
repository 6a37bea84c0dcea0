import pytest

from tests.comparing import assert_same_rows
from tests.events import recorded
from wiresift.llm import screening


@pytest.fixture
def sides(spark):
    left_df = spark.range(20_000).selectExpr(
        "struct(nullif(id div 2, 0) AS id) AS key", "id AS text"
    )
    return left_df, left_df.filter("text % 100 = 0").selectExpr(
        "key", "-text AS finding"
    )


@pytest.mark.parametrize(
    "max_words", [1, 1000], ids=["too many for the filter", "filtered"]
)
def test_bloom_filter_join_matches_left_join(sides, monkeypatch, max_words):
    monkeypatch.setattr(screening, "MAX_FILTER_WORDS", max_words)
    assert_same_rows(
        screening.left_join_with_bloom_filter(*sides),
        sides[0].join(sides[1], "key", "left"),
    )


def test_bloom_filter_join_limits_shuffled_rows(spark, sides, tmp_path):
    with recorded(spark, tmp_path) as event_log:
        screening.left_join_with_bloom_filter(*sides).collect()
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for _, task in event_log.tasks()
        )
        < 1500
    )
