"""Tests that overwriting an output replaces it for readers without deleting any files."""

import pytest

from wiresift.sources.batch_table import BatchTable
from wiresift.sources.sinks import OutputFolder


@pytest.mark.parametrize("kind", ["table", "csv", "text"])
def test_overwrite_backs_up_existing_files(spark, tmp_path, kind):
    (tmp_path / "flows").mkdir()
    (tmp_path / "flows" / "notes.txt").write_text("not written by the job")
    getattr(OutputFolder(spark, str(tmp_path)), kind)(
        "flows", spark.range(3).selectExpr("string(id) AS value")
    )
    assert (tmp_path / "flows" / "_SUCCESS").exists() and not (
        tmp_path / "flows" / "notes.txt"
    ).exists()
    assert [path.read_text() for path in tmp_path.glob("_replaced/flows-*/*")] == [
        "not written by the job"
    ]


def test_readers_see_only_latest_write_of_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(5), 0)
    table.write(spark.range(2), 0)
    assert table.next_batch() == 1
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 2
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("_replaced/*/*.parquet"))).count()
        == 5
    )
