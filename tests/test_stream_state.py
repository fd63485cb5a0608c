"""The state of a rating stream is kept on disk, and the session's own settings stay."""

import datetime as dt

import pytest

from vintagelake.schemas import RATING_FEED
from vintagelake.streaming.ratings import (STATE_STORE, append_unseen, daily_counts_stream, dedupe_stream,
                                           rating_averages_stream, weekly_trending_stream)


def test_state_is_kept_in_rocksdb(spark, tmp_path):
    # Made-up ratings: the second file sends the first one's rows again.
    rows = [(i, i, i % 3, "2020", 4.0, dt.datetime(2020, 1, 6)) for i in range(9)]
    for _ in range(2):
        spark.createDataFrame(rows, RATING_FEED).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    top = weekly_trending_stream(spark, f"{tmp_path}/source", f"{tmp_path}/checkpoint", f"{tmp_path}/sink",
                                 top=2, files_per_batch=1)
    assert sorted((r["rank"], r.wineid, r.ratings) for r in top.collect()) == [(1, 0, 3), (2, 1, 3)]
    assert "RocksDBStateStoreProvider" in next((tmp_path / "checkpoint/offsets").glob("[0-9]*")).read_text()
    assert {name: spark.conf.get(name, None) for name in STATE_STORE} == before


def resent(spark, path):
    """Made-up ratings, one of them without an id, in two files with the same rows."""
    rows = [(i or None, i, i % 3, "2020", 4.0, dt.datetime(2020, 1, 6 + i % 2)) for i in range(9)]
    for _ in range(2):
        spark.createDataFrame(rows, RATING_FEED).coalesce(1).write.mode("append").parquet(path)


def test_seen_ids_are_no_state(spark, tmp_path):
    source, sink = f"{tmp_path}/source", f"{tmp_path}/sink"
    resent(spark, source)
    got = dedupe_stream(spark, source, f"{tmp_path}/checkpoint", sink, files_per_batch=1)
    assert sorted(r.userid for r in got.collect()) == [*range(9)]
    assert not (tmp_path / "checkpoint/state").exists()
    # A batch that was stored only in part is completed, and stored rows outside its range stay.
    late = spark.createDataFrame([(i, i, 1, "2020", None, None) for i in (3, 12, 5, 12)], RATING_FEED)
    append_unseen(late, sink)
    append_unseen(late, sink)
    rows = spark.read.parquet(sink).collect()
    assert sorted(r.userid for r in rows) == [*range(9), 12]
    assert [r.rating for r in rows if r.ratingid == 3] == [4.0]


@pytest.mark.parametrize("stream", [rating_averages_stream, daily_counts_stream])
def test_state_holds_results_only(spark, tmp_path, stream):
    resent(spark, f"{tmp_path}/source")
    got = stream(spark, f"{tmp_path}/source", f"{tmp_path}/checkpoint", f"{tmp_path}/sink", files_per_batch=1)
    assert sum(r.ratings for r in got.collect()) == 9
    assert [p.name for p in (tmp_path / "checkpoint/state").iterdir() if p.name.isdigit()] == ["0"]
