"""Tests for the cost of discovering new input during incremental loads."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.plans.bronze import load_files, load_topic
from kerbside.plans.data import open_data
from kerbside.sources.datasets import read_ledgers
from kerbside.sources.landing import LandingFolder
from kerbside.sources.topic import MessageFiles
from kerbside.streaming import inputs
from tests.comparison import collect_sorted_rows
from tests.samples import write_landing_file, ride


@pytest.fixture
def load_tolls(store, tmp_path):
    """Return a function that writes a tolls file to each given landing subfolder, then loads the dataset."""

    def load(**content_by_folder):
        for folder, content in content_by_folder.items():
            write_landing_file(tmp_path / "landing", f"{folder}/tolls.json", content)
        load_files(
            store, str(tmp_path / "landing"), str(tmp_path / "schemas"), ["tolls"]
        )

    return load


def test_stream_without_new_input_runs_no_stages(feed, store, work):
    feed.send(ride("a"))
    topic = MessageFiles(feed.path("ride_messages"))
    load_topic(store, topic)
    with work() as metrics:
        load_topic(store, topic)
    assert metrics.stages == 0


@pytest.mark.parametrize("notes_without_job", [0, 2])
def test_only_unread_files_must_exist_regardless_of_metadata_read_mode(
    spark, feed, tmp_path, monkeypatch, notes_without_job
):
    monkeypatch.setattr(
        inputs, "MAX_NOTES_WITHOUT_JOB", notes_without_job, raising=False
    )
    stream = open_data(spark, feed.dir).stream("ride_messages")
    metadata_dir = str(tmp_path / "notes")
    processed_file = feed.send(ride("read"))
    with inputs.watching_inputs(stream, metadata_dir):
        unread_file = feed.send(ride("unread"))
    with pytest.raises(OSError, match="was lost"), inputs.watching_inputs(
        stream, metadata_dir
    ):
        raise OSError("the process was lost")
    for file in (processed_file, unread_file):
        Path(file).unlink()
    with pytest.raises(
        FileNotFoundError, match=Path(unread_file).name
    ), inputs.watching_inputs(stream, metadata_dir):
        pass


def test_new_files_are_counted_once_and_queued_without_a_shuffle(
    store, load_tolls, work
):
    load_tolls(a=[{"price": 1}])
    with work() as metrics:
        load_tolls(b=[{"price": 1}, {"price": None}], c=[], d="")
    assert collect_sorted_rows(store.appended("tolls").read().select("price")) == [
        (1,),
        (1,),
        (None,),
    ]
    # Stage budget: 2 to discover new files, 2 to count them, 1 to queue them, 2 to parse them, 3 to write the tables.
    assert metrics.stages <= 10


def test_retried_batch_is_partitioned_by_its_own_file_count(
    spark, store, load_tolls, monkeypatch
):
    original_open = LandingFolder.open
    partition_counts = []

    def simulate_crash(*_):
        raise OSError("the process was lost")

    def spy_open(*args):
        files_df = original_open(*args)
        partition_counts.append(files_df.rdd.getNumPartitions())
        return files_df

    load_tolls(a=[{"price": 1}])
    monkeypatch.setattr(LandingFolder, "open", simulate_crash)
    with pytest.raises(StreamingQueryException, match="was lost"):
        load_tolls(b=[{"price": 2}], c=[{"price": 3}])
    monkeypatch.setattr(LandingFolder, "open", spy_open)
    load_tolls(d=[{"price": 4}])
    assert partition_counts == [min(2, spark.sparkContext.defaultParallelism), 1]
    assert (
        collect_sorted_rows(read_ledgers(store, ["tolls"]).select("row_count"))
        == [(1,)] * 4
    )
