"""Run streaming queries incrementally: each call processes the input added since the last run and then returns."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from kerbside.storage import WRITE_OPTIONS
from kerbside.storage.scratch import scratch_scope
from kerbside.storage.tables import AppendTable
from kerbside.streaming.inputs import watching_inputs

_log = logging.getLogger(__name__)


def append_stream(stream: DataFrame, table: AppendTable, checkpoint_dir: str) -> None:
    """Append a stream to a table exactly once. The table must have no other writer."""
    table.declare(
        StructType([StructField(field.name, field.dataType) for field in stream.schema])
    )
    _run_until_caught_up(
        stream,
        stream.writeStream.format("parquet").options(path=table.path, **WRITE_OPTIONS),
        checkpoint_dir,
    )


def for_each_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call `handler` with each micro-batch and a batch ID that is stable across retries."""
    flow_name = checkpoint_dir.rpartition("/")[2]

    def process_batch(rows: DataFrame, batch_number: int) -> None:
        with scratch_scope():
            handler(rows, f"{flow_name}-{batch_number:08d}")

    _run_until_caught_up(
        stream,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint_dir,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while it is written to several tables, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _run_until_caught_up(
    stream: DataFrame, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    start_time = time.monotonic()
    with watching_inputs(stream, f"{checkpoint_dir}.inputs"):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            if query.isActive:
                query.stop()
    _log.info(
        "%s is up to date after %.1f s", checkpoint_dir, time.monotonic() - start_time
    )
