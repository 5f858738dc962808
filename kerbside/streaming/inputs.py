"""Detect input files deleted between an interrupted run and the next. Spark would silently resume without them."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from kerbside.storage.folder import Folder

# Maximum number of log entries to read sequentially. As with Spark's own path listing, more justify a Spark job.
MAX_NOTES_WITHOUT_JOB = 32

_READ_LOG_PREFIX = "_read-"


@contextmanager
def watching_inputs(stream: DataFrame, notes_dir: str) -> Iterator[None]:
    """Log a stream's new input files on entry, and mark them as read once the block succeeds.

    If a logged file is deleted before it is marked as read, the next call raises `FileNotFoundError`.
    """
    input_log = Folder(stream.sparkSession, notes_dir)
    current_files = _input_files(stream)
    entry_names = input_log.names()
    last_read = max(input_log.names(_READ_LOG_PREFIX), default="").removeprefix(
        _READ_LOG_PREFIX
    )
    unread_files = _read_logged_paths(
        input_log, (name for name in entry_names if name > last_read)
    )
    if missing_files := unread_files - current_files:
        raise FileNotFoundError(f"{min(missing_files)} vanished before it was read.")

    if len(entry_names) <= MAX_NOTES_WITHOUT_JOB:
        logged_files = _read_logged_paths(input_log, entry_names)
    else:
        logged_files = (
            stream.sparkSession.read.text(notes_dir).toArrow()["value"].to_pylist()
        )
    if new_files := current_files.difference(logged_files):
        entry_names.append(f"{len(entry_names) + 1:08d}")
        input_log.write_text(entry_names[-1], "\n".join(sorted(new_files)))
    yield
    if entry_names and entry_names[-1] > last_read:
        input_log.write_text(_READ_LOG_PREFIX + entry_names[-1], "")


def _read_logged_paths(input_log: Folder, entry_names: Iterable[str]) -> set[str]:
    return {
        file for name in entry_names for file in input_log.read_text(name).split("\n")
    }


def _input_files(stream: DataFrame) -> set[str]:
    """List the files currently in a stream's file sources."""
    sources = stream._jdf.queryExecution().analyzed().collectLeaves().mkString("\n")
    reader = stream.sparkSession.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    source_dirs = re.findall(r"^FileSource\[(.*)\]$", sources, re.MULTILINE)
    return {
        file
        for source_dir in source_dirs
        for file in reader.load(source_dir).inputFiles()
    }
