"""Binary files in shared storage, written and read by tasks."""

from __future__ import annotations

from contextlib import contextmanager

from pyarrow import fs
from pyspark import TaskContext


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or of a URI such as ``s3://``, ``hdfs://``."""
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri.removeprefix("file:")


@contextmanager
def new_file(uri: str):
    """A stream to ``uri`` that appears there only when it is complete, so a task
    that is run again replaces what its lost attempt wrote."""
    store, path = resolve(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    attempt = f"{path}.attempt-{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(attempt, compression=None) as out:
        yield out
    store.move(attempt, path)


def read_range(uri: str, start: int, size: int) -> bytes:
    store, path = resolve(uri)
    with store.open_input_file(path) as f:
        f.seek(start)
        return f.read(size)
