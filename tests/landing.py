"""Test helper: land a table's rows as several arrival-ordered Parquet files."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def land_in_files(src_table: str, folder: str, files: int, order=("publish_time", "message_id")) -> list[str]:
    """Write the rows of ``src_table`` sorted by ``order`` into ``files`` Parquet files
    in ``folder`` with increasing modification times; return their paths."""
    table = pq.read_table(src_table)
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order]))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // files)
    paths = []
    base = time.time() - 10 * files
    for i in range(files):
        part = table.slice(i * step, step)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (base + i, base + i))
        paths.append(path)
    return paths
