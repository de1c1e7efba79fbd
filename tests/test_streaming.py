"""Structured Streaming drain of the owner queue: restart and replay."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from tessera.streaming.files import LISTING_TASKS, file_stream, run_until_empty
from tessera.streaming.owner_queue import drain_owner_queue

TS = datetime(2024, 1, 1)


def _write(folder, name, lines, when):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (when, when))


def test_many_small_files_are_looked_up_by_few_tasks(spark):
    base = tempfile.mkdtemp(prefix="tessera-stream-test-")
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    count = 5 * spark.sparkContext.defaultParallelism
    for i in range(count):
        _write(inbox, f"{i}.csv", ["a"], 1_700_000_000 + i)
    own, names = spark.conf.get(LISTING_TASKS, None), []

    def handle(files, batch_id):
        assert int(spark.conf.get(LISTING_TASKS)) < count
        names.extend(r.file_name for r in files.collect())

    run_until_empty(file_stream(spark, inbox), handle, os.path.join(base, "chk"))
    assert sorted(names) == sorted(f"{i}.csv" for i in range(count))
    assert spark.conf.get(LISTING_TASKS, None) == own
