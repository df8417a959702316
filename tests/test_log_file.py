"""A growing log file gives the same numbered lines in one run and in many."""

import os
import random

import pytest

from trendlens.session import prepare
from trendlens.sources import log_file


@pytest.mark.parametrize("chunk", [1 << 20, 7])
def test_numbers_survive_restarts(spark, scratch_dir, chunk, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(log_file, "CHUNK_BYTES", chunk)
    rng = random.Random(6)
    lines = ["", "a\r", "é 😀", "same", "same", " ", "x" * 90] * 5
    rng.shuffle(lines)
    data = "".join(f"{line}\n" for line in lines).encode()
    path = os.path.join(scratch_dir, "access.log")

    def run(name):
        (log_file.log_lines(spark, path, 40).writeStream.format("parquet").option("path", os.path.join(scratch_dir, name))
         .option("checkpointLocation", os.path.join(scratch_dir, name + "-checkpoint"))
         .trigger(availableNow=True).start().awaitTermination())

    done = 0
    for cut in (0, 1, 150, 151, len(data) - 1, len(data)):  # most cuts lie inside a line or a character
        with open(path, "ab") as f:
            f.write(data[done:cut])
        done = cut
        run("many")
    with open(path, "ab") as f:
        f.write(b"not finished")
    run("many")
    run("one")
    many, one = (sorted(map(tuple, spark.read.parquet(os.path.join(scratch_dir, d)).collect())) for d in ("many", "one"))
    starts = [len("".join(f"{x}\n" for x in lines[:i]).encode()) for i in range(len(lines))]
    assert many == one == list(zip(starts, lines))
