import os

import pyarrow as pa

from sitestream.llm import frames


def resident_mb() -> float:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_workers_hold_no_freed_memory_after_a_task():
    kept = []

    @frames.returns_memory
    def run(batches):
        for batch in batches:
            texts = [b"x" * (3000 + n % 7) for n in range(60_000)]
            kept.append(b"y" * (3000 + len(texts) % 7))  # lies behind the others, so the heap can't shrink by itself
            del texts
            yield batch

    batches = [pa.RecordBatch.from_pydict({"n": [n]}) for n in range(2)]
    before = resident_mb()
    assert list(run(iter(batches))) == batches
    assert resident_mb() - before < 60
