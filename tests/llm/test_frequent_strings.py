"""Strings that very many documents share: the work for them grows no faster than their number."""

import numpy as np
import pyarrow as pa

from clickpath.llm import repeated_bytes as RB

NAMES = ["anchor", "doc_id", "start", "before", "known", "text"]


def test_a_frequent_anchor_is_sorted_a_few_times_only(monkeypatch):
    random, shared, size, n = np.random.default_rng(3), b"A" * RB.GRAM, 50, 40
    around = [random.integers(97, 123, 60, dtype=np.uint8).tobytes() for _ in range(size * n)]  # made-up text
    around[1500] = around[20]
    around[1900] = around[70][:30] + around[1900][30:]  # agrees before the anchor only
    texts = [a[:30] + shared + a[30:] for a in around]
    sorted_rows, sort = [], RB.sorted_suffixes
    monkeypatch.setattr(RB, "sorted_suffixes", lambda data, starts, *more: sorted_rows.append(len(starts)) or sort(data, starts, *more))

    def batches():
        for b in range(0, size * n, size):
            same = [pa.array(np.full(size, v, dtype=kind)) for v, kind in ((7, "i8"), (0, "i4"), (30, "i4"), (0, "i4"))]
            ids, part = pa.array(np.arange(b, b + size)), pa.array(texts[b : b + size], type=pa.binary())
            yield pa.RecordBatch.from_arrays([same[0], ids, same[1], same[2], same[3], part], names=NAMES)

    found = pa.Table.from_batches(RB._later_copies(50)(batches()))
    assert found.select(["doc_id", "windows"]).to_pylist() == [
        {"doc_id": 1500, "windows": (1 << 31) - 1}, {"doc_id": 1900, "windows": 1},
    ]
    assert sum(sorted_rows) <= 4 * 31 * size * n
