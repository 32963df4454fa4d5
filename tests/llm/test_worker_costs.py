"""Memory that a worker needs to scan texts for benchmark passages."""

import tracemalloc

import numpy as np
import pyarrow as pa

from clickpath.llm import decontaminate


def test_scanning_for_passages_takes_little_memory():
    class Bitmap:
        value = np.zeros(1 << (decontaminate.FILTER_BITS - 3), dtype=np.uint8)

    made_up = pa.record_batch({"doc_id": range(400), "text": [f"some words of text {i} " * 500 for i in range(400)]})
    scan = decontaminate._document_runs(Bitmap)
    list(scan([made_up]))
    tracemalloc.start()
    try:
        list(scan([made_up]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60e6
