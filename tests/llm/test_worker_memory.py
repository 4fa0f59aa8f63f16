"""Workers give freed memory back, and texts are read without a copy."""

from pathlib import Path

import numpy as np
import pyarrow as pa

from dimweave.llm.tokens import text_buffers
from dimweave.llm.worker_memory import tidy


def test_a_finished_task_gives_its_memory_back():
    held = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * 4096 >> 20
    seen = []

    def task(batches):
        parts = [np.ones(2000) for _ in range(10_000)]  # 160 MB in pieces that stay in the allocator once they are free
        last = np.ones(2000)
        seen.append(held())
        for batch in batches:
            yield batch
        del parts
        keep.append(last)

    keep = []
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2])], ["id"])
    assert list(tidy(task)(iter([batch, batch]))) == [batch, batch]
    assert held() < seen[0] - 120


def test_texts_without_nulls_are_not_copied():
    texts = pa.array(["some words", "", "more"])
    _, data = text_buffers(texts)
    assert data.ctypes.data == texts.buffers()[2].address
    bounds, data = text_buffers(pa.array(["ab", None, "c"]))
    assert bounds.tolist() == [0, 2, 2, 3] and data.tobytes() == b"abc"
