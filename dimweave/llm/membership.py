"""A compact filter for the values of a column.

A join with a short list of ids shuffles the texts of all documents once the
list is too long to broadcast.  The filter has a few bits for each id instead,
so most other documents are left out where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.tokens import mix

#: Bits for each value, and the logarithms of the fewest and the most bits: 4 KB and 16 MB.
_EACH, _FEWEST, _MOST = 64, 15, 27


def _places(values: np.ndarray, bits: int) -> np.ndarray:
    return (mix(values.view(np.uint64)) & np.uint64(bits - 1)).astype(np.int64)


def member_filter(rows: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of whole numbers without nulls, for :func:`may_hold`."""
    bits = 1 << min(_MOST, max(_FEWEST, (_EACH * rows.count()).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_places(batch[0].to_numpy(), bits) + 1)], ["at"])

    placed = rows.select(F.col(column).cast("bigint")).mapInArrow(place, "at bigint")
    parts = placed.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    found = parts.toArrow()
    out = np.zeros((bits >> 15, 4096), dtype=np.uint8)
    for part, own in zip(found["part"].to_pylist(), found["bits"].to_pylist(), strict=True):
        out[part - 1] = np.frombuffer(own, dtype=np.uint8)
    return out.ravel()


def may_hold(members: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True for each value of the column, and for about one in a hundred others, more if the column has millions."""
    at = _places(values, 8 * len(members))
    return (members[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
