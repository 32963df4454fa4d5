"""Find repeats of a minimum length without comparing every position.

Every window (a run of a fixed number of items) picks one short gram inside it:
the one with the smallest hash, the leftmost if several tie. The choice depends on
the window's content alone, so equal windows pick equal grams at the same place.
Only about one gram in ten is ever picked; a window can repeat only where its
picked gram, its anchor, repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.textblocks import mix

_PLACE_BITS = np.uint64(30)


def window_anchors(grams: np.ndarray, width: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the windows that start where `windows` is true.

    grams: hash of the gram at every place; width: grams in a window. Returns for
    every anchor its place and the first and last window start that picked it.
    """
    n = len(grams) - width + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 3
    smallest = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        smallest = np.minimum(smallest[:-size], smallest[size:])
        size *= 2
    smallest = np.minimum(smallest[:n], smallest[width - size : width - size + n])
    starts = np.flatnonzero(windows[:n])
    picked = (smallest[starts] & np.uint64((1 << 30) - 1)).astype(np.int64)
    if not len(picked):
        return (np.zeros(0, dtype=np.int64),) * 3
    new = np.ones(len(picked), dtype=bool)
    new[1:] = (picked[1:] != picked[:-1]) | (np.diff(starts) > 1)
    first = np.flatnonzero(new)
    return picked[first], starts[first], starts[np.append(first[1:], len(starts)) - 1]


def spread_repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to send the rows of a block so that a frequent key costs one row per block.

    Returns for every row the value to shuffle by and whether its key is already
    known to repeat. The first row of a key goes where the key's rows of other
    blocks go; the block's further ones are known repeats and may go anywhere.
    """
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    further = order[1:][equal]
    known = np.zeros(len(keys), dtype=bool)
    known[further] = known[order[:-1][equal]] = True
    to = keys.copy()
    to[further] = mix(keys[further] + mix(further.astype(np.uint64) + np.uint64(1)))
    return to, known


def _neighbours(key: str):
    def run(batches):
        held = None  # the last row so far, and whether it equals the one before it
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            equal = keys[1:] == keys[:-1]
            repeated = batch.column("known").to_numpy(zero_copy_only=False).copy()
            repeated[1:] |= equal
            repeated[:-1] |= equal
            if held is not None:
                row, known = held
                same = row.column(key)[0].as_py() == int(keys[0])
                repeated[0] |= same
                if known or same:
                    yield row
            held = batch.slice(len(keys) - 1), repeated[-1]
            yield batch.slice(0, len(keys) - 1).filter(pa.array(repeated[:-1]))
        if held is not None and held[1]:
            yield held[0]

    return run


# Slots of the bitmap that keeps texts out of a join: 8 MB in all, whatever the size of the corpus.
SLOTS = 1 << 26


def keep_likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id may be among `ids`; none of those that are is missing.

    A bitmap of hashed ids is broadcast, so texts that a join with `ids` would drop need not be shuffled for it.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    bitmap = ids.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")
    )
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return docs.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmap), "_bucket").where(marked).select(docs.columns)


def repeated_rows(rows: DataFrame, key: str) -> DataFrame:
    """The rows that are `known` to repeat or whose `key` (a long, never NULL) occurs more than once.

    Both columns come from `spread_repeats`. One shuffle brings equal keys together
    in sorted order; each partition is then streamed, so a key needs no memory.
    """
    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(_neighbours(key), rows.schema)
