"""Pack tokenised documents into training sequences, with a certificate of how few could do.

Documents longer than a sequence are cut; whole pieces fill a sequence alone.
The other pieces are dealt into partitions of bounded size, each packed by
best-fit decreasing. Dual-feasible functions give a lower bound for every
partition: no packing needs fewer sequences. Partitions that use more exchange
the pieces of their unfilled sequences and are packed again, while that helps.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.textblocks import Block, prefix_hashes, substring_hashes, text_blocks
from clickpath.session import stage_table

CAPACITY = 1024
END_ID = 2
# Pieces packed together in one task: a few MB.
PARTITION_PIECES = 100_000
EXCHANGES = 3
# Chunks kept with their ids from block to block in a worker (some 40 bytes each).
KNOWN_CHUNKS = 1_000_000

_tokenizers: dict = {}


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of runs of the given sizes, one run after the other."""
    upto = np.cumsum(sizes)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(starts - (upto - sizes), sizes)


class ChunkTokenizer:
    """Token ids of whole texts, encoding each distinct chunk once.

    The tokenizer splits a text before any single space that a non-blank follows,
    so the ids of a text are those of its chunks in order. Chunks start at such
    spaces; white space outside ASCII is never cut at.

    Known chunks are sorted by hash; `begins` and `sizes` say where in `pool` the ids of each lie.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.spaced = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.spaced[i] = token.startswith("Ġ")  # how byte-level vocabularies write a space
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.begins = self.sizes = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def encode(self, block: Block) -> Iterator[np.ndarray]:
        """The ids of every document of the block."""
        data = block.data
        # Next byte: printable ASCII, or the first byte of a character that is not white space.
        safe = np.zeros(256, dtype=bool)
        safe[33:127] = True
        safe[0xC3:0xE1] = True
        cut = np.zeros(len(data), dtype=bool)
        cut[:-1] = (data[:-1] == 32) & safe[data[1:]]
        cut[block.offsets[:-1][block.offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = substring_hashes(prefix_hashes(data), starts, ends) ^ (ends - starts).astype(np.uint64)
        distinct, where, of = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_CHUNKS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = at == np.searchsorted(self.known, distinct, side="right")
        if new.any():
            self._learn(data, starts[where[new]], ends[where[new]], distinct[new], at[new])
            at = np.searchsorted(self.known, distinct)
        lengths = self.sizes[at][of]
        ids = self.pool[_runs(self.begins[at][of], lengths)]
        first = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, block.offsets)]
        for d in range(len(block)):
            yield ids[first[d] : first[d + 1]]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> None:
        """Encode new chunks data[start:end], whose hashes belong before the places `at` of the known ones."""
        # Chunks with one space, at their start, are encoded together: a token that starts with a space begins the next chunk.
        spaces = np.concatenate([[0], np.cumsum(data == 32)])
        together = (data[starts] == 32) & (spaces[ends] - spaces[starts] == 1)
        joined, alone = np.flatnonzero(together), np.flatnonzero(~together)
        text = data[_runs(starts[joined], (ends - starts)[joined])].tobytes()
        upto = np.concatenate([[0], np.cumsum((ends - starts)[joined])])
        cuts = [*upto[:-1:500].tolist(), len(text)]
        ids = self._encoded(text[x:y] for x, y in zip(cuts, cuts[1:], strict=False))
        pool = np.concatenate([np.zeros(0, dtype=np.uint32), *ids])
        begins, sizes = np.empty_like(starts), np.empty_like(starts)
        begins[joined] = np.flatnonzero(self.spaced[pool])
        sizes[joined] = np.diff(begins[joined], append=len(pool))
        ids = self._encoded(data[starts[i] : ends[i]].tobytes() for i in alone)
        sizes[alone] = [len(run) for run in ids]
        begins[alone] = len(pool) + np.cumsum(sizes[alone]) - sizes[alone]
        self.known = np.insert(self.known, at, hashes)
        self.begins = np.insert(self.begins, at, begins + len(self.pool))
        self.sizes = np.insert(self.sizes, at, sizes)
        self.pool = np.concatenate([self.pool, pool, *ids])

    def _encoded(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        # Only ids are needed, so the tokenizer need not track where in the text each token lies.
        encode = self.tokenizer.encode_batch_fast
        return [np.array(encode([text.decode()], add_special_tokens=False)[0].ids, dtype=np.uint32) for text in texts]


def _pieces(path: str, capacity: int):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path not in _tokenizers:
            _tokenizers[path] = ChunkTokenizer(path)
        for batch in batches:
            ids = batch.column("doc_id")
            for block in text_blocks(batch.column("text")):
                rows = []
                for d, tokens in enumerate(_tokenizers[path].encode(block)):
                    tokens = np.append(tokens, END_ID).astype("<u4")
                    start = 0
                    for piece in range(-(-len(tokens) // capacity)):
                        end = start + ((len(tokens) - 1) % capacity + 1 if piece == 0 else capacity)
                        rows.append((block.first + d, piece, start, end - start, zlib.crc32(tokens[start:end].tobytes())))
                        start = end
                table = np.array(rows, dtype=np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(table[:, 0])),
                        pa.array(table[:, 1].astype(np.int32)),
                        *[pa.array(table[:, i]) for i in (2, 3, 4)],
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of these lengths needs, from two families of dual-feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    best = 0
    for small in range(capacity // 2 + 1):
        # Pieces above capacity - small count as full, those below small not at all.
        best = max(best, -(-int(count[capacity - small + 1 :].sum() * capacity + (count * size)[small : capacity - small + 1].sum()) // capacity))
    for k in range(1, 32):
        share = (k + 1) * size
        value = np.where(share % capacity == 0, size * k, share // capacity * capacity)
        best = max(best, -(-int((count * value).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece: largest first, each where the least space remains."""
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0  # bit r of open_rooms: some sequence has r places left
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = open_rooms >> n
        if fitting:
            left = n + (fitting & -fitting).bit_length() - 1
            number = room[left].pop()
            if not room[left]:
                open_rooms &= ~(1 << left)
        else:
            left, number, used = capacity, used, used + 1
        sequence[i], offset[i] = number, capacity - left
        if left > n:
            room[left - n].append(number)
            open_rooms |= 1 << (left - n)
    return sequence, offset


def _pack(capacity: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = pieces["length"].to_numpy()
        number, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(number, weights=lengths).astype(np.int64)
        return pieces.assign(
            number=number, offset=offset, free=capacity - filled[number],
            sequences=number.max() + 1, needed=lower_bound(lengths, capacity),
        )

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """One row per piece of a document with its place in a sequence of at most `capacity` tokens.

    Needs columns doc_id (unique) and text (NULL: empty); others are ignored. A
    document is its token ids and one end id, so an empty one has length 1.
    `tokenizer_path` is a byte-level tokenizer file that every executor can open.
    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = stage_table(
        docs.select("doc_id", "text").mapInArrow(
            _pieces(tokenizer_path, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long"
        ),
        "pieces",
    )
    full = pieces.where(F.col("length") == capacity)
    loose = pieces.where(F.col("length") < capacity).select("doc_id", "piece", "length")
    packed_type = "doc_id long, piece int, length long, exchange int, part int, number long, offset long, free long, sequences long, needed long"

    def packed(rows: DataFrame, exchange: int) -> DataFrame:
        parts = max(1, -(-rows.count() // partition_pieces))
        dealt = rows.select(
            "doc_id", "piece", "length", F.lit(exchange).alias("exchange"),
            F.pmod(F.xxhash64("doc_id", "piece", F.lit(exchange)), F.lit(parts)).cast("int").alias("part"),
        )
        return stage_table(dealt.groupBy("part").applyInPandas(_pack(capacity), packed_type), "packed")

    def sequences(rows: DataFrame) -> int:
        return rows.select("exchange", "part", "number").distinct().count()

    done = packed(loose, 0)
    for exchange in range(1, EXCHANGES + 1):
        gaps = done.where("sequences > needed and free > 0")
        if gaps.select("exchange", "part").distinct().count() < 2:
            break
        again = packed(gaps, exchange)
        if sequences(again) >= sequences(gaps):
            break
        done = stage_table(done.where("not (sequences > needed and free > 0)").unionAll(again), "packed")
    # Odd ids for whole pieces, even ones for shared sequences: exchange, part and number in separate bits.
    shared = done.select(
        "doc_id", "piece", "offset",
        (((F.col("exchange").cast("long") * (1 << 28) + F.col("part")) * (1 << 32) + F.col("number")) * 2).alias("sequence_id"),
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    alone = full.withColumn("sequence_id", F.monotonically_increasing_id() * 2 + 1).withColumn("offset", F.lit(0).cast("long"))
    return pieces.join(shared, ["doc_id", "piece"]).select(columns).unionAll(alone.select(columns))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `documents` table packed into sequences of 1024 tokens; the tokenizer folder is TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
