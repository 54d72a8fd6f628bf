"""Pack tokenised documents into training windows by the sum of squares.

Each document is cut into full windows and a rest. Rests are placed one by
one: of all fill levels that have room, the one is taken whose change leaves
the smallest sum of squared counts of partly filled windows per level. That
keeps the levels varied, so that later rests find a window they complete.
Windows still open at the end of a share of the documents are joined end to
end, cutting a piece where a window is full, so at most one is left short.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.llm.chunks import ChunkMemo, byte_level_encoder, load_tokenizer

PIECES_DDL = ("doc_id long, start long, length long, ids array<int>, doc_tokens long, "
              "sequence_id long, offset long")
DIGESTS_DDL = PIECES_DDL.replace("ids array<int>", "ids_crc32 long")

# Rests packed together in one task. It bounds the memory for open windows.
SHARE = 20_000
BATCH_ROWS = 2_000


def place(sizes: list[int], window: int) -> list[list[int]]:
    """Windows as lists of indexes into `sizes`, each size being from 1 to `window` - 1."""
    counts = np.zeros(window + 1, np.int64)  # windows at each fill level
    open_at: dict[int, list[int]] = {}
    windows: list[list[int]] = []
    for i, size in enumerate(sizes):
        # The sum's change from level h to h + size, a new window's being first; full windows do not count.
        change = 2 * (counts[size:] - counts[:window + 1 - size] + 1)
        change[-1] -= 1
        change[counts[:window + 1 - size] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * counts[size] + 1
        level = int(len(change) - 1 - np.argmin(change[::-1]))  # of equals, the fullest
        if level:
            w = open_at[level].pop()
            counts[level] -= 1
            windows[w].append(i)
        else:
            w = len(windows)
            windows.append([i])
        if level + size < window:
            counts[level + size] += 1
            open_at.setdefault(level + size, []).append(w)
    return windows


def pack(lengths: list[int], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document index, start, length, window number, offset) for each piece."""
    number = 0
    rests = []
    for d, length in enumerate(lengths):
        for start in range(0, length - window + 1, window):
            yield d, start, window, number, 0
            number += 1
        if length % window:
            rests.append((d, length - length % window, length % window))
    left = []
    for members in place([r[2] for r in rests], window):
        if sum(rests[i][2] for i in members) < window:
            left += members
            continue
        offset = 0
        for i in members:
            yield *rests[i], number, offset
            offset += rests[i][2]
        number += 1
    offset = 0
    for d, start, length in (rests[i] for i in left):
        while length:
            piece = min(length, window - offset)
            yield d, start, piece, number, offset
            start, length, offset = start + piece, length - piece, offset + piece
            if offset == window:
                number, offset = number + 1, 0


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of each row of `docs`, with the piece's token ids; `end_id` closes every document.

    The tokenizers file holds a byte-level BPE.

    Null texts count as empty and consist of the end id alone. Repeated rows
    are packed as separate documents. Sequence ids are unique over all tasks,
    and a sequence is its pieces' ids in the order of `offset`. Other columns
    are ignored.
    """
    end = array("i", [end_id]).tobytes()

    def run(batches):
        encode = byte_level_encoder(load_tokenizer(tokenizer_path))
        memo = ChunkMemo(lambda chunks: [array("i", ids).tobytes() for ids in encode(chunks)])
        number = TaskContext.get().partitionId() << 40
        rows: list = []
        rests: list = []

        def place_rests():
            nonlocal number
            last = -1
            for d, start, length, window_number, offset in pack([len(ids) // 4 for _, _, ids in rests], window):
                doc_id, n, ids = rests[d]
                rows.append((doc_id, n - len(ids) // 4 + start, length, ids[4 * start:4 * (start + length)], n, number + window_number, offset))
                last = max(last, window_number)
            number += last + 1
            rests.clear()

        def written():
            for i in range(0, len(rows), BATCH_ROWS):
                columns = dict(zip(names, zip(*rows[i:i + BATCH_ROWS])))
                ids = pa.Array.from_buffers(pa.int32(), sum(columns["length"]), [None, pa.py_buffer(b"".join(columns["ids"]))])
                bounds = pa.array(np.cumsum([0, *columns["length"]]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(bounds, ids) if c == "ids" else pa.array(x, pa.int64()) for c, x in columns.items()], names)
            rows.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join(memo.of(text.as_py())) + end
                n = len(ids) // 4
                # Full windows are passed on at once; only rests wait for others.
                for start in range(0, n - window + 1, window):
                    rows.append((doc_id, start, window, ids[4 * start:4 * (start + window)], n, number, 0))
                    number += 1
                if n % window:
                    rests.append((doc_id, n, ids[4 * (n - n % window):]))
                if len(rests) == SHARE:
                    place_rests()
                if len(rows) >= BATCH_ROWS:
                    yield from written()
        place_rests()
        yield from written()

    names = [c.split()[0] for c in PIECES_DDL.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, PIECES_DDL)


def digest_pieces(pieces: DataFrame) -> DataFrame:
    """`pieces` with the CRC-32 of each piece's ids, as 32-bit little-endian numbers, in place of the ids."""
    at = pieces.columns.index("ids")

    def run(batches):
        for batch in batches:
            ids = batch.column(at)
            values, bounds = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_pylist()
            digests = pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())
            yield batch.set_column(at, "ids_crc32", digests)

    return pieces.mapInArrow(run, DIGESTS_DDL)
