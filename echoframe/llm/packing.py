"""Training sequences of one length, packed from whole documents as they come.

Each task packs the documents it reads, in one pass and without a shuffle. A
document goes on top of the partly filled window whose choice leaves the least
sum of squared counts of windows by fill level. That keeps many different gaps
open, so that most documents fit one exactly. Only a document longer than a
window, and the few that are left when windows must close, are cut.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.byte_text import row_of, slices
from echoframe.llm.tables import table, written
from echoframe.llm.token_files import END_ID, encoded, run_ids

WINDOW = 2048
#: Partly filled windows that a task holds; beyond it, they are filled up with cut pieces.
OPEN_WINDOWS = 4096
#: Sequences in a batch that a task hands on.
BATCH = 256

_PIECE = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
          ("offset", pa.int64())]
_SEQUENCE_SCHEMA = ("sequence_id long, ids array<int>, pieces array<struct<doc_id: long, start: long, length: long, "
                    "doc_tokens: long, offset: long>>")
_PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                 "offset long")


class Piece(NamedTuple):
    """Consecutive ids of a document, from its id number ``start`` on."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def fill(pieces: list[Piece]) -> int:
    return sum(len(p.ids) for p in pieces)


def taken(pieces: list[Piece], n: int) -> list[Piece]:
    """Move up to ``n`` ids out of ``pieces``, the last piece first; at most one piece is cut."""
    out = []
    while n and pieces:
        piece = pieces.pop()
        if len(piece.ids) > n:
            pieces.append(piece._replace(start=piece.start + n, ids=piece.ids[n:]))
            piece = piece._replace(ids=piece.ids[:n])
        out.append(piece)
        n -= len(piece.ids)
    return out


class OpenWindows:
    """Partly filled windows by their level, which is the number of ids they hold."""

    def __init__(self, size: int = WINDOW):
        self.size = size
        self.count = 0
        self._at = [[] for _ in range(size)]
        # By how much the sum of squared counts grows when a window leaves a level, and when one enters it.
        self._leave = np.full(size, np.iinfo(np.int64).max // 2)
        self._leave[0] = 0
        self._enter = np.ones(size + 1, np.int64)
        self._enter[size] = 0

    def _recount(self, level: int) -> None:
        n = len(self._at[level])
        self._enter[level] = 2 * n + 1
        self._leave[level] = 1 - 2 * n if n else np.iinfo(np.int64).max // 2

    def best_level(self, n: int) -> int:
        """The level on which ``n`` more ids leave the least sum of squares; of equals the fullest, 0 for a new window."""
        change = self._leave[:self.size - n + 1] + self._enter[n:]
        return self.size - n - int(np.argmin(change[::-1]))

    def add(self, window: list[Piece], level: int) -> None:
        self._at[level].append(window)
        self._recount(level)
        self.count += 1

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put ``piece`` into a window, and return that window if this fills it."""
        level, window = self.best_level(len(piece.ids)), []
        if level:
            window = self._at[level].pop()
            self._recount(level)
            self.count -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self.size:
            return window
        self.add(window, level)
        return None

    def closed(self) -> Iterator[list[Piece]]:
        """Fill up the fullest windows with ids of the emptiest, until one at most is left."""
        left = deque(w for level in reversed(self._at) for w in level)
        self.__init__(self.size)
        while left:
            window = left.popleft()
            gap = self.size - fill(window)
            while gap and left:
                more = taken(left[-1], gap)
                window += more
                gap -= fill(more)
                if not left[-1]:
                    left.pop()
            if gap:
                self.add(window, self.size - gap)
            else:
                yield window

    def rest(self) -> Iterator[list[Piece]]:
        """Close every window; what can't fill one is cut into sequences whose lengths are powers of two."""
        yield from self.closed()
        for windows in self._at:
            for window in windows:
                while window:
                    yield taken(window, 1 << (fill(window).bit_length() - 1))
        self.__init__(self.size)


def packed(documents: Iterable[tuple[int | None, np.ndarray]], size: int = WINDOW,
           open_windows: int = OPEN_WINDOWS) -> Iterator[list[Piece]]:
    """The pieces of each sequence for ``documents`` of (doc_id, ids)."""
    windows = OpenWindows(size)
    for doc_id, ids in documents:
        whole = len(ids) - len(ids) % size
        for start in range(0, whole, size):
            yield [Piece(doc_id, start, len(ids), ids[start:start + size])]
        if whole < len(ids):
            # A copy, so that an open window doesn't hold the ids of a whole batch.
            full = windows.place(Piece(doc_id, whole, len(ids), ids[whole:].copy()))
            if full:
                yield full
            elif windows.count > open_windows:
                yield from windows.closed()
    yield from windows.rest()


def _batch(first: int, sequences: list[list[Piece]]) -> pa.RecordBatch:
    pieces = [p for s in sequences for p in s]
    counts = np.array([len(s) for s in sequences])
    lengths = np.array([len(p.ids) for p in pieces])
    piece_ends, id_ends = np.cumsum(counts), np.concatenate(([0], np.cumsum(lengths)))
    sequence_starts = id_ends[np.concatenate(([0], piece_ends))]
    offset = id_ends[:-1] - np.repeat(sequence_starts[:-1], counts)
    columns = [[p.doc_id for p in pieces], [p.start for p in pieces], lengths, [p.doc_tokens for p in pieces], offset]
    return pa.RecordBatch.from_pydict({
        "sequence_id": pa.array(np.arange(first, first + len(sequences)), pa.int64()),
        "ids": pa.ListArray.from_arrays(pa.array(sequence_starts, pa.int32()),
                                        pa.array(np.concatenate([p.ids for p in pieces]).astype(np.int32))),
        "pieces": pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], piece_ends)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, _PIECE)],
                                       names=[name for name, _ in _PIECE]))})


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                   end_id: int = END_ID, size: int = WINDOW) -> DataFrame:
    """(sequence_id, ids, pieces): every id of ``docs`` in sequences of at most ``size`` ids.

    Each document's ids end with ``end_id``; a null or empty text has that id
    only. ``pieces`` tells which part of which document lies where. All
    sequences are full, but for a few in each task, whose lengths are powers of
    two; none needs padding. Rows that repeat an id are packed as documents of
    their own, other columns play no part, and an empty table gives no sequence.
    """

    def sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = run_ids(tokenizer_file)

        def documents():
            for batch in slices(batches, "text"):
                ids, lengths = encoded(batch.column("text"), known, end_id)
                ends = np.cumsum(lengths)
                for doc_id, end, n in zip(batch.column("doc_id").to_pylist(), ends.tolist(), lengths.tolist()):
                    yield doc_id, ids[end - n:end]

        number, held = TaskContext.get().partitionId() << 33, []
        for sequence in packed(documents(), size):
            held.append(sequence)
            if len(held) == BATCH:
                yield _batch(number, held)
                number, held = number + BATCH, []
        if held:
            yield _batch(number, held)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(sequences, _SEQUENCE_SCHEMA)


def read_pieces(sequences: DataFrame) -> DataFrame:
    """One row for each piece in packed ``sequences``, with the CRC-32 of its ids as little-endian 32-bit integers."""

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("ids"), batch.column("pieces")
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            counts = np.diff(lists.offsets.to_numpy())
            sequence = row_of(np.concatenate(([0], np.cumsum(counts))))
            column = dict(zip((name for name, _ in _PIECE), lists.flatten().flatten()))
            starts = ids.offsets.to_numpy()[sequence] + column["offset"].to_numpy()
            ends = starts + column["length"].to_numpy()
            yield pa.RecordBatch.from_pydict({
                "doc_id": column["doc_id"], "start": column["start"], "length": column["length"],
                "ids_crc32": pa.array([zlib.crc32(values[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                "doc_tokens": column["doc_tokens"], "sequence_id": batch.column("sequence_id").take(pa.array(sequence)),
                "offset": column["offset"]})

    return sequences.select("sequence_id", "ids", "pieces").mapInArrow(pieces, _PIECE_SCHEMA)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all ``documents`` into written sequences, and describe the pieces that are read back."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_pieces(written(pack_documents(table(spark, tables_dir, "documents"), tokenizer_file), "packed-sequences"))
