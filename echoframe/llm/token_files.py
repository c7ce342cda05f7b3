"""Token ids of documents in packed, globally ordered files.

``write_token_files`` tokenises every document and writes the ids in ascending
document order. The files are Parquet, written and committed by Spark, so a lost
or repeated task leaves no partial data and any Spark store works. Each row is a
segment: whole documents, their lengths, and their ids as one Simple-8b stream
(see :mod:`echoframe.llm.simple8b`) with the word count of each block.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse
from string import ascii_lowercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm import simple8b
from echoframe.llm.byte_text import LOWER, slices, text_bytes
from echoframe.llm.tables import table
from echoframe.session import work_dir
from echoframe.sources.storage import free_path, is_complete, shuffles_freed

#: Ends each document in the files.
END_ID = 1
#: A segment closes at the first document end past this many ids.
SEGMENT_IDS = 1 << 18
#: Text bytes encoded at a time: the more, the fewer runs come up again in the next part.
PART_BYTES = 6 << 20

_SEGMENT_SCHEMA = ("part int, part_start long, n_ids long, doc_ids array<long>, lengths array<long>, "
                   "block_words array<int>, words binary")
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


#: Distinct runs of characters whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED = 1_200_000


class RunIds:
    """The ids of runs of characters without white space, each encoded once and then remembered."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._ids, self._sizes, self._first = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def lists(self, runs: list[str]) -> pa.ListArray:
        """The ids of each of ``runs``."""
        if len(self._number) > REMEMBERED:
            self._forget()
        new = list(filterfalse(self._number.__contains__, runs))
        if new:
            found = [x.ids for x in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            sizes = np.array([len(x) for x in found])
            self._number.update(zip(new, range(len(self._sizes), len(self._sizes) + len(new))))
            self._first = np.concatenate((self._first, len(self._ids) + np.cumsum(sizes) - sizes))
            self._sizes = np.concatenate((self._sizes, sizes))
            self._ids = np.concatenate((self._ids, np.fromiter(chain.from_iterable(found), np.uint32)))
        number = np.fromiter(map(self._number.__getitem__, runs), np.int64, len(runs))
        ends = np.concatenate(([0], np.cumsum(self._sizes[number])))
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._first[number] - ends[:-1], np.diff(ends))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))


@lru_cache(maxsize=1)
def run_ids(path: str) -> RunIds:
    """The memory of this worker for the tokenizer in the file ``path``."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return RunIds(Tokenizer.from_file(path))


def _bytes(characters: str) -> np.ndarray:
    """Which bytes are among ``characters``."""
    return np.isin(np.arange(256), list(characters.encode()))


_LETTER, _DIGIT = _bytes(ascii_lowercase), _bytes(digits)
#: Not the bar, which stands inside special tokens.
_MARK = _bytes(punctuation.replace("|", ""))
_BEFORE_LETTER = _MARK & ~_bytes("'")


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where letters, digits and punctuation meet. An apostrophe stays with the letters after it, as in ``'s``."""
    left, right = data[:-1], data[1:]
    letter = _LETTER[left]
    # Accented Latin letters: two bytes from C3 80 to C3 BF, but for the signs of multiplication and division.
    letter[1:] |= (left[:-1] == 0xC3) & (left[1:] != 0x97) & (left[1:] != 0xB7)
    return np.flatnonzero(letter & (_MARK | _DIGIT)[right] | (_BEFORE_LETTER | _DIGIT)[left] & _LETTER[right]) + 1


def _runs(texts: pa.Array) -> pa.ListArray:
    """Runs of characters without white space, in lower case, cut where letters, digits and punctuation meet.

    Texts with ``<|`` keep their case, as special tokens may be written in it.
    """
    data, offsets = text_bytes(texts)
    if b"<|" not in data.tobytes():
        data = LOWER[data]
    cuts = _cuts(data)
    spaced = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets + np.searchsorted(cuts, offsets)), pa.py_buffer(np.insert(data, cuts, ord(" "))))
    return pc.ascii_split_whitespace(spaced)


def encoded(texts: pa.Array, known: RunIds, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` in a row, each text closed by ``end_id``, and their lengths.

    Meant for tokenizers that ignore case, drop white space, and never join
    letters with digits or punctuation, but for an apostrophe before letters:
    ids then depend on one run of characters at a time.
    """
    pieces = _runs(texts)
    counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
    runs = pieces.flatten().dictionary_encode()
    ids = known.lists(runs.dictionary.to_numpy(zero_copy_only=False).tolist()).take(runs.indices)
    ends = ids.offsets.to_numpy()[np.cumsum(counts)]
    return np.insert(ids.flatten().to_numpy(), ends, end_id), np.diff(ends, prepend=0) + 1


def _segment(part: int, start: int, doc_ids: list, lengths: list, ids: list) -> pa.RecordBatch:
    values = np.concatenate(ids)
    words, block_words = simple8b.pack(values.astype(np.uint64))
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int32()), "part_start": [start], "n_ids": [len(values)],
        "doc_ids": pa.array([[x for d in doc_ids for x in d]], pa.list_(pa.int64())),
        "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
        "block_words": pa.array([block_words.astype(np.int32)], pa.list_(pa.int32())),
        "words": pa.array([words.astype("<u8").tobytes()], pa.binary())})


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID) -> None:
    """Write the token ids of every row of ``docs`` to ``path``.

    Rows are ordered by ``id_column``; rows that repeat an id are all written,
    next to each other. A null text is an empty one and holds only ``end_id``;
    an empty table gives files without rows.
    """

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = run_ids(tokenizer_file)
        part, start, doc_ids, lengths, ids, held = TaskContext.get().partitionId(), 0, [], [], [], 0
        for batch in slices(batches, "text", PART_BYTES):
            new, sizes = encoded(batch.column("text"), known, end_id)
            doc_ids.append(batch.column("doc_id").to_pylist())
            lengths.append(sizes)
            ids.append(new)
            held += len(new)
            if held >= SEGMENT_IDS:
                yield _segment(part, start, doc_ids, lengths, ids)
                start, doc_ids, lengths, ids, held = start + held, [], [], [], 0
        if doc_ids:
            yield _segment(part, start, doc_ids, lengths, ids)

    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    with shuffles_freed(docs.sparkSession):
        ordered.mapInArrow(segments, _SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments below ``path`` with ``start``, the ids in all segments before."""
    stored = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)
    # One row for each task that wrote, so it can be broadcast.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", F.expr("sum(n) over (order by part) - n").alias("part_offset"))
    return stored.join(F.broadcast(before), "part").withColumn("start", F.col("part_offset") + F.col("part_start"))


def decoded_segment(row: dict) -> np.ndarray:
    """The ids of one segment, given as a dictionary of its columns."""
    return simple8b.unpack(np.frombuffer(row["words"], "<u8"), np.asarray(row["block_words"]), row["n_ids"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: where its ids start, how many there
    are, and the CRC-32 of them as little-endian 32-bit integers."""

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, lengths = decoded_segment(row).astype("<u4"), np.array(row["lengths"])
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["start"] + ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": pa.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths)], pa.int64())})

    return (read_segments(spark, path).select("start", "n_ids", "doc_ids", "lengths", "block_words", "words")
            .mapInArrow(documents, _DOCUMENT_SCHEMA))


def token_file_report(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Write all ``documents`` (or ``docs``) as token files, and describe what is read back."""
    path = free_path(spark, work_dir(spark, "token-files"))
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if not is_complete(spark, path):
        write_token_files(table(spark, tables_dir, "documents") if docs is None else docs, path, tokenizer_file)
    return read_documents(spark, path)
