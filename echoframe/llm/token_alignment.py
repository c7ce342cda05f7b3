"""Two tokenizers' ids for the same text, cut into groups where both have a token end.

Documents are handled in Arrow columns. Both tokenizers start afresh at a space
between two words, so each text falls into runs of bytes, and equal runs of a
batch are encoded and aligned once. Token lengths summed up within a run give
the bytes where tokens end; a hash join on run and end finds the tokens that end
together, and grouped counts say how often each pair of ids does.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.byte_text import slices, text_bytes
from echoframe.llm.tables import table, written

#: Text bytes aligned at a time: the more, the fewer runs come up again in the next part.
PART_BYTES = 6 << 20
#: Runs encoded at a time, as tokenizers return large objects.
ENCODED = 20_000
#: A pair of ids is one number: the first times this, plus the second.
PAIR = 1 << 32

_SPACE = ord(" ")
#: Bytes that begin a white-space character outside ASCII, among others.
_MAYBE_SPACE = [0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Encoder:
    """A tokenizer for runs that begin with a space."""

    encode: Callable[[list[str]], list[list[int]]]
    #: The bytes of each id.
    tokens: pa.Array

    def lists(self, runs: list[str]) -> pa.ListArray:
        sizes, values = [0], []
        for start in range(0, len(runs), ENCODED):
            ids = self.encode(runs[start:start + ENCODED])
            sizes += map(len, ids)
            values.append(np.fromiter(chain.from_iterable(ids), np.int32))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                        pa.array(np.concatenate([np.zeros(0, np.int32), *values])))


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, and the others from U+0100 on, in order."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> Encoder:
    """The byte-level tokenizer in the JSON file ``path``; special tokens inside texts are plain text."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    parts = json.loads(tokenizer.to_str())
    splits = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or splits.get("type") != "ByteLevel" or not splits["use_regex"] or splits["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer that splits at spaces")
    byte_of = _byte_of_character()
    pieces = [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size())]
    # A special token stands for no bytes: it never comes from a text.
    tokens = [bytes(byte_of[c] for c in p) if byte_of.keys() >= set(p) else b"" for p in pieces]
    return Encoder(lambda runs: [x.ids for x in tokenizer.encode_batch_fast(runs, add_special_tokens=False)],
                   pa.array(tokens, pa.binary()))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> Encoder:
    """The piece tokenizer in the model file ``path``, which puts the first space of a text there itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces) or model.encode("a", out_type=str) != ["▁a"]:
        raise ValueError(f"{path} joins words, or adds no space before a text")
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode()
              for k, p in enumerate(pieces)]
    return Encoder(lambda runs: model.encode([r[1:] for r in runs], num_threads=1), pa.array(tokens, pa.binary()))


def split_runs(texts: pa.Array) -> pa.ListArray:
    """Each text after a space, cut before every space between two characters that are surely not white space."""
    data, offsets = text_bytes(pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-2] = ((data[1:-1] == _SPACE) & (data[:-2] > _SPACE) & (data[2:] > _SPACE)
                 & ~np.isin(data[2:], _MAYBE_SPACE))
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    runs = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int32()), runs)


def _whole(ids: pa.ListArray, encoder: Encoder, runs: pa.Array) -> np.ndarray:
    """For each run, whether the bytes of its tokens are the run's."""
    joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, encoder.tokens.take(ids.values)), b"")
    return pc.equal(joined, runs.cast(pa.binary())).to_numpy(zero_copy_only=False)


def _ends(ids: pa.ListArray, encoder: Encoder, aligned: np.ndarray) -> pa.Table:
    """(run, end, at, id) of the tokens of runs that can be aligned: the byte of the run at which each ends."""
    run, values = pc.list_parent_indices(ids).to_numpy(), ids.flatten()
    total = np.concatenate(([0], np.cumsum(pc.binary_length(encoder.tokens).take(values).to_numpy(), dtype=np.int64)))
    end = total[1:] - total[ids.offsets.to_numpy()[run]]
    return pa.table({"run": run, "end": end, "at": np.arange(len(run)), "id": values}).filter(pa.array(aligned[run]))


def _lists(sizes: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), values)


@dataclass(frozen=True)
class Alignment:
    """Documents as lists of runs, and for each distinct run its ids and the groups that they form.

    ``links`` are the pairs of tokens that end together. The last of them ends
    its run, so each link closes a group: the tokens after the link before it.
    """

    documents: pa.ListArray
    aligned: np.ndarray
    a: pa.ListArray
    b: pa.ListArray
    links: pa.Table

    def group_sizes(self, side: str) -> np.ndarray:
        """The number of tokens in each group."""
        at, run = self.links["at" + side].to_numpy(), self.links["run"].to_numpy()
        starts = (self.b if side else self.a).offsets.to_numpy()[run]
        before = np.concatenate(([-1], at[:-1]))
        return at - np.maximum(before, starts - 1)

    def per_run(self, values) -> pa.ListArray:
        """``values``, one for each link, as a list for each run."""
        return _lists(np.bincount(self.links["run"].to_numpy(), minlength=len(self.aligned)), values)

    def per_document(self, per_run: np.ndarray) -> np.ndarray:
        """Sums over the runs of each document."""
        sums = np.concatenate(([0], np.cumsum(per_run[self.documents.values.to_numpy()])))
        return np.diff(sums[self.documents.offsets.to_numpy()])


def align(texts: pa.Array, a: Encoder, b: Encoder) -> Alignment:
    """Encode and align ``texts``. A text whose bytes aren't given back by both tokenizers has no runs, nor has an empty one."""
    documents = split_runs(texts)
    coded = documents.values.dictionary_encode()
    runs = coded.dictionary.cast(pa.string())
    listed = runs.to_pylist()
    ids_a, ids_b = a.lists(listed), b.lists(listed)
    aligned = _whole(ids_a, a, runs) & _whole(ids_b, b, runs)
    joined = _ends(ids_a, a, aligned).join(_ends(ids_b, b, aligned), ["run", "end"], join_type="inner",
                                           right_suffix="_b", use_threads=False)
    number, offsets = coded.indices.to_numpy(), documents.offsets.to_numpy()
    bad = np.concatenate(([0], np.cumsum(~aligned[number])))
    kept = (np.diff(bad[offsets]) == 0) & (pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0)
    sizes = np.diff(offsets)
    return Alignment(_lists(np.where(kept, sizes, 0), pa.array(number[np.repeat(kept, sizes)])), aligned, ids_a, ids_b,
                     joined.sort_by([("run", "ascending"), ("end", "ascending")]))


def _parts(batches: Iterable[pa.RecordBatch], a: Encoder, b: Encoder) -> Iterator[tuple[pa.Array, Alignment]]:
    for batch in slices(batches, "text", PART_BYTES):
        yield batch.column("doc_id"), align(batch.column("text"), a, b)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(doc_id, a_ids, b_ids, a_sizes, b_sizes): both id lists of every text, and how many of each form every group.

    The texts are encoded after a space. Null and empty texts, and those that a
    tokenizer doesn't give back byte by byte, have empty lists. Repeated rows are
    documents of their own; other columns play no part.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, found in _parts(batches, byte_encoder(byte_file), piece_encoder(piece_file)):
            lists = {"a_ids": found.a, "b_ids": found.b,
                     "a_sizes": found.per_run(pa.array(found.group_sizes(""), pa.int32())),
                     "b_sizes": found.per_run(pa.array(found.group_sizes("_b"), pa.int32()))}
            yield pa.RecordBatch.from_pydict({"doc_id": doc_id} | {
                name: _lists(found.per_document(np.diff(x.offsets.to_numpy())), x.take(found.documents.values).flatten())
                for name, x in lists.items()})

    return _texts(docs, id_column, text_column).mapInArrow(
        rows, "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>")


def _group_texts(found: Alignment) -> pa.Array:
    """The groups of each run, such as ``5,6|7;8|9;``."""
    sides = []
    for side, ids in (("", found.a), ("_b", found.b)):
        grouped = ids.flatten().filter(pa.array(found.aligned[pc.list_parent_indices(ids).to_numpy()]))
        sides.append(pc.binary_join(_lists(found.group_sizes(side), grouped.cast(pa.string())), ","))
    return pc.binary_join(found.per_run(pc.binary_join_element_wise(pc.binary_join_element_wise(*sides, "|"), ";", "")), "")


def document_links(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, pairs, times): each document's links, counted by pair of ids.

    Odd texts and rows as in :func:`aligned_tokens`.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, found in _parts(batches, byte_encoder(byte_file), piece_encoder(piece_file)):
            runs, n = found.documents.values, len(doc_id)
            text, ends = text_bytes(_group_texts(found).cast(pa.large_string()).take(runs))
            starts = ends[found.documents.offsets.to_numpy()]
            pair = found.links["id"].to_numpy().astype(np.int64) * PAIR + found.links["id_b"].to_numpy()
            links = found.per_run(pa.array(pair))
            groups = found.per_document(np.diff(links.offsets.to_numpy()))
            counted = (pa.table({"doc": np.repeat(np.arange(n), groups), "pair": links.take(runs).flatten()})
                       .group_by(["doc", "pair"]).aggregate([([], "count_all")]).sort_by("doc"))
            sizes = np.bincount(counted["doc"].to_numpy(), minlength=n)
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_id, "n_a": found.per_document(np.diff(found.a.offsets.to_numpy())),
                "n_b": found.per_document(np.diff(found.b.offsets.to_numpy())), "n_groups": groups,
                # Without the semicolon after the last group.
                "groups_sha256": [hashlib.sha256(text[i:j - 1]).hexdigest() if i < j else ""
                                  for i, j in zip(starts[:-1], starts[1:])],
                "pairs": _lists(sizes, counted["pair"].combine_chunks()),
                "times": _lists(sizes, counted["count_all"].combine_chunks().cast(pa.int32()))})

    return _texts(docs, id_column, text_column).mapInArrow(
        rows, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>")


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, n, best): how often each pair of ids is linked in all documents, and whether its second id has no more frequent one.

    Of two tokens that end together one is an ending of the other. So there are
    no more pairs than bytes in both vocabularies, however many documents there are.
    """
    counts = written(links.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
                     .agg(F.sum("times").alias("n")), "pair-counts")
    second = F.col("pair") % PAIR
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counts.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_corpus_counts(links: DataFrame) -> DataFrame:
    """``links`` of :func:`document_links` with the corpus-wide counts of their pairs summed up in each document.

    ``n_links`` counts a document's links, ``n_best`` those whose pair is the
    most frequent of its second id, and ``count_sum`` adds up their pairs' counts.
    """
    counts = pair_counts(links).orderBy("pair").toArrow()
    sent = links.sparkSession.sparkContext.broadcast(
        tuple(counts[c].to_numpy() for c in ("pair", "n", "best")))
    kept = [c for c in links.columns if c not in ("pairs", "times")]
    schema = ", ".join(f"{name} {kind}" for name, kind in links.select(kept).dtypes)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = sent.value
        for batch in batches:
            place = np.searchsorted(pair, batch.column("pairs").flatten().to_numpy())
            times, offsets = batch.column("times").flatten().to_numpy().astype(np.int64), batch.column("times").offsets.to_numpy()
            sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[offsets - offsets[0]])
                    for x in (times, times * best[place], times * n[place])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)],
                                             names=[*kept, "n_links", "n_best", "count_sum"])

    return links.mapInArrow(rows, schema + ", n_links long, n_best long, count_sum long")


def token_alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the two tokenizers over all ``documents``, and sum up each document's links."""
    folder = os.environ["TOKENIZER_DIR"]
    links = written(document_links(table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                   os.path.join(folder, "piece_bpe_32k.model")), "token-links")
    return with_corpus_counts(links).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
