"""Packed sequences: every id once, no padding, and each choice of the least sum of squares."""

import os
import zlib
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from echoframe.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(seed, count, longest):
    random = Random(seed)
    return [(k, np.arange(random.randint(1, longest)) + k * 1000) for k in range(count)]


def _is_power_of_two(n):
    return n & (n - 1) == 0


@pytest.mark.parametrize("size, longest, open_windows", [(64, 40, 1000), (64, 300, 3), (16, 16, 0), (64, 1, 9)])
def test_every_id_lies_in_one_full_sequence(size, longest, open_windows):
    documents = _documents(size + longest, 500, longest)
    parts = {k: [] for k, _ in documents}
    for sequence in packing.packed(documents, size, open_windows):
        n = packing.fill(sequence)
        assert n <= size and _is_power_of_two(n)
        for piece in sequence:
            parts[piece.doc_id].append((piece.start, piece.ids))
            assert piece.doc_tokens == len(documents[piece.doc_id][1])
    for k, ids in documents:
        ordered = sorted(parts[k], key=lambda p: p[0])
        assert [start for start, _ in ordered] == np.cumsum([0, *(len(x) for _, x in ordered)])[:-1].tolist()
        assert np.array_equal(np.concatenate([x for _, x in ordered]), ids)


def test_each_choice_has_the_least_sum_of_squares():
    windows, counts, size = packing.OpenWindows(20), [0] * 21, 20
    for k, ids in _documents(5, 400, 19):
        n = len(ids)

        def squares(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + n] += level + n < size
            return sum(c * c for c in after)

        possible = [h for h in range(size - n + 1) if h == 0 or counts[h]]
        level = windows.best_level(n)
        assert level == max(possible, key=lambda h: (-squares(h), h))
        windows.place(packing.Piece(k, 0, n, ids))
        counts[level] -= level > 0
        counts[level + n] += level + n < size


def test_few_documents_are_cut():
    documents = _documents(1, 20_000, 60)
    pieces = sum(len(s) for s in packing.packed(documents, 64))
    assert pieces < 20_000 * 1.02


def test_pieces_of_written_sequences(spark, tmp_path):
    # Invented texts: none, empty, short, repeated and longer than a window.
    texts = [None, "", "one two", "one two", "It's a day.", *(f"word{k} again " * (k * 40) for k in range(1, 30))]
    docs = spark.createDataFrame([(min(k, 30), t, 1) for k, t in enumerate(texts)], "doc_id long, text string, ids int")
    packing.pack_documents(docs.repartition(2), FILE).write.parquet(str(tmp_path / "packed"))
    rows = packing.read_pieces(spark.read.parquet(str(tmp_path / "packed"))).collect()
    tokenizer = Tokenizer.from_file(FILE)
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert sum(r.length for r in rows) == sum(map(len, wanted))
    for k, ids in enumerate(wanted[:30]):
        of = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        place = 0
        for r in of:
            assert (r.start, r.doc_tokens) == (place, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[place:place + r.length], "<u4"))
            place += r.length
        assert place == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        of = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in of] == np.cumsum([0, *(r.length for r in of)])[:-1].tolist()
        assert _is_power_of_two(sum(r.length for r in of))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.read_pieces(packing.pack_documents(docs, FILE)).count() == 0
