"""Toxic language by a weighted finite-state grammar over clauses.

Words fall into classes: insults, threats, targets (who is meant), negations and
verbs of reported speech. Small transducers follow one of these each through a
clause. Their composition names, for every insult or threat, the context it
stands in, such as "insult, aimed at someone, not negated, reported". Each
context has a weight, learned from labelled documents, and a document is scored
by the weighted clauses in it, not by single words.

Insults are partly learned too: beginnings of words that occur in toxic
documents and hardly anywhere else. Beginnings that clean documents use in
passing, and toxic ones again and again, are hints: a context of their own,
whose weight makes several of them count and a single one not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.byte_text import LOWER, SpanHashes, mixed, row_of, slices, text_bytes, word_bytes, word_spans
from echoframe.llm.labelled import FIT_ROWS, fitting_documents, held_out
from echoframe.llm.tables import table

#: A document is toxic from this probability on.
THRESHOLD = 0.5

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, HINT = range(7)
#: Known words of each class, in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot idiots moron morons stupid dumb pathetic worthless disgusting loser losers scum trash clown clowns "
            "dumme dummkopf abschaum connard imbécile débile estúpido imbécil basura",
    THREAT: "kill hurt beat stab shoot burn destroy töten umbringen tuer matar",
    TARGET: "you your you're u he she they them this these those du ihr sie tu vous usted ustedes ellos",
    NEGATION: "not no never isn't aren't don't nicht kein keine pas jamais nunca",
    REPORT: "said says say wrote called claimed quoted told sagte schrieb dit écrit dijo escribió",
}
#: Lengths in bytes of learned word beginnings.
STEM_BYTES = (4, 5, 6, 8)
#: A beginning is learned if it is in this many toxic documents at least, and in
#: at most one clean document for so many toxic ones.
STEM_SUPPORT = 9
STEM_PURITY = 50
#: A beginning is a hint if so many toxic documents have it in ``HINT_WORDS``
#: words or more, and at most one clean document for so many toxic ones does.
HINT_SUPPORT = 9
HINT_PURITY = 8
HINT_WORDS = 3

_WORD = word_bytes(alphanumeric=True)
_WORD[ord("'")] = True
_CLAUSE_END = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n"])

# Transducers that each remember one thing about the clause so far: whether a
# word of their class has come up. Negation and reported speech hold until the
# clause ends.
_FOLLOWED = (TARGET, NEGATION, REPORT)
_STATES = list(product((0, 1), repeat=len(_FOLLOWED) + 1))  # the last: an insult or threat has come up
#: Insults and threats by what came before them, then a target after them, then hints.
CONTEXTS = 2 * 2 ** len(_FOLLOWED) + 2


def _composed() -> tuple[np.ndarray, np.ndarray]:
    """Next state and emitted context (-1: none) by state and word class, of all transducers together."""
    step, emit = np.zeros((len(_STATES), 7), int), np.full((len(_STATES), 7), -1)
    for number, state in enumerate(_STATES):
        for word in range(7):
            seen = [int(bit or word == kind) for bit, kind in zip(state, _FOLLOWED)]
            step[number, word] = _STATES.index((*seen, int(state[-1] or word in (INSULT, THREAT))))
            if word in (INSULT, THREAT):
                emit[number, word] = (word == THREAT) * 8 + int("".join(map(str, state[:-1])), 2)
            elif word == TARGET and state[-1]:
                emit[number, word] = CONTEXTS - 2  # whom the insult is aimed at comes after it
            elif word == HINT:
                emit[number, word] = CONTEXTS - 1
    return step, emit


_STEP, _EMIT = _composed()


def _hash_of(texts: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    return SpanHashes(data).of(offsets[:-1], offsets[1:])


@dataclass
class Lexicon:
    """Word classes by hash: of whole words, and of word beginnings by length in bytes."""

    words: np.ndarray
    classes: np.ndarray
    stems: dict[int, np.ndarray]
    hints: dict[int, np.ndarray]

    @classmethod
    def known(cls) -> Lexicon:
        words = [(w, kind) for kind, listed in WORDS.items() for w in listed.split()]
        hashes, order = np.unique(_hash_of([w for w, _ in words]), return_index=True)
        return cls(hashes, np.array([words[k][1] for k in order]), {}, {})

    def classify(self, hashes: SpanHashes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        own = hashes.of(starts, ends)
        place = np.minimum(np.searchsorted(self.words, own), len(self.words) - 1)
        found = np.where(self.words[place] == own, self.classes[place], OTHER)
        for kind, learned in ((INSULT, self.stems), (HINT, self.hints)):
            for size, stems in learned.items():
                long = np.flatnonzero((found == OTHER) & (ends - starts >= size))
                found[long[np.isin(hashes.of(starts[long], starts[long] + size), stems)]] = kind
        return found


def contexts(data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """How often each context of the grammar occurs, by text."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, _WORD)
    classes = lexicon.classify(SpanHashes(data), starts, ends)
    rows, clauses = row_of(first), np.cumsum(_CLAUSE_END[data])[starts] if len(starts) else starts
    counts = np.zeros((len(offsets) - 1, CONTEXTS))
    # Only clauses with an insult, threat or hint can emit anything.
    hits = np.flatnonzero(np.isin(classes, (INSULT, THREAT, HINT)))
    place = np.stack((rows, clauses))
    begin = np.searchsorted(clauses + rows, (clauses + rows)[hits], side="left")
    walked = -1
    for start in begin:
        if start <= walked:
            continue
        state, at = 0, start
        while at < len(classes) and (place[:, at] == place[:, start]).all():
            word = classes[at]
            if word != OTHER:
                if (context := _EMIT[state, word]) >= 0:
                    counts[rows[at], context] += 1
                state = _STEP[state, word]
            at += 1
        walked = at - 1
    return counts


def _stem_hashes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each stem length, the word beginnings of each text by hash, once a text, and the number of words with them."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, _WORD)
    hashes, rows = SpanHashes(data), row_of(first)
    for size in STEM_BYTES:
        long = ends - starts >= size
        found = hashes.of(starts[long], starts[long] + size)
        _, once, words = np.unique(found + mixed(rows[long].astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
        yield size, found[once], words


def learned_stems(fitting: DataFrame) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """Word beginnings that mark toxic documents, and those that hint at them, from (doc_id, text, label)."""
    def counted(wanted: dict[int, np.ndarray] | None):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                for size, found, words in _stem_hashes(*text_bytes(batch.column("text"))):
                    if wanted is not None:
                        known = np.isin(found, wanted[size])
                        found, words = found[known], words[known]
                    stems, place, n = np.unique(found, return_inverse=True, return_counts=True)
                    often = np.bincount(place, words >= HINT_WORDS, len(stems)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), size, np.int32)), pa.array(stems.view(np.int64)),
                                                      pa.array(n), pa.array(often)], ["size", "stem", "n", "often"])
        return run

    def totals(label: int, least: int, wanted: dict[int, np.ndarray] | None = None) -> dict[int, dict[int, tuple[int, int]]]:
        found = (fitting.where(F.col("label") == label).select("text")
                 .mapInArrow(counted(wanted), "size int, stem long, n long, often long")
                 .groupBy("size", "stem").agg(F.sum("n").alias("n"), F.sum("often").alias("often"))
                 .where(F.col("n") >= least).toArrow().to_pydict())
        out: dict[int, dict[int, tuple[int, int]]] = {size: {} for size in STEM_BYTES}
        for size, stem, n, often in zip(found["size"], found["stem"], found["n"], found["often"]):
            out[size][stem] = n, often
        return out

    toxic = totals(1, min(STEM_SUPPORT, HINT_SUPPORT))
    keys = {size: np.array(sorted(found), np.int64).view(np.uint64) for size, found in toxic.items()}
    clean = totals(0, 1, keys)

    def chosen(which: int, support: int, purity: int) -> dict[int, np.ndarray]:
        return {size: np.array([stem for stem, n in found.items() if n[which] >= support
                                and clean[size].get(stem, (0, 0))[which] * purity <= n[which]], np.int64).view(np.uint64)
                for size, found in toxic.items()}

    return chosen(0, STEM_SUPPORT, STEM_PURITY), chosen(1, HINT_SUPPORT, HINT_PURITY)


@dataclass
class ClauseModel:
    """The grammar with its learned lexicon and context weights."""

    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _chance(contexts(data, offsets, self.lexicon), self.weights)


def _chance(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(weights[0] + np.log1p(counts) @ weights[1:])))


def _fit_weights(counts: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; a small penalty keeps unseen contexts near a prior.

    The prior counts every insult or threat as toxic and negated or reported ones as less so.
    """
    prior = np.array([-4.0] + [6.0 / (1 + bin(k & 3).count("1")) for k in range(CONTEXTS - 2)] + [1.0, 1.0])
    inputs, weights = np.column_stack((np.ones(len(counts)), np.log1p(counts))), prior.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - penalty * (weights - prior)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ClauseModel:
    """A model of ``labels.toxic``, from at most ``rows`` documents. Without labels, the prior weights hold."""
    fitting = fitting_documents(docs, labels, "toxic", rows)
    lexicon = Lexicon.known()
    lexicon.stems, lexicon.hints = learned_stems(fitting)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = contexts(*text_bytes(batch.column("text")), lexicon)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(list(found), pa.list_(pa.float64()))],
                                             ["doc_id", "label", "counts"])

    got = fitting.mapInArrow(counted, "doc_id long, label int, counts array<double>").orderBy("doc_id").toArrow()
    counts = got["counts"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, CONTEXTS)
    return ClauseModel(lexicon, _fit_weights(counts, got["label"].to_numpy()))


def toxicity_scores(docs: DataFrame, model: ClauseModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability that its text is toxic. Null texts are scored as empty."""
    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = model.scores(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ClauseModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below ``threshold``."""
    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(model.scores(*text_bytes(batch.column("text"))) < threshold))

    return docs.mapInArrow(kept, docs.schema)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, from a model that never saw the held-out fold."""
    docs = table(spark, tables_dir, "documents")
    return toxicity_scores(docs, fit_toxicity(docs, table(spark, tables_dir, "labels"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
