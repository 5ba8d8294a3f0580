"""Language of texts with a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word in both directions and gives every position a
distribution over languages.  A document pools the log probabilities of all its
letters' positions.  A word's result doesn't depend on where it stands, so a Python
worker runs the network once for each distinct word it meets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmill.llm.words import held_by_worker, slices

UNKNOWN = "und"
HIDDEN, SEED, EPOCHS, BATCH, RATE = 16, 7, 6, 128, 0.01
TRAIN_DOCS = 3000  # about so many labelled documents are read for training
TRAIN_WORDS = 20_000  # and so many distinct words of theirs at most are learned from
PIECE = 24  # longer words are read in pieces of so many bytes
MAX_WORDS = 300_000  # remembered words; forgetting them changes no result

_LETTER = regex.compile(r"\p{L}")
_NO_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteGru:
    """Two gated recurrent layers, one per direction, and a softmax per position.

    ``weights[side]`` has input weights by byte (which fold in the embedding), recurrent
    weights and biases, each with columns for update gate, reset gate and candidate.
    """

    def __init__(self, languages: list[str]):
        rng, h = np.random.default_rng(SEED), HIDDEN
        self.languages = languages

        def side():
            return [rng.normal(0, 0.3, (256, 3 * h)), rng.normal(0, h**-0.5, (h, 3 * h)), np.zeros(3 * h)]

        self.weights = [*side(), *side(), rng.normal(0, h**-0.5, (2 * h, len(languages))), np.zeros(len(languages))]
        self.weights = [w.astype(np.float32) for w in self.weights]

    def _run(self, data: np.ndarray, side: int) -> tuple[np.ndarray, list]:
        """States after each byte of equally long words (words x bytes), and a trace."""
        by_byte, again, bias = self.weights[3 * side : 3 * side + 3]
        h, states, trace = np.zeros((len(data), HIDDEN), np.float32), [], []
        for t in range(data.shape[1])[:: -1 if side else 1]:
            x, back = by_byte[data[:, t]] + bias, h @ again
            update = _sigmoid(x[:, :HIDDEN] + back[:, :HIDDEN])
            reset = _sigmoid(x[:, HIDDEN : 2 * HIDDEN] + back[:, HIDDEN : 2 * HIDDEN])
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * back[:, 2 * HIDDEN :])
            trace.append((t, h, update, reset, new, back[:, 2 * HIDDEN :]))
            h = update * h + (1 - update) * new
            states.append(h)
        return np.stack(states[:: -1 if side else 1], 1), trace

    def _label(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        (ahead, t0), (behind, t1) = self._run(data, 0), self._run(data, 1)
        both = np.concatenate([ahead, behind], 2)
        logits = both @ self.weights[6] + self.weights[7]
        logits -= logits.max(2, keepdims=True)
        return logits - np.log(np.exp(logits).sum(2, keepdims=True)), both, [t0, t1]

    def label(self, data: np.ndarray) -> np.ndarray:
        """Log probabilities (words x bytes x languages)."""
        return self._label(data)[0]

    def gradients(self, data: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy of all positions and its gradients, back through time."""
        logs, both, traces = self._label(data)
        scale = (weight / (weight.sum() * data.shape[1]))[:, None, None]
        loss = -(logs * target[:, None] * scale).sum()
        wrong = (np.exp(logs) - target[:, None]) * scale
        out = [np.zeros_like(w) for w in self.weights]
        out[6] = np.einsum("nth,ntk->hk", both, wrong)
        out[7] = wrong.sum((0, 1))
        into = wrong @ self.weights[6].T
        for side, trace in enumerate(traces):
            again, carried = self.weights[3 * side + 1], 0
            for t, h, update, reset, new, back in reversed(trace):
                g = into[:, t, side * HIDDEN : (side + 1) * HIDDEN] + carried
                g_new = g * (1 - update) * (1 - new * new)
                g_update = g * (h - new) * update * (1 - update)
                g_reset = g_new * back * reset * (1 - reset)
                np.add.at(out[3 * side], data[:, t], g_x := np.concatenate([g_update, g_reset, g_new], 1))
                g_back = np.concatenate([g_update, g_reset, g_new * reset], 1)
                out[3 * side + 1] += h.T @ g_back
                out[3 * side + 2] += g_x.sum(0)
                carried = g * update + g_back @ again.T
        return float(loss), out


def pieces(word: str) -> list[bytes]:
    data = word.encode()
    return [data[n : n + PIECE] for n in range(0, len(data), PIECE)]


def train(words: list[tuple[str, str, int]]) -> ByteGru:
    """Fit the network to (word, language, count) rows.

    A word's target is its share in each language, after every language is given the
    same number of words.  Adam takes steps over batches of equally long words.
    """
    languages = sorted({lang for _, lang, _ in words})
    column, totals = {lang: n for n, lang in enumerate(languages)}, np.zeros(len(languages))
    counts: dict[bytes, np.ndarray] = {}
    for word, lang, count in words:
        totals[column[lang]] += count
        for piece in pieces(word):
            counts.setdefault(piece, np.zeros(len(languages)))[column[lang]] += count
    by_size: dict[int, list[bytes]] = {}
    for piece in sorted(counts):
        by_size.setdefault(len(piece), []).append(piece)
    model, rng = ByteGru(languages), np.random.default_rng(SEED)
    means, squares, step = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights], 0
    for epoch in range(EPOCHS):
        batches = []
        for group in by_size.values():
            order = rng.permutation(len(group))
            batches += [[group[n] for n in order[at : at + BATCH]] for at in range(0, len(group), BATCH)]
        rate = RATE * (1 - epoch / EPOCHS)
        for at in rng.permutation(len(batches)):
            batch, step = batches[at], step + 1
            data = np.frombuffer(b"".join(batch), np.uint8).reshape(len(batch), -1)
            seen = np.stack([counts[w] for w in batch])
            share = seen / totals
            target = (share / share.sum(1, keepdims=True)).astype(np.float32)
            _, gradients = model.gradients(data, target, np.log1p(seen.sum(1)).astype(np.float32))
            for w, g, m, s in zip(model.weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


class Prediction(NamedTuple):
    language: str
    score: float


class Labeller:
    """Pools the network's labels over documents and remembers words."""

    def __init__(self, model: ByteGru):
        self.model = model
        self.numbers: dict[str, int] = {}
        self.pooled = np.zeros((0, len(model.languages) + 1), np.float32)

    def _read(self, words: list[str]) -> np.ndarray:
        """Summed log probabilities and number of positions of each word's letters."""
        out = np.zeros((len(words), self.pooled.shape[1]), np.float32)
        by_size: dict[int, list[tuple[int, bytes]]] = {}
        for n, word in enumerate(words):
            # Marks count with the letters they stand on, not alone.
            for piece in pieces(_NO_LETTERS.sub("", word)) if _LETTER.search(word) else ():
                by_size.setdefault(len(piece), []).append((n, piece))
        for size, group in by_size.items():
            for at in range(0, len(group), 4096):
                part = group[at : at + 4096]
                data = np.frombuffer(b"".join(p for _, p in part), np.uint8).reshape(len(part), size)
                sums = self.model.label(data).sum(1)
                np.add.at(out, [n for n, _ in part], np.column_stack([sums, np.full(len(part), size)]))
        return out

    def predict(self, texts: list[str | None]) -> list[Prediction]:
        if len(self.numbers) > MAX_WORDS:
            self.numbers, self.pooled = {}, self.pooled[:0]
        split = [(t or "").lower().split() for t in texts]
        fresh = list({w for words in split for w in words if w not in self.numbers})
        self.numbers.update((w, len(self.pooled) + n) for n, w in enumerate(fresh))
        self.pooled = np.concatenate([self.pooled, self._read(fresh)])
        out = []
        for words in split:
            total = self.pooled[np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))].sum(0, dtype=np.float64)
            if not total[-1]:
                out.append(Prediction(UNKNOWN, 0.0))
                continue
            shares = np.exp(total[:-1] / total[-1])
            best = int(shares.argmax())
            out.append(Prediction(self.model.languages[best], float(shares[best] / shares.sum())))
        return out


def _labeller(model: ByteGru) -> Labeller:
    """The worker's labeller for this model, so that words are remembered across tasks."""
    key = zlib.crc32(b"".join(w.tobytes() for w in model.weights))
    return held_by_worker(("languages", key), lambda: Labeller(model))


def train_on(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteGru | None:
    """Train on labelled documents; NULL texts and labels are skipped.

    Reads an even sample of about ``TRAIN_DOCS`` documents.  Each language gives an equal part of
    ``TRAIN_WORDS`` words, its most frequent ones, so a rare language is learned as well.
    Without any labelled word there is no model.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    every = max(1, known.count() // TRAIN_DOCS)
    sample = known.where(F.pmod(F.xxhash64(text_col), F.lit(every)) == 0)
    letters = F.regexp_replace(F.lower(text_col), r"[^\p{L}\p{M}\s]+", "")
    words = sample.select(F.col(lang_col).cast("string").alias("lang"), F.explode(F.split(letters, r"\s+")).alias("word")).where("word <> ''")
    counts = words.groupBy("word", "lang").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    # First the most frequent word of every language, then the second of each, and so on.
    rows = counts.withColumn("place", place).where(F.col("place") <= TRAIN_WORDS).orderBy("place", "lang").limit(TRAIN_WORDS).collect()
    return train([(r.word, r.lang, r["count"]) for r in rows]) if rows else None


def predict(docs: DataFrame, model: ByteGru | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of each whole text; returns ``id_col``, ``lang_pred`` and ``score``.

    Texts that are NULL or have no letter get ``und`` and 0, as does every text if
    there is no model.  ``score`` is the pooled probability of the language.  Rows are kept as
    they are, repeated or without an id; other columns are not returned.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = _labeller(model) if model else None
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                found = labeller.predict(texts) if labeller else [Prediction(UNKNOWN, 0.0)] * len(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array([p.language for p in found]), pa.array([p.score for p in found])], names=[id_col, "lang_pred", "score"])

    return rows.mapInArrow(work, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")
