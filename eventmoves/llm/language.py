"""The language of each word and document, by a conditional random field.

Words are labelled in context: each word's letters speak for a language by learned
weights of its prefixes, suffixes, three-letter runs and the word itself (the lexicon),
and learned transitions say how likely writers switch language from one word to the
next.  Forward-backward gives each word's probability of each language given the whole
text.  A document's language is that with the most words, counted by probability.

The model is fitted on about ``SAMPLE`` labelled documents, from each of which a run
of words is taken; training sequences join runs of different documents, as code-switched
text does.  Prediction reads whole texts and only the text.

Text without a letter, and null, is ``und`` with score 0.  Repeated rows are labelled alike,
and a repeated id is chosen for learning with all its rows or none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.llm.bytetext import BYTE_CODES, ranges, span_hashes
from eventmoves.sources.tables import read_table

SAMPLE = 4000
#: Words taken from a document for training, and words of a training sequence.
RUN = 40
SEQUENCE = 32
BATCHES = 600
BATCH = 64
RATE = 0.5
SIZE = 1 << 16
#: Words whose weights a worker remembers, and words that are labelled together.
REMEMBERED = 300_000
TOGETHER = 200_000

#: Runs of letters, and of signs such as ² that count as word characters.
RUNS = re.compile(r"[^\W\d_]+")


def has_letter(run: str) -> bool:
    return run.isalpha() or any(map(str.isalpha, run))


def lower_words(text: str | None) -> list[str]:
    found = RUNS.findall(text.lower()) if text else []
    return found if not text or text.isascii() else list(filter(has_letter, found))


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of lower-case words, and how many each word has.

    A word has each run of three bytes with its ends marked, its first and last three
    letters (bytes), and itself.
    """
    data = np.frombuffer("".join(f"<{w}>" for w in words).encode(), np.uint8)
    starts, ends = np.flatnonzero(data == ord("<")), np.flatnonzero(data == ord(">")) + 1
    codes = BYTE_CODES[data]
    runs = ends - starts - 2
    spans = [(starts, ends), (starts, np.minimum(starts + 4, ends)), (np.maximum(ends - 4, starts), ends)]
    counts = runs + len(spans)
    at = np.cumsum(counts) - counts
    found = np.empty(int(counts.sum()), np.int64)
    place = ranges(starts, runs)
    found[ranges(at, runs)] = (span_hashes(codes, place, place + 3) % np.uint64(SIZE)).astype(np.int64)
    for kind, (a, b) in enumerate(spans):
        found[at + runs + kind] = ((span_hashes(codes, a, b) >> np.uint64(8 + kind)) % np.uint64(SIZE)).astype(np.int64)
    return found, counts


def forward_backward(emit: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label for each place, and the expected number of each transition.

    ``emit`` has the weight of each label for each word, places x sequences x labels; the
    sequences are in descending order of length.
    """
    steps, many, labels = emit.shape
    move = np.exp(transitions).astype(emit.dtype)
    active = np.searchsorted(-lengths, -np.arange(steps), "left")  # sequences longer than each place
    ahead = np.zeros_like(emit)
    ahead[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        n = active[t]
        now = (ahead[t - 1, :n] @ move) * emit[t, :n]
        ahead[t, :n] = now / now.sum(axis=1, keepdims=True)
    behind = np.ones((many, labels), emit.dtype)
    pairs = np.zeros((labels, labels))
    for t in range(steps - 1, 0, -1):
        n = active[t]
        ahead[t, :n] *= behind[:n]
        ahead[t, :n] /= ahead[t, :n].sum(axis=1, keepdims=True)
        weight = emit[t, :n] * behind[:n]
        before = weight @ move.T
        total = (ahead[t - 1, :n] * before).sum(axis=1, keepdims=True)
        pairs += (ahead[t - 1, :n] / total).T @ weight * move
        behind[:n] = before / before.sum(axis=1, keepdims=True)
    ahead[0] *= behind
    ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
    return ahead, pairs


def weigh(scores: np.ndarray) -> np.ndarray:
    """Weights from scores, the largest of a word being 1."""
    return np.exp(scores - scores.max(axis=-1, keepdims=True))


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def fit(samples: list[tuple[str, str]]) -> Model:
    """Learns from texts and their languages, by gradient steps with decreasing rate."""
    labels = sorted({lang for _, lang in samples})
    rng = np.random.default_rng(0)
    runs = []
    for text, lang in samples:
        words = lower_words(text)
        if words:
            at = int(rng.integers(max(1, len(words) - RUN + 1)))
            runs.append((words[at : at + RUN], labels.index(lang)))
    model = Model(labels, np.zeros((SIZE + 1, len(labels))), np.zeros((len(labels), len(labels))))
    if not runs or len(labels) < 2:
        return model
    number = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in runs for w in words))}
    found, counts = features(list(number))
    width = int(counts.max())
    table = np.full((len(number), width), SIZE)
    table[np.repeat(np.arange(len(number)), counts), ranges(np.zeros(len(number)), counts)] = found
    runs = [(np.array([number[w] for w in words]), label) for words, label in runs]
    lengths = np.full(BATCH, SEQUENCE)
    squares = np.full(model.weights.shape, 1e-3)
    for _ in range(BATCHES):
        words, gold = np.empty((SEQUENCE, BATCH), np.int64), np.empty((SEQUENCE, BATCH), np.int64)
        for b in range(BATCH):
            at = 0
            while at < SEQUENCE:
                own, label = runs[rng.integers(len(runs))]
                part = own[: min(SEQUENCE - at, int(rng.integers(4, 2 * SEQUENCE)))]
                words[at : at + len(part), b], gold[at : at + len(part), b] = part, label
                at += len(part)
        used = table[words]
        found, pairs = forward_backward(weigh(model.weights[used].sum(axis=2)), model.transitions, lengths)
        wrong = np.eye(len(labels))[gold] - found
        change = np.stack([np.bincount(used.ravel(), np.repeat(wrong[:, :, k].ravel(), width), SIZE + 1) for k in range(len(labels))], axis=1) / BATCH
        change[SIZE] = 0
        squares += change**2
        model.weights += RATE * change / np.sqrt(squares) * 0.2
        seen = np.zeros_like(pairs)
        np.add.at(seen, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        model.transitions += 0.1 * RATE * (seen - pairs) / BATCH
    return model


class Lexicon:
    """The weights of all words seen so far, so that each is computed once."""

    def __init__(self, model: Model):
        self.model, self.number = model, {}
        self.table = np.empty((1 << 12, len(model.labels)), np.float32)

    def add(self, words: set[str]) -> None:
        new = list(words.difference(self.number))
        if not new:
            return
        first, last = len(self.number), len(self.number) + len(new)
        while last > len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        found, counts = features(new)
        self.table[first:last] = weigh(np.add.reduceat(self.model.weights[found], np.cumsum(counts) - counts, axis=0))
        self.number.update(zip(new, range(first, last)))


def word_probabilities(found: list[list[str]], lexicon: Lexicon) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some of the texts at a time, given as lower-case words: their numbers, and each
    word's probability of each language, words x texts x languages.  Places after a text's end are 0."""
    model = lexicon.model
    lexicon.add(set().union(*found))
    documents = [np.fromiter(map(lexicon.number.__getitem__, d), np.int64, len(d)) for d in found]
    table = lexicon.table
    lengths = np.array([len(d) for d in documents])
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    at = 0
    while at < len(order):
        longest = lengths[order[at]]
        part = order[at : at + max(1, TOGETHER // longest)]
        own = lengths[part]
        padded = np.zeros((longest, len(part)), np.int64)
        padded[ranges(np.zeros(len(part)), own), np.repeat(np.arange(len(part)), own)] = np.concatenate([documents[i] for i in part])
        yield part, forward_backward(table[padded], model.transitions, own)[0]
        at += len(part)


def label_texts(texts: list[str | None], lexicon: Lexicon) -> list[np.ndarray]:
    """For each text, the expected number of its words in each language."""
    totals = np.zeros((len(texts), len(lexicon.model.labels)))
    for part, found in word_probabilities(list(map(lower_words, texts)), lexicon):
        totals[part] = found.sum(axis=0)
    return list(totals)


def label_words(texts: list[str | None], lexicon: Lexicon) -> list[list[tuple[str, int, int, int]]]:
    """For each text, its runs of words in one language: the language, the characters
    from and to which the run goes, and its number of words."""
    places = [[m.span() for m in RUNS.finditer(text) if has_letter(m[0])] if text else [] for text in texts]
    runs: list[list[tuple[str, int, int, int]]] = [[] for _ in texts]
    for part, found in word_probabilities([[text[a:b].lower() for a, b in own] for text, own in zip(texts, places)], lexicon):
        for column, i in enumerate(part.tolist()):
            best = found[: len(places[i]), column].argmax(axis=1)
            edges = [0, *(np.flatnonzero(np.diff(best)) + 1).tolist(), len(best)]
            runs[i] = [(lexicon.model.labels[best[a]], places[i][a][0], places[i][b - 1][1], b - a) for a, b in zip(edges, edges[1:])]
    return runs


def _predict(model: Model):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(model)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 500):
                if len(lexicon.number) > REMEMBERED:
                    lexicon = Lexicon(model)
                for total in label_texts(texts.iloc[at : at + 500].tolist(), lexicon):
                    words = total.sum()
                    best = int(total.argmax())
                    rows.append((model.labels[best], min(1.0, float(total[best] / words))) if words > 0 else ("und", 0.0))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return run


def held_out(id_col: str) -> F.Column:
    """A quarter of all documents, never used for learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Model:
    """A model of about ``sample`` labelled documents that aren't held out, chosen by the hash of their id.

    Only parts of the chosen texts reach the Spark driver, however many documents there are.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & ~held_out(id_col))
    share = sample / max(1, labelled.count())
    key = F.xxhash64(id_col)
    chosen = labelled.where(F.col(text_col).isNotNull() & (F.pmod(key, F.lit(1 << 32)) < share * (1 << 32)))
    part = 100 * RUN  # characters, from a random place
    start = F.pmod(F.xxhash64(text_col), F.greatest(F.length(text_col) - part, F.lit(1))).cast("int") + 1
    rows = chosen.select(key.alias("key"), F.substr(F.col(text_col), start, F.lit(part)).alias("text"), F.col(lang_col).alias("lang")).collect()
    return fit([(r.text, r.lang) for r in sorted(rows)])


def predict_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for each row."""
    if not model.labels:
        return docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    predict = F.pandas_udf(_predict(model), "lang string, score double")
    found = docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), predict(F.col(text_col).cast("string")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def language_runs(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs`` for each row: where its text is in which language.

    A run is ``lang, start, end, words``: words in one language, from the first one's first
    character to the last one's end.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(model)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 500):
                if len(lexicon.number) > REMEMBERED:
                    lexicon = Lexicon(model)
                rows += label_words(texts.iloc[at : at + 500].tolist(), lexicon) if model.labels else [[]] * len(texts.iloc[at : at + 500])
            yield pd.Series([[dict(zip(("lang", "start", "end", "words"), r)) for r in own] for own in rows], dtype=object)

    label = F.pandas_udf(run, "array<struct<lang string, start int, end int, words int>>")
    return docs.select(F.col(id_col).alias("doc_id"), label(F.col(text_col).cast("string")).alias("runs"))


def languages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    return predict_languages(docs, learn_languages(docs))
