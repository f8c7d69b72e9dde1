"""Toxicity by a weighted lexicon.

Text is folded first: letters that look like Latin ones and digits that stand for letters
become those letters, so that writing an insult as ``1d10t`` doesn't hide it.  One pass of an
Aho-Corasick automaton then finds all words that begin with an entry of the lexicon and
all exception phrases.  A word counts with the greatest weight of its entries, unless it
lies in an exception.  The sum is divided by the text's number of words.

The lexicon is learned from about ``SAMPLE`` labelled documents that aren't held out, or
all if there are fewer.  Their ids are few enough to be sent to every task, so that no text
is shuffled to meet its label.  Entries are beginnings of words that are far more frequent in toxic documents than in others, weighted by the
logarithm of that ratio.  Copies of a toxic document make all its words look toxic, so an
entry must stand between different words in at least a share ``APART`` of its places.  Phrases of two words around an entry that mostly stand in harmless
documents become exceptions.  The density at which a document counts as toxic is that
which tells the labelled ones apart best, and has the score ``TOXIC``.

Text without a word, and null, has score 0.  Repeated rows are scored alike; in learning,
each row of a document meets each distinct label of its id.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.session import written
from eventmoves.sources.tables import read_table

#: Labelled documents that a lexicon is learned from.
SAMPLE = 50_000
#: The score from which a document counts as toxic.
TOXIC = 0.7
#: Letters of an entry, at least and at most.
SHORTEST = 3
LONGEST = 12
#: An entry's least weight, and its least weight times the toxic documents that speak for it.
RATIO = math.log(8)
EVIDENCE = 25
#: Most entries of a lexicon, and most exceptions; those with the most evidence stay.
ENTRIES = 5000
#: Of an entry's places in toxic documents, the least share with surroundings of their own.
APART = 0.25
#: Harmless documents that an exception needs.
HARMLESS = 3
#: Steps of the scale on which densities are compared, for each factor of e.
STEPS = 8
#: Words that are counted before a task hands them on.
COUNTED = 500_000

#: Digits that stand for letters, then Greek and Cyrillic letters that look like Latin ones.
LOOKALIKES = dict(zip("01345789", "oieastbg")) | dict(zip("αειικνορτυχ", "aeiiknoptux")) | dict(zip("авекмнорстухіјѕԁһԛԝ", "abekmhopctyxijsdhqw"))


class Folding(dict):
    """The folded form of each character, worked out when it first comes up."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()
        char = "".join(LOOKALIKES.get(c, c) for c in char if unicodedata.category(c)[0] in "LMN")
        self[code] = char or " "
        return self[code]


FOLDING = Folding()


def folded_words(text: str | None) -> list[str]:
    return text.translate(FOLDING).split() if text else []


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases that are harmless, and the density of entries that has the score ``TOXIC``."""

    entries: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    density: float = 0.01

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(" " + entry, (len(entry), (weight, entry), None))
        for phrase in self.exceptions:
            phrase = " ".join(folded_words(phrase))
            starts = [i for i, c in enumerate(" " + phrase) if c == " "]
            found.add_word(f" {phrase} ", (len(phrase) + 1, None, starts))
        if len(found):
            found.make_automaton()
        return found


def entries_in(words: list[str], matcher: ahocorasick.Automaton) -> dict[int, tuple[float, str]]:
    """The weight and entry of each word that counts, by the word's place in the joined text."""
    if not words or not len(matcher):
        return {}
    weights: dict[int, tuple[float, str]] = {}
    harmless: set[int] = set()
    for end, (size, entry, starts) in matcher.iter(f" {' '.join(words)} "):
        if starts is None:
            weights[end - size] = max(entry, weights.get(end - size, entry))
        else:
            harmless.update(end - size + s for s in starts)
    return {place: entry for place, entry in weights.items() if place not in harmless}


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and other documents hold each word, in parts."""
    counts = Counter(), Counter()

    def rows() -> pd.DataFrame:
        made = pd.DataFrame([(w, counts[1][w], counts[0][w]) for w in counts[0].keys() | counts[1].keys()], columns=["word", "toxic", "other"])
        for c in counts:
            c.clear()
        return made

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update(set(folded_words(text)))
            if len(counts[0]) + len(counts[1]) > COUNTED:
                yield rows()
    yield rows()


def _weight(toxic: F.Column, other: F.Column, all_toxic: int, all_other: int) -> F.Column:
    return F.log((toxic + 0.5) / (other + 0.5)) - math.log((all_toxic + 1) / (all_other + 1))


def learn_entries(texts: DataFrame) -> dict[str, float]:
    """Weighted word beginnings from ``text, toxic``."""
    words = written(texts.mapInPandas(_count_words, "word string, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "words")
    totals = words.agg(F.sum("toxic"), F.sum("other")).first()
    if not totals[0]:
        return {}
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    starts = words.where(F.length("word") >= SHORTEST).select(F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("entry"), "toxic", "other")
    weighed = starts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).withColumn("weight", _weight(F.col("toxic"), F.col("other"), *totals))
    evidence = F.col("toxic") * F.col("weight")
    good = weighed.where((F.col("weight") >= RATIO) & (evidence >= EVIDENCE)).orderBy(F.desc(evidence), F.desc(F.length("entry")), "entry").limit(ENTRIES).collect()
    entries: dict[str, float] = {}
    covered: set[str] = set()  # the beginnings of all entries
    for row in good:
        starts_here = {row.entry[:n] for n in range(SHORTEST, len(row.entry) + 1)}
        if row.entry not in covered and not starts_here & entries.keys():
            entries[row.entry] = row.weight
            covered |= starts_here
    return entries


def _list_places(lexicon: Lexicon):
    """Each word with an entry, between its neighbours."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = lexicon.matcher()
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = folded_words(text)
                found = entries_in(words, matcher)
                if found:
                    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
                    words = ["", *words, ""]
                    at = np.searchsorted(starts, list(found)).tolist()
                    rows += [(*place, toxic) for place in {(entry, *words[i : i + 3]) for i, (_, entry) in zip(at, found.values())}]
            yield pd.DataFrame(rows, columns=["entry", "before", "word", "after", "toxic"])

    return run


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Entries that don't owe their weight to copies, and phrases with them that nine of ten times aren't toxic."""
    entries = learn_entries(texts)
    if not entries:
        return Lexicon({})
    places = written(texts.mapInPandas(_list_places(Lexicon(entries)), "entry string, before string, word string, after string, toxic int"), "places")
    apart = places.where("toxic = 1").groupBy("entry").agg((F.countDistinct("before", "word", "after") / F.count("*")).alias("apart"))
    kept = [r.entry for r in apart.where(F.col("apart") >= APART).collect()]
    pairs = F.array(F.array("before", "word"), F.array("word", "after"))
    phrases = places.where(F.col("entry").isin(kept)).select("toxic", F.explode(pairs).alias("pair")).where(~F.array_contains("pair", ""))
    counts = phrases.groupBy(F.array_join("pair", " ").alias("phrase")).agg(F.sum(1 - F.col("toxic")).alias("harmless"), F.count("*").alias("all"))
    exceptions = counts.where((F.col("harmless") >= HARMLESS) & (F.col("harmless") >= 0.9 * F.col("all"))).orderBy(F.desc("harmless"), "phrase").limit(ENTRIES).collect()
    return Lexicon({entry: entries[entry] for entry in kept}, [r.phrase for r in exceptions])


def _densities(lexicon: Lexicon):
    """The weight of all entries in a text for each of its words."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = lexicon.matcher()
        for texts in batches:
            documents = map(folded_words, texts)
            yield pd.Series([sum(weight for weight, _ in entries_in(words, matcher).values()) / max(1, len(words)) for words in documents], dtype=float)

    return F.pandas_udf(run, "double")


def learn_density(texts: DataFrame, lexicon: Lexicon) -> float:
    """The density that separates toxic documents from others with the fewest errors, as shares of each."""
    step = F.floor(F.log("density") * STEPS)
    bins = texts.select("toxic", _densities(lexicon)("text").alias("density")).groupBy(step.alias("step")).agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")).collect()
    toxic, other = sum(r.toxic for r in bins), sum(r.other for r in bins)
    found = {r.step: r for r in bins if r.step is not None}  # no entry at all: null
    if not found or not toxic:
        return lexicon.density
    errors = {}
    for cut in range(min(found) - 2 * STEPS, max(found) + 1):
        missed = toxic - sum(r.toxic for s, r in found.items() if s >= cut)
        errors[cut] = missed / toxic + sum(r.other for s, r in found.items() if s >= cut) / max(1, other)
    best = [cut for cut, e in errors.items() if e == min(errors.values())]
    return math.exp(best[len(best) // 2] / STEPS)


def held_out(id_col: str) -> F.Column:
    """A third of all documents, never used for learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic", sample: int = SAMPLE) -> Lexicon:
    """A lexicon from about ``sample`` documents that have a label and aren't held out, chosen by the hash of their id."""
    known = labels.where(F.col(toxic_col).isin(0, 1) & ~held_out(id_col)).select(F.col(id_col).alias("labelled"), F.col(toxic_col).cast("int").alias("toxic"))
    share = sample / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 32)) < share * (1 << 32)).distinct()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = written(texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "toxic"), "labelled")
    lexicon = learn_lexicon(texts)
    if lexicon.entries:
        lexicon.density = learn_density(texts, lexicon)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row."""
    density = _densities(lexicon)(F.col(text_col).cast("string"))
    scored = docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), density.alias("density"))
    half = lexicon.density * (1 - TOXIC) / TOXIC
    scored = scored.withColumn("score", F.col("density") / (F.col("density") + half))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def toxicity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, learn_toxicity(docs, read_table(spark, data_dir, "labels")))
