"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read the words of a clause side by side: the lexicon turns a
word into a symbol (insult, threat, target, negation, reporting verb), the
negation and reported-speech machines weaken insults in their scope, and the
target and threat machines decide the weight of the finished clause. They are
composed once into a single machine. The insults are a short list of common
ones plus word stems learned from labelled documents, so that other languages
and new coinages are covered. Long texts gather weight from chance matches; what
that many clauses of other documents gather is taken off.

A missing or empty text scores 0. Repeated rows score alike.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from meterflow.llm.tables import labelled_texts
from meterflow.session import cut_lineage

WORD = re.compile(r"[^\W_]+")
CLAUSE = re.compile(r"[.!?;\n]+")

# Common words of each role in English, German, French and Spanish.
INSULTS = "idiot moron stupid loser scum trash pathetic worthless disgusting dumbass bastard imbecile trottel arschloch dummkopf abschaum connard crétin salaud abruti idiota imbécil estúpido cabrón".split()
THREATS = "kill hurt destroy beat stab shoot töten umbringen verprügeln tuer frapper détruire matar golpear destruir".split()
TARGETS = "you your he she they them him her du dich ihr euch sie tu toi vous ils elles tú usted ustedes ellos".split()
NEGATIONS = "not never no nobody isn aren nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
REPORTING = "said says called wrote reported claimed sagte schrieb nannte dit écrit déclaré dijo escribió llamó".split()

#: Stems are the first letters of a word; shorter words count whole.
STEM_LENGTHS = (4, 5, 6)
#: Labelled documents that the lexicon and the threshold are fitted on, at most.
MAX_LABELLED = 20_000
#: Standard deviations above the mean up to which a text's weight counts as chance.
DEVIATIONS = 3


@dataclass(frozen=True)
class Machine:
    """A transducer over word symbols: arcs map (state, symbol) to (state, factor on an insult's weight)."""

    states: int
    arcs: dict[tuple[int, str], tuple[int, float]]

    def step(self, state: int, symbol: str) -> tuple[int, float]:
        return self.arcs.get((state, symbol), self.arcs.get((state, "*"), (state, 1.0)))


# A negation weakens an insult among the next three words.
NEGATION = Machine(4, {
    **{(s, "negation"): (3, 1.0) for s in range(4)},
    **{(s, "insult"): (s - 1, 0.4) for s in (1, 2, 3)},
    **{(s, "*"): (s - 1, 1.0) for s in (1, 2, 3)},
})
# After a reporting verb, the rest of the clause is someone else's speech.
REPORTED = Machine(2, {(0, "reporting"): (1, 1.0), (1, "insult"): (1, 0.6)})
TARGET = Machine(2, {(0, "target"): (1, 1.0)})
THREAT = Machine(2, {(0, "threat"): (1, 1.0)})
SYMBOLS = ("insult", "threat", "target", "negation", "reporting", "other")


def compose(machines: tuple[Machine, ...]) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """One machine that runs all of them at once; factors multiply."""
    arcs = {}
    for states in itertools.product(*(range(m.states) for m in machines)):
        for symbol in SYMBOLS:
            steps = [m.step(s, symbol) for m, s in zip(machines, states, strict=True)]
            arcs[states, symbol] = tuple(s for s, _ in steps), math.prod(f for _, f in steps)
    return arcs


GRAMMAR = compose((NEGATION, REPORTED, TARGET, THREAT))


def clause_weight(words: list[tuple[str, float]]) -> float:
    """The weight of one clause given as (symbol, weight) per word."""
    state, total = (0, 0, 0, 0), 0.0
    for symbol, weight in words:
        state, factor = GRAMMAR[state, symbol]
        if symbol == "insult":
            total += weight * factor
    _, reported, targeted, threatened = state
    if targeted:
        total *= 1.5
        if threatened:
            total += 0.6 if reported else 1.5
    return total


@dataclass(frozen=True)
class Chance:
    """The weight that clauses of documents without toxicity gather: mean and standard deviation of one clause."""

    mean: float = 0.0
    deviation: float = 0.0

    def beyond(self, weight: float, clauses: int) -> float:
        """What a text's weight has beyond chance matches in so many clauses."""
        return max(weight - self.mean * clauses - DEVIATIONS * self.deviation * math.sqrt(clauses), 0.0)


def chance_of(documents: list[tuple[float, int]]) -> Chance:
    """Chance matches in documents given as (weight, clauses); the spread is that of whole documents, as matches repeat in one."""
    clauses = sum(n for _, n in documents)
    if not clauses:
        return Chance()
    mean = sum(w for w, _ in documents) / clauses
    return Chance(mean, math.sqrt(sum((w - mean * n) ** 2 for w, n in documents) / clauses))


@dataclass
class ToxicityModel:
    """The learned stems with their weights, the chance matches, and the document weight that scores 0.5."""

    stems: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.7
    chance: Chance = Chance()

    def reader(self) -> _Reader:
        return _Reader(self.stems, self.chance)

    def weight(self, text: Column) -> Column:
        """The summed weight of all clauses of a text beyond chance."""
        reader = self.reader

        @F.pandas_udf("double")
        def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            read = reader()
            for texts in batches:
                yield pd.Series([read.document(t) if t else 0.0 for t in texts], dtype="float64")

        return weigh(text)

    def score(self, text: Column) -> Column:
        """Toxicity between 0 and 1; from 0.5 on a text counts as toxic."""
        weight = self.weight(text)
        return weight / (weight + self.threshold)


class _Reader:
    """The lexicon as an automaton that finds candidate texts, and the grammar run over their clauses."""

    def __init__(self, stems: dict[str, float], chance: Chance = Chance()):
        self.stems, self.chance = stems, chance
        self.words = {w: (role, 1.0) for role, words in (("reporting", REPORTING), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS), ("insult", INSULTS)) for w in words}
        self.lengths = sorted({len(s) for s in stems}, reverse=True)
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in {*INSULTS, *THREATS, *stems}:
            self.finder.add_word(word)
        self.finder.make_automaton()

    def symbol(self, word: str) -> tuple[str, float]:
        if word in self.words:
            return self.words[word]
        for n in self.lengths:
            if (weight := self.stems.get(word[:n])) is not None:
                return "insult", weight
        return "other", 0.0

    def document(self, text: str) -> float:
        text = text.lower()
        if not any(end == n - 1 or not text[end - n].isalnum() for end, n in self.finder.iter(text)):
            return 0.0
        clauses = [words for clause in CLAUSE.split(text) if (words := WORD.findall(clause))]
        return self.chance.beyond(sum(clause_weight([self.symbol(w) for w in words]) for words in clauses), len(clauses))


@F.pandas_udf(LongType())
def clause_count(texts: pd.Series) -> pd.Series:
    """The number of clauses that hold a word."""
    return pd.Series([sum(WORD.search(clause) is not None for clause in CLAUSE.split(t)) for t in texts], dtype="int64")


def _stems_of(text: str) -> set[str]:
    return {w[:n] for w in set(WORD.findall(text.lower())) for n in STEM_LENGTHS}


def stem_counts(texts: DataFrame) -> DataFrame:
    """Per stem, how many toxic and how many other documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                counts[label == 1].update(_stems_of(text))
            stems = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict({"stem": stems, "toxic": [counts[1][s] for s in stems], "other": [counts[0][s] for s in stems]}, pa.schema([("stem", pa.string()), ("toxic", pa.int64()), ("other", pa.int64())]))

    return texts.mapInArrow(count, "stem string, toxic long, other long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def significant_stems(counts: DataFrame, toxic: int, other: int) -> dict[str, float]:
    """Stems that toxic documents hold far more often than chance, weighted by their precision.

    A stem must pass a likelihood-ratio test whose bar rises with the number of
    stems tested. Of nested stems with nearly the same documents, the longest stays.
    All that pass are kept: the bounded number of labelled documents bounds them too.
    """
    share = toxic / (toxic + other)
    n = F.col("toxic") + F.col("other")

    def term(k: Column, expected: float) -> Column:
        return F.when(k > 0, k * F.log(k / (n * expected))).otherwise(0.0)

    tested = cut_lineage(counts.filter(n >= 3).withColumn("g", 2 * (term(F.col("toxic"), share) + term(F.col("other"), 1 - share))))
    bar = 2 * math.log(max(tested.count(), 2)) + 2
    found = tested.filter((F.col("g") >= bar) & (F.col("toxic") > n * max(0.6, share))).collect()
    held = {r.stem: r.toxic for r in found}
    covered = {s[:k] for s, docs in held.items() for k in range(1, len(s)) if docs >= 0.9 * held.get(s[:k], math.inf)}
    return {r.stem: r.toxic / (r.toxic + r.other) for r in found if r.stem not in covered}


def best_threshold(weights: list[tuple[float, int, int]]) -> float:
    """The cut between document weights with the fewest errors; each item is (weight, toxic, other documents)."""
    weights = sorted(weights)
    errors = best = sum(w[2] for w in weights)
    cut = 0.7
    for (low, toxic, other), (high, _, _) in zip(weights, weights[1:], strict=False):
        errors += toxic - other
        if errors < best:
            best, cut = errors, (low + high) / 2
    return max(cut, 0.05)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn stems and threshold from ``labels`` (``doc_id, label``; 1 is toxic).

    Without labels of both kinds, the built-in words and threshold are used.
    """
    texts = cut_lineage(labelled_texts(documents, labels, max_labelled))
    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel()
    model = ToxicityModel(significant_stems(stem_counts(texts), sizes[1], sizes[0]))
    weighed = texts.select(model.weight(F.col("text")).alias("weight"), clause_count("text").alias("clauses"), (F.col("label") == 1).alias("toxic")).collect()
    model.chance = chance_of([(r.weight, r.clauses) for r in weighed if not r.toxic])
    counts = Counter((round(model.chance.beyond(r.weight, r.clauses), 2), r.toxic) for r in weighed)
    model.threshold = best_threshold([(w, counts[w, True], counts[w, False]) for w in {w for w, _ in counts}])
    return model
