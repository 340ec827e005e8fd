"""Mixing documents to target shares by iterative proportional fitting.

Documents fall into cells of source, language and topic. Each cell's weight
starts at its words and is raked: scaled to the target shares of one dimension
after the other until all of them hold. The ratio of a cell's raked weight to
its words calibrates the probability with which its documents are sampled. One
factor, set by the words to keep overall, turns ratios into probabilities; cells
too small for their share are kept whole.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterflow.session import cut_lineage

DIMENSIONS = ("source", "lang", "topic")
#: Raking ends when every share is within this of its target.
TOLERANCE = 1e-4
#: The share of all words that sampling keeps at least.
KEEP = 0.85

# Cue words of each topic in English, German, French and Spanish.
TOPICS = {
    "legal": "license licensed copyright warranty lizenz licence licencia".split(),
    "technical": "password token api server http https function error passwort serveur servidor".split(),
    "contact": "email mail phone call telefon téléphone teléfono correo".split(),
    "commerce": "price buy cheap order offer preis kaufen prix acheter precio comprar".split(),
}
_TOPIC_OF = {word: topic for topic, words in TOPICS.items() for word in words}
_WORD = re.compile(r"[^\W_]+")


def profile(text: str) -> tuple[str, int]:
    """The topic with the most distinct cue words in a text, and its size in words (1 at least)."""
    words = _WORD.findall(text.lower())
    found = Counter(_TOPIC_OF[w] for w in _TOPIC_OF.keys() & words)
    return max(sorted(found), key=found.__getitem__, default="general"), max(len(words), 1)


@F.pandas_udf(StructType([StructField("topic", StringType()), StructField("words", LongType())]))
def text_profile(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([profile(t or "") for t in texts], columns=["topic", "words"])


def smoothed_targets(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """``value, target``: shares in proportion to the words of each value to the power ``exponent``.

    1 keeps the shares as they are, 0 makes them equal.
    """
    sizes = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("words"), F.lit(exponent)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0]
    return sizes.select("value", (F.col("size") / F.lit(total)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with a ``weight`` whose shares match the ``targets`` (``value, target``) of every dimension.

    Values without a target keep weight 0. Where no weights can meet all targets,
    raking stops once a sweep over the dimensions brings them no closer. Each step sums
    the weights of a dimension's values and joins the totals, so a value may hold any number of cells.
    """
    cells = cells.withColumn("weight", F.col("words").cast("double"))
    off, closer = float("inf"), True
    while off > TOLERANCE and closer:
        gaps = []
        for dimension, target in targets.items():
            held = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("weight").alias("held")).join(target, "value")
            gaps.append(held.agg(F.max(F.abs(F.col("held") - F.col("target")))).first()[0] or 0.0)
            factor = F.when(F.col("held") > 0, F.col("target") / F.col("held")).alias("_factor")
            scaled = cells.join(held.select(F.col("value").alias(dimension), factor), dimension, "left")
            cells = cut_lineage(scaled.withColumn("weight", F.col("weight") * F.coalesce("_factor", F.lit(0.0))).drop("_factor"))
        off, closer = max(gaps), max(gaps) < 0.9 * off
    return cells


def with_cell(documents: DataFrame) -> DataFrame:
    """``row`` with the whole document, and its ``source, lang, topic`` and ``words``.

    A missing source or language is the empty string, a missing text an empty one.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")]
    profiled = documents.select(F.struct("*").alias("row"), *named, text_profile("text").alias("profile"))
    return profiled.select("row", "source", "lang", "profile.topic", "profile.words")


def scale_to_keep(raked: DataFrame, keep: float) -> float:
    """The factor from ``weight / words`` to sampling rates, which end at 1, that keeps the share ``keep`` of all words.

    It is larger where the raked shares can be met exactly with more words than that.
    """
    ratio = F.col("weight") / F.col("words")
    whole = raked.agg(F.max(ratio).alias("top"), F.sum("words").alias("words")).first()
    if not whole.top:
        return 1.0
    # The words kept are a concave function of the factor, so Newton's steps from below never pass the solution.
    scale, larger = 0.0, 1.0 / whole.top
    while larger > scale * (1 + 1e-9):
        scale = larger
        full = ratio * scale >= 1
        now = raked.agg(F.sum(F.when(full, F.col("words"))).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        larger = (keep * whole.words - (now.full or 0)) / now.weight if now.weight else scale
    return scale


def sampling_rates(cells: DataFrame, exponents: dict[str, float], keep: float = KEEP) -> DataFrame:
    """``source, lang, topic, rate``: the probability to keep a document, from the rows of ``with_cell``.

    The shares of each dimension are smoothed by its exponent. Where meeting them
    exactly would keep less than ``keep`` of all words, cells that are too small for
    their share stay whole and fall short of it, so that they don't thin out the others.
    """
    totals = cut_lineage(cells.groupBy(*DIMENSIONS).agg(F.sum("words").alias("words")))
    raked = rake(totals, {d: cut_lineage(smoothed_targets(totals, d, exponents[d])) for d in DIMENSIONS})
    rate = F.col("weight") / F.col("words") * scale_to_keep(raked, keep)
    return cut_lineage(raked.select(*DIMENSIONS, F.least(rate, F.lit(1.0)).alias("rate")))


def draw(doc_id: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone, so that retries sample alike."""
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)


def sample_to_targets(cells: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """The rows of ``with_cell`` with their ``rate`` and whether they are ``sampled``."""
    return cells.join(rates, list(DIMENSIONS)).withColumn("sampled", draw(F.col("row.doc_id"), seed) < F.col("rate"))
