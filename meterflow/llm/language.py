"""The language of web pages, from several kinds of evidence.

Four sources are combined by Bayes' rule: the likelihood of the page's words
in each language, learned from documents of known language; the language that the
markup declares; the suffix of the host's address; and a prior from the other pages
of its host. How far declarations and suffixes can be trusted is counted on the pages
themselves. A host's prior leans on its domain's, and that on all pages, the more the
fewer pages it has.

A page without text, declaration or address is judged by what it has, and a tie goes to
the language first in the alphabet. Repeated rows all count and score alike. Without any
documents of known language there are no languages to choose from, and no rows.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import text_of
from meterflow.session import cut_lineage

#: Words of each language that the likelihoods know, at most, most frequent first. Equally frequent words that
#: don't all fit are left out together.
MAX_WORDS = 20_000
#: Log-likelihoods count for this much: words of a text aren't independent.
TEMPER = 0.3
#: Pages of a wider group that count as much as a host's or domain's own.
LEAN = 5.0

_WORD = re.compile(r"[^\W\d_]+")
#: Elements whose text isn't part of what a page says.
_OPENING = re.compile(r"<(script|style|nav|head|footer|aside)\b", re.IGNORECASE)
_CLOSING = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "nav", "head", "footer", "aside")} | {"!--": re.compile("-->")}


def visible_text(page: str) -> str:
    """The text of a page without tags, comments and hidden elements, read in one pass.

    An element or comment that is never closed counts as a mere tag.
    """
    parts, at, unclosed = [], 0, set()
    while (start := page.find("<", at)) >= 0:
        opening = _OPENING.match(page, start)
        name = "!--" if page.startswith("<!--", start) else opening[1].lower() if opening else None
        closing = _CLOSING[name].search(page, start + 1 + len(name)) if name and name not in unclosed else None
        if name and not closing:
            unclosed.add(name)
        end = closing.end() if closing else page.find(">", start) + 1
        if not end:
            break
        parts.append(page[at:start])
        at = end
    return " ".join([*parts, page[at:]])


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def word_likelihoods(documents: DataFrame) -> tuple[list[str], dict[str, list[float]]]:
    """The languages of ``documents`` and, for each frequent word, its log-likelihood in each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                counts.setdefault(lang, Counter()).update(words_of(text.as_py()))
            rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
            yield pa.RecordBatch.from_pylist([{"lang": a, "word": b, "n": n} for a, b, n in rows], pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))

    counts = cut_lineage(documents.filter("lang is not null").select("lang", text_of().alias("text")).mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    langs = sorted(totals)
    # Frequencies are ranked instead of words: there are few different ones, however many words a language has.
    so_far = F.sum("words").over(Window.partitionBy("lang").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0))
    enough = counts.groupBy("lang", "n").agg(F.count("*").alias("words")).withColumn("so_far", so_far).filter(F.col("so_far") <= MAX_WORDS)
    least = enough.groupBy("lang").agg(F.min("n").alias("least"))
    known = counts.join(F.broadcast(least), "lang").filter("n >= least").select("word").distinct()
    frequent = counts.join(known, "word", "left_semi").groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n")).collect()
    return langs, {r.word: [math.log((r.n.get(lang, 0) + 0.5) / (totals[lang] + 0.5 * MAX_WORDS)) for lang in langs] for r in frequent}


def text_evidence(page: Column, langs: list[str], likelihoods: dict[str, list[float]]) -> Column:
    """The log-likelihood of a page's visible text in each language."""

    @F.pandas_udf("array<double>")
    def weigh(pages: pd.Series) -> pd.Series:
        evidence = []
        for page in pages:
            known = Counter(w for w in words_of(html.unescape(visible_text(page or ""))) if w in likelihoods)
            evidence.append([TEMPER * sum(n * likelihoods[w][i] for w, n in known.items()) for i in range(len(langs))])
        return pd.Series(evidence)

    return weigh(page)


def normalised(logs: list[Column]) -> list[Column]:
    """Probabilities in proportion to the exponentials of ``logs``."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = [F.exp(x - top) for x in logs]
    total = sum(parts[1:], parts[0])
    return [x / total for x in parts]


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared`` for every row of ``pages`` (``page_id, url, html``)."""
    langs, likelihoods = word_likelihoods(documents)
    spark = pages.sparkSession
    if not langs:
        return spark.createDataFrame([], "page_id long, lang string, probability double, text_lang string, declared string")
    every = range(len(langs))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    read = cut_lineage(pages.select(
        "page_id", host.alias("host"), F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"),
        text_evidence(F.col("html"), langs, likelihoods).alias("text"),
    ))
    probable = normalised([F.col("text")[i] for i in every])
    read = cut_lineage(read.select("*", *(p.alias(f"p{i}") for i, p in enumerate(probable))))
    shares = [F.sum(f"p{i}") for i in every]
    overall = read.agg(*(s.alias(f"p{i}") for i, s in enumerate(shares))).first()
    overall = [(overall[i] or 0.0) + 1.0 for i in every]

    found = read
    for clue in ("declared", "suffix"):
        # How often pages of each language carry the clue; a missing one says nothing.
        counted = cut_lineage(read.filter(F.col(clue) != "").groupBy(clue).agg(*(F.log((s + 0.1) / overall[i]).alias(f"{clue}{i}") for i, s in enumerate(shares))))
        found = found.join(counted, clue, "left")
    for group in ("domain", "host"):
        # Pages without an address have nothing in common, so they get no prior from each other.
        counted = cut_lineage(read.filter(F.col(group) != "").groupBy(group).agg(*(s.alias(f"{group}{i}") for i, s in enumerate(shares))))
        found = found.join(counted, group, "left")

    def leaning(group: str, wider: list[Column]) -> list[Column]:
        others = [F.greatest(F.coalesce(F.col(f"{group}{i}") - F.col(f"p{i}"), F.lit(0.0)), F.lit(0.0)) for i in every]
        total = sum(others[1:], others[0])
        return [(n + LEAN * w) / (total + LEAN) for n, w in zip(others, wider, strict=True)]

    prior = leaning("host", leaning("domain", [F.lit(n / sum(overall)) for n in overall]))
    logs = [F.col("text")[i] + F.coalesce(f"declared{i}", F.lit(0.0)) + F.coalesce(f"suffix{i}", F.lit(0.0)) + F.log(prior[i]) for i in every]
    best = lambda values: F.array_max(F.array(*(F.struct(v.alias("p"), F.lit(-i).alias("order"), F.lit(lang).alias("lang")) for i, (v, lang) in enumerate(zip(values, langs, strict=True)))))
    # Written out, since every probability below uses all of these.
    logged = cut_lineage(found.select("page_id", "declared", best([F.col(f"p{i}") for i in every])["lang"].alias("text_lang"), *(x.alias(f"log{i}") for i, x in enumerate(logs))))
    chosen = logged.withColumn("best", best(normalised([F.col(f"log{i}") for i in every])))
    return chosen.select("page_id", "best.lang", F.col("best.p").alias("probability"), "text_lang", F.nullif("declared", F.lit("")).alias("declared"))
