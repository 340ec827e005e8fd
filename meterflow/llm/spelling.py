"""Groups of words that are spelling variants of one another.

Two words are near if they differ by one inserted, deleted or replaced letter. Such an
edit changes how often each letter occurs by at most one letter too many and one too
few. So the words are arranged in a trie by the counts of successive letter groups, and
a depth-first search for a word's neighbours carries a budget of one surplus and one
deficit; branches that would spend more are never entered. Words at the leaves it
reaches are compared letter by letter.

The upper levels of the trie deal its branches out to tasks: each word goes to its own
branch, and as a question to those that its budget can reach. Only neighbours whose
first differing count is a surplus are asked for, so every pair is found once. As many
levels are used as it takes until no branch holds more than ``BRANCH_WORDS`` words.

A missing text has no words. Repeated rows count as often as they occur, columns other
than ``text`` are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import cut_lineage

#: Letters of Western European languages.
RUN = "[A-Za-zÀ-ÿ]+"
#: Letter groups, one for each level of the trie; all other letters form the last one.
GROUPS = (*"enaoitrhsuldcfgbmzwyqxvpkj", "éèêëÉÈÊË", "óòôöõÓÒÔÖÕ")
#: Words of one branch that a task holds at most.
BRANCH_WORDS = 30_000
#: Counts above this one are equal for the trie; the comparison of letters is exact all the same.
MAX_COUNT = 1_000
#: Letters compared at once.
BLOCK = 1 << 22

_LEVEL = {ord(letter): level for level, group in enumerate(GROUPS) for letter in group}


def lower_ascii(word: Column) -> Column:
    """The word with A-Z in lower case; other letters stay."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def word_counts(texts: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` of the words of ``texts`` with at least so many letters and occurrences."""
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run")).filter(F.char_length("run") >= min_letters)
    return runs.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def letter_counts(word: str) -> str:
    """How often the letters of each group occur, one character for each count."""
    counts = [0] * (len(GROUPS) + 1)
    for letter in word:
        counts[_LEVEL.get(ord(letter), -1)] += 1
    return "".join([chr(48 + min(n, MAX_COUNT)) for n in counts])


def reachable(prefix: str) -> Iterator[str]:
    """``prefix`` and the upper levels of all vectors whose first difference from it is a surplus."""
    yield prefix
    for i, more in enumerate(prefix):
        raised = prefix[:i] + chr(ord(more) + 1)
        yield raised + prefix[i + 1 :]
        for j in range(i + 1, len(prefix)):
            if prefix[j] > "0":
                yield raised + prefix[i + 1 : j] + chr(ord(prefix[j]) - 1) + prefix[j + 1 :]


class Trie:
    """Words by their letter counts. A leaf maps word lengths to (letters, row numbers)."""

    def __init__(self, counts: list[str], words: list[str]):
        members: dict[tuple[str, int], list[int]] = {}
        for i, key in enumerate(zip(counts, map(len, words), strict=True)):
            members.setdefault(key, []).append(i)
        self.root: dict = {}
        for (path, length), rows in members.items():
            node = self.root
            for count in map(ord, path):
                node = node.setdefault(count, {})
            node[length] = letters([words[i] for i in rows]), np.array(rows)

    def leaves(self, path: str) -> Iterator[dict]:
        """Leaves that ``path`` reaches with at most one surplus and, once that is spent, one deficit."""
        counts = list(map(ord, path))
        stack = [(self.root, 0, False, False)]
        while stack:
            node, level, surplus, deficit = stack.pop()
            if level == len(counts):
                yield node
                continue
            count = counts[level]
            if count in node:
                stack.append((node[count], level + 1, surplus, deficit))
            if not surplus and count + 1 in node:
                stack.append((node[count + 1], level + 1, True, deficit))
            if surplus and not deficit and count - 1 in node:
                stack.append((node[count - 1], level + 1, True, True))


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b``, of equal length, differ in exactly one letter."""
    return np.count_nonzero(a[:, None] != b[None], axis=2) == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``b``, one letter longer, become rows of ``a`` when a letter is left out."""
    head = np.logical_and.accumulate(a[:, None] == b[None, :, :-1], axis=2).sum(axis=2)
    tail = np.logical_and.accumulate(a[:, None, ::-1] == b[None, :, :0:-1], axis=2).sum(axis=2)
    return head + tail >= a.shape[1]


def near_pairs(asked: pd.DataFrame, held: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of ``asked`` and ``held`` (``word, counts``) that are near, each pair from one side only."""
    trie = Trie(held["counts"].tolist(), held["word"].tolist())
    words = asked["word"].to_numpy()
    for (path, length), rows in asked.groupby(["counts", asked["word"].str.len()], sort=False).indices.items():
        own = letters(words[rows].tolist())
        leaves = list(trie.leaves(path))
        for size, compare in ((length, one_replaced), (length + 1, one_inserted)):
            found = [leaf[size] for leaf in leaves if size in leaf]
            if not found:
                continue
            others, numbers = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
            step = max(1, BLOCK // others.size)
            for at in range(0, len(own), step):
                a, b = np.nonzero(compare(own[at : at + step], others))
                if len(a):
                    yield rows[at + a], numbers[b]


def near_words(counts: DataFrame, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """``word, near, near_n`` for every ordered pair of near words of ``counts`` (``word, n``)."""
    vector = F.pandas_udf(lambda words: words.map(letter_counts), "string")
    placed = cut_lineage(counts.select("word", "n", vector("word").alias("counts")))
    sizes = placed.select("counts", F.explode(F.sequence(F.lit(1), F.lit(len(GROUPS) + 1))).alias("levels"))
    sizes = sizes.groupBy("levels", F.expr("substring(counts, 1, levels)").alias("branch")).count()
    largest = sizes.groupBy("levels").agg(F.max("count").alias("size")).filter(F.col("size") <= branch_words)
    levels = largest.agg(F.min("levels")).first()[0] or len(GROUPS) + 1

    branch = F.substring("counts", 1, levels)
    reach = F.pandas_udf(lambda prefixes: prefixes.map(lambda p: list(reachable(p))), "array<string>")
    branches = cut_lineage(placed.select(branch.alias("branch")).distinct())
    asking = branches.select(F.col("branch").alias("home"), F.explode(reach("branch")).alias("branch")).join(branches, "branch", "left_semi")
    asked = placed.withColumn("home", branch).join(asking, "home").select("branch", "word", "n", "counts", F.lit(True).alias("asks"))
    held = placed.select(branch.alias("branch"), "word", "n", "counts", F.lit(False).alias("asks"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asked, held = (rows[rows["asks"] == asks].reset_index(drop=True) for asks in (True, False))
        a, b = (np.concatenate(x) for x in zip(*near_pairs(asked, held), (np.array([], int),) * 2, strict=True))
        a, b = asked.iloc[a], held.iloc[b]
        # Words with equal counts find each other from both sides, so one side is enough for them.
        once = (a["counts"].to_numpy() != b["counts"].to_numpy()) | (a["word"].str.len().to_numpy() < b["word"].str.len().to_numpy()) | (a["word"].to_numpy() < b["word"].to_numpy())
        a, b = a[once], b[once]
        ends = [pd.DataFrame({"word": x["word"].to_numpy(), "near": y["word"].to_numpy(), "near_n": y["n"].to_numpy()}) for x, y in ((a, b), (b, a))]
        return pd.concat(ends)

    return held.union(asked).groupBy("branch").applyInPandas(search, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links of ``forms`` (``word, form``) end. They must not form a ring.

    Each round doubles the length of the path behind a link.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(texts: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of ``texts`` (column ``text``).

    ``form`` is the most frequent near word, in ties the first in code-point order, if it
    occurs at least ``times`` as often (more than once as often, so that forms have an end);
    ``root`` is where the forms of forms end.
    """
    counts = cut_lineage(word_counts(texts, min_letters, min_count))
    # The least of (-n, word) is the most frequent near word.
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    accepted = -F.col("best.less") >= F.col("n") * times
    found = cut_lineage(counts.join(best, "word", "left").select(
        "word", F.when(accepted, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(accepted, -F.col("best.less")).alias("form_n")
    ))
    return found.join(follow(found.filter("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
