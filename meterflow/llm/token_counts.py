"""Token counts under a unigram vocabulary, by dynamic programming over a trie of words.

The count of a text is the sum over its words, each with a leading word mark, of
the pieces in the word's most probable segmentation. The best score of a prefix
does not depend on what follows, so words that share a prefix share the work: the
distinct words of a batch are visited in sorted order, which walks their trie depth
first, and the scores along the current path stay on a stack. Counts at the ends of
words are remembered for later batches.

A character outside the vocabulary counts one token per UTF-8 byte. Missing, empty
and blank texts have no tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_MARK = "▁"
#: Words whose counts a task remembers; the memory is emptied when full.
MAX_REMEMBERED = 1_000_000
#: Log probability of a byte of a character outside the vocabulary.
BYTE_SCORE = -20.0


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces by Zipf's law on their rank in the file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 2.7) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 2.7) - total for rank, piece in enumerate(pieces)}


class WordCounter:
    def __init__(self, scores: dict[str, float]):
        # Every ending of a piece, so that a search backwards from a position stops early.
        self.endings = {piece[i:]: -math.inf for piece in scores for i in range(len(piece))} | scores
        self.known: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Count the tokens of new words, each prefix once."""
        endings = self.endings
        path, best, pieces = "", [0.0], [0]  # at each length of the path: the best score and its number of pieces
        for word in sorted(words):
            marked = WORD_MARK + word
            shared = 0
            for a, b in zip(path, marked, strict=False):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                top, n = -math.inf, 0
                if endings.get(marked[end - 1], -math.inf) == -math.inf:
                    size = len(marked[end - 1].encode())
                    top, n = best[end - 1] + size * BYTE_SCORE, pieces[end - 1] + size
                for start in range(end - 1, -1, -1):
                    score = endings.get(marked[start:end])
                    if score is None:
                        break
                    score += best[start]
                    if score > top or score == top and pieces[start] < n:
                        top, n = score, pieces[start] + 1
                best.append(top)
                pieces.append(n)
            path = marked
            self.known[word] = pieces[-1]

    def count(self, texts: list[list[str]]) -> list[int]:
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        self.learn(set().union(*texts).difference(self.known))
        return [sum(map(self.known.__getitem__, words)) for words in texts]


def token_count(text: Column, scores: dict[str, float]) -> Column:
    """The number of tokens of a text."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = WordCounter(scores)
        for texts in batches:
            counts = []
            for at in range(0, len(texts), 500):
                counts += counter.count([t.split() if t else [] for t in texts.iloc[at : at + 500]])
            yield pd.Series(counts, dtype="int64")

    return count(text)
