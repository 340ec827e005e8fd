"""Encoding texts into the pieces of a SentencePiece model, with the bytes each piece came from.

A model first normalises a text: its compiled character map, a double-array trie over
UTF-8, replaces the longest prefix that it knows at each position. Here that step also
records where every normalised character came from, so each piece can be projected
onto the bytes of the original text, whatever the map replaced.

The normalised text is then cut where a word begins, since no piece goes on past such a
place. Distinct words are segmented once by the model and remembered.

A missing text is an empty one, which has no pieces. Texts are encoded whole, repeated rows
each for themselves, and other columns than those named are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from meterflow.llm.tables import text_of

SPACE = "▁"
#: Words whose pieces a task remembers; the memory is emptied when full.
MAX_REMEMBERED = 200_000
#: Pieces that a task hands on at once.
PIECES_PER_BATCH = 250_000

_words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall


def _whole(text: str) -> list[str]:
    return [text] if text else []


class CharacterMap:
    """The compiled character map of a model: a trie over UTF-8 bytes, and the replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]
        # Only these characters can begin a prefix that the map replaces.
        self.first = {c for c in map(chr, range(0x110000)) if not 0xD800 <= ord(c) < 0xE000 and self._knows(c.encode())} if self.units else set()

    def _step(self, node: int, byte: int) -> int | None:
        node ^= byte
        unit = self.units[node]
        return None if unit & 0x800000FF != byte else node ^ (unit >> 10 << ((unit & 0x200) >> 6))

    def _start(self) -> int:
        return self.units[0] >> 10 << ((self.units[0] & 0x200) >> 6)

    def _knows(self, prefix: bytes) -> bool:
        node = self._start()
        for byte in prefix:
            if (node := self._step(node, byte)) is None:
                return False
        return True

    def longest(self, data: bytes, at: int) -> tuple[int, str] | None:
        """The end of the longest known prefix of ``data[at:]``, and what replaces it."""
        found, node = None, self._start()
        for end in range(at, len(data)):
            unit = self.units[node ^ data[end]]
            if (following := self._step(node, data[end])) is None:
                break
            if unit & 0x100:
                found = end + 1, self.units[following] & 0x7FFFFFFF
            node = following
        if found is None:
            return None
        end, value = found
        return end, self.replacements[value : self.replacements.index(b"\0", value)].decode()


def byte_offsets(text: str) -> np.ndarray:
    """Where each character of ``text`` begins in its UTF-8 bytes, and where the last one ends."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    sizes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    return np.concatenate([[0], np.cumsum(sizes)])


class Normaliser:
    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.candidates = re.compile(f"[{re.escape(''.join(sorted(self.map.first)))}]") if self.map.first else None
        self.dummy_prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def _replaced(self, text: str) -> tuple[str, np.ndarray]:
        offsets = byte_offsets(text)
        if not self.candidates or not self.candidates.search(text):
            return text, offsets
        data, parts, origins, at = text.encode(), [], [], 0
        while found := self.candidates.search(text, at):
            start = found.start()
            parts.append(text[at:start])
            origins.append(offsets[at:start])
            end, new = self.map.longest(data, int(offsets[start])) or (int(offsets[start + 1]), text[start])
            parts.append(new)
            origins.append(np.full(len(new), offsets[start]))
            at = int(np.searchsorted(offsets, end))
        return "".join([*parts, text[at:]]), np.concatenate([*origins, offsets[at:]])

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the byte of ``text`` that each of its characters (and its end) came from."""
        if not text:
            return "", np.zeros(1, np.int64)
        new, origins = self._replaced(text)
        if self.squeeze:
            space = np.frombuffer(new.encode("utf-32-le"), "<u4") == 32
            kept = ~(space & np.concatenate([[True], space[:-1]]))
            last = len(new) - len(new.rstrip(f" {SPACE}"))
            kept[len(new) - last :] = False
            if not kept.any():
                return "", origins[-1:]
            end = origins[len(new) - last]
            new, origins = "".join([c for c, k in zip(new, kept, strict=True) if k]), np.append(origins[:-1][kept], end)
        new = new.replace(" ", SPACE)
        return (SPACE + new, np.concatenate([origins[:1], origins])) if self.dummy_prefix else (new, origins)


class Encoder:
    """Pieces of texts under a model, as the ``sentencepiece`` library has them."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        marked = proto.normalizer_spec.escape_whitespaces and not proto.trainer_spec.treat_whitespace_as_suffix
        if not marked or not proto.trainer_spec.byte_fallback or any(p.type == kind.USER_DEFINED for p in proto.pieces):
            raise ValueError("only models that mark the beginnings of words, fall back to bytes and have no user-defined pieces are supported")
        self.normaliser = Normaliser(proto.normalizer_spec)
        across = any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces if p.type == kind.NORMAL)
        self.words = _whole if across or proto.trainer_spec.model_type != proto.trainer_spec.BPE else _words
        self.sizes = np.array([1 if p.type == kind.BYTE else len(p.piece) for p in proto.pieces], "<i4")
        # Bytes that go on with a character which a byte before them began.
        self.continues = np.array([p.type == kind.BYTE and 0x80 <= int(p.piece[1:-1], 16) < 0xC0 for p in proto.pieces])
        # Words reach the model normalised already.
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name, proto.normalizer_spec.add_dummy_prefix, proto.normalizer_spec.remove_extra_whitespaces = "identity", False, False
        self.model = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.known: dict[str, bytes] = {}

    def _sizes(self, ids: np.ndarray) -> np.ndarray:
        """The number of characters that each piece stands for."""
        sizes = self.sizes[ids]
        # The last byte of a character outside the vocabulary stands for all of it.
        sizes[:-1][self.continues[ids[1:]]] = 0
        return sizes

    def _segment(self, words: list[str]) -> None:
        """Remember the pieces of ``words``, which are segmented as one text."""
        ids = self.model.encode("".join(words), return_type="numpy").astype("<i4")
        # Where each word ends; pieces without a size end with those that follow.
        cuts = 4 * np.searchsorted(np.cumsum(self._sizes(ids)), np.cumsum([len(word) for word in words]))
        pieces, start = ids.tobytes(), 0
        for word, end in zip(words, (cuts + 4).tolist(), strict=True):
            self.known[word] = pieces[start:end]
            start = end

    def _learn(self, words: set[str]) -> None:
        # Words that begin with a mark and don't end with one keep apart when they are joined.
        apart = [word for word in words if word[0] != SPACE or word[-1] == SPACE]
        if together := list(words.difference(apart)) if self.words is _words else []:
            self._segment(together)
        for word in apart if self.words is _words else words:
            self._segment([word])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the pieces of ``text``, and the byte at which each begins and ends."""
        normalised, origins = self.normaliser.normalise(text)
        words = self.words(normalised)
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        if new := set(words).difference(self.known):
            self._learn(new)
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4")
        places = origins[np.concatenate([[0], np.cumsum(self._sizes(ids))])].astype(np.int32)
        return ids, places[:-1], places[1:]


def read_model(documents: DataFrame, model_file: str):
    """The bytes of a model file (less than a megabyte for 32,000 pieces), sent to each executor once."""
    with open(model_file, "rb") as f:
        return documents.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(documents: DataFrame, model_file: str, end_id: int | None = None) -> DataFrame:
    """``doc_id, ids, starts, ends`` for every document: its pieces and the bytes of the text that they span.

    ``end_id``, if given, follows the pieces and spans nothing.
    """
    model = read_model(documents, model_file)
    end = np.array([] if end_id is None else [end_id], np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)

        def batch_of(ids: list, encoded: list) -> pa.RecordBatch:
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(e[0]) for e in encoded])]).astype(np.int32))
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *(pa.ListArray.from_arrays(offsets, np.concatenate(column)) for column in zip(*encoded, strict=True))], ["doc_id", "ids", "starts", "ends"])

        for batch in batches:
            id_type = batch["doc_id"].type
            ids, encoded, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                pieces, starts, ends = encoder.encode(text.as_py())
                last = np.full(len(end), ends[-1] if len(ends) else 0, np.int32)
                ids.append(doc_id)
                encoded.append((np.append(pieces, end), np.append(starts, last), np.append(ends, last)))
                size += len(pieces)
                if size > PIECES_PER_BATCH:
                    yield batch_of(ids, encoded)
                    ids, encoded, size = [], [], 0
            if ids:
                yield batch_of(ids, encoded)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_of().alias("text")).mapInArrow(encode, f"doc_id {id_type}, ids array<int>, starts array<int>, ends array<int>")


def decode(documents: DataFrame, ids: Column, model_file: str) -> Column:
    """The text that the pieces ``ids`` of ``documents`` stand for."""
    model = read_model(documents, model_file)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            yield pd.Series([processor.decode(pieces.tolist()) for pieces in batch], dtype=object)

    return texts(ids)
