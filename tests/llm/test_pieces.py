"""Encoding into pieces, against the library of the model; texts are made up for the test."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from meterflow.llm import pieces

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
ODD = ["", " ", "  a  b ", "Hello World", "日本語 🙂🙂 龘", "a\n\tb", " " * 300 + "x", "x" * 5000, "<s> </s> <0x0A> ▁ a▁b", "ﬁ ① Ａ ｶﾞ é½ ™ 가", "\x00a ▁"]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_texts():
    draw = random.Random(2)
    return ["".join(draw.choices("ab e▁ ﬁ①Ａé́\n\t　ｶﾞ½🙂ßx", k=draw.randint(1, 40))) for _ in range(1500)]


@pytest.mark.parametrize(("rule", "squeeze"), [(None, False), ("nmt_nfkc", False), ("nmt_nfkc_cf", True)])
def test_pieces_and_their_bytes_equal_the_library(rule, squeeze):
    with open(model_file(), "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    if rule:
        normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        proto.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(normaliser).normalizer_spec.precompiled_charsmap
        proto.normalizer_spec.remove_extra_whitespaces = squeeze
    library, own = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()), pieces.Encoder(proto.SerializeToString())
    for text in ODD + random_texts():
        found = [tuple(map(int, piece)) for piece in zip(*own.encode(text), strict=True)]
        assert found == [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces], text[:50]


def test_rare_words_do_not_fill_the_memory():
    with open(model_file(), "rb") as f:
        encoder = pieces.Encoder(f.read())
    for start in range(0, 300_000, 1000):
        encoder.encode(" ".join(map(str, range(start, start + 1000))))
    assert len(encoder.known) <= 210_000


def test_documents_come_back_whole(spark):
    rows = [(i, text, "en") for i, text in enumerate(ODD[:-1])] + [(0, "again", None), (0, "again", None), (None, None, "en"), (99, "a long text " * 50_000, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = pieces.encode_documents(docs, model_file(), end_id=2)
    found = encoded.select("doc_id", "ids", "starts", "ends", pieces.decode(docs, F.col("ids"), model_file()).alias("text")).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    assert [(r.doc_id, r.text) for r in found] == [(i, library.decode(library.encode(text or ""))) for i, text, _ in rows]
    for row, (_, text, _) in zip(found, rows, strict=True):
        assert row.ids == library.encode(text or "", add_eos=True)
        assert b"".join((text or "").encode()[a:b] for a, b in zip(row.starts, row.ends, strict=True)).decode() == (text or "")
    assert pieces.encode_documents(docs.limit(0), model_file()).count() == 0
