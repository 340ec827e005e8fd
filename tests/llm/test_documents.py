"""Document operators on small made-up rows, against brute force, round trips and held-out labels."""

import itertools
import os
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.llm import language, mixing, packing, quality, queries, simhash, token_counts, toxicity
from meterflow.llm.tables import text_of

DOCS = "doc_id long, text string, lang string, source string, score double"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def odd(spark):
    """Missing values, empty and blank texts, repeats, a long text and a clashing column."""
    words = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, "one two three four", "en", "a", 1.0), (2, "one two three four", "en", "a", None), (2, "one two three four", "en", "a", None), (3, None, None, None, 0.0), (4, "", "en", "b", 0.0), (5, " \n", "de", "b", 0.0), (6, words, "en", None, 0.0), (None, "ONE two\tthree  four", "fr", "b", 0.0)]
    return spark.createDataFrame(rows, DOCS)


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups(odd):
    assert all(simhash.fingerprint(t, 3) == slow_fingerprint(t) for t in ["", "a", "A b", "É b C d e", "x " * 50])
    found = simhash.near_duplicates(odd).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (1, 1), (2, 1), (2, 1), (3, 3), (4, 3), (5, 3), (6, 6)]
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(odd, spark):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd, "")
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 6]
    rows = [(1, "one two three four"), (2, "one two three four"), (2, "a text of its own"), (5, "said again and again"), (5, "said again and again")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[2], rows[3]]


def test_anchors_find_every_close_pair(spark):
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 63, 40).tolist()
    bits = sorted({b ^ sum(1 << int(f) for f in random.choice(63, n, replace=False)) for b in base for n in (0, 1, 2, 2, 3)})
    pairs = {(a, b) for a, b in itertools.combinations(bits, 2) if (a ^ b).bit_count() <= 2}
    found = simhash.close_pairs(spark.createDataFrame([(b,) for b in bits], "bits long")).collect()
    assert {(r.a, r.b) for r in found} == pairs


def test_close_fingerprints_are_found_without_a_broadcast(spark):
    pairs = simhash.close_pairs(spark.createDataFrame([(1,), (2,)], "bits long"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_toxicity_grammar():
    read = toxicity._Reader({"grumb": 0.9})
    plain, negated = read.document("what an idiot"), read.document("that is not an idiot")
    assert plain > negated > 0 and read.document("they said he is an idiot") < read.document("he is an idiot")
    assert read.document("i will kill you") > 0 == read.document("kill the process") == read.document("a fine day")
    assert read.document("Grumbolo!") == pytest.approx(0.9) and read.document("begrumbolo") == 0


def test_chance_matches_do_not_make_long_texts_toxic(spark):
    # Made up for the test: one clean document in twenty holds a word that toxic ones hold often.
    clean = [f"a fine day number {i}. it rained. " * 5 + "the idiot light is on. " * (i % 20 == 0) for i in range(400)]
    toxic = [f"you idiot number {i}. what an idiot. idiot. it rained. " for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") >= len(clean)).cast("int").alias("label")))
    texts = spark.createDataFrame([("".join(clean),), (toxic[0],), (clean[1],), ("".join(toxic),)], "text string")
    assert [r.s >= 0.5 for r in texts.coalesce(1).select(model.score(F.col("text")).alias("s")).collect()] == [False, True, False, True]


def test_toxicity_without_labels_and_odd_rows(odd, spark):
    model = toxicity.fit_toxicity(odd, spark.createDataFrame([], "doc_id long, label int"))
    assert {r.s for r in odd.select(model.score(text_of()).alias("s")).collect()} == {0.0}


@pytest.mark.parametrize(("query", "label", "at_least"), [(queries.toxicity_scores, "toxic", 0.95), (queries.quality_scores, "quality", 0.95)])
def test_held_out_accuracy(spark, data_root, query, label, at_least):
    data = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    right = query(spark, data).filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= at_least


def test_quality_bins_of_odd_texts(odd, spark):
    bins = odd.select("doc_id", quality.form_bins("text").alias("bins"))
    model = quality.fit_quality(bins, spark.createDataFrame([], "doc_id long"))
    assert [r.s for r in bins.select(model.score(F.col("bins")).alias("s")).collect()] == [0.5] * 8


@needs_tokenizers
def test_packing_keeps_every_token_once(odd):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    rows = packing.pack(packing.document_pieces(odd, queries.rank_file())).collect()
    ids = {d.doc_id: [*whole.encode(d.text or "", add_special_tokens=False).ids, 1] for d in odd.collect()}
    assert all(zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32 for r in rows)
    assert sum(r.length for r in rows) == sum(len(ids[d.doc_id]) for d in odd.collect())
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.WINDOW
    assert packing.pack(packing.document_pieces(odd.limit(0), queries.rank_file())).count() == 0


@needs_tokenizers
def test_very_long_runs_of_white_space():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    with open(queries.rank_file(), "rb") as f:
        own = packing.ByteTokenizer(f.read())
    for text in (" " * 1_000_000, "a" + " " * 1_000_000 + "b c", "a\n" + "\t" * 150_000 + " " * 150_000 + "\n.", "x" + " \u3000" * 60_000 + "\x1c1"):
        assert np.frombuffer(own.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_window_plan_uses_up_any_histogram():
    random = np.random.default_rng(5)
    for histogram in (np.zeros(33, int), np.r_[0, random.integers(0, 50, 32)], np.r_[0, np.zeros(30, int), 9, 0], np.r_[0, 500, np.zeros(31, int)]):
        used = np.zeros_like(histogram)
        for lengths, repeats in packing.plan_windows(histogram):
            assert sum(lengths) <= 32 and repeats > 0
            np.add.at(used, list(lengths), repeats)
        assert (used == histogram).all()


@needs_tokenizers
def test_token_counts_match_a_unigram_tokenizer(odd):
    from tokenizers import Tokenizer, models, pre_tokenizers

    scores = token_counts.piece_scores(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    slow = Tokenizer(models.Unigram([("<unk>", -1e3), *scores.items()], 0, False))
    slow.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    for r in odd.select("text", token_counts.token_count(F.col("text"), scores).alias("n")).collect():
        assert r.n == len(slow.encode(r.text or "").ids)
    counter = token_counts.WordCounter({"▁": -1.0, "▁a": -1.0, "b": -2.0, "ab": -1.0})
    assert counter.count([["ab", "abab", "é"], []]) == [2 + 3 + 3, 0]


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame([("a", "en", "x", 90), ("a", "de", "y", 10), ("b", "en", "y", 5), ("b", "de", "x", 20), ("b", "en", "x", 7)], "source string, lang string, topic string, words long")
    shares = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.6, "de": 0.4}, "topic": {"x": 0.7, "y": 0.3}}
    raked = mixing.rake(cells, {d: spark.createDataFrame(list(t.items()), "value string, target double") for d, t in shares.items()})
    for dimension, targets in shares.items():
        assert {r[0]: r.w for r in raked.groupBy(dimension).agg(F.sum("weight").alias("w")).collect()} == pytest.approx(targets, abs=1e-3)


def test_a_rare_source_does_not_thin_out_the_others(spark):
    sizes = {"a": 200_000, "b": 250_000_000, "c": 150_000_000, "rare": 10}
    cells = spark.createDataFrame([(s, "en", "x", n) for s, n in sizes.items()], "source string, lang string, topic string, words long")
    rates = {r.source: r.rate for r in mixing.sampling_rates(cells, {"source": 0.8, "lang": 1.0, "topic": 1.0}, 0.9).collect()}
    assert sum(sizes[s] * rate for s, rate in rates.items()) == pytest.approx(0.9 * sum(sizes.values()))
    assert rates["rare"] == rates["a"] == 1 and rates["b"] / rates["c"] == pytest.approx((250 / 150) ** -0.2)
    level = {r.source: r.rate for r in mixing.sampling_rates(cells, {"source": 1.0, "lang": 1.0, "topic": 1.0}, 0.9).collect()}
    assert level == pytest.approx(dict.fromkeys(sizes, 1.0))


def test_mixing_odd_rows(odd):
    for docs, n in ((odd, 8), (odd.limit(0), 0)):
        cells = mixing.with_cell(docs)
        mixed = mixing.sample_to_targets(cells, mixing.sampling_rates(cells, queries.MIX_EXPONENTS), 1)
        assert mixed.count() == n and mixed.select("row.*").columns == odd.columns


def test_languages_combine_evidence(spark):
    docs = spark.createDataFrame([("the of and to in is", "en"), ("der die und das ist in", "de"), (None, "en"), ("x", None)], "text string, lang string")
    pages = [(1, "http://a.example.de/x", "<html lang='de'><p>der und die das</p>"), (2, "https://a.example.de/", "<html lang=de>"), (3, None, None), (4, "http://b.example.com", "<html lang=\"en\"><script>der die und</script>the of and to</html>")]
    found = {r.page_id: r for r in language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert (found[1].lang, found[2].lang, found[4].lang) == ("de", "de", "en") and found[3].lang in ("de", "en")
    assert language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs.limit(0)).count() == 0


def test_visible_text_is_read_in_one_pass():
    import re
    import time

    pattern = re.compile(r"<!--.*?-->|<(script|style|nav|head|footer|aside)\b.*?</\1\s*>|<[^>]*>", re.DOTALL | re.IGNORECASE)
    draw = np.random.default_rng(1)
    marks = ["<script>", "</SCRIPT >", "<!--", "-->", "<p>", "a", "<", ">", "<head", "</head>", "<header>", " b ", "<nav x>", "</nav"]
    for _ in range(3000):
        page = "".join(draw.choice(marks, 12))
        assert language.visible_text(page) == pattern.sub(" ", page)
    started = time.monotonic()
    for page in ("<script>" * 125_000, "<" * 1_000_000, "<!--" * 250_000, "<nav><aside>" * 80_000):
        language.visible_text(page)
    assert time.monotonic() - started < 4


def test_pages_without_an_address_do_not_sway_each_other(spark):
    docs = spark.createDataFrame([("the of and to in is it " * 20_000, "en"), ("der die und das ist in es " * 20_000, "de")], "text string, lang string")
    pages = [(i, None, "<p>the of and to is it") for i in range(100)] + [(100 + i, None, "<p>der und") for i in range(3)]
    found = language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()
    assert {(r.page_id < 100, r.lang) for r in found} == {(True, "en"), (False, "de")}


def test_long_words_tell_languages_apart(spark):
    docs = spark.createDataFrame([("the different whatever", "en"), ("der zwischen vielleicht", "de")], "text string, lang string")
    pages = [(1, None, "whatever different"), (2, None, "vielleicht"), (2, None, "vielleicht"), (3, None, "zwischen " * 200_000)]
    found = language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()
    assert sorted((r.page_id, r.lang) for r in found) == [(1, "en"), (2, "de"), (2, "de"), (3, "de")]


def test_held_out_languages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).where("lang is not null")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    pages = docs.where(held_out).select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"))
    found = language.identify_languages(pages, docs.where(~held_out)).join(docs.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("true")), "page_id")
    assert all(r.right >= 0.97 for r in found.groupBy("true").agg(F.avg((F.col("lang") == F.col("true")).cast("int")).alias("right")).collect())
