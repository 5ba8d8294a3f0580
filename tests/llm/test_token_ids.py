"""Token ids: against the tokenizers library, and exact round trips."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from docmill.llm import bpe, token_shards
from docmill.llm.words import held_by_worker
from tests.llm.rows import documents, odd_texts, prose


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, path):
    texts = odd_texts() + [prose(n, 40) for n in range(30)]
    encoded = bpe.encode(documents(spark, texts), path)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert ids == dict(enumerate(library_ids(path, texts)))
    decoded = {r.doc_id: r.text for r in bpe.decode(encoded, path).collect()}
    assert decoded == {n: t or "" for n, t in enumerate(texts)}


def test_decode_takes_unknown_ids_broken_bytes_and_null(spark, path):
    lone_byte = np.array([Tokenizer.from_file(path).token_to_id("Ã"), 99_999], "<u4").tobytes()
    rows = spark.createDataFrame([(1, lone_byte), (2, None), (3, b"")], "doc_id bigint, ids binary")
    assert {r.doc_id: r.text for r in bpe.decode(rows, path).collect()} == {1: "�", 2: None, 3: ""}


def test_shards_return_every_document_by_key(spark, scratch, path):
    texts = odd_texts()
    docs = documents(spark, texts)
    token_shards.write_shards(docs, scratch + "/out", path, shards=3)
    want, start = {}, 0
    for n, ids in enumerate(library_ids(path, texts)):
        data = np.array([*ids, 0], "<u4")
        want[n] = (start, len(data), zlib.crc32(data.tobytes()))
        start += len(data)
    keys = spark.createDataFrame([(n,) for n in [*range(len(texts)), 3, 10**6, None]], "doc_id bigint")
    rows = token_shards.read_documents(spark, scratch + "/out", keys).collect()
    assert {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in rows} == want
    assert len(rows) == len(texts)  # asked twice, unknown and NULL keys add nothing


def test_shards_of_an_empty_table_and_repeated_keys(spark, scratch, path):
    none = documents(spark, ["x"]).where("doc_id < 0")
    assert token_shards.write_shards(none, scratch + "/none", path).count() == 0
    assert token_shards.read_documents(spark, scratch + "/none", documents(spark, ["x"]).select("doc_id")).count() == 0
    twice = spark.createDataFrame([(1, "b"), (1, "a"), (None, "c")], "doc_id bigint, text string")
    assert token_shards.write_shards(twice, scratch + "/twice", path, shards=2).groupBy().sum("n_docs").first()[0] == 3
    assert token_shards.read_documents(spark, scratch + "/twice", twice.select("doc_id")).count() == 1


def test_perfect_hash_gives_every_key_its_own_place():
    keys = np.unique(np.random.default_rng(0).integers(-(2**62), 2**62, 20_000))
    levels, places = token_shards.build_levels(keys)
    assert sorted(places) == list(range(len(keys)))
    assert (token_shards.find_places(levels, keys) == places).all()


def test_a_worker_holds_one_cache():
    made = []

    def make(name):
        made.append(name)
        return name

    assert [held_by_worker(k, lambda k=k: make(k)) for k in "aabba"] == list("aabba")
    assert made == ["a", "b", "a"]


def test_full_word_caches_change_no_ids(path, monkeypatch):
    monkeypatch.setattr(token_shards, "CHUNKS", 20)
    monkeypatch.setattr(token_shards, "WORDS_BELOW", 30)
    texts = [prose(n, 40).replace("a ", "a, ").replace("o ", "o.\n ").replace("e ", "e! ") for n in range(20)] + ["x. .y 1. 's. a.. ä. 日。 A.", None]
    library, encoder = Tokenizer.from_file(path), token_shards._encoder(path)
    for text in texts:
        ids, counts = encoder.encode([text])
        assert ids.tolist() == (library.encode(text, add_special_tokens=False).ids if text else [])
