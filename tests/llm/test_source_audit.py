"""Transducers, and the source audit against SQL over small made-up tables."""

import random
from collections import Counter

import duckdb
import pytest

from docmill.llm import source_audit
from docmill.llm.transducer import Transducer
from tests.llm.rows import odd_texts, prose

SCHEMA = "doc_id bigint, text string, lang string, source string, position string, n string"


@pytest.fixture
def docs(spark):
    pick = random.Random(1)
    words = [prose(n, 1) for n in range(60)] + ["Été", "日本", "日"]
    rows = [(n, " ".join(pick.choices(words, k=pick.randint(0, 120))), pick.choice(["de", "fr", None]), pick.choice(["a", "b", "b", "b", "c", None])) for n in range(400)]
    rows += [(n, text, "fr", "odd") for n, text in enumerate(odd_texts())]
    rows += [(1, "one two", "rare", "a"), (2, None, "rare", "b"), (2, None, "rare", "b")]
    return spark.createDataFrame([(*r, "p", "n") for r in rows], SCHEMA).repartition(3)


def expected(docs):
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    return Counter(con.sql(source_audit.DIVERGENCE_SQL).fetchall())


def test_places_are_those_in_sorted_order():
    pick = random.Random(2)
    terms = sorted({"".join(pick.choice("abé😀") for _ in range(pick.randint(1, 6))) for _ in range(900)})
    built = Transducer.from_bytes(*Transducer.build(terms).to_bytes())
    assert [built.place(t) for t in terms] == list(range(len(terms)))
    assert {built.place(t) for t in ("", "z", "abéabéa", *(t + "b" for t in terms if t + "b" not in terms))} == {-1}


def test_states_with_equal_endings_are_shared():
    terms = sorted(a + b + end for a in "abcdefgh" for b in "ijklmnop" for end in ("", "ing", "ings"))
    assert len(Transducer.build(terms).edges) == 8 + 8 + 4


def test_audit_equals_sql(docs):
    found = source_audit.audit_sources(docs)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, found.collect())) == expected(docs)


def test_small_blocks_and_passes_change_nothing(docs, monkeypatch):
    for name, value in (("BLOCK_TERMS", 7), ("PASS_TERMS", 20), ("HELD_WORDS", 10), ("SUMMED_WORDS", 100), ("SLAB", 5)):
        monkeypatch.setattr(source_audit, name, value)
    assert Counter(map(tuple, source_audit.audit_sources(docs).collect())) == expected(docs)


def test_empty_table(docs):
    assert source_audit.audit_sources(docs.where("doc_id < 0")).count() == 0
