"""The stages of the corpus pipeline, on invented documents whose extra columns have names that operators use."""

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import prose
from tests.llm.test_models import made_up

SCHEMA = "doc_id bigint, text string, lang string, row string, n_lines string, n_dropped string, others string, n_chars bigint"


def corpus(spark, rows):
    return spark.createDataFrame([(n, text, lang, "r", "l", "d", "o", len(text or "")) for n, text, lang in rows], SCHEMA).repartition(3)


def test_documents_without_a_known_language_go(spark):
    rows = [(n, made_up(lang, n), lang) for n in range(200) for lang in [["ka", "sch"][n % 2]]] + [(900, None, "ka"), (901, "12 !", None), (None, made_up("ka", 5), None), (0, "?", "ka")]
    docs = corpus(spark, rows)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter((n, t) for n, t, _ in rows if t and any(c.isalpha() for c in t))


def test_repeated_lines_go_from_all_but_the_last_holder(spark):
    line = "a line that several documents share"
    rows = [(1, f"one\n{line}", "x"), (2, line, "x"), (3, f"{line.upper()} \nthree", "x"), (4, None, "x"), (None, line, "x")]
    docs = corpus(spark, rows)
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text or None, r.n_chars, r.n_lines, r.others) for r in kept.collect()} == {(1, "one", 3, "l", "o"), (3, f"{line.upper()} \nthree", len(line) + 7, "l", "o"), (4, None, 0, "l", "o"), (None, line, len(line), "l", "o")}


def test_one_of_each_group_of_similar_documents_stays(spark):
    text = prose(1, 200)
    rows = [(3, text, "x"), (5, text + " end", "x"), (7, text, "x"), (8, prose(2, 200), "x"), (9, None, "x"), (None, text, "x")]
    kept = corpus_pipeline.keep_one_of_similar(spark, corpus(spark, rows), "")
    assert {r.doc_id for r in kept.collect()} == {3, 8, 9, None}


def test_texts_become_ids_and_come_back(spark):
    rows = [(1, "One text, ü 日本.", "x"), (2, None, "x"), (3, "", "x")]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: r for r in corpus_pipeline.encode_texts(spark, corpus(spark, rows), "").collect()}
    assert len(found) == 3 and all((r.text or "") == (dict((n, t) for n, t, _ in rows)[r.doc_id] or "") for r in found.values())
    assert np.frombuffer(found[1].token_ids, "<u4").tolist() == library.encode(rows[0][1], add_special_tokens=False).ids


def test_all_stages_in_turn(spark, scratch):
    texts = [made_up(["ka", "sch"][n % 2], n, 40) for n in range(60)]
    rows = [(n, t, ["ka", "sch"][n % 2]) for n, t in enumerate(texts)] + [(100, texts[0], "ka"), (101, "!", "ka")]
    corpus(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(n, 0, 1) for n in range(60)], "doc_id bigint, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch)
    # All words are of good quality, so nothing is repeated; the copy and the text without letters go.
    assert sorted(r.doc_id for r in found.collect()) == list(range(60))
    assert spark.read.parquet(f"{scratch}/documents.parquet").where(F.col("doc_id") > 99).count() == 2


def test_the_mix_is_reached_by_repeating(spark, scratch):
    # Invented documents of three kinds, told apart by one word; one in ten is poor.
    kinds = ["toxic" if n % 10 == 3 else "poor" if n % 10 == 7 else "good" for n in range(600)]
    rows = [(n, f"{kind} {made_up('ka', n, 20)}") for n, kind in enumerate(kinds)] + [(None, "good words"), (None, "toxic words")]
    labels = [(n, int(kind == "toxic"), int(kind == "good")) for n, kind in enumerate(kinds)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = corpus_pipeline.mix_domains(spark, docs, scratch).collect()
    assert {tuple(r) for r in found} == {r for r in rows if not r[1].startswith("toxic")}
    count = Counter(r.text.split()[0] for r in found)
    assert abs(count["poor"] / len(found) - 0.2) < 0.03
