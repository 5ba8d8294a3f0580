"""Language identification and soft mixing: held-out accuracy, gradients, fitted totals."""

import numpy as np
from pyspark.sql import functions as F

from docmill.llm import language_id, soft_mixing
from tests.llm.rows import documents, odd_texts

SOUNDS = {"ka": ["ka", "ki", "ko", "ku"], "sch": ["sch", "eng", "ung", "st"]}


def made_up(language, seed, words=12):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SOUNDS[language], 3)) for _ in range(words))


def test_held_out_documents_get_their_language(spark):
    rows = [(n, made_up(lang, n), lang) for n in range(120) for lang in [sorted(SOUNDS)[n % 2]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train_on(docs.where("doc_id < 80"))
    found = language_id.predict(docs.where("doc_id >= 80"), model).join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = {r.doc_id: r for r in language_id.predict(documents(spark, [*odd_texts(), "12 !?"]), model).collect()}
    assert len(odd) == len(odd_texts()) + 1
    assert {odd[n].lang_pred for n in (0, 1, 2, 3, len(odd) - 1)} == {"und"}
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_no_labels_give_no_language(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, "de")], "doc_id bigint, text string, lang string")
    assert language_id.train_on(docs) is None
    assert {r.lang_pred for r in language_id.predict(docs, None).collect()} == {"und"}


def test_gradients_go_back_through_time():
    model, rng = language_id.ByteGru(["a", "b"]), np.random.default_rng(0)
    model.weights = [w.astype(float) for w in model.weights]
    data, target, weight = np.array([[3, 9, 3], [9, 1, 4]], np.uint8), np.array([[1.0, 0], [0.3, 0.7]]), np.array([1.0, 2])
    _, gradients = model.gradients(data, target, weight)
    for w, g in zip(model.weights, gradients):
        at = (9, 5) if w.shape[0] == 256 else tuple(rng.integers(0, s) for s in w.shape)
        losses = []
        for step in (1e-4, -2e-4):
            w[at] += step
            losses.append(model.gradients(data, target, weight)[0])
        w[at] += 1e-4
        assert np.isclose((losses[0] - losses[1]) / 2e-4, g[at], rtol=1e-4, atol=1e-9)


def test_rates_meet_the_targets(spark):
    # Invented documents of two kinds, told apart by one word.
    texts = [f"{'rough' if n % 4 == 0 else 'smooth'} {made_up('ka', n, 20)}" for n in range(400)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(n, "bad" if n % 4 == 0 else "fine") for n in range(0, 400, 3)] + [(1, None), (None, "bad")], "doc_id bigint, domain string")
    found = soft_mixing.mix(docs, labels, {"fine": 0.5, "bad": 0.5})
    share = found.select(F.sum(F.expr("tokens * rate * membership['bad']")) / F.sum("tokens")).first()[0]
    assert abs(share - 0.5) < 0.01
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == 402 and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows.values())
    without = {r.doc_id: r.rate for r in soft_mixing.mix(docs, labels, {"fine": 1.0, "bad": 1.0}, without=["bad"]).collect()}
    assert all((without[n] < 0.5) == (n % 4 == 0) for n in range(400))


def test_every_telling_word_counts(spark):
    # Invented documents: each kind has 400 words of its own, all equally telling.
    texts = [" ".join(f"{'rs'[n % 2]}{k}" for k in range(n // 2 % 2, 800, 2)) for n in range(200)]
    texts += [f"{kind}{k}" for k in range(800) for kind in "rs"]
    labels = spark.createDataFrame([(n, "rs"[n % 2]) for n in range(200)], "doc_id bigint, domain string")
    docs = documents(spark, [f"{t} {n}" for n, t in enumerate(texts)])
    found = soft_mixing.mix(docs, labels, {"r": 0.5, "s": 0.5}).where("doc_id >= 200").collect()
    assert len(found) == 1600 and all(r.membership["rs"[r.doc_id % 2]] > 0.9 for r in found)


def test_words_end_at_any_white_space(spark):
    row = spark.range(1).select(soft_mixing.split_words(F.lit("one\r\ntwo\fthree\vfour\tfive  six\n")).alias("words")).first()
    assert row.words == ["one", "two", "three", "four", "five", "six"]


def test_mixing_without_labels_or_rows(spark):
    docs, labels = documents(spark, ["a b", "c"]), spark.createDataFrame([], "doc_id bigint, domain string")
    assert {r.rate for r in soft_mixing.mix(docs, labels, {"x": 1.0, "y": 1.0}).collect()} == {1.0}
    assert soft_mixing.mix(docs.where("doc_id < 0"), labels, {"x": 1.0}).count() == 0


def test_words_that_occur_together_count_once(spark):
    # Invented documents: "fog" and twenty more words stand together in either kind, "vile" in one alone.
    shared = " ".join(f"fog{k}" for k in range(20))
    texts = [f"{'vile' if n % 5 == 0 else 'mild'} {shared if n % 5 == 0 or n % 5 == 1 else ''} {made_up('ka', n, 20)}" for n in range(1000)]
    labels = spark.createDataFrame([(n, "bad" if n % 5 == 0 else "fine") for n in range(0, 700)], "doc_id bigint, domain string")
    found = soft_mixing.mix(documents(spark, texts), labels, {"fine": 0.8, "bad": 0.2}).where("doc_id >= 700").collect()
    assert len(found) == 300 and all((r.membership["bad"] > 0.5) == (r.doc_id % 5 == 0) for r in found)


def test_a_label_decides(spark):
    docs = documents(spark, [made_up("ka", n) for n in range(20)])
    labels = spark.createDataFrame([(3, "x"), (4, "y"), (4, "y")], "doc_id bigint, domain string")
    rows = {r.doc_id: r.membership for r in soft_mixing.mix(docs, labels, {"x": 0.5, "y": 0.5}).collect()}
    assert len(rows) == 20 and rows[3] == {"x": 1.0, "y": 0.0} and rows[4] == {"x": 0.0, "y": 1.0}


def test_rare_languages_are_learned_and_marks_are_no_letters(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAIN_WORDS", 60)
    rows = [(n, made_up("sch" if n % 40 == 0 else "ka", n), "rare" if n % 40 == 0 else "common") for n in range(400)]
    model = language_id.train_on(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.languages == ["common", "rare"]
    assert [r.lang_pred for r in language_id.predict(documents(spark, ["́̈", "12 ́"]), model).collect()] == ["und", "und"]
