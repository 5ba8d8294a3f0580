"""Similarity join against all pairs."""

from docmill.llm import ngram_join
from tests.llm.rows import documents, odd_texts, prose


def brute_force(texts, threshold=0.8, n=5):
    words = {i: tuple((t or "").lower().split()) for i, t in enumerate(texts)}
    first = {}
    text_id = {i: first.setdefault(w, i) if w else i for i, w in words.items()}
    grams = {i: {w[k : k + n] for k in range(max(1, len(w) - n + 1))} for w, i in first.items() if w}
    links = {i: {j for j in grams if j != i and len(grams[i] & grams[j]) >= threshold * len(grams[i] | grams[j])} for i in grams}
    classes = {i: i for i in words}
    for _ in grams:
        for i, near in links.items():
            classes[i] = min([classes[i], *(classes[j] for j in near)])
    return {i: (t, classes[t], len(links.get(t, ()))) for i, t in text_id.items()}


def changed(text, places):
    words = text.split()
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


def test_links_and_classes_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SIDE", 8)  # so that the large group is cut into squares
    base = prose(3, 120)
    group = [changed(base, [n]) for n in range(0, 120, 4)]  # each differs from every other by two words
    chain = [changed(prose(4, 100), range(0, 12 * n, 12)) for n in range(4)]
    texts = odd_texts() + group + [base] * 15 + chain + [prose(n, 60) for n in range(10, 40)]
    found = ngram_join.join_similar(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text_id, r.class_id, r.n_links) for r in found} == brute_force(texts)


def test_copies_meet_through_an_original_with_the_largest_id(spark):
    base = prose(5, 104)
    copies = [changed(base, [4 * n + 6, 4 * n + 12]) for n in range(0, 22, 2)]
    texts = [*copies, base]
    want = brute_force(texts)
    assert min(links for _, _, links in want.values()) < len(copies) == want[len(copies)][2]
    found = ngram_join.join_similar(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text_id, r.class_id, r.n_links) for r in found} == want


def test_empty_table_and_missing_ids(spark):
    rows = spark.createDataFrame([(None, "a b c"), (5, "a b c")], "doc_id bigint, text string")
    assert [tuple(r) for r in ngram_join.join_similar(rows).collect()] == [(5, 5, 5, 0)]
    assert ngram_join.join_similar(rows.where("doc_id = 9")).count() == 0


def test_prefix_shortens_until_recall_is_met():
    depth = ngram_join.prefix_length(0.8)
    assert 1 - (1 - 0.8**depth) ** ngram_join.TREES >= ngram_join.RECALL > 1 - (1 - 0.8 ** (depth + 1)) ** ngram_join.TREES
