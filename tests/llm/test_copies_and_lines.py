"""Exact and line deduplication against plain Python."""

from collections import defaultdict

from docmill.llm import exact_dedup, line_dedup
from docmill.llm.exact_dedup import LOWER, UPPER
from tests.llm.rows import documents, odd_texts, prose

FOLD = str.maketrans(UPPER, LOWER)


def test_copies_of_one_text_in_a_third_of_the_rows(spark):
    texts = odd_texts() + ["Hot copy"] * 40 + [prose(n, 5) for n in range(60)] + ["É", "é"]
    groups = defaultdict(list)
    for n, text in enumerate(texts):
        groups[(text or "").translate(FOLD)].append(n)
    want = {n: (max(g), len(g), n == max(g)) for g in groups.values() for n in g}
    found = exact_dedup.find_copies(documents(spark, texts), capacity=8).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == want
    assert len(found) == len(texts)


def test_copies_without_ids_and_in_an_empty_table(spark):
    rows = spark.createDataFrame([(None, "a"), (1, "a"), (None, "b"), (2, "c"), (2, "c")], "doc_id bigint, text string")
    found = exact_dedup.find_copies(rows).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [(0, 0, 1, True), (0, 1, 2, False), (1, 1, 2, True), (2, 2, 2, True), (2, 2, 2, True)]
    assert exact_dedup.find_copies(rows.where("doc_id = 9")).count() == 0


def test_only_overfull_buckets_split(spark):
    # One bucket would hold 12 of 10; its left half is full, its right half holds two.
    keys = [n << 3 for n in range(9)] + [1 << 61, 1 << 62, 3 << 61] + [-(1 << 63), -1]
    depth, buckets = exact_dedup.directory(spark.createDataFrame([(k,) for k in keys], "key bigint"), 10)
    found = {r.prefix: r.bucket for r in buckets.collect()}
    size = 2**depth
    assert found == {0: 0, size // 8: 0, size // 4: size // 4, 3 * size // 8: size // 4, size // 2: size // 2, size - 1: size // 2}


def test_an_index_without_texts_has_an_empty_directory(spark):
    depth, buckets = exact_dedup.directory(spark.createDataFrame([], "key bigint"), 10)
    assert (depth, buckets.count()) == (0, 0)


def cleaned(texts, min_chars=20, min_docs=3):
    holders = defaultdict(set)

    def key(line):
        return line.strip(line_dedup.WHITE_SPACE).translate(FOLD)

    for n, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(n)
    out = {}
    for n, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or max(holders[key(x)]) == n]
        out[n] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_lines_in_many_documents_stay_in_the_last(spark):
    common, rare = "This line stands in very many documents.", "This line stands in only two of them."
    texts = odd_texts() + [f"{common}\nown {n} {prose(n, 4)}\n  {common.upper()}\t" for n in range(40)] + [rare, rare + "\nshort", "short\nshort", common]
    found = line_dedup.drop_repeated_lines(documents(spark, texts))
    assert found.columns == ["doc_id", "text", "size", "key", "id", "n_tokens", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == cleaned(texts)


def test_lines_of_rows_without_or_with_repeated_ids(spark):
    line = "A line of more than twenty letters."
    rows = spark.createDataFrame([(1, line), (1, "x\n" + line), (2, line), (3, line), (None, line)], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.text) for r in line_dedup.drop_repeated_lines(rows).collect())
    assert found == [(0, line), (1, ""), (1, "x"), (2, ""), (3, line)]
    assert line_dedup.drop_repeated_lines(rows.where("doc_id = 9")).count() == 0
