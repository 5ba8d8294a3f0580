"""Reports without an exact statement, checked against brute-force results on the corpus tables."""

import math
import os

import duckdb

from docmill.plans import replies


def exact_quantile(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


def test_latency_quantiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = duckdb.sql(
        f"SELECT DISTINCT reply_id, backend, model, latency_ms FROM read_parquet('{root}/model_replies.parquet')"
    ).fetchall()
    groups = {}
    for _, backend, model, latency in rows:
        groups.setdefault((backend, model), []).append(latency)
    out = replies.reply_latency_quantiles(spark, root).collect()
    assert {(r.backend, r.model) for r in out} == set(groups)
    for r in out:
        values = groups[(r.backend, r.model)]
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = exact_quantile(values, max(q - 0.01, 0.0))
            hi = exact_quantile(values, min(q + 0.01, 1.0))
            assert got in values and lo <= got <= hi


def test_distinct_contexts_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = dict(
        duckdb.sql(
            f"SELECT backend, count(DISTINCT context) FROM read_parquet('{root}/model_replies.parquet') GROUP BY backend"
        ).fetchall()
    )
    rows = dict(
        duckdb.sql(f"SELECT backend, count(*) FROM read_parquet('{root}/model_replies.parquet') GROUP BY backend").fetchall()
    )
    for r in replies.distinct_context_estimate(spark, root).collect():
        assert abs(r.approx_contexts - exact[r.backend]) <= 0.05 * exact[r.backend]
        assert r.n_rows == rows[r.backend]


def test_qa_dataset_split_sizes_and_records(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    out = replies.build_qa_dataset(spark, root, out=os.path.join(scratch, "qa")).collect()
    n = len(out)
    held = (n + 4) // 5
    test = (held + 1) // 2
    sizes = {s: sum(1 for r in out if r.split == s) for s in ("train", "valid", "test")}
    assert sizes == {"train": n - held, "valid": held - test, "test": test}
    keys = [(r.version_id, r.line_no, r.pair_no) for r in out]
    assert len(set(keys)) == n
    again = {(r.version_id, r.line_no, r.pair_no): r.split for r in replies.build_qa_dataset(spark, root, out=os.path.join(scratch, "qa2")).collect()}
    assert again == {(r.version_id, r.line_no, r.pair_no): r.split for r in out}
    published = sorted(os.listdir(os.path.join(scratch, "qa", "dataset")))
    assert [p for p in published if p.startswith("split=")] == ["split=test", "split=train", "split=valid"]


def test_corpus_text_stats_match_brute_force(spark, data_dir):
    from docmill.plans import corpus

    root = os.path.join(data_dir, "sf0.001")
    rows = corpus.extract_corpus(spark, root).collect()
    want = {}
    for r in rows:
        text = r.text or ""
        lines = text.count("\n") + (1 if text and not text.endswith("\n") else 0)
        n, chars, nl = want.get((r.format, r.status), (0, 0, 0))
        want[(r.format, r.status)] = (n + 1, chars + len(text), nl + lines)
    got = {(r.format, r.status): (r.n_objects, r.n_chars, r.n_lines) for r in corpus.corpus_text_stats(spark, root).collect()}
    assert set(got) == set(want)
    assert got == want


def test_published_edited_dataset(spark, data_dir, scratch):
    from docmill.plans import datasets
    from docmill.sources.jsonl import load_edited_jsonl
    from docmill.sources.tables import read_table

    root = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch, "edited")
    published = datasets.publish_edited_dataset(spark, root, out=out).collect()
    loaded = load_edited_jsonl(read_table(spark, root, "qa_jsonl_lines")).where("status = 'ok'").collect()
    assert {(r.file_name, r.line_no) for r in published} == {(r.file_name, r.line_no) for r in loaded}
    qa = [r for r in published if r.layout == "qa"]
    n, held = len(qa), (len(qa) + 4) // 5
    test = (held + 1) // 2
    assert sum(r.split == "test" for r in qa) == test and sum(r.split == "valid" for r in qa) == held - test
    assert all(r.split == "train" for r in published if r.layout == "instruction")
    assert {p for p in os.listdir(out) if p.startswith("split=")} <= {"split=train", "split=valid", "split=test"}


def test_corpus_texts_agree_with_the_format_jobs(spark, data_dir):
    from docmill.plans import corpus, layout

    root = os.path.join(data_dir, "sf0.01")
    rows = corpus.extract_corpus(spark, root).where("status = 'ok'").collect()
    per_format = {
        "txt": {r.version_id: r.text for r in corpus.extract_text_files(spark, root).collect()},
        "csv": {r.version_id: r.markdown for r in layout.csv_markdown(spark, root).collect()},
        "xlsx": {r.version_id: r.markdown for r in layout.workbook_markdown(spark, root).collect()},
        "docx": {r.version_id: r.text for r in layout.assemble_docx_text(spark, root).collect()},
        "pptx": {r.version_id: r.text for r in layout.assemble_slide_text(spark, root).collect()},
        "hwp": {r.version_id: r.text for r in layout.assemble_hwp_text(spark, root).collect()},
        "pdf": {r.version_id: r.text for r in layout.assemble_pdf_text(spark, root).collect()},
    }
    assert rows
    for r in rows:
        assert r.text == per_format[r.format].get(r.version_id, ""), (r.format, r.object_key)


def test_pdf_scan_with_an_injected_decoder(spark):
    from docmill.sources.pdf import scan_pdf_elements

    def decoder(content):
        # A stand-in decoder, made up for the test: one line and one table per file.
        if content.startswith(b"bad"):
            raise ValueError("broken xref table")
        return [
            {"page_no": 0, "kind": "text", "seq": 0, "x0": 1.0, "top": 2.0, "x1": 3.0, "bottom": 4.0, "text": content.decode()},
            {"page_no": 0, "kind": "table", "seq": 0, "x0": 0.0, "top": 0.0, "x1": 9.0, "bottom": 9.0, "grid": [["k"], ["v"]]},
        ]

    listing = spark.createDataFrame(
        [(1, 1, "a.pdf", bytearray(b"hello")), (2, 2, "b.PDF", bytearray(b"bad")), (3, 3, "c.txt", bytearray(b"x"))],
        "version_id bigint, object_id bigint, object_key string, content binary",
    )
    rows = scan_pdf_elements(listing, decoder=decoder).collect()
    assert sorted((r.version_id, r.kind) for r in rows) == [(1, "table"), (1, "text"), (2, None)]
    assert [r.error for r in rows if r.version_id == 2][0].endswith("broken xref table")
    assert [r.grid for r in rows if r.kind == "table"] == [[["k"], ["v"]]]
