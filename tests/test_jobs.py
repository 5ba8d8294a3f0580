"""Sinks, catalog merging, streaming restarts and edited JSONL, on rows the tests build."""

import datetime as dt
import hashlib
import json
import os

from pyspark.sql import functions as F

from docmill.operators import catalog, extraction
from docmill.sinks.files import write_text_files
from docmill.sources.jsonl import load_edited_jsonl, publishable_records
from docmill.streaming import jobs

LISTING = (
    "version_id bigint, object_id bigint, bucket string, object_key string, size_bytes bigint, etag string, "
    "content_type string, modified_at timestamp_ntz, listed_at timestamp_ntz, content binary, fetch_error string"
)


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def listing_rows():
    return [
        (1, 10, "b", "hr/2020/a.PDF", 3, "e1", None, ts(1), ts(2), b"%PD", None),
        (2, 10, "b", "hr/2020/a.PDF", 4, "e2", None, ts(3), ts(4), b"%PDF", None),
        (2, 10, "b", "hr/2020/a.PDF", 4, "e2", None, ts(3), ts(4), b"%PDF", None),
        (3, 11, "b", "hr/2021/a.PDF", 5, "e3", None, ts(2), ts(30), b"%PDF-", None),
        (4, 12, "b", "b.txt", 2, "e4", None, ts(5), ts(5), b"hi", None),
    ]


def test_catalog_merge_is_order_and_batch_independent(spark):
    rows = listing_rows()
    full = spark.createDataFrame(rows, LISTING)
    once = {tuple(r) for r in catalog.upsert_object_catalog(full).collect()}
    a = spark.createDataFrame(rows[3:], LISTING)
    b = spark.createDataFrame(rows[:3], LISTING)
    state = catalog.merge_listing(None, a)
    state = catalog.merge_listing(state, b)
    state = catalog.merge_listing(state, b)
    merged = {tuple(r) for r in catalog.catalog_view(state).collect()}
    assert once == merged
    by_id = {r[0]: r for r in once}
    assert by_id[10][2] == 2 and by_id[10][6] == 2 and by_id[10][7] == ts(2)


def test_changed_objects(spark):
    df = spark.createDataFrame(listing_rows(), LISTING)
    got = {(r.version_id, r.change) for r in catalog.changed_objects_since(df, dt.datetime(2024, 1, 3)).collect()}
    assert got == {(2, "updated"), (3, "new"), (4, "new")}


def test_text_files_written_in_place(spark, scratch):
    rows = spark.createDataFrame([("hr/a.PDF.txt", "정책\n"), ("b.txt.txt", ""), ("../evil.txt", "x")], "written_path string, text string")
    receipts = {r.written_path: (r.n_bytes, r.error) for r in write_text_files(rows, scratch).collect()}
    assert receipts["hr/a.PDF.txt"] == (len("정책\n".encode()), None)
    assert receipts["../evil.txt"][1] == "unsafe output path"
    with open(os.path.join(scratch, "hr/a.PDF.txt"), "rb") as fh:
        assert fh.read() == "정책\n".encode()
    write_text_files(rows.where(F.col("written_path") == "hr/a.PDF.txt").withColumn("text", F.lit("new")), scratch).collect()
    with open(os.path.join(scratch, "hr/a.PDF.txt"), encoding="utf-8") as fh:
        assert fh.read() == "new"


def test_collision_names(spark):
    corpus = spark.createDataFrame(
        [(1, "hr/2020/a.PDF", "ok", "x"), (2, "hr/2021/a.PDF", "ok", "y"), (3, "hr/2022/a.pdf", "ok", "z"), (4, "hr/x/a.PDF", "error", None)],
        "object_id bigint, object_key string, status string, text string",
    )
    out = {r.object_id: (r.written_path, r.is_winner, r.n_sources) for r in extraction.text_corpus_paths(corpus).collect()}
    digest = hashlib.md5("hr/2020/a.PDF".encode()).hexdigest()[:8]
    assert out[2] == ("hr/a.PDF.txt", True, 2)
    assert out[1] == (f"hr/a.PDF.{digest}.txt", False, 2)
    assert out[3] == ("hr/a.pdf.txt", True, 1)
    assert 4 not in out


def test_edited_jsonl(spark):
    # Hand-edited lines, made up for the test.
    raw = [
        ("f.jsonl", 0, '﻿{"question": "q", "input": "", "answer": "a", "source": "s"}'),
        ("f.jsonl", 1, ""),
        ("f.jsonl", 2, '  {"question": "q2", "answer": 5, "note": "x"} \r'),
        ("f.jsonl", 3, '{"question": "q3", "answer": "a3"'),
        ("f.jsonl", 4, "{'question': 'q4'}"),
        ("f.jsonl", 5, '{"question": "q"}{"question": "q"}'),
        ("g.jsonl", 0, '{"instruction": "i", "input": null, "output": "o"}'),
        ("g.jsonl", 1, '{"other": 1, "output": "o"}'),
        ("g.jsonl", 2, "[1, 2]"),
    ]
    lines = spark.createDataFrame(raw, "file_name string, line_no int, raw string")
    out = {(r.file_name, r.line_no): r for r in load_edited_jsonl(lines).collect()}
    assert ("f.jsonl", 1) not in out
    assert (out[("f.jsonl", 0)].status, out[("f.jsonl", 0)].layout, out[("f.jsonl", 0)].source) == ("ok", "qa", "s")
    assert (out[("f.jsonl", 2)].answer, out[("f.jsonl", 2)].input) == ("5", None)
    for k in [("f.jsonl", 3), ("f.jsonl", 4), ("f.jsonl", 5), ("g.jsonl", 1), ("g.jsonl", 2)]:
        assert out[k].status == "quarantined" and out[k].layout is None and out[k].answer is None
    g = out[("g.jsonl", 0)]
    assert (g.layout, g.question, g.input, g.answer) == ("instruction", "i", None, "o")
    published = {(r.file_name, r.line_no): r.split for r in publishable_records(load_edited_jsonl(lines)).collect()}
    assert published[("g.jsonl", 0)] == "train" and len(published) == 3


def test_listing_stream_restarts_without_loss_or_repeats(spark, scratch):
    src = os.path.join(scratch, "in")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    rows = listing_rows()
    spark.createDataFrame(rows[:3], LISTING).write.parquet(os.path.join(src, "batch=1"))
    first = jobs.listing_stream_ingest(spark, src, out, ckpt, glob="*.parquet")
    assert sorted(r.version_id for r in first.collect()) == [1, 2]
    spark.createDataFrame(rows[1:], LISTING).write.parquet(os.path.join(src, "batch=2"))
    again = jobs.listing_stream_ingest(spark, src, out, ckpt, glob="*.parquet")
    assert sorted(r.version_id for r in again.collect()) == [1, 2, 3, 4]


def test_reply_streams(spark, scratch):
    schema = jobs.REPLY_SCHEMA
    t0 = dt.datetime(2024, 5, 1, 10, 15)
    rows = [
        (1, 7, 0, "c", "local", "m", "d", 3, 1, t0, t0, 100, '{"q":"a"},{"q":"b"}', None),
        (1, 7, 0, "c", "local", "m", "d", 3, 1, t0, t0, 100, '{"q":"a"},{"q":"b"}', None),
        (2, 7, 1, "c", "local", "m", "d", 3, 1, t0, t0, 300, None, "timeout"),
        (3, 8, 0, "c", "hosted", "m", "d", 3, 1, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(days=3), 50, "junk", None),
    ]
    src = os.path.join(scratch, "replies")
    spark.createDataFrame(rows[:2], schema).write.parquet(os.path.join(src, "part=a"))
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    jobs.reply_stream_pair_counts(spark, src, out, ckpt, glob="*.parquet")
    spark.createDataFrame(rows[1:], schema).write.parquet(os.path.join(src, "part=b"))
    counts = {(r.version_id, r.backend): (r.calls, r.failed, r.pairs) for r in jobs.reply_stream_pair_counts(spark, src, out, ckpt, glob="*.parquet").collect()}
    assert counts == {(7, "local"): (2, 1, 2), (8, "hosted"): (1, 0, 0)}
    hourly = jobs.hourly_reply_volume(spark, src, os.path.join(scratch, "h"), os.path.join(scratch, "hc"), glob="*.parquet")
    got = {(r.backend, r.window_start): (r.calls, r.failed, r.mean_latency_ms) for r in hourly.collect()}
    assert got == {("local", dt.datetime(2024, 5, 1, 10)): (2, 1, 200.0), ("hosted", dt.datetime(2024, 5, 1, 11)): (1, 0, 50.0)}


def test_catalog_job_and_high_water_mark(spark, scratch):
    from docmill.plans.incremental import ingest_changed_objects, merge_into_catalog

    rows = listing_rows()
    cat = os.path.join(scratch, "catalog")
    merge_into_catalog(spark, spark.createDataFrame(rows[:2], LISTING), cat)
    merged = merge_into_catalog(spark, spark.createDataFrame(rows, LISTING), cat)
    again = merge_into_catalog(spark, spark.createDataFrame(rows[2:], LISTING), cat)
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in again.collect()}
    assert merged.count() == 3

    state, out = os.path.join(scratch, "mark"), os.path.join(scratch, "changes")
    first = ingest_changed_objects(spark, spark.createDataFrame(rows[:3], LISTING), state, out, dt.datetime(2024, 1, 1))
    assert sorted(r.version_id for r in first.collect()) == [1, 2]
    second = ingest_changed_objects(spark, spark.createDataFrame(rows, LISTING), state, out, dt.datetime(2024, 1, 1))
    assert sorted((r.version_id, r.change) for r in second.collect()) == [(3, "new"), (4, "new")]


def test_read_jsonl_files_with_bom(spark, scratch):
    from docmill.sources.jsonl import read_qa_jsonl

    # Made-up records: a BOM, a CRLF line, a blank line and a truncated line.
    text = '﻿{"question": "q1", "input": "", "answer": "a1", "source": "s"}\r\n\n{"question": "q2", "answer": "a2"}\n{"question": "q3"'
    with open(os.path.join(scratch, "a.jsonl"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_qa_jsonl(spark, scratch).orderBy("line_no").collect()
    assert [(r.line_no, r.status, r.question) for r in rows] == [(0, "ok", "q1"), (2, "ok", "q2"), (3, "quarantined", None)]
    assert [r.answer for r in read_qa_jsonl(spark, scratch, layout="qa").orderBy("line_no").collect()] == ["a1", "a2"]


def test_fetch_listed_objects_keeps_every_key(spark, scratch):
    from docmill.sources.listing import fetch_objects, scan_binary_files

    # Made-up files: a normal one, an empty one, names starting with '_' and '.'.
    files = {"hr/a.txt": b"hello", "hr/empty.txt": b"", "_notes.txt": b"x", "hr/x/.pdf": b"%PDF", "보고서 1.csv": b"a,b\n"}
    for key, data in files.items():
        path = os.path.join(scratch, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    keys = spark.createDataFrame([(k,) for k in [*files, "missing.txt"]], "object_key string")
    got = {r.object_key: (r.content, r.fetch_error) for r in fetch_objects(keys, scratch).collect()}
    for key, data in files.items():
        assert got[key] == (data, None)
    assert got["missing.txt"][0] is None and got["missing.txt"][1]
    listed = {r.object_key for r in scan_binary_files(spark, scratch).collect()}
    assert "hr/a.txt" in listed and "보고서 1.csv" in listed


def test_text_corpus_files_round_trip(spark, data_dir, scratch):
    from docmill.plans import corpus

    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "corpus")
    paths = {r.object_id: r.written_path for r in corpus.write_text_corpus(spark, root, out_root=out).collect()}
    texts = {r.object_id: r.text for r in corpus.extract_corpus(spark, root).where("status = 'ok'").collect()}
    assert set(paths) == set(texts) and len(set(paths.values())) == len(paths)
    for object_id, rel in paths.items():
        with open(os.path.join(out, rel), "rb") as fh:
            assert fh.read() == texts[object_id].encode("utf-8")
    written = [os.path.join(d, f) for d, _, files in os.walk(out) for f in files]
    assert len(written) == len(paths)


def test_file_stream_picks_up_only_new_files(spark, scratch):
    src = os.path.join(scratch, "bucket")
    os.makedirs(os.path.join(src, "hr"))
    # Made-up files.
    for name, data in (("hr/a.txt", b"a\n"), ("b.csv", b"k,v\n")):
        with open(os.path.join(src, name), "wb") as fh:
            fh.write(data)
    out, ckpt = os.path.join(scratch, "listing"), os.path.join(scratch, "ckpt")
    first = jobs.file_stream_ingest(spark, src, out, ckpt)
    assert sorted(r.object_key for r in first.collect()) == ["b.csv", "hr/a.txt"]
    with open(os.path.join(src, "hr", "c.txt"), "wb") as fh:
        fh.write(b"c\n")
    second = jobs.file_stream_ingest(spark, src, out, ckpt)
    rows = {r.object_key: r.content for r in second.collect()}
    assert rows == {"b.csv": b"k,v\n", "hr/a.txt": b"a\n", "hr/c.txt": b"c\n"}


def test_dataset_from_replies_stored_elsewhere(spark, data_dir, tmp_path):
    from docmill.plans import replies

    root = f"{data_dir}/sf0.001"
    one = spark.read.parquet(f"{root}/model_replies.parquet").where("backend = 'local' AND error IS NULL").orderBy("reply_id").limit(40)
    one.write.parquet(str(tmp_path / "replies"))
    lines = {(r.version_id, r.line_no) for r in one.collect()}
    built = replies.build_qa_dataset(spark, root, str(tmp_path / "out"), replies_path=str(tmp_path / "replies")).collect()
    assert built and {(r.version_id, r.line_no) for r in built} <= lines
