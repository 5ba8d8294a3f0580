"""Model calls: one call per prompt however often the stored replies are read."""

import os
import uuid

from pyspark.sql import functions as F

from docmill.operators import generation
from docmill.operators import replies as ops


def test_one_call_per_prompt(spark, scratch):
    calls_dir = os.path.join(scratch, "calls")
    os.makedirs(calls_dir)

    class RecordingChat:
        # A stand-in model, made up for the test: it records each call as a file.
        def complete(self, prompts):
            out = []
            for prompt in prompts:
                with open(os.path.join(calls_dir, uuid.uuid4().hex), "w", encoding="utf-8") as fh:
                    fh.write(prompt)
                if "fail" in prompt:
                    out.append((None, "model unavailable"))
                else:
                    out.append(('{"question": "q", "answer": "a"}', None))
            return out

    prompts = spark.createDataFrame(
        [(1, i, f"line {i}" + (" fail" if i % 4 == 0 else ""), "d", 3, f"prompt for line {i}" + (" fail" if i % 4 == 0 else "")) for i in range(20)],
        "version_id bigint, line_no int, context string, domain string, num_questions int, prompt string",
    )
    path = os.path.join(scratch, "replies")
    generation.generate_replies(prompts, RecordingChat, "local", "m", partitions=3).write.parquet(path)
    stored = spark.read.parquet(path)
    assert stored.count() == 20
    assert ops.parse_responses(stored).count() == 15
    assert ops.generation_errors(stored).count() == 5
    assert stored.select("reply_id").distinct().count() == 20
    assert len(os.listdir(calls_dir)) == 20

    retried = generation.retry_failed_calls(spark, stored, RecordingChat, "local", "m", os.path.join(scratch, "retry"), max_attempts=3)
    per_line = {r.line_no: r.n for r in retried.groupBy("line_no").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(per_line[i] == (3 if i % 4 == 0 else 1) for i in range(20))
    assert len(os.listdir(calls_dir)) == 20 + 5 * 2


def test_embeddings_keep_vectors_and_errors(spark, scratch):
    class HalfBroken:
        # A stand-in embedding model, made up for the test.
        def embed(self, texts):
            return [(None, "too long") if len(t) > 5 else ([float(len(t)), 0.5], None) for t in texts]

    lines = spark.createDataFrame([(1, 0, "ab\n"), (1, 1, "abcdefgh\n")], "version_id bigint, line_no int, line string")
    rows = {r.line_no: r for r in generation.embed_lines(lines, HalfBroken, f"{scratch}/calls").collect()}
    assert rows[0].embedding == [3.0, 0.5] and rows[0].error is None and rows[0].elapsed_s >= 0
    assert rows[1].embedding is None and rows[1].error == "too long"


def test_equal_lines_are_embedded_once_and_requests_are_shared(spark, scratch):
    class Counting:
        # A stand-in embedding model, made up for the test: tells how many texts came with each one.
        def embed(self, texts):
            if "bad\n" in texts and len(texts) > 1:
                raise OSError("request refused")
            return [(None, "refused") if t == "bad\n" else ([float(len(t)), float(len(texts))], None) for t in texts]

    class Silent:
        def embed(self, texts):
            raise AssertionError("nothing is left to ask")

    texts = ["same\n"] * 50 + [f"line {n:03}\n" for n in range(30)] + [None]
    lines = spark.createDataFrame([(1, n, t, "x") for n, t in enumerate(texts)], "version_id bigint, line_no int, line string, error string")
    found = {r.line_no: r for r in generation.embed_lines(lines, Counting, f"{scratch}/calls", partitions=1).collect()}
    assert len(found) == 81
    assert all(found[n].embedding == [5.0, 31.0] for n in range(50)) and all(found[n].embedding == [9.0, 31.0] for n in range(50, 80))
    assert found[80].embedding is None
    again = generation.embed_lines(lines, Silent, f"{scratch}/calls").where("embedding IS NOT NULL")
    assert again.count() == 80

    refused = spark.createDataFrame([(1, 0, "bad\n"), (1, 1, "good\n")], "version_id bigint, line_no int, line string")
    alone = {r.line_no: (r.embedding, r.error) for r in generation.embed_lines(refused, Counting, f"{scratch}/others", partitions=1).collect()}
    assert alone == {0: (None, "refused"), 1: ([5.0, 1.0], None)}


def test_concurrent_calls_keep_rows_aligned(spark):
    import time as _time

    class SlowEcho:
        # A stand-in model, made up for the test: replies with the prompt's number.
        def complete(self, prompts):
            _time.sleep(0.01)
            return [('{"question": "%s", "answer": "a"}' % p.split()[-1], None) for p in prompts]

    prompts = spark.createDataFrame(
        [(1, i, "c", "d", 3, f"prompt {i}") for i in range(40)],
        "version_id bigint, line_no int, context string, domain string, num_questions int, prompt string",
    )
    out = generation.generate_replies(prompts, SlowEcho, "local", "m", partitions=2, concurrency=8).collect()
    assert len(out) == 40
    assert all(f'"question": "{r.line_no}"' in r.reply for r in out)
