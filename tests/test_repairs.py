"""Cases taken from the jobs' descriptions, with rows written by hand."""

import datetime as dt
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from docmill.functions.replies import parse_objects
from docmill.operators.generation import call_tasks, retry_failed_calls
from docmill.plans import streams
from docmill.sources.jsonl import load_edited_jsonl
from docmill.sources.office import NS, _paragraph_text


def test_replies_and_edited_lines_with_a_tail_are_refused(spark):
    replies = ['{"q":"x"}', '{"q":"x"},{"q":"y"}', '{"q":"x"}],[{"q":"y"}', '{"q":"x"}] and {more}', ""]
    rows = spark.createDataFrame(list(enumerate(replies)), "n int, reply string")
    sizes = {r.n: r.size for r in rows.select("n", F.size(parse_objects(F.col("reply"))).alias("size")).collect()}
    assert sizes[0] == 1 and sizes[1] == 2 and sizes[4] == 0
    assert all(sizes[n] in (None, -1) for n in (2, 3))
    good = '{"question":"a","answer":"b"}'
    lines = spark.createDataFrame([("f", 0, good), ("f", 1, good + "] trailing words")], "file_name string, line_no int, raw string")
    assert {r.line_no: r.status for r in load_edited_jsonl(lines).collect()} == {0: "ok", 1: "quarantined"}


class Answers:
    """A stand-in model that counts on files how often it is asked."""

    def __init__(self, folder):
        self.folder = folder

    def complete(self, prompts):
        import uuid

        for _ in prompts:
            open(f"{self.folder}/{uuid.uuid4().hex}", "w").close()
        return [("{}", None) for _ in prompts]


def test_a_restarted_retry_asks_nothing_twice(spark, scratch):
    import os

    now = dt.datetime(2024, 1, 1)
    columns = "reply_id bigint, version_id bigint, line_no int, context string, backend string, model string, domain string, num_questions int, attempt int, requested_at timestamp_ntz, received_at timestamp_ntz, latency_ms bigint, reply string, error string"
    failed = spark.createDataFrame([(n, 1, n, "c", "local", "m", "d", 3, 1, now, now, 5, None, "down") for n in range(6)], columns)
    asked = f"{scratch}/asked"
    os.mkdir(asked)
    for _ in range(2):
        found = retry_failed_calls(spark, failed, lambda: Answers(asked), "local", "m", f"{scratch}/store")
    assert found.count() == 12 and len(os.listdir(asked)) == 6
    assert call_tasks(spark) > 1


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch):
    table = spark.read.parquet(f"{data_dir}/sf0.001/bucket_objects.parquet")
    table.repartition(3).write.parquet(f"{scratch}/root/bucket_objects.parquet")
    want = table.select("version_id").distinct().count()
    assert streams.listing_stream_ingest(spark, f"{data_dir}/sf0.001").count() == want
    assert streams.listing_stream_ingest(spark, f"{scratch}/root", f"{scratch}/state").count() == want
    more = table.limit(1).withColumn("version_id", F.lit(-5).cast("bigint"))
    more.write.mode("append").parquet(f"{scratch}/root/bucket_objects.parquet")
    assert streams.listing_stream_ingest(spark, f"{scratch}/root", f"{scratch}/state").count() == want + 1


def test_tab_stops_and_fallback_boxes_are_no_text():
    w = NS["w"]
    xml = f'<w:p xmlns:w="{w}"><w:pPr><w:tabs><w:tab/><w:tab/></w:tabs></w:pPr><w:r><w:t>Title</w:t><w:tab/></w:r><w:hyperlink><w:r><w:t>link</w:t></w:r></w:hyperlink></w:p>'
    assert _paragraph_text(ET.fromstring(xml)) == "Title\tlink"
