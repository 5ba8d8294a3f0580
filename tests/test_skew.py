"""A key holding a third of all rows: copies collapse map-side and results stay whole."""

import datetime as dt

from pyspark.sql import functions as F

from docmill.operators import catalog
from docmill.operators import replies as ops
from docmill.sources.listing import latest_versions, scan_objects

LISTING = (
    "version_id bigint, object_id bigint, bucket string, object_key string, size_bytes bigint, etag string, "
    "content_type string, modified_at timestamp_ntz, listed_at timestamp_ntz, content binary, fetch_error string"
)


def hot_listing(spark, copies=3000, others=3000):
    t = dt.datetime(2024, 1, 1)
    hot = [(1, 1, "b", "hot/a.txt", 2, "e1", None, t, t, b"hi", None)] * copies
    old = [(2, 1, "b", "hot/a.txt", 1, "e0", None, t - dt.timedelta(days=1), t, b"h", None)]
    rest = [(10 + i, 10 + i, "b", f"k/{i}.txt", 1, f"x{i}", None, t, t, b"x", None) for i in range(others)]
    return spark.createDataFrame(hot + old + rest, LISTING).repartition(8)


def test_hot_object_copies(spark):
    listing = hot_listing(spark)
    assert scan_objects(listing).count() == 3002
    current = {r.object_id: r.version_id for r in latest_versions(listing, ["object_key"]).collect()}
    assert current[1] == 1 and len(current) == 3001
    cat = {r.object_id: (r.version_id, r.n_versions) for r in catalog.upsert_object_catalog(listing).collect()}
    assert cat[1] == (1, 2)


def test_hot_reply_redeliveries(spark):
    t = dt.datetime(2024, 1, 1)
    hot = [(1, 7, 0, "c", "local", "m", 1, t, t, 10, '{"q":"x"}', None)] * 3000
    retries = [(2, 7, 0, "c", "local", "m", 2, t, t, 10, None, "boom"), (3, 7, 0, "c", "local", "m", 3, t, t, 10, '{"q":"y"}', None)]
    rest = [(100 + i, 8, i, "c", "local", "m", 1, t, t, 10, "", None) for i in range(3000)]
    schema = (
        "reply_id bigint, version_id bigint, line_no int, context string, backend string, model string, attempt int, "
        "requested_at timestamp_ntz, received_at timestamp_ntz, latency_ms bigint, reply string, error string"
    )
    replies = spark.createDataFrame(hot + retries + rest, schema).repartition(8)
    final = {(r.version_id, r.line_no): (r.reply_id, r.attempts) for r in ops.select_final_reply(replies).collect()}
    assert final[(7, 0)] == (3, 3) and len(final) == 3001
    assert ops.parse_responses(replies).where(F.col("version_id") == 7).count() == 2
