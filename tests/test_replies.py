import pytest
from pyspark.sql import functions as F

from docmill.functions import replies as R
from docmill.operators import replies as ops

# Replies below are made up for the tests.
PAIR_COUNTS = [
    ('```json\n{"QUESTION":"q1","ANSWER":"a1"},{"QUESTION":"q2","ANSWER":"a2"}\n```\n', 2),
    ('{"question":"q","answer":"a"}', 1),
    ("", 0),
    ('```\n{"q":"x"}\n```', None),
    ('{"q":"x"},', None),
    ("{'q':'x'}", None),
    ('[{"q":"x"}]', None),
    ('{"q":"x"},null', None),
    ('{"a": NaN}', None),
    ("Sure! Here you go", None),
    ('{"a":"b"}] junk [', None),
    ('{"a":"b"}]', None),
    ("  \n", 0),
]

FUZZY = [
    ('{"Q1":"x","A1":"y","Q2":"z","A2":"w"}', ("z", "w")),
    ('{"question":"x","rationale":"r","answer":"y"}', ("x", "y")),
    ('{"question":"x","answer":"y","rationale":"r"}', ("x", "r")),
    ('{"q":"1","Q":"2","q":"3"}', ("2", "")),
    ('{"qa":"x"}', ("x", "")),
    ('{"질문":"x"}', ("", "")),
    ('{"question":null,"answer":5}', (None, "5")),
]


def replies_df(spark, texts):
    rows = [(i, 100, i, "ctx", "local", "m", 1, t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows,
        "reply_id bigint, version_id bigint, line_no int, context string, backend string, model string, attempt int, reply string, error string",
    )


@pytest.mark.parametrize("reply,n", PAIR_COUNTS)
def test_pair_counts(spark, reply, n):
    df = spark.createDataFrame([(reply,)], "r string").select(R.parse_objects(F.col("r")).alias("o"))
    objects = df.first().o
    assert (None if objects is None else len(objects)) == n


@pytest.mark.parametrize("reply,expected", FUZZY)
def test_fuzzy_keys(spark, reply, expected):
    rows = ops.to_qa_records(ops.parse_responses(replies_df(spark, [reply]))).collect()
    assert [(r.question, r.answer) for r in rows] == [expected]
    assert rows[0].input == ""


def test_entries_keep_first_order_and_last_value(spark):
    rows = ops.parse_responses(replies_df(spark, ['{"b":"1","a":"2","b":"3","n":{"x":[1]}}'])).collect()
    assert [(e.key, e.value) for e in rows[0].entries] == [("b", "3"), ("a", "2"), ("n", '{"x":[1]}')]


def test_strict_layout_and_rejects(spark):
    df = replies_df(
        spark,
        ['{"question":"q","answer":"a"},{"QUESTION":"Q","ANSWER":"A"},{"Question":"x","ANSWER":"y"},{"question":"x","ANSWER":"y"}'],
    )
    pairs = ops.parse_responses(df)
    ok = ops.to_instruction_records(pairs).orderBy("pair_no").collect()
    assert [(r.pair_no, r.instruction, r.output) for r in ok] == [(0, "q", "a"), (1, "Q", "A")]
    bad = ops.instruction_layout_rejects(pairs).orderBy("pair_no").collect()
    assert [(r.pair_no, r.keys) for r in bad] == [(2, ["Question", "ANSWER"]), (3, ["question", "ANSWER"])]


def test_errors_one_row_per_reply(spark):
    rows = [
        (1, 7, 0, "c", "local", "m", 1, None, "timeout"),
        (1, 7, 0, "c", "local", "m", 1, None, "timeout"),
        (2, 7, 0, "c", "local", "m", 2, "not json", None),
        (3, 7, 1, "c", "local", "m", 1, "", None),
        (4, 7, 2, "c", "local", "m", 1, '{"q":"x"}', None),
    ]
    df = spark.createDataFrame(
        rows,
        "reply_id bigint, version_id bigint, line_no int, context string, backend string, model string, attempt int, reply string, error string",
    )
    errs = {r.reply_id: r.stage for r in ops.generation_errors(df).collect()}
    assert errs == {1: "call", 2: "parse"}


def test_final_reply_prefers_success_then_attempt(spark):
    rows = [
        (1, 7, 0, "local", 1, "x", None),
        (2, 7, 0, "local", 2, None, "boom"),
        (3, 7, 0, "local", 3, "y", None),
        (3, 7, 0, "local", 3, "y", None),
        (4, 7, 1, "local", 1, None, "boom"),
    ]
    df = spark.createDataFrame(rows, "reply_id bigint, version_id bigint, line_no int, backend string, attempt int, reply string, error string")
    df = df.withColumn("received_at", F.current_timestamp())
    out = ops.select_final_reply(df).collect()
    assert [(r.line_no, r.reply_id, r.attempts) for r in out] == [(0, 3, 3)]


def test_audit_pair_text_keeps_types_and_last_values(spark):
    import json

    df = replies_df(spark, ['```json\n{"q":"x","n":1.5,"q":"y"},{"a":{"b":[1,2]}}\n```'])
    rows = sorted(ops.generation_audit(df).collect(), key=lambda r: r.pair_no)
    first = json.loads(rows[0].pair)
    assert list(first.items()) == [("q", "y"), ("n", 1.5)]
    assert json.loads(rows[1].pair) == {"a": {"b": [1, 2]}}
