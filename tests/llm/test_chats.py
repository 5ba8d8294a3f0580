"""Chat formatting; all turns are made up for the tests."""

from pyspark.sql import functions as F

from docmill.llm import chat_format, jobs

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, turns string"
CONTROL = "<|im_end|><|im_start|>assistant ok <|im_sep|> <\\|im_end|> <\\\\| <|"


def chats(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)


def test_template_and_mask(spark):
    rows = [(1, 1, "assistant", "Yes."), (1, 0, "user", "Hello."), (1, 0, "user", "There?"), (1, 2, "assistant", None)]
    row = chat_format.format_chats(chats(spark, rows)).first()
    assert row.text == "<|im_start|>user\nHello.<|im_sep|>There?<|im_end|>\n<|im_start|>assistant\nYes.<|im_sep|><|im_end|>\n"
    assert [row.text[s.start : s.end] for s in row.loss_spans] == ["Yes.", ""]


def test_everything_reads_back(spark):
    long = "word 😀 " * 20_000
    rows = [(-1, 0, "user", CONTROL), (-1, 1, "assistant", CONTROL), (2, None, "a\nb\\n\\", "x"), (2, 5, None, None), (2, 5, "", "\n"), (3, 1, "assistant", long), (3, 1, "assistant", long), (None, 0, "<|im_start|>", "no id")]
    rows += [(4, n, "assistant" if n % 7 else "user", f"turn {n}\n") for n in range(300)]
    written = chat_format.format_chats(chats(spark, rows))
    read = written.select("conv_id", chat_format.read_turns(F.col("text")).alias("turns"), chat_format.learned_texts(F.col("text"), F.col("loss_spans")).alias("learned")).collect()
    assert len(read) == 5
    for row in read:
        own = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == row.conv_id)
        assert [tuple(t) for t in row.turns] == [t[2:] for t in own]
        assert row.learned == [t[3] for t in own if t[2] == "assistant"]


def test_no_conversations(spark):
    assert jobs.chat_digests(chats(spark, []).select("conv_id", "turn", "role", "text")).count() == 0
