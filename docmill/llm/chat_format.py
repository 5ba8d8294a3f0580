"""Chat conversations as training text, with a mask of what to learn from.

Turns of a conversation are collected as structs, sorted, and merged while the role stays
the same; the text is put together by column expressions alone::

    <|im_start|>user
    Hello.<|im_sep|>Are you there?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

``<|im_sep|>`` parts turns of one role that follow each other.  Every ``<|`` of a turn's own
text gets a backslash (``<\\|``), and one that has backslashes already gets one more, so texts
can't end a turn or begin one, and reading takes exactly that backslash away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

_NO_TURN = "struct<role:string,texts:array<string>>"
_NO_SPAN = "array<struct<start:bigint,end:bigint>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def role_line(role: Column) -> Column:
    """A role on one line: its line ends are written as backslash and ``n``."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def role_of(line: Column) -> Column:
    # A backslash of the role is doubled, so it never forms a line end with an n after it.
    parts = F.split(unescaped(line), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def merged(turns: Column) -> Column:
    """Runs of turns (role, text) with the same role, as one struct of role and texts each."""

    def add(runs: Column, turn: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        begun = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        before = F.slice(runs, F.lit(1), F.greatest(F.size(runs) - 1, F.lit(0)))
        return F.when(last["role"] == turn["role"], F.concat(before, F.array(longer))).otherwise(F.concat(runs, F.array(begun)))

    return F.aggregate(turns, F.array().cast(f"array<{_NO_TURN}>"), add)


def format_chats(turns: DataFrame, learn_from: str = "assistant", id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col``, ``text`` and ``loss_spans``.

    ``loss_spans`` lists where the texts of ``learn_from`` stand in ``text``, in characters from
    0, the end excluded; headers and marks are never part of them.  Turns are sorted by
    ``turn_col``, NULL first, then by role and text, and repeated rows are kept as repeated turns.  NULL roles
    and texts count as empty.  Rows without an id form one conversation.  A conversation
    is one row of the result, so all its turns have to fit into one task.
    """
    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    talks = turns.select(F.col(id_col).alias("id"), row.alias("row")).groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    runs = talks.select("id", F.explode(F.array(merged(F.col("turns")))).alias("runs"))

    def pieces(run: Column) -> Column:
        """Text pieces of a run, and whether each is learned from."""
        learned = run["role"] == learn_from
        texts = F.transform(run["texts"], lambda text, n: F.array(F.struct(F.when(n > 0, SEPARATOR).otherwise("").alias("text"), F.lit(False).alias("learned")), F.struct(escaped(text).alias("text"), learned.alias("learned"))))
        head = F.struct(F.concat(F.lit(START), role_line(run["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("learned"))
        return F.concat(F.array(head), F.flatten(texts), F.array(F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("learned"))))

    def place(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece["text"])
        span = F.array(F.struct(state["at"].alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    cut = runs.select("id", F.explode(F.array(F.flatten(F.transform("runs", pieces)))).alias("pieces"))
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_NO_SPAN).alias("spans"))
    return cut.select(F.col("id").alias(id_col), F.array_join("pieces.text", "").alias("text"), F.aggregate("pieces", none, place)["spans"].alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before merging."""
    blocks = F.split(text, r"<\|im_start\|>")

    def turns(block: Column) -> Column:
        body = F.regexp_extract(block, r"^[^\n]*\n([\s\S]*)<\|im_end\|>\n$", 1)
        role = role_of(F.substring_index(block, "\n", 1))
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turns))


def learned_texts(text: Column, spans: Column) -> Column:
    """What stands under the mask, without the added backslashes."""
    return F.transform(spans, lambda s: unescaped(F.substr(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
