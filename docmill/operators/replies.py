"""Recorded chat-model replies: final reply choice, parsing, records, logs.

Replies are read once from the replies table; every dataset, audit and error
table is derived from it, so no model is called twice for one line.  Calls
are delivered at least once, so every step counts a ``reply_id`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmill.functions import replies as R

REPLY_COLUMNS = (
    "reply_id",
    "version_id",
    "line_no",
    "context",
    "backend",
    "model",
    "attempt",
    "requested_at",
    "received_at",
    "latency_ms",
    "reply",
    "error",
)


def distinct_replies(replies: DataFrame, columns=REPLY_COLUMNS) -> DataFrame:
    """One row per reply_id; redelivered rows are identical copies."""
    cols = [c for c in dict.fromkeys(["reply_id", *columns]) if c in replies.columns]
    return replies.select(*cols).dropDuplicates(["reply_id"])


def with_parsed(replies: DataFrame) -> DataFrame:
    """Add ``_body`` (the unfenced reply), ``objects`` (parsed array or NULL) and ``parse_ok``.

    The body is its own projection so the trimming regexes run once per reply.
    """
    staged = replies.withColumn("_body", R.unfence(F.col("reply"))).withColumn(
        "_json", F.when(F.col("error").isNull(), R.parse_json_array(F.col("_body")))
    )
    objects = R.accept_objects(F.col("_body"), F.col("_json"))
    return (
        staged.withColumn("objects", objects)
        .drop("_json")
        .withColumn("parse_ok", F.col("error").isNull() & F.col("objects").isNotNull())
    )


def parse_responses(replies: DataFrame) -> DataFrame:
    """One row per returned object: pair_no and ordered, de-duplicated entries."""
    # Copies of a reply are identical, so filtering before de-duplication is safe
    # and keeps failed calls out of the shuffle.
    parsed = with_parsed(distinct_replies(replies.where(F.col("error").isNull())))
    cols = [c for c in ("reply_id", "version_id", "line_no", "backend", "context") if c in parsed.columns]
    exploded = parsed.select(*cols, F.posexplode("objects").alias("pair_no", "_obj"))
    staged = exploded.withColumn("_raw", F.map_entries("_obj"))
    return staged.select(
        *cols, F.col("pair_no").cast("int").alias("pair_no"), R.dedupe_entries(F.col("_raw")).alias("entries")
    )


def to_qa_records(pairs: DataFrame) -> DataFrame:
    """Fuzzy key rule: a key containing 'q' sets question, else one containing 'a' sets answer."""
    e = F.col("entries")
    keep = [c for c in pairs.columns if c != "entries"]
    return pairs.select(
        *keep,
        R.fuzzy_question(e).alias("question"),
        F.lit("").alias("input"),
        R.fuzzy_answer(e).alias("answer"),
    )


def to_instruction_records(pairs: DataFrame) -> DataFrame:
    """Strict key rule: question/answer, else QUESTION/ANSWER; other objects are dropped."""
    e = F.col("entries")
    keep = [c for c in pairs.columns if c != "entries"]
    return pairs.where(R.strict_layout_ok(e)).select(
        *keep,
        R.strict_instruction(e).alias("instruction"),
        F.lit("").alias("input"),
        R.strict_output(e).alias("output"),
    )


def instruction_layout_rejects(pairs: DataFrame) -> DataFrame:
    """Objects the strict layout cannot use, with their keys, instead of a crash."""
    e = F.col("entries")
    keep = [c for c in pairs.columns if c != "entries"]
    return pairs.where(~R.strict_layout_ok(e)).select(*keep, R.entry_keys(e).alias("keys"))


def select_final_reply(replies: DataFrame, by=("version_id", "line_no", "backend")) -> DataFrame:
    """The reply each (line, backend) uses: no error, greatest attempt, then reply_id.

    ``max_by`` and ``count(distinct)`` are indifferent to redelivered copies,
    so no separate de-duplication shuffle is needed.
    """
    ok = F.col("error").isNull()
    chosen = F.max_by(
        F.struct("reply_id", "attempt", "reply", "received_at", *[c for c in ("context",) if c in replies.columns]),
        F.when(ok, F.struct("attempt", "reply_id")),
    )
    return (
        replies.groupBy(*by)
        .agg(chosen.alias("c"), F.countDistinct("reply_id").alias("attempts"))
        .where(F.col("c").isNotNull())
        .select(*by, "c.reply_id", "c.attempt", "attempts", "c.reply", "c.received_at", *[F.col("c.context")] if "context" in replies.columns else [])
    )


def final_replies(replies: DataFrame, backend: str, max_line_no: int | None = None) -> DataFrame:
    """Final reply per (version_id, line_no) of one backend, optionally within the first lines."""
    rows = replies.where(F.col("backend") == backend)
    if max_line_no is not None:
        rows = rows.where(F.col("line_no") < max_line_no)
    return select_final_reply(rows, by=("version_id", "line_no"))


def final_pairs(replies: DataFrame, backend: str, max_line_no: int | None = None) -> DataFrame:
    """Parsed objects of the final replies: (version_id, line_no, reply_id, pair_no, entries)."""
    final = final_replies(replies, backend, max_line_no).withColumn("error", F.lit(None).cast("string"))
    parsed = with_parsed(final)
    exploded = parsed.select(
        "version_id", "line_no", "reply_id", F.posexplode("objects").alias("pair_no", "_obj")
    ).withColumn("_raw", F.map_entries("_obj"))
    return exploded.select(
        "version_id", "line_no", "reply_id", F.col("pair_no").cast("int").alias("pair_no"), R.dedupe_entries(F.col("_raw")).alias("entries")
    )


def generation_audit(replies: DataFrame) -> DataFrame:
    """Every parsed pair with its line, context and the object as JSON text.

    The JSON text is the object as the model returned it (compacted), so
    numbers and nested values keep their JSON types; a repeated key reads
    back with its last value.
    """
    parsed = with_parsed(distinct_replies(replies.where(F.col("error").isNull()))).withColumn(
        "_texts", R.body_texts(F.col("_body"))
    )
    exploded = parsed.select(
        "reply_id", "version_id", "line_no", "backend", "context", "_texts", F.posexplode("objects").alias("pair_no", "_obj")
    )
    return exploded.select(
        "reply_id",
        "version_id",
        "line_no",
        "backend",
        "context",
        F.col("pair_no").cast("int").alias("pair_no"),
        F.element_at(F.col("_texts"), F.col("pair_no") + 1).alias("pair"),
    )


def parsed_replies(replies: DataFrame) -> DataFrame:
    """Every distinct reply with ``objects`` and ``parse_ok``: the parse, done once, that
    the error log and the final-reply records can both be derived from."""
    return with_parsed(distinct_replies(replies)).drop("_body")


def errors_of(parsed: DataFrame) -> DataFrame:
    """Error rows of already parsed replies (see ``generation_errors``)."""
    failed_call = F.col("error").isNotNull()
    bad_parse = F.col("error").isNull() & ~F.col("parse_ok")
    return parsed.where(failed_call | bad_parse).select(
        "reply_id",
        "version_id",
        "line_no",
        "backend",
        "context",
        F.when(failed_call, "call").otherwise("parse").alias("stage"),
        F.when(failed_call, F.col("error"))
        .otherwise(F.lit("reply is not a strict JSON list of objects"))
        .alias("message"),
    )


def generation_errors(replies: DataFrame) -> DataFrame:
    """One row per failed call (stage 'call') or unparseable reply (stage 'parse')."""
    return errors_of(parsed_replies(replies))


def final_pairs_of(parsed: DataFrame, by=("version_id", "line_no")) -> DataFrame:
    """Objects of the final reply per line, from already parsed replies.

    The final reply has no error and the greatest attempt, then reply_id; an
    unparseable final reply yields no pairs.
    """
    chosen = (
        parsed.where(F.col("error").isNull())
        .groupBy(*by)
        .agg(F.max_by(F.struct("reply_id", "context", "objects"), F.struct("attempt", "reply_id")).alias("_c"))
    )
    exploded = chosen.select(
        *by,
        F.col("_c.reply_id").alias("reply_id"),
        F.col("_c.context").alias("context"),
        F.posexplode("_c.objects").alias("pair_no", "_obj"),
    )
    staged = exploded.withColumn("_raw", F.map_entries("_obj"))
    return staged.select(
        *by,
        "reply_id",
        "context",
        F.col("pair_no").cast("int").alias("pair_no"),
        R.dedupe_entries(F.col("_raw")).alias("entries"),
    )


def layout_reject_errors(rejects: DataFrame) -> DataFrame:
    """Strict-layout rejects in the error-table layout (stage 'layout')."""
    return rejects.select(
        "reply_id",
        "version_id",
        "line_no",
        *[c for c in ("backend", "context") if c in rejects.columns],
        F.lit("layout").alias("stage"),
        F.concat(F.lit("object "), F.col("pair_no").cast("string"), F.lit(" lacks question/answer keys: "), F.array_join("keys", ",")).alias("message"),
    )
