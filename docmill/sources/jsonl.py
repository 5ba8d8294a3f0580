"""Hand-edited JSON Lines: typed records and a quarantine for bad lines.

Lines arrive as rows (file_name, line_no, raw), so one huge file spreads over
many tasks.  A line is wrapped in brackets and parsed as a one-element array,
which makes the parser reject text after the object (two objects pasted on
one line, a truncated tail) as well as single quotes and non-objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmill.functions.replies import has_key, ordered_entries, value_of, whole_array
from docmill.functions.text import LEADING_BOM, unicode_strip

RECORD_COLUMNS = ["file_name", "line_no", "status", "layout", "question", "input", "answer", "source"]


def load_edited_jsonl(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: status ok with a layout and fields, or quarantined."""
    text = unicode_strip(F.regexp_replace(F.col("raw"), LEADING_BOM, ""))
    parsed = whole_array(text, "array<map<string,string>>")
    one = F.when((F.size(parsed) == 1) & parsed[0].isNotNull(), parsed[0])
    staged = lines.select("file_name", "line_no", text.alias("_text"), one.alias("_obj")).where(F.col("_text") != "")
    e = F.col("_e")
    with_entries = staged.withColumn("_e", F.when(F.col("_obj").isNotNull(), ordered_entries(F.col("_obj"))))
    layout = F.when(has_key(e, "question"), "qa").when(has_key(e, "instruction"), "instruction")
    typed = with_entries.withColumn("layout", layout)
    is_qa = F.col("layout") == "qa"
    return typed.select(
        "file_name",
        "line_no",
        F.when(F.col("layout").isNotNull(), "ok").otherwise("quarantined").alias("status"),
        "layout",
        F.when(is_qa, value_of(e, "question")).when(F.col("layout").isNotNull(), value_of(e, "instruction")).alias("question"),
        F.when(F.col("layout").isNotNull(), value_of(e, "input")).alias("input"),
        F.when(is_qa, value_of(e, "answer")).when(F.col("layout").isNotNull(), value_of(e, "output")).alias("answer"),
        F.when(F.col("layout").isNotNull(), value_of(e, "source")).alias("source"),
    )


def publishable_records(loaded: DataFrame, seed: int = 42) -> DataFrame:
    """ok records with a split: QA records exactly 80/10/10, instruction records train."""
    from docmill.operators.dataset import exact_split

    ok = loaded.where(F.col("status") == "ok").drop("status")
    qa = exact_split(ok.where(F.col("layout") == "qa"), ["file_name", "line_no"], seed)
    instructions = ok.where(F.col("layout") == "instruction").withColumn("split", F.lit("train"))
    return qa.unionByName(instructions)


def jsonl_file_lines(spark, path: str, glob: str = "*.jsonl") -> DataFrame:
    """Physical lines of JSON Lines files as (file_name, line_no, raw).

    Files are read whole by the ``binaryFile`` source and cut into lines in the
    JVM, so each line keeps its position.  Terminators are dropped; a BOM
    stays on the first line for the loader to remove.  Undecodable files give
    no lines.
    """
    from docmill.functions.text import decode_utf8, line_array

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    text = F.regexp_replace(decode_utf8(F.col("content")), r"\r\n?", "\n")
    lines = files.select(
        F.col("path").alias("file_name"), F.posexplode(line_array(text)).alias("line_no", "raw")
    )
    return lines.select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), F.regexp_replace("raw", r"\n\z", "").alias("raw")
    )


def read_qa_jsonl(spark, path: str, layout: str | None = None, glob: str = "*.jsonl") -> DataFrame:
    """Reload generated or hand-edited JSONL files (with or without a BOM) as typed records.

    ``layout`` ('qa' or 'instruction') keeps only records of that layout;
    quarantined lines are kept with status 'quarantined' unless a layout is given.
    """
    loaded = load_edited_jsonl(jsonl_file_lines(spark, path, glob))
    if layout is not None:
        loaded = loaded.where((F.col("status") == "ok") & (F.col("layout") == layout))
    return loaded
