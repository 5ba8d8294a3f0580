"""Drop lines that many documents repeat, with levelled sorted runs of line hashes.

Documents are handled in batches, the largest ids first.  A batch joins its lines
against the runs written so far: a line found there has a keeper already and goes; the
others stay, and the batch adds their hashes as a new sorted run.  When a level holds
``FANOUT`` runs they are merged into one run of the next level, so a batch never meets
more than a few runs, however many batches came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmill.llm.exact_dedup import ascii_lower
from docmill.llm.storage import stored
from docmill.session import work_dir

FANOUT = 3
BATCHES = 4
WHITE_SPACE = " \t\n\x0b\x0c\r"
HASH = ["h1", "h2"]  # 128 bits name a line


class LineRuns:
    """Sorted runs of distinct line hashes under one folder, in levels."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.written = spark, path, 0
        self.levels: list[list[str]] = []

    def _write(self, hashes: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        run = f"{self.path}/level-{level}-run-{self.written}"
        hashes.select(*HASH).repartition(*HASH).sortWithinPartitions(*HASH).write.parquet(run)
        self.written += 1
        self.levels[level].append(run)

    def read(self) -> DataFrame | None:
        runs = [self.spark.read.schema("h1 bigint, h2 bigint").parquet(r) for level in self.levels for r in level]
        return reduce(DataFrame.unionAll, runs) if runs else None

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The lines whose hashes no run holds, by merge anti-join."""
        known = self.read()
        return lines if known is None else lines.join(known.hint("merge"), HASH, "left_anti")

    def add(self, hashes: DataFrame) -> None:
        """Add distinct unseen hashes as a run; merge each level that is full."""
        self._write(hashes, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= FANOUT:
                merged = reduce(DataFrame.unionAll, [self.spark.read.schema("h1 bigint, h2 bigint").parquet(r) for r in runs])
                self.levels[level] = []
                self._write(merged, level + 1)


def line_key(line: Column) -> Column:
    """A line without the white space around it; letters are lowered beforehand."""
    return F.btrim(line, F.lit(WHITE_SPACE))


def find_repeats(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = BATCHES) -> DataFrame:
    """Lines to drop: ``id``, ``version`` and ``places``, their numbers in the text from 0.

    ``docs`` has ``id``, ``version`` (tells rows of one id apart) and ``text``.  A line counts if its key has ``min_chars`` code
    points and ``min_docs`` documents hold it; the largest of them keeps it.
    """
    lines = F.transform(F.split(ascii_lower(F.col("text")), "\n"), lambda x, i: F.struct(i.alias("place"), line_key(x).alias("key")))
    long = F.filter(lines, lambda x: F.length(x["key"]) >= min_chars)
    hashed = F.transform(long, lambda x: F.struct(x["place"].alias("place"), F.xxhash64(x["key"]).alias("h1"), F.xxhash64(F.lit(1), x["key"]).alias("h2")))
    every = stored(docs.where("id IS NOT NULL").select("id", "version", F.inline(hashed)), "line-hashes")
    # Hashes are counted per document first, so a line in very many documents is summed
    # up by many tasks.
    common = every.select("id", *HASH).distinct().groupBy(*HASH).count().where(F.col("count") >= min_docs)
    # Stored first, so that adaptive execution may split the join at a very common line.
    common = stored(common.select(*HASH), "common-hashes")
    repeated = stored(every.join(common, HASH, "left_semi"), "common-lines")

    bounds = repeated.agg(F.percentile_approx("id", [n / batches for n in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(bounds), reverse=True), None]
    runs, dropped = LineRuns(docs.sparkSession, work_dir(docs.sparkSession, "line-runs")), []
    for above, floor in zip(edges, edges[1:]):
        batch = repeated
        if above is not None:
            batch = batch.where(F.col("id") <= above)
        if floor is not None:
            batch = batch.where(F.col("id") > floor)
        # One row per line meets the runs, however many documents of the batch hold it.
        # Stored in between, as the optimizer would join before it sums up.
        summed = stored(batch.groupBy(*HASH).agg(F.max("id").alias("keeper")), "batch-lines")
        first = stored(runs.unseen(summed), "line-keepers")
        dropped.append(first)
        runs.add(first)
    keepers = reduce(DataFrame.unionAll, dropped)
    gone = repeated.join(keepers, HASH).where("id < keeper")
    return gone.groupBy("id", "version").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules: int) -> DataFrame:
    """Take repeated lines out of all documents but the one with the largest id.

    Returns the columns of ``docs`` with ``text_col`` cleaned, and ``n_lines`` (before
    dropping) and ``n_dropped``, which replace columns of those names.  Lines end at
    line feeds; NULL and empty texts are one empty line and come back empty.  Rows
    without an id are neither counted nor changed.  Rows that share an id count as one
    document.  ``rules``: see ``find_repeats``.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    others = [F.col(c) for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"), F.struct(*others).alias("others"))
    places = find_repeats(rows.drop("others"), **rules)
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places")
    cleaned = rows.join(places, ["id", "version"], "left").select(
        "others",
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")).alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
    return cleaned.select(*(F.col("text").alias(c) if c == text_col else F.col("others")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")), "n_lines", "n_dropped")
