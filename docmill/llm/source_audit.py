"""Audit how the words of each source differ from those of other sources of its language.

The terms that enough documents of a language hold become a vocabulary: minimal acyclic
transducers over the sorted terms, which give each term its place.  All texts are then streamed
through them, so counts are keyed by a number and other words never leave their task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmill.llm.storage import numbered, stored
from docmill.llm.transducer import Transducer
from docmill.llm.words import slices

SMOOTHING = 5  # added to every count
BLOCK_TERMS = 50_000  # terms of one transducer
PASS_TERMS = 1_000_000  # terms sent to all tasks at once; a larger vocabulary takes several passes
HELD_WORDS = 300_000  # words a task remembers at most
SUMMED_WORDS = 4_000_000  # occurrences a task sums up before it hands them on
SLAB = 2048  # terms whose shares are compared in one task

# Terms are runs of ASCII letters, in lower case, and of all characters beyond ASCII: other bytes become spaces.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

# The same result for small tables, as DuckDB states it; placeholders are those of audit_sources.
DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
), words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
), groups AS (
  SELECT DISTINCT lang, source FROM docs
), cells AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::HUGEINT AS n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), shares AS (
  SELECT *, 1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS p FROM cells
), whole AS (
  SELECT lang, term, sum(n) AS n FROM cells GROUP BY ALL
), whole_shares AS (
  SELECT *, 1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang)) AS q FROM whole
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
    coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
      WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT s.lang, s.source, 'term', s.term, s.p - w.q FROM shares s JOIN whole_shares w USING (lang, term) WHERE s.n > 0 AND s.p > w.q
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each language hold each term, in parts."""
    held: dict[str, Counter] = {}

    def hand_on() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], names=["lang", "term", "docs"])
        held.clear()

    for batch in batches:
        langs = batch.column(0).to_pylist()
        for start, texts in slices(batch.column(1)):
            for lang, text in zip(langs[start:], texts):
                held.setdefault(lang, Counter()).update(set(text.translate(_LETTERS).split()))
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from hand_on()
    yield from hand_on()


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("position")
    edges, states = Transducer.build(rows["term"].tolist()).to_bytes()
    return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "first": [rows["term"].iloc[0]], "position": [rows["position"].iloc[0]], "terms": [len(rows)], "edges": [edges], "states": [states]})


def vocabulary(docs: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """Terms that at least ``least_docs`` documents of a language hold, numbered in order, and their transducers."""
    parts = docs.select("lang", F.col("text").cast("binary")).mapInArrow(_document_counts, "lang string, term string, docs bigint")
    kept = parts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    terms = numbered(kept.select("lang", "term"), "terms", "lang", "term")
    block = F.floor(F.col("position") / BLOCK_TERMS).alias("block")
    built = terms.groupBy("lang", block).applyInPandas(_build, "lang string, first string, position bigint, terms bigint, edges binary, states binary")
    return terms, stored(built, "transducers")


class _Places(dict):
    """Places of the words met so far in one language; -1 for words outside the vocabulary."""

    def __init__(self, blocks: list[tuple[str, int, Transducer]]):
        self.firsts = [first for first, _, _ in blocks]
        self.blocks = blocks

    def __missing__(self, word: bytes) -> int:
        block, place = bisect_right(self.firsts, term := word.decode("utf-8", "replace")) - 1, -1
        if block >= 0 and (found := self.blocks[block][2].place(term)) >= 0:
            place = self.blocks[block][1] + found
        self[word] = place
        return place


def _count_places(sent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of kept terms per language and source, summed up over some million words at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[str, list[tuple[str, int, Transducer]]] = {}
        for lang, first, position, edges, states in sent.value:
            blocks.setdefault(lang, []).append((first, position, Transducer.from_bytes(edges, states)))
        places = {lang: _Places(found) for lang, found in blocks.items()}
        groups: dict[tuple[str, str], int] = {}
        held: list[np.ndarray] = []
        size = 0

        def hand_on() -> Iterator[pa.RecordBatch]:
            found, counts = np.unique(np.concatenate([*held, np.empty(0, np.int64)]), return_counts=True)
            names = list(groups)
            langs, sources = (pa.array([g[n] for g in names], pa.string()) for n in (0, 1))
            group = pa.array(found >> 40)
            for at in range(0, len(found), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([langs.take(group[part]), sources.take(group[part]), pa.array(found[part] & (1 << 40) - 1), pa.array(counts[part])], names=["lang", "source", "position", "n"])
            held.clear()

        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, texts in slices(batch.column(2)):
                for lang, source, text in zip(langs[start:], sources[start:], texts):
                    if lang not in places:
                        continue
                    words = text.translate(_LETTERS).split()
                    found = np.fromiter(map(places[lang].__getitem__, words), np.int64, len(words))
                    found = found[found >= 0]
                    held.append(found | groups.setdefault((lang, source), len(groups)) << 40)
                    size += len(found)
                if size > SUMMED_WORDS:
                    yield from hand_on()
                    size = 0
                if sum(map(len, places.values())) > HELD_WORDS:
                    for known in places.values():
                        known.clear()
        yield from hand_on()

    return count


def recount(docs: DataFrame, transducers: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``position`` of a term, and ``n``, its occurrences there."""
    spark = docs.sparkSession
    blocks = transducers.select("position", "terms").orderBy("position").collect()  # one row per BLOCK_TERMS terms
    every, at = spark.createDataFrame([], "lang string, source string, position bigint, n bigint"), 0
    while at < len(blocks):
        end, size = at, 0
        while end < len(blocks) and (end == at or size + blocks[end].terms <= PASS_TERMS):
            size, end = size + blocks[end].terms, end + 1
        some = transducers.where(F.col("position").between(blocks[at].position, blocks[end - 1].position)).orderBy("position")
        sent = spark.sparkContext.broadcast([tuple(r) for r in some.select("lang", "first", "position", "edges", "states").collect()])
        counted = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_count_places(sent), every.schema)
        found = stored(counted.groupBy("lang", "source", "position").agg(F.sum("n").alias("n")), "recounts")
        every, at = every.union(found) if at else found, end
    return every


def _share(count: str, total: str) -> Column:
    """Smoothed share in billionths, from 1; decimals keep it exact."""
    return F.expr(f"1 + (CAST(1000000000 AS DECIMAL(10, 0)) * CAST({count} + {SMOOTHING} AS DECIMAL(19, 0))) div nullif(CAST({total} AS DECIMAL(19, 0)), 0)")


def _differences(cells: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources of a language over one slab of terms."""
    if cells.empty:
        return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
    groups = groups.sort_values("source")
    sources = groups["source"].tolist()
    row = {s: n for n, s in enumerate(sources)}
    _, column = np.unique(cells["position"].to_numpy(), return_inverse=True)
    shares = np.repeat(groups["none"].to_numpy(np.int64)[:, None], column.max() + 1, 1)
    shares[cells["source"].map(row).to_numpy(), column] = cells["p"]
    sums = np.stack([np.abs(shares - one).sum(1) for one in shares])
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = np.array(sources, object)
    return pd.DataFrame({"lang": groups["lang"].iloc[0], "source": names[a], "item": names[b], "value": sums[a, b]})


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the word shares of all sources within each language.

    Vocabulary: terms in at least ``least_docs`` documents of a language.  A term's share in a
    source, or in the whole language, is its smoothed count in billionths.  Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source, by the sum of differences between their shares;
    * part ``term``: up to ``top`` terms the source holds and uses more than its language does,
      by how much more.

    Ranks go by value, then by item in byte order.  NULL texts, languages and sources count as empty
    strings; an empty table gives no rows, and a language without a vocabulary has pairs of value 0.
    Repeated rows count as documents of their own.  Other columns are not used.
    The result has a row for each pair of sources, so it is meant for collections, not for single hosts.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang_col), ("source", source_col), ("text", text_col))))
    terms, transducers = vocabulary(rows, least_docs)
    cells = recount(rows, transducers)

    sizes = terms.groupBy("lang").agg(F.count("*").alias("v"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    named = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = stored(named.select("lang", "source", (F.coalesce("total", F.lit(0)) + SMOOTHING * F.coalesce("v", F.lit(0))).alias("base"), F.coalesce("v", F.lit(0)).alias("v")), "source-totals")
    shares = stored(cells.join(groups, ["lang", "source"]).select("lang", "source", "position", "n", "v", _share("n", "base").alias("p")), "shares")

    slab = F.floor(F.col("position") / SLAB).alias("slab")
    slabs = shares.select("lang", slab).distinct()
    per_slab = groups.join(slabs, "lang").select("lang", "slab", "source", _share("0", "base").alias("none"))
    compared = shares.select("lang", slab, "source", "position", "p").groupBy("lang", "slab").cogroup(per_slab.groupBy("lang", "slab"))
    parts = compared.applyInPandas(_differences, "lang string, source string, item string, value bigint")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked_pairs = pairs.withColumn("rank", F.row_number().over(by_value))

    whole = shares.groupBy("position").agg(F.sum("n").alias("n"), F.first("lang").alias("lang"), F.first("v").alias("v"))
    every = whole.groupBy("lang").agg(F.sum("n").alias("every"))
    usual = whole.join(every, "lang").withColumn("base", F.col("every") + SMOOTHING * F.col("v")).select("position", _share("n", "base").alias("q"))
    more = shares.join(usual, "position").where("p > q").select("lang", "source", "position", (F.col("p") - F.col("q")).alias("value"))
    # Places follow the terms' order, so ties need no strings.
    by_place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "position")
    best = more.withColumn("rank", F.row_number().over(by_place)).where(F.col("rank") <= top)
    ranked_terms = best.join(terms.select("position", F.col("term").alias("item")), "position").select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return ranked_pairs.union(ranked_terms)
