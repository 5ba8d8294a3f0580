"""Exact top-k by inner product with M-trees: best-first search over metric pages.

Inner products become distances by one more coordinate: with ``M`` the largest norm, a
stored vector gets ``sqrt(M*M - |x|*|x|)`` and a query 0, and then the nearest vector is
the one with the highest product.  Vectors are grouped around sampled centres, and every
group becomes a tree of bounded size.  A node keeps its centre, its covering radius and
its distance to the parent's centre, and a vector its distance to its page's centre, so
the triangle inequality rules out nodes and vectors before their distance is computed.
The same bound keeps a query away from whole groups that can't hold a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmill.llm.storage import stored

GROUPS = 256  # sampled centres at most
GROUP_ROWS = 5000  # rows aimed at per centre while there are fewer than GROUPS
TREE_ROWS = 20_000  # larger groups are split into several trees
PAGE, FAN = 128, 8  # vectors in a page; children of an inner node
BLOCK = 256  # queries that go down a tree together
BATCH = 20_000  # queries that one task answers
SAMPLE = 1000  # rows that give the centres and a first bound for every query
SLACK = 1e-6  # relative, for rounding in distances


class Node(NamedTuple):
    centre: np.ndarray
    radius: float
    to_parent: float
    first: int  # vectors below the node, in tree order
    last: int
    children: list  # no children: a page


class Tree(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray  # the last column is the added coordinate
    to_centre: np.ndarray
    root: Node


def distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - centre) ** 2).sum(1))


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """``vectors`` already have the added coordinate."""
    order, to_centre = np.arange(len(ids)), np.zeros(len(ids))

    def grow(first: int, last: int, centre: np.ndarray, parent: np.ndarray) -> Node:
        rows = order[first:last]
        away = distances(vectors[rows], centre)
        node = Node(centre, float(away.max()), float(np.sqrt(((centre - parent) ** 2).sum())), first, last, [])
        # Rows that are all alike can't be told apart and stay on one long page.
        if len(rows) <= PAGE or node.radius == 0:
            to_centre[first:last] = away
            return node
        picked, nearest = [int(away.argmax())], None
        while len(picked) < FAN:  # each further centre is the row farthest from those picked
            more = distances(vectors[rows], vectors[rows[picked[-1]]])
            nearest = more if nearest is None else np.minimum(nearest, more)
            if nearest.max() == 0:
                break
            picked.append(int(nearest.argmax()))
        centres = vectors[rows[picked]]
        owner = np.stack([distances(vectors[rows], c) for c in centres]).argmin(0)
        order[first:last] = rows[np.argsort(owner, kind="stable")]
        ends = first + np.cumsum(np.bincount(owner, minlength=len(picked)))
        for c, start, end in zip(centres, [first, *ends], ends):
            if end > start:
                node.children.append(grow(int(start), int(end), c, centre))
        return node

    middle = vectors.mean(0)
    root = grow(0, len(ids), middle, middle)
    return Tree(ids[order], vectors[order], to_centre, root)


def search(tree: Tree, ids: np.ndarray, queries: np.ndarray, worst: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best in one tree, ties to the smaller id; a query's own id is left out.

    ``worst`` holds a distance within which every query surely has k matches, in this tree
    or elsewhere.  Places that stay empty have the score minus infinity.  Queries go down
    the tree together, each only to the nodes that its own bounds don't rule out.
    """
    targets = np.column_stack([queries, np.zeros(len(queries))])
    squares = (targets**2).sum(1) + (tree.vectors[0] ** 2).sum()  # all stored vectors have the same length
    slack = (np.abs(tree.vectors).max() + np.abs(targets).max() + 1) * SLACK * targets.shape[1]
    reach = worst + slack
    scores, found = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)
    waiting = [(0.0, 0, tree.root, np.arange(len(ids)), distances(targets, tree.root.centre))]
    count = 0
    while waiting:
        bound, _, node, rows, away = heappop(waiting)
        if bound > reach.max():
            break
        near = away - node.radius <= reach[rows]
        rows, away = rows[near], away[near]
        for child in node.children:
            # Too far for a query, whatever its distance to the child's centre is?
            near = np.abs(away - child.to_parent) - child.radius <= reach[rows]
            own = distances(targets[rows[near]], child.centre)
            if len(own):
                count += 1
                heappush(waiting, (max(0.0, float(own.min()) - child.radius), count, child, rows[near], own))
        if node.children or not len(rows):
            continue
        page = slice(node.first, node.last)
        within = np.abs(away[:, None] - tree.to_centre[page]) <= reach[rows][:, None]
        members = node.first + np.flatnonzero(within.any(0))
        # Whole numbers below 2**53: these products are exact.
        products = queries[rows] @ tree.vectors[members, :-1].T
        products[tree.ids[members] == ids[rows][:, None]] = -np.inf
        better = (products >= scores[rows, -1:]).any(1) if len(members) else np.zeros(len(rows), bool)
        rows = rows[better]
        both = np.column_stack([scores[rows], products[better]])
        names = np.column_stack([found[rows], np.broadcast_to(tree.ids[members], (len(rows), len(members)))])
        order = np.lexsort((names, -both), axis=1)[:, :k]
        scores[rows], found[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
        reach[rows] = np.minimum(reach[rows], np.sqrt(np.maximum(0.0, squares[rows] - 2 * scores[rows, -1])) + slack)
    return scores, found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Components become ``floor(scale * x)``; scores are exact while they stay below 2**53.
    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``; ties go to the
    smaller id, and a query never finds its own id.  Vectors that are NULL or hold NULL or
    a component that isn't finite take no part, nor do rows without an id.  Shorter
    vectors count as if filled up with zeros.  Of queries that share an id the smallest
    vector is asked about; stored rows that share one each take a rank.  Other columns are
    not returned.
    """

    def whole(table: DataFrame) -> DataFrame:
        numbers = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
        fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
        return table.where(F.col(id_col).isNotNull() & fine).select(F.col(id_col).cast("bigint").alias("id"), numbers.alias("v"))

    rows, asked = whole(vectors), whole(queries).groupBy("id").agg(F.min("v").alias("v"))
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"), F.max(norm).alias("norm")).first()
    questions = asked.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width = max(1, size.width or 0, questions.width or 0)
    largest = size.norm or 0.0

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width))
        for row, v in zip(out, column):
            row[: len(v)] = v
        return out

    def lifted(column: pd.Series) -> np.ndarray:
        out = matrix(column)
        return np.column_stack([out, np.sqrt(np.maximum(0.0, largest - (out * out).sum(1)))])

    groups = max(1, min(GROUPS, size.n // GROUP_ROWS))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    sampled, sample_ids = lifted(sample["v"]), sample["id"].to_numpy(np.int64)
    centres = sampled[:groups]

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            x = lifted(part["v"])
            part["centre"] = ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)
            part["away"] = np.sqrt(((x - centres[part["centre"]]) ** 2).sum(1))
            yield part

    grouped = stored(rows.mapInPandas(assign, "id bigint, v array<double>, centre int, away double"), "grouped-vectors")
    known = {r.centre: r for r in grouped.groupBy("centre").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    radii = np.array([known[c].radius if c in known else -np.inf for c in range(len(centres))])

    def route(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Groups that can hold one of a query's k best, judged by its k best in the sample."""
        for part in parts:
            x = matrix(part["v"])
            part["worst"] = np.inf
            if len(sampled) > k:
                scores = x @ sampled[:, :-1].T
                scores[sample_ids == part["id"].to_numpy()[:, None]] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k]
                part["worst"] = np.sqrt(np.maximum(0.0, (x * x).sum(1) + largest - 2 * least))
            targets = np.column_stack([x, np.zeros(len(x))])
            away = np.stack([distances(targets, c) for c in centres], 1) if len(centres) else np.zeros((len(x), 0))
            limit = part["worst"].to_numpy() + (np.sqrt(largest) + np.abs(x).max(initial=0) + 1) * SLACK * width
            part["centre"] = [np.flatnonzero(near) for near in away - radii <= limit[:, None]]
            yield part

    # Groups are cut by a hash of the id, so one dense region never fills a single task.  Very many
    # queries are cut into batches, and each batch meets its own copy of a tree.
    cuts = F.get(F.array(*(F.lit(-(-known[c].n // TREE_ROWS) if c in known else 1) for c in range(max(1, len(centres))))), F.col("centre"))
    batches = F.lit(max(1, -(-questions.n // BATCH)))
    key = ["centre", "cut", "batch"]
    members = grouped.withColumn("cut", F.pmod(F.xxhash64("id"), cuts)).withColumn("batch", F.explode(F.sequence(F.lit(0), batches - 1)))
    routed = asked.mapInPandas(route, "id bigint, v array<double>, worst double, centre array<int>").withColumn("centre", F.explode("centre"))
    sent = routed.withColumn("cut", F.explode(F.sequence(F.lit(0).cast("bigint"), cuts.cast("bigint") - 1))).withColumn("batch", F.pmod(F.xxhash64("id"), batches).cast("int"))

    def answer(members: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)]
        if len(members) and len(wanted):
            tree = build_tree(members["id"].to_numpy(np.int64), lifted(members["v"]))
            for start in range(0, len(wanted), BLOCK):
                block = wanted.iloc[start : start + BLOCK]
                ids = block["id"].to_numpy(np.int64)
                scores, found = search(tree, ids, matrix(block["v"]), block["worst"].to_numpy(float), k)
                query, place = np.nonzero(scores > -np.inf)
                out.append(pd.DataFrame({"query_id": ids[query], "id": found[query, place], "score": scores[query, place].astype(np.int64)}))
        return pd.concat(out)

    found = members.groupBy(key).cogroup(sent.groupBy(key)).applyInPandas(answer, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
