"""Importance resampling against plain Python over whole texts."""

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

from docmill.llm import importance
from tests.llm.rows import documents, odd_texts, prose

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
    return len(words), [crc32(" ".join(words[at : at + n]).encode()) % 10_000 for n in (1, 2, 3) for at in range(len(words) - n + 1)]


def plainly(rows, target, percent, least):
    held = [(doc_id, *buckets(text)) for doc_id, text in rows]
    source, wanted = Counter(b for *_, found in held for b in found), Counter(b for t in target for b in buckets(t)[1])
    every, all_wanted = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gains = [floor(1000 * log((wanted[b] + 1) * every / ((source[b] + 1) * all_wanted))) for b in range(10_000)]
    scored = []
    for doc_id, words, found in held:
        weight = sum(gains[b] for b in found)
        draw = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), weight, weight + floor(-1000 * log(-log((draw + 0.5) / 2**32))), words))
    fit = sorted((s for s in scored if s[4] >= least), key=lambda s: (-s[3], s[0] is not None, s[0] or 0))
    drawn = percent * len(fit) // 100
    return Counter((*s[:4], n if n <= drawn else None) for n, s in enumerate(fit, 1)) + Counter((*s[:4], None) for s in scored if s[4] < least)


def made_up_texts():
    """Texts of few distinct lines of 0 to 8 words, so lines repeat and runs cross several line ends."""
    pick = random.Random(3)
    lines = ["", "One", "two", "Ä 3", *(prose(n, pick.randint(1, 8)) for n in range(30))]
    return ["\n".join(pick.choice(lines) for _ in range(pick.randint(1, 12))) for _ in range(150)]


def test_draws_as_plain_python_does(spark):
    texts = made_up_texts() + odd_texts()
    docs = documents(spark, texts)
    extra = spark.createDataFrame([(0, texts[0]), (None, texts[1])], "doc_id bigint, text string")
    docs = docs.unionByName(extra, allowMissingColumns=True)
    target = made_up_texts()[:20] + [None, ""]
    found = importance.draw_like(docs, documents(spark, target), percent=20, least_words=5)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == plainly([*enumerate(texts), (0, texts[0]), (None, texts[1])], target, 20, 5)


def test_empty_tables(spark):
    docs = documents(spark, made_up_texts()[:5])
    assert importance.draw_like(docs.where("doc_id < 0"), docs).count() == 0
    assert importance.draw_like(docs, docs.where("doc_id < 0")).count() == 5
