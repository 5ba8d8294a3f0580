"""Mix documents to target token totals per domain, with soft domain membership.

A classifier learned from a table of labelled documents gives every document a
probability for each domain; a document with a label of its own belongs to that domain.  Projected-gradient least squares then fits a nonnegative
rate per document, so that the expected tokens of each domain meet their targets:
``sum(rate * tokens * probability) = target``.
"""

from __future__ import annotations

import warnings
from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmill.llm.storage import stored

TRAIN_DOCS = 10_000  # about so many labelled documents are learned from
CHANCE = 6.0  # standard errors by which a word's documents must be off the average
FITTING = 50  # steps that fit the words' weights together
STEPS, TOLERANCE = 60, 0.001
PUNCTUATION = ".,;:!?\"'()*&%$#|"


class Classifier(NamedTuple):
    """Log prior per domain, and for each telling word its weight for each of them."""

    priors: list[float]
    words: dict[str, list[float]]


def split_words(text: Column) -> Column:
    # Splitting at a single character needs no regular expression.
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.filter(F.split(text, " "), lambda w: w != "")


def plain(words: Column) -> Column:
    """Words in lower case and without the signs around them."""
    return F.transform(words, lambda w: F.lower(F.btrim(w, F.lit(PUNCTUATION))))


def fit_together(start: Classifier, domains: np.ndarray, found: list[np.ndarray]) -> Classifier:
    """Correct the words' weights for words that occur together.

    ``domains`` has the domain of each sample document, ``found`` its telling words by number.  Logistic
    regression starts from what each word tells on its own, so words that only ever agree
    keep their say, and documents whose evidence was counted several times pull it back.
    """
    weights, priors = np.array(list(start.words.values())), np.array(start.priors)
    sizes = np.array([len(f) for f in found], int)
    doc, word = np.repeat(np.arange(len(found)), sizes), np.concatenate([*found, np.empty(0, int)]).astype(int)
    if not len(word):
        return start
    truth, before = np.eye(len(priors))[domains], weights
    # A word's step is the smaller the more words stand beside it.
    reach = np.bincount(word, sizes[doc], len(weights))[:, None] / 4 + 1
    for step in range(FITTING):
        scores = np.stack([np.bincount(doc, weights[word, k], len(found)) for k in range(len(priors))], 1) + priors
        likely = np.exp(scores - scores.max(1, keepdims=True))
        off = likely / likely.sum(1, keepdims=True) - truth
        now = weights - np.stack([np.bincount(word, off[doc, k], len(weights)) for k in range(len(priors))], 1) / reach
        weights, before = now + step / (step + 3) * (now - before), now
        priors = priors - off.mean(0) / 2
    return Classifier(priors.tolist(), dict(zip(start.words, before.tolist())))


def learn_domains(docs: DataFrame, labels: DataFrame, domains: list[str]) -> Classifier:
    """Learn which words tell the domains apart, by the sample documents that hold them.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``domain``.  Equal texts
    count once.  Words that could be off the average by chance are left out, so long
    texts don't drift.  Without labelled documents all domains are equally likely.
    """
    known = labels.where(F.col("id").isNotNull() & F.col("domain").isin(domains))
    every = max(1, known.count() // TRAIN_DOCS)
    # The sample is bounded, so it may be broadcast; the texts stay where they are.
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0)
    texts = docs.where("text IS NOT NULL").join(F.broadcast(sample), "id").dropDuplicates(["text"])
    words = split_words(F.col("text"))
    texts = texts.select(F.monotonically_increasing_id().alias("row"), "domain", F.array_union(words, plain(words)).alias("words"))
    texts = stored(texts, "labelled-words")
    sizes = {r.domain: r["count"] for r in texts.groupBy("domain").count().collect()}
    size, every_doc = [sizes.get(d, 0) for d in domains], max(1, sum(sizes.values()))
    counts = texts.select("domain", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("docs"), *(F.count_if(F.col("domain") == d).alias(f"d{k}") for k, d in enumerate(domains)))
    off = [F.abs(F.col(f"d{k}") - F.col("docs") * n / every_doc) / F.sqrt(F.col("docs") * n / every_doc * (1 - n / every_doc) + 0.5) for k, n in enumerate(size)]
    telling = counts.withColumn("off", F.greatest(*off, F.lit(0.0))).where(F.col("off") > CHANCE)
    rows = telling.orderBy("word").collect()
    words = {r.word: [log((r[f"d{k}"] + 0.5) / (r.docs * n / every_doc + 0.5)) for k, n in enumerate(size)] for r in rows}
    alone = Classifier([log((n + 1) / (every_doc + len(domains))) for n in size], words)
    numbers = docs.sparkSession.createDataFrame([(w, n) for n, w in enumerate(words)], "word string, number int")
    held = texts.select("row", "domain", F.explode("words").alias("word")).join(F.broadcast(numbers), "word")
    # The sample's size is bounded, so its telling words fit into memory here.
    seen = list(held.groupBy("row", "domain").agg(F.sort_array(F.collect_list("number")).alias("found")).orderBy("row").toLocalIterator())
    return fit_together(alone, np.array([domains.index(r.domain) for r in seen], int), [np.array(r.found, np.int32) for r in seen])


def memberships(docs: DataFrame, learned: Classifier) -> DataFrame:
    """``id``, ``tokens`` (words) and ``membership``, a probability for each domain in order."""
    listed, domains = list(learned.words), range(len(learned.priors))

    def telling(words: Column) -> Column:
        # A set made once, so a word costs the same however many are listed.
        found = F.array_union(*(F.filter(some, lambda w: w.isin(listed)) for some in (words, plain(words))))
        return F.struct(F.size(words).cast("bigint").alias("tokens"), found.alias("found"))

    # The lambda's argument is worked out once, however often it is used.
    words = split_words(F.coalesce("text", F.lit("")))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "id", F.inline(F.transform(F.array(words), telling)))
    found = stored(numbered, "telling-words")
    ratios = docs.sparkSession.createDataFrame([(w, *learned.words[w]) for w in listed], ", ".join(["word string", *(f"d{k} double" for k in domains)]))
    # The words are known to the driver already, so they may be broadcast.
    hits = found.select("row", F.explode("found").alias("word")).join(F.broadcast(ratios), "word")
    sums = hits.groupBy("row").agg(*(F.sum(f"d{k}").alias(f"d{k}") for k in domains))
    scores = F.array(*(F.coalesce(f"d{k}", F.lit(0.0)) + learned.priors[k] for k in domains))
    scored = found.select("row", "id", "tokens").join(sums, "row", "left").select("id", "tokens", scores.alias("scores"))
    likely = scored.select("id", "tokens", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))).alias("likely"))
    total = F.aggregate("likely", F.lit(0.0), lambda a, b: a + b)
    return likely.select("id", "tokens", F.transform("likely", lambda x: x / total).alias("membership"))


def token_totals(members: DataFrame, domains: list[str], rate: Column | None = None) -> dict[str, float]:
    """Expected tokens per domain when each document counts ``rate`` times."""
    weight = F.col("tokens") * (F.lit(1.0) if rate is None else rate)
    sums = members.agg(*(F.sum(weight * F.get("membership", F.lit(k))).alias(f"d{k}") for k in range(len(domains)))).first()
    return {d: sums[k] or 0.0 for k, d in enumerate(domains)}


def fit_rates(members: DataFrame, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """Add ``rate`` to ``members``: at least ``least``, and as near to 1 as the targets allow.

    Each step sums up the expected tokens of all documents and moves every rate against
    the domains' relative errors, never below ``least``.  Only those few sums reach the driver.
    Errors are taken relative to what a domain has, so one full step never overshoots.
    A domain without tokens can't be fitted and is left out.  If a target is still missed after
    ``STEPS`` steps, a warning says by how much.
    """
    domains = list(targets)
    have = token_totals(members, domains)
    state, before = members.withColumn("rate", F.lit(1.0)), None
    for step in range(1, STEPS + 1):
        now = token_totals(state, domains, F.col("rate"))
        errors = [(now[d] - targets[d]) / have[d] if have[d] else 0.0 for d in domains]
        if max(map(abs, errors)) < TOLERANCE or before and max(abs(a - b) for a, b in zip(errors, before)) < TOLERANCE / 50:
            break
        before = errors
        slope = sum((F.get("membership", F.lit(k)) * e for k, e in enumerate(errors)), F.lit(0.0))
        state = state.withColumn("rate", F.greatest(F.lit(least), F.col("rate") - slope))
        if step % 8 == 0:  # keeps the expression short
            state = stored(state, "mixing-rates")
    missed = {d: round(e, 4) for d, e in zip(domains, errors) if abs(e) >= TOLERANCE}
    if missed:
        warnings.warn(f"targets missed, as a share of what the domains have: {missed}", stacklevel=2)
    return state


def fit_repeats(members: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add ``rate`` to ``members`` so that the mix is reached by repeating documents.

    Documents that most likely belong to a domain of weight 0 get the rate 0, all others at
    least 1.  The targets are the smallest totals in the ratio of the weights that shrink
    no domain.  A document that stays counts towards the domains with a weight only.
    """
    domains = list(weights)
    wanted = F.array(*(F.lit(float(weights[d] > 0)) for d in domains))
    stays = ~likeliest(domains).isin([d for d in domains if not weights[d]])
    parts = F.zip_with("membership", wanted, lambda x, w: x * w)
    total = F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
    shared = F.when(stays, F.transform(parts, lambda x: x / total)).otherwise(F.transform("membership", lambda x: F.lit(0.0)))
    staying = stored(members.select("id", "tokens", F.col("membership").alias("whole"), stays.alias("stays"), shared.alias("membership")), "staying")
    have = token_totals(staying, domains)
    size = max((have[d] / weights[d] for d in domains if weights[d]), default=0.0)
    rated = fit_rates(staying, {d: size * weights[d] for d in domains}, least=1.0)
    return rated.select("id", "tokens", F.col("whole").alias("membership"), F.when(F.col("stays"), F.col("rate")).otherwise(0.0).alias("rate"))


def likeliest(domains: list[str]) -> Column:
    return F.get(F.array(*map(F.lit, domains)), F.array_position("membership", F.array_max("membership")).cast("int") - 1)


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float], without: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text", domain_col: str = "domain", repeat: bool = False) -> DataFrame:
    """Rates for a mix of domains; one row per document.

    ``labels`` gives the ``domain_col`` of some documents; of several for one id, the first in order counts.  ``weights`` maps each domain
    to its share of all tokens.  With ``without``, the targets are instead what the domains
    have in documents that most likely belong to none of those listed.  With ``repeat``, only
    documents of domains with weight 0 are left out, and all others are used at least once.
    Returns ``id_col``, ``tokens``, ``membership`` (domain to probability), ``rate`` and
    ``copies``: the rate rounded up or down by a hash of the id, so that copies average
    to the rate.  NULL and empty texts have no tokens, and the rate of an average text.
    Rows without an id are rated like others.  Other columns are not returned.
    """
    domains = list(weights)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(domain_col).alias("domain")).distinct()
    found = memberships(rows, learn_domains(rows, known, domains))
    own = known.where(F.col("id").isNotNull() & F.col("domain").isin(domains)).groupBy("id").agg(F.min("domain").alias("own"))
    sure = F.array(*(F.when(F.col("own") == d, 1.0).otherwise(0.0) for d in domains))
    members = stored(found.join(own, "id", "left").select("id", "tokens", F.when(F.col("own").isNull(), F.col("membership")).otherwise(sure).alias("membership")), "memberships")
    if repeat:
        rated = fit_repeats(members, weights)
    elif without:
        rated = fit_rates(members, token_totals(members.where(~likeliest(domains).isin(without)), domains))
    else:
        every = sum(token_totals(members, domains).values())
        rated = fit_rates(members, {d: weights[d] / sum(weights.values()) * every for d in domains})
    part = F.pmod(F.xxhash64(F.lit("copies"), "id"), F.lit(1_000_000)) / 1_000_000
    names = F.array(*map(F.lit, domains))
    return rated.select(F.col("id").alias(id_col), "tokens", F.map_from_arrays(names, "membership").alias("membership"), "rate", F.floor(F.col("rate") + part).cast("int").alias("copies"))
