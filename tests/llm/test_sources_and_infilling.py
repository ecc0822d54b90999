"""Infilling, source mixing and source audits against plain loops. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrflow.llm import divergence, infilling, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, key string, seed int, row string"


@pytest.mark.parametrize("places", [
    np.arange(0, 200_000, 1), np.arange(0, 200_000, 2), np.arange(5, 900_000, 1001), np.array([0]), np.array([3, 65535, 65536, 400_000]),
    np.flatnonzero(np.random.default_rng(1).random(300_000) < 0.4)], ids=["runs", "bitmaps", "arrays", "one", "edges", "random"])
def test_places_are_found_by_rank(places):
    made = infilling.PlaceSet(places)
    ranks = np.unique(np.linspace(0, len(places) - 1, 300).astype(int)).tolist()
    assert made.size == len(places) and [made.select(r) for r in ranks] == places[ranks].tolist()


def plain_infilling(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    before, middle, after = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h[3] % 100 < 20:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_infilling_equals_a_plain_loop_and_can_be_undone(spark, prose, odd_docs):
    texts = [prose(i, i) for i in range(150)] + [None, "", "\n", "a<P>b", "<S", "é\U0001F600漢 x", "<<P", "x" * 70_000 + "!" * 70_000, "ab " * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = infilling.fill_in_middle(docs)
    found = {r.doc_id: r for r in made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i])[1:6] == plain_infilling(i, text or "") and found[i].back == (text or "")
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(odd_docs).count() == odd_docs.count()
    assert infilling.fill_in_middle(odd_docs.limit(0)).count() == 0


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Shares what is left among the sources below their limit until none exceeds it."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in order}
        above = {s for s in order if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_each_source_comes_near_its_target(spark, prose):
    pick = random.Random(5)
    names = ["big"] * 30 + ["small", "b", "é", "Z", None, "", "tiny"]
    rows = [(i, prose(i, pick.choice([5, 50, 400])), "en", pick.choice(names), "k", 1, "r") for i in range(1500)]
    rows += [(None, "a  b\tc\n", None, "b", None, None, None), (5007, None, "en", "b", "k", 1, "r"), (5008, "", "en", "void", "k", 1, "r"), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = source_mix.plan_mix(docs).collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted(r.size for r in found) == sorted(count(r[1]) for r in rows)
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += count(row[1])
    target = plain_targets(sizes)
    mixed = Counter()
    for row in source_mix.mix_sources(docs).collect():
        mixed[row.source] += count(row.text)
    for source, wanted in target.items():
        assert abs(mixed[source] - wanted) <= max(0.02 * wanted, 60), source
    planned = {r.doc_id: r for r in found}
    assert all(abs(planned[r[0]].target - target[r[3]]) < 1e-6 for r in rows) and max(r.copies for r in found) <= 3
    assert sorted(map(str, found)) == sorted(map(str, source_mix.plan_mix(docs.repartition(5)).collect()))
    assert source_mix.mix_sources(docs).columns == docs.columns and source_mix.plan_mix(docs.limit(0)).count() == 0


def plain_audit(rows, least):
    split = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+").findall
    uses, holders, groups, found = defaultdict(Counter), defaultdict(Counter), set(), set()
    for text, lang, source in rows:
        terms = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang or "", source or ""))
        uses[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holders[lang].items() if n >= least]
        sources = {s: uses[lang, s] for g, s in groups if g == lang}
        def prices(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}
        shares, usual = {s: prices(c) for s, c in sources.items()}, prices(sum(sources.values(), Counter()))
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for source, own in shares.items():
            pairs = [(item, sum(gap(own[t], p[t]) for t in kept)) for item, p in shares.items() if item != source]
            terms = [(t, gap(own[t], usual[t])) for t in kept if sources[source][t] and own[t] > usual[t]]
            for part, items, top in (("pair", pairs, None), ("term", terms, 10)):
                for rank, (item, value) in enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top], 1):
                    found.add((lang, source, part, item, value, rank))
    return found


@pytest.mark.parametrize("columns", [2048, 7])
def test_source_audit_equals_a_plain_loop(spark, prose, monkeypatch, columns):
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", columns)
    monkeypatch.setattr(divergence, "HELD_TERMS", 500)
    pick = random.Random(9)
    rows = [(prose(i % 60, pick.choice([3, 30, 90])) + pick.choice(["", " ÉTÉ été", " 漢字 x1y"]), pick.choice(["en", "de", None]),
             pick.choice(["a", "a", "a", "b", "Ü", None])) for i in range(400)]
    rows += [(None, "en", "silent"), ("", "xx", "alone"), ("a b", "yy", "one"), ("!", "yy", "two")]
    docs = spark.createDataFrame([(i, *r, "k", 1, "r") for i, r in enumerate(rows)], SCHEMA)
    found = [tuple(r) for r in divergence.audit_sources(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, 10)
    assert divergence.audit_sources(docs.limit(0)).count() == 0
