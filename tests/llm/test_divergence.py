"""Differences between sources, against brute force on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from gearwise.llm.divergence import _share, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_brute_force(docs, least, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = TERM.findall((text or "").translate(lower))
        counts[lang or "", source or ""].update(found)
        seen[lang or ""].update(set(found))
    rows = set()
    for lang, documents in seen.items():
        kept = [t for t, n in documents.items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        groups = {None: sum(groups.values(), Counter()), **groups}
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept} for s, c in groups.items()}
        for source in groups.keys() - {None}:
            pairs = [(-sum(abs(share[source][t] - share[other][t]) for t in kept), other) for other in groups if other not in (None, source)]
            terms = [(share[None][t] - share[source][t], t) for t in kept if groups[source][t] and share[source][t] > share[None][t]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                rows |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode())), 1)}
    return rows


@pytest.mark.parametrize("seed,least,top", [(1, 30, 50), (2, 4, 3)])
def test_divergence_matches_brute_force(spark, seed, least, top):
    draw = random.Random(seed)
    words = ["a", "B", "b,", "(b)", "it's", "It", "été", "x y", "3", "...", "z\x00z", "-a-", "\U0001f600", "don't"]
    docs = [(draw.choice(" \t\n").join(draw.choices(words, range(1, 15), k=draw.randrange(12))), draw.choice(["en", "fr", None]),
             draw.choice(["s1", "s2", "ü", None])) for _ in range(400)]
    docs += [(None, "xx", "s1"), ("", "xx", "s2"), ("only once", "yy", None), ("long " * 30_000, "en", "s1")]
    frame = spark.createDataFrame([(*d, 1, "c") for d in docs], "text string, lang string, source string, rank int, chunk string")
    rows = [tuple(r) for r in source_divergence(frame.repartition(3), least, top_terms=top).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_brute_force(docs, least, top)
    assert source_divergence(frame.limit(0)).count() == 0


def test_shares_of_very_large_counts(spark):
    sizes = [(0, 0, 0), (3, 7, 2), (9_223_372_031, 3 * 10**12, 10**6), (9 * 10**11 + 7, 3 * 10**12 + 1, 10**6)]
    rows = spark.createDataFrame(sizes, "n long, size long, terms long").select("n", "size", "terms", _share(F.col("n"), 5).alias("share"))
    assert all(r.share == (1 + 10**9 * (r.n + 5) // (r["size"] + 5 * r.terms) if r.terms else 0) for r in rows.collect())
