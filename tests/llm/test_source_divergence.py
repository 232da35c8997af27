"""The audit of sources compared with a plain computation in Python integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import source_divergence
from adlens.llm.source_divergence import SCALE, audit, document_sources

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, term_ranks=200):
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in (tuple(v or "" for v in r) for r in rows):
        words = WORD.findall(text.translate({i: i + 32 for i in range(65, 91)}))
        docs[lang].update(set(words))
        counts[lang, source].update(words)
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        def prices(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + SCALE * (c[t] + 1) // (total + len(kept)) for t in kept}
        whole = prices(sum((counts[lang, s] for s in names), Counter()))
        own = {s: prices(counts[lang, s]) for s in names}
        f = lambda p, q: (p - q) ** 2 // q
        for s in names:
            pairs = [(-sum(f(own[s][t], own[o][t]) for t in kept), o.encode(), o) for o in names if o != s]
            terms = [(-f(own[s][t], whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:term_ranks])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


def made_up(n=400):
    rng, words = random.Random(4), ["Été", "été", "été中", "THE", "the", "a-b", "x_y", "İ", "ß", "don't", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90))]
    rows = [(" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 40))), rng.choice(["en", "de"]),
             rng.choice(["hot"] * 5 + list("abcdef"))) for _ in range(n)]
    return rows + [(None, "en", "quiet"), ("12 !", "en", None), ("rare words only", "xx", "a"), ("", "xx", "b"), (None, None, None)] + rows[:5] * 3


@pytest.mark.parametrize("small_parts", [False, True])
def test_audit_equals_plain_integers(spark, monkeypatch, small_parts):
    if small_parts:
        monkeypatch.setattr(source_divergence, "BLOCK_WORDS", 4)
        monkeypatch.setattr(source_divergence, "TILE_LEVELS", 3)
    docs = spark.createDataFrame(made_up(), "text string, lang string, source string").select("*", F.lit(1).alias("term"), F.lit(2).alias("n"))
    assert sorted(map(tuple, audit(docs, 20).collect())) == brute_force(made_up(), 20)
    assert audit(docs.limit(0)).count() == 0


def test_whole_table_equals_plain_integers(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(map(tuple, document_sources(spark, sf0001).collect())) == brute_force(rows)


def test_prices_of_very_frequent_words_stay_exact(spark):
    n = 10**13 + 7
    total = 3 * 10**13
    price = spark.range(1).select(source_divergence.price(F.lit(n), F.lit(total), F.lit(5))).first()[0]
    assert price == 1 + SCALE * (n + 1) // (total + 5)


def test_joint_tables_count_words_with_both_levels():
    rng = np.random.default_rng(2)
    ones = rng.random((50, 12)) < 0.3
    word, level = np.nonzero(ones)
    found = np.zeros((12, 12), int)
    for a, b, words in source_divergence.joint_blocks(word, level):
        np.add.at(found, (a, b), words)
    assert (found == np.triu(ones.T.astype(int) @ ones)).all()
