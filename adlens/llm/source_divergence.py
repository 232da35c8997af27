"""Audit how far the sources of each language differ in their words, in exact integers.

Words are counted per source, and each language keeps those that enough of its documents have. A source gives every
kept word a price, its smoothed share in billionths. Two sources differ by the chi-squared distance of their prices.

That distance depends only on how often each of the two has a word. So each word becomes a row of ones at its (source,
count) levels, and the product of that matrix with its own transpose says how many words have any two levels together:
the joint tables of all pairs of sources at once. Blocks of them are made in tasks and added up by Spark. Pricing then takes a
step for each pair of levels, not for each word. What words add that a source lacks follows from the totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.tokens import slices
from adlens.operators.joins import bounded_broadcast
from adlens.session import work_path
from adlens.sources.tables import read_table

NO_WORD = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
TERM_RANKS = 200
BLOCK_WORDS = 2048
TILE_LEVELS = 2048


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each source of a language has each word, and in how many documents: lang, source, term, n, docs.

    A word is a run of ASCII letters and characters beyond ASCII; of the letters only A to Z become lower case.
    """
    def run(batches):
        for part in slices(batches):
            words = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), NO_WORD)
            row, coded = pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words).dictionary_encode()
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            terms = len(coded.dictionary)
            in_row, n = np.unique(row * np.int64(terms) + coded.indices.to_numpy(), return_counts=True)
            key, at, docs = np.unique(group[in_row // terms] * terms + in_row % terms, return_inverse=True, return_counts=True)
            total = np.zeros(len(key), np.int64)
            np.add.at(total, at, n)
            key, term = key // terms, key % terms
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(key // len(source.dictionary))), source.dictionary.take(pa.array(key % len(source.dictionary))),
                 coded.dictionary.take(pa.array(term)), pa.array(total), pa.array(docs)], ["lang", "source", "term", "n", "docs"])

    text = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    return text.mapInArrow(run, "lang string, source string, term string, n long, docs long").where("term != ''") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def joint_blocks(word: np.ndarray, level: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(level a, level b, words that have both), a <= b, added up block by block from the ones at (word, level).

    ``word`` ascends. A block with more levels than a tile is halved; a single word with more is multiplied tile by tile.
    """
    used, column = np.unique(level, return_inverse=True)
    first, last = int(word[0]), int(word[-1])
    if last > first and (len(used) > TILE_LEVELS or last - first >= BLOCK_WORDS):
        cut = np.searchsorted(word, first + (last - first + 1) // 2)
        yield from joint_blocks(word[:cut], level[:cut])
        yield from joint_blocks(word[cut:], level[cut:])
        return
    tiles = []
    for start in range(0, len(used), TILE_LEVELS):
        inside = (column >= start) & (column < start + TILE_LEVELS)
        ones = np.zeros((last - first + 1, min(TILE_LEVELS, len(used) - start)), np.float32)
        ones[word[inside] - first, column[inside] - start] = 1
        tiles.append(ones)
    for i, left in enumerate(tiles):
        for j, right in enumerate(tiles[i:], i):
            both = left.T @ right  # whole numbers up to BLOCK_WORDS, exact in floats
            a, b = np.nonzero(np.triu(both) if i == j else both)
            yield used[a + i * TILE_LEVELS], used[b + j * TILE_LEVELS], both[a, b].astype(np.int64)


def joint_tables(kept: DataFrame) -> DataFrame:
    """How many words of a language have two levels together: lang, source, n, other, other_n, words; source <= other.

    ``kept`` holds lang, term and counts (source, n). A level with itself gives the number of words that have it.
    """
    def run(batches):
        for batch in batches:
            lang, counts = batch.column("lang").dictionary_encode(), batch.column("counts")
            word, flat = pc.list_parent_indices(counts).to_numpy(), pc.list_flatten(counts)
            source, n = flat.field("source").dictionary_encode(), flat.field("n").to_numpy()
            order = pc.sort_indices(source.dictionary).to_numpy()  # alike in all blocks
            names, place = source.dictionary.take(pa.array(order)), np.argsort(order)
            values, number = np.unique(n, return_inverse=True)
            level = place[source.indices.to_numpy()] * np.int64(len(values)) + number
            for code, name in enumerate(lang.dictionary):
                own = (lang.indices.to_numpy() == code)[word]
                for a, b, words in joint_blocks(word[own], level[own]):
                    sides = [x for v in (a, b) for x in (names.take(pa.array(v // len(values))), pa.array(values[v % len(values)]))]
                    yield pa.RecordBatch.from_arrays([pa.repeat(name, len(a)), *sides, pa.array(words)],
                                                     ["lang", "source", "n", "other", "other_n", "words"])

    # Words of like frequency share levels, which keeps the tables of a block small.
    near = kept.sortWithinPartitions("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["n"]))
    return near.select("lang", "counts").mapInArrow(run, "lang string, source string, n long, other string, other_n long, words long") \
        .groupBy("lang", "source", "n", "other", "other_n").agg(F.sum("words").alias("words"))


def price(n: Column | int, total: Column, terms: Column) -> Column:
    """The smoothed share of a word that occurs n times among ``total``, in billionths and at least 1."""
    n = n if isinstance(n, Column) else F.lit(n)
    # Decimals, because a frequent word's count times the scale can pass 64 bits.
    return 1 + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)"))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def ranked(rows: DataFrame) -> DataFrame:
    """Number the items of each source, highest value first, ties in UTF-8 order."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_distances(tables: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance of every source from every other of its language: lang, source, item (the other one), value.

    ``groups`` has a row for each source: lang, source, total (occurrences of kept words), terms (kept words), none (the
    price of a word it lacks). All words count: those that both have by the joint tables, the others by each one's own levels.
    """
    sides = [groups.select("lang", F.col("source").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("total", "none")))
             for name in ("source", "other")]
    pairs = sides[0].join(sides[1], "lang").where("source != other").join(groups.select("lang", "terms").distinct(), "lang")
    p, q = (lambda n: price(F.col(n), F.col("source_total"), F.col("terms"))), (lambda n: price(F.col(n), F.col("other_total"), F.col("terms")))
    p0, q0 = F.col("source_none"), F.col("other_none")
    exact = lambda words, change: (words.cast("decimal(20,0)") * change.cast("decimal(20,0)")).alias("value")
    words, lacking = F.col("words"), distance(p0, q0)
    own = tables.where("source = other").select("lang", "source", "n", "words")
    both = tables.where("source != other")
    turned = both.select("lang", F.col("other").alias("source"), F.col("other_n").alias("n"), F.col("source").alias("other"), F.col("n").alias("other_n"), "words")
    parts = [
        pairs.select("lang", "source", "other", exact(F.col("terms"), lacking)),
        pairs.join(own, ["lang", "source"]).select("lang", "source", "other", exact(words, distance(p("n"), q0) - lacking)),
        pairs.join(own.withColumnRenamed("source", "other"), ["lang", "other"]).select(
            "lang", "source", "other", exact(words, distance(p0, q("n")) - lacking)),
        both.unionByName(turned).join(bounded_broadcast(pairs), ["lang", "source", "other"]).select(
            "lang", "source", "other", exact(words, distance(p("n"), q("other_n")) - distance(p("n"), q0) - distance(p0, q("other_n")) + lacking)),
    ]
    total = parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3])
    return total.groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").cast("long").alias("value"))


def audit(docs: DataFrame, term_ranks: int = TERM_RANKS) -> DataFrame:
    """What sets each source apart within its language: lang, source, part, item, value, rank.

    Part ``pair`` ranks the other sources by their distance. Part ``term`` ranks the first ``term_ranks`` words that the
    source uses more than its language does. Nulls count as empty strings, repeated documents as often as they occur. A
    source without kept words still has its pairs; a table without documents gives no rows.
    """
    spark = docs.sparkSession
    path = work_path(spark, "word-counts")
    word_counts(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts")) \
        .where(F.col("docs") >= LEAST_DOCUMENTS).select("lang", "term", "n", "counts").write.parquet(path)
    kept = spark.read.parquet(path)
    uses = kept.select("lang", "term", F.col("n").alias("lang_n"), F.explode("counts").alias("c")).select("lang", "term", "lang_n", "c.*")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    occurring = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = occurring.join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(languages, "lang", "left") \
        .na.fill(0, ["total", "terms", "lang_total"]).withColumn("none", price(0, F.col("total"), F.col("terms")))
    path = work_path(spark, "sources")
    groups.write.parquet(path)
    groups = spark.read.parquet(path)
    path = work_path(spark, "joint-tables")
    joint_tables(kept).write.parquet(path)
    pairs = ranked(source_distances(spark.read.parquet(path), groups))

    p, q = price(F.col("n"), F.col("total"), F.col("terms")), price(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = uses.join(bounded_broadcast(groups), ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")) \
        .where("p > q").select("lang", "source", "item", distance(F.col("p"), F.col("q")).alias("value"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).unionAll(ranked(terms).where(F.col("rank") <= term_ranks).select(*columns("term")))


def document_sources(spark: SparkSession, base: str) -> DataFrame:
    """The audit of all sources in the documents table."""
    return audit(read_table(spark, base, "documents"))
