"""Small hand-made rows for each training-data operator, compared with brute force or an exact round trip."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm import (bpe, direct_codes, exact_search, jaccard_join, language_id, line_dedup, neighbour_graph, packing,
                        sharding, substring_dedup, tokens)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
OPERATORS = [substring_dedup.remove_repeated_passages, line_dedup.remove_repeated_blocks, jaccard_join.drop_near_duplicates,
             language_id.keep_known_languages, packing.packed_documents]


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_bpe_equals_the_library_on_odd_text_and_any_cut(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours, library = bpe.ByteBPE(tokens.tokenizer_text("byte_bpe_50k.json")), Tokenizer.from_file(path)
    monkeypatch.setattr(bpe, "PIECE_CHARS", 97)
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'s", "'r", "e", "é", "中", "12", "...", "=", "<|endoftext|>", "\x1c", "🙂", "A"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=40)) + rng.choice(["ab", "=", " ", "1"]) * rng.randint(0, 900) + "".join(rng.choices(parts, k=90))
        ids = np.frombuffer(ours.encode([text])[0], "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert ours.decode(ids) == text


def test_direct_codes_give_any_token():
    ids = np.random.default_rng(1).integers(0, 2**32, 3000, dtype=np.uint32) >> np.random.default_rng(2).integers(0, 32, 3000).astype(np.uint32)
    s = direct_codes.Segment(direct_codes.write_segment([(5, ids[:10]), (None, ids[10:10]), (7, ids[10:])], 0, 0))
    assert [s[i] for i in range(len(ids))] == ids.tolist() and s.doc_ids == [5, None, 7]
    assert (s.read(700, 2900) == ids[700:2900]).all()


@pytest.mark.parametrize("operator", OPERATORS)
def test_operators_accept_odd_rows_and_empty_tables(spark, operator):
    odd = spark.createDataFrame([(1, None, None, None, None), (None, "a b", "en", "s", 3), (2, "", "de", None, 0), (2, "", "de", None, 0),
                                 (3, "word " * 30_000, "en", "s", 150_000)], SCHEMA).withColumn("ids", F.lit(1)).withColumn("score", F.lit("x"))
    assert operator(odd).count() <= 80
    assert operator(odd.limit(0)).count() == 0


@pytest.mark.parametrize("operator", OPERATORS[:4])
def test_further_columns_come_back_whatever_their_names(spark, operator):
    names = ["_key", "_new", "_gone", "_lines", "_spans", "_cut", "key", "score", "lang_pred"]
    docs = documents(spark, [words(i, 30) for i in range(4)]).select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    out = operator(docs)
    assert out.columns == docs.columns and sorted(map(tuple, out.collect())) == sorted(map(tuple, docs.collect()))


def test_slots_leave_other_columns_alone(spark):
    rows = spark.range(50).selectExpr("id % 3 AS part", "id AS block", "-id AS seq", "id * 2 AS before", "id AS shard")
    out = sharding.with_slots(rows, "part")
    assert out.columns == [*rows.columns, "slot"]
    assert sorted(map(tuple, out.drop("slot").collect())) == sorted(map(tuple, rows.collect()))
    assert sorted((r.part, r.slot) for r in out.collect()) == sorted((i % 3, i // 3) for i in range(50))


def test_a_passage_stays_in_one_place(spark):
    passage = words(0, 60)
    texts = [f"{words(i, 80)} {passage} {words(i + 50, 70)}" for i in range(1, 5)] + [words(99, 200), None]
    out = {r.doc_id: r.text for r in substring_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert sum(passage in (t or "") for t in out.values()) == 1
    assert out[4] == texts[4] and out[5] is None


def test_a_block_of_lines_stays_in_one_place(spark):
    block = "\n".join(words(i, 6) for i in range(20))
    texts = [f"{words(i + 100, 5)}\n{block}\n{words(i + 200, 5)}" for i in range(3)] + [words(7, 9) + "\n" + words(8, 9)]
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_blocks(documents(spark, texts)).collect()}
    assert sum(block in t for t in out.values()) == 1 and out[3] == texts[3]
    assert all(words(i + 100, 5) in out[i] for i in range(3))


def test_short_blocks_of_lines_go_whole(spark):
    lines = lambda seed, n: [words(seed * 100 + i, 6) for i in range(n)]
    blocks = [lines(i, 2 + i % 5) for i in range(30)]
    texts = ["\n".join(lines(100 + 2 * i + j, 3) + b + lines(200 + 2 * i + j, 3)) for i, b in enumerate(blocks) for j in (0, 1)]
    texts += [f"{words(i, 7)}\n\nthe same line\n\n{words(i + 1, 8)}" for i in (9001, 9003)]
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_blocks(documents(spark, texts)).collect()}
    for i, b in enumerate(blocks):
        cut, whole = sorted((out[2 * i], out[2 * i + 1]), key=len)
        assert whole in texts and len(cut.split("\n")) == 6 and not set(b) & set(cut.split("\n"))
    assert [out[60], out[61]] == texts[60:]


def test_what_is_taken_out_stands_together_elsewhere(spark):
    a, b, c, d = (words(i, 8) for i in (1, 2, 3, 4))
    docs = [(a, b), (b, c), (a, b, c), (b, c, d), (c, d), (a, b, c, d), ("}", "}", a), ("}", "}", d), (a, a, a), (d, a, b)]
    for start in range(6):  # document keys depend on ids, so these give several orders
        texts = ["\n".join(lines) for lines in docs]
        df = documents(spark, texts).withColumn("doc_id", F.col("doc_id") + 100 * start)
        out = [r.text for r in line_dedup.remove_repeated_blocks(df).collect()]
        for pair in ((a, b), (b, c), (c, d)):
            assert any("\n".join(pair) in t for t in out)
        assert sum(t.count("}\n}") for t in out) == 2 and sum(map(len, out)) < sum(map(len, texts))


def test_word_ids_equal_the_library_with_a_small_memo(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_WORDS", 300)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ours, library = tokens.LibraryWords(tokens.tokenizer_text("word_bpe_49k.json")), Tokenizer.from_file(path)
    rng = random.Random(5)
    odd = ["The", "thé.", "ÉTÉ,", "don't", "a.b", "12", "!!", "中文", "ß", "İ", "x***", "", "\n", "\t", "\u3000", "e\u0301", "🙂",
           "J\u030c.", "É\u0304", "×.", "÷,a", "“.", "'S", "Σ.", "\u0085"]
    for i in range(40):
        texts = [rng.choice([" ", ""]).join(rng.choices(odd + words(i * 7 + j, 60).split(), k=80)) for j in range(5)] + [""]
        assert [np.frombuffer(x, "<u4").tolist() for x in ours.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_workers_hold_no_rare_words_and_little_text_at_once():
    ours = tokens.LibraryWords(tokens.tokenizer_text("word_bpe_49k.json"))
    ours.encode(["often " + " ".join(f"rare{i}" for i in range(5000)), "Often seldom"])
    assert "often" in ours.memo and "seldom" not in ours.memo and len(ours.memo) < 100
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 100_000, None] * 50})
    parts = list(tokens.slices([batch]))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert max(sum(len(t or "") for t in p.column("text").to_pylist()) for p in parts) < 1_200_000


def test_token_files_give_back_all_documents(spark, tmp_path):
    texts = [words(i, i * 3) for i in range(40)] + [None, "", "Ünï 中 12!"]
    vocabulary = tokens.tokenizer_text("word_bpe_49k.json")
    direct_codes.write_token_files(documents(spark, texts), f"{tmp_path}/files", vocabulary, end_id=2, segment_tokens=500)
    library, start = Tokenizer.from_str(vocabulary), 0
    rows = sorted(direct_codes.read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(texts)
    for r, text in zip(rows, texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(r.ids, "<u4").tolist() == want and (r.start, r.n_tokens) == (start, len(want))
        start += len(want)


def test_a_repeated_query_row_is_one_query(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 1.0])], "vec_id long, v array<double>")
    assert [tuple(r) for r in exact_search.top_k(vectors.where("vec_id = 1"), vectors, 2).collect()] == [(1, 1, 2, 2.0), (1, 2, 3, 1.0)]


def test_near_duplicate_links_equal_brute_force(spark):
    base = words(1, 120).split()
    texts = [" ".join(base[:i] + ["x"] + base[i + 1:]) for i in range(0, 110, 10)] + [" ".join(base)] * 2 + [words(i, 50) for i in range(2, 9)]
    sets = [{tuple(w[i: i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    want = {i: sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)}
    out = jaccard_join.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.n_links for r in out} == want
    assert {r.class_id for r in out if r.doc_id < 13} == {0} and all(r.class_id == r.doc_id for r in out if r.doc_id >= 13)


def test_language_of_held_out_texts(spark):
    # Made-up languages: each has an alphabet of its own with some letters shared.
    def text(seed, letters):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    model = language_id.train([text(i, l) for i in range(40) for l in ("abcdefg", "efghijk")], ["x", "y"] * 40, steps=60)
    found = list(language_id.predict([text(900, "abcdefg"), text(901, "efghijk"), "123 !", None], model))
    assert [f[0] for f in found] == ["x", "y", "und", "und"]


def test_a_language_with_short_texts_only_is_learned():
    # Made-up languages; all texts of the third are shorter than a window.
    def text(seed, letters, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    kinds = {"x": ("abcdefg", 60), "y": ("hijklmn", 60), "z": ("opqrstu", 5)}
    rows = [(text(i, *kind), name) for i in range(40) for name, kind in kinds.items()]
    model = language_id.train([r[0] for r in rows], [r[1] for r in rows], steps=60)
    assert [f[0] for f in language_id.predict([text(900, *kind) for kind in kinds.values()], model)] == ["x", "y", "z"]


def test_texts_stay_without_labels_and_with_many_languages(spark, monkeypatch):
    texts = [words(i, 30) for i in range(20)] + ["12 !", None]
    docs = documents(spark, texts)
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in language_id.keep_known_languages(bare).collect()} == set(range(20))
    # The same letters under five labels: the network can't tell them apart, so all scores are near one in five.
    alike = docs.withColumn("lang", F.concat(F.lit("l"), F.col("doc_id") % 5))
    monkeypatch.setattr(language_id, "train", lambda texts, labels, fit=language_id.train: fit(texts, labels, 20))
    assert {r.doc_id for r in language_id.keep_known_languages(alike).collect()} == set(range(20))


def test_packing_fills_sequences(spark):
    bins, fill = packing.SumOfSquares(100), {}
    lengths = [random.Random(i).randint(1, 100) for i in range(2000)]
    for n in lengths:
        s, offset = bins.place(n)
        assert fill.get(s, 0) == offset and offset + n <= 100
        fill[s] = offset + n
    assert bins.made == len(fill) and bins.made <= 1.1 * sum(lengths) / 100


def test_one_more_shard_takes_rows_only_into_itself(spark):
    key = F.col("id")
    df = spark.range(5000).select(sharding.shard_of(key, [1, 1, 2]).alias("a"), sharding.shard_of(key, [1, 1, 2, 1]).alias("b"))
    assert df.where("a != b AND b != 3").count() == 0
    assert abs(df.where("a = 2").count() / 5000 - 0.5) < 0.04
    slots = sharding.with_slots(df.select(F.col("a").alias("shard")))
    assert slots.groupBy("shard").agg((F.max("slot") + 1 == F.count("*")) & (F.countDistinct("slot") == F.count("*"))).where("NOT `{}`".format(
        slots.groupBy("shard").agg((F.max("slot") + 1 == F.count("*")) & (F.countDistinct("slot") == F.count("*"))).columns[1])).count() == 0


def test_searches_find_the_nearest_with_ties_to_smaller_ids(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 6)]) for i in range(300)] + [(i, [1.0] * 6) for i in range(300, 340)]
    rows += [(400, None), (401, [float("nan")] * 6)]
    vectors = exact_search.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    good = {i: np.array(v) for i, v in rows[:340]}
    want = {(q, r + 1, v) for q in range(0, 340, 20) for r, (_, v) in enumerate(sorted((-good[q] @ good[v], v) for v in good if v != q)[:5])}
    assert {(r.query_id, r.rank, r.vec_id) for r in exact_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, 5).collect()} == want
    found = {(r.query_id, r.rank, r.vec_id) for r in neighbour_graph.nearest(vectors, F.col("vec_id") % 20 == 0, 5).collect()}
    assert len({(q, v) for q, _, v in found} & {(q, v) for q, _, v in want}) >= 0.9 * len(want)


def test_a_very_long_vector_does_not_hide_the_others(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "CELL", 64)
    rng = np.random.default_rng(6)
    v = rng.normal(size=(100, 24))[rng.integers(0, 100, 6000)] + 0.4 * rng.normal(size=(6000, 24))
    v *= rng.lognormal(0, 0.4, (6000, 1))
    v[7] *= 1000
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, v array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbour_graph.nearest(vectors, F.col("vec_id") % 20 == 0, 10).collect()}
    score = v[::20] @ v.T
    score[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    want = {(20 * q, int(i)) for q, row in enumerate(np.argsort(-score, 1)[:, :10]) for i in row}
    assert len(found & want) >= 0.9 * len(want)


def test_the_nearest_are_found_among_near_copies(spark):
    rng = np.random.default_rng(8)
    v = rng.normal(size=(4, 16))[rng.integers(0, 4, 2000)] + 0.001 * rng.normal(size=(2000, 16))
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, v array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbour_graph.nearest(vectors, F.col("vec_id") % 20 == 0, 10).collect()}
    score = v[::20] @ v.T
    score[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    want = {(20 * q, int(i)) for q, row in enumerate(np.argsort(-score, 1)[:, :10]) for i in row}
    assert len(found & want) >= 0.95 * len(want)


def test_the_lowest_score_of_all_labelled_texts_sets_the_limit(spark):
    found = spark.range(2000).selectExpr("'en' AS lang", "'en' AS lang_pred", "IF(id = 1234, 0.54, 0.9) AS score").unionByName(
        spark.createDataFrame([(None, "en", 0.5), ("en", "und", 0.0)], "lang string, lang_pred string, score double"))
    assert language_id.least_score(found, 2) == pytest.approx(0.51, abs=1e-5)
