"""Token ids of whole texts in Spark: encoded, decoded, and looked up word by word.

Ids travel as one binary value per text, little-endian unsigned 32-bit integers, so Spark can hash,
count and store them without Python. A null text counts as empty.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.bpe import ByteBPE
from adlens.sources.tables import read_table

SLICE_BYTES = 1 << 20
MEMO_WORDS = 200_000
LOOK_UP_WORDS = 10_000
LATIN = re.compile("[a-zß-öø-ÿ]+")
# Kinds of bytes: ASCII letters, the white space that texts mostly have, and marks that no letter before them joins.
OTHER, UPPER, LOWER, SPACE, MARK = range(5)
KINDS = bytes(UPPER if c in string.ascii_uppercase else LOWER if c in string.ascii_lowercase else SPACE if c in " \t\r\n"
              else MARK if c in string.punctuation and c != "'" else OTHER for c in map(chr, range(256)))
_loaded: dict[tuple[str, str], object] = {}


class LibraryWords:
    """Ids by the tokenizers library for vocabularies that drop white space, with a memo of words.

    Such a vocabulary never joins characters across white space, nor a letter and a mark after it, so the ids of a text
    are those of its words in turn. Words are told apart and counted out in Arrow and numpy; Python sees each distinct
    word of a call once, and the library each word that the memo lacks. The memo gets the words that a call has twice.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        suffix = spec["model"].get("end_of_word_suffix")
        self.closing = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        if suffix:
            self.closing[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        # The same merges without the steps that change nothing in lower-case Latin words.
        spec |= {"normalizer": None, "truncation": None, "padding": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
        self.bare = Tokenizer.from_str(json.dumps(spec))
        self.lowers = self._ids("Aé") == self._ids("aé")
        self.memo: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _words(self, texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
        """The words of all texts, in lower case where that changes no id, and the number of words before each text's end."""
        column = pa.array(texts, pa.large_string())
        ends = np.frombuffer(column.buffers()[1], np.int64)[1: len(texts) + 1]
        raw = (column.buffers()[2] or pa.py_buffer(b"")).to_pybytes()[: ends[-1]]
        data, kind = np.frombuffer(bytearray(raw), np.uint8), np.frombuffer(raw.translate(KINDS), np.uint8)
        wide = np.append(False, data == 0xC3)[:-1]  # the second byte of a letter from À to ÿ, or of × or ÷
        letter = (kind == UPPER) | (kind == LOWER) | wide & (data != 0x97) & (data != 0xB7)
        space = kind == SPACE
        opens = np.append(True, space)[:-1] | (kind == MARK) & np.append(False, letter)[:-1]
        opens[ends[:-1][ends[:-1] < len(data)]] = True
        starts = np.flatnonzero(opens & ~space)
        if self.lowers:
            # A letter before a combining character may form another with it, which depends on its case.
            data[((kind == UPPER) | wide & letter & (data < 0x9F)) & np.append(data < 0xCC, True)[1:]] += 32
        # Without white space, each word ends where the next begins.
        kept = np.cumsum(~space, dtype=np.int32)
        offsets = np.append(kept[starts] - 1, kept[-1:] if len(kept) else 0).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~space]))
        return words, np.searchsorted(starts, ends)

    def _look_up(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words by the library.

        Lower-case Latin words go 256 to a call. The last id of each closes it, which shows where the next begins.
        """
        found = {}
        latin = [w for w in words if LATIN.fullmatch(w)] if self.closing.any() else []
        groups = [latin[i: i + 256] for i in range(0, len(latin), 256)]
        for group, e in zip(groups, self.bare.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            ends = (4 * (np.flatnonzero(self.closing[ids]) + 1)).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                found.update((w, data[a:b]) for w, a, b in zip(group, [0, *ends], ends))
        rest = [w for w in words if w not in found]
        for w, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            found[w] = np.array(e.ids, "<u4").tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, as little-endian 32-bit integers."""
        if not texts:
            return []
        words, ends = self._words(texts)
        coded = words.dictionary_encode()
        distinct, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        missing, new = [w for w in distinct if w not in self.memo], {}
        for i in range(0, len(missing), LOOK_UP_WORDS):
            new |= self._look_up(missing[i: i + LOOK_UP_WORDS])
        known = [new[w] if w in new else self.memo[w] for w in distinct]
        # Most distinct words are rare; they would fill the memory of every worker and hardly be asked for again.
        again = {w: new[w] for w, n in zip(distinct, np.bincount(at, minlength=len(distinct)).tolist()) if n > 1 and w in new}
        if len(self.memo) + len(again) > MEMO_WORDS:
            self.memo = {w: self.memo[w] for w in distinct if w in self.memo}
        self.memo |= again
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        first, ids = np.cumsum(size) - size, np.frombuffer(b"".join(known), "<u4")
        sizes = size[at]
        total = np.append(0, np.cumsum(sizes))
        data = ids[np.repeat(first[at] - total[:-1], sizes) + np.arange(total[-1])].tobytes()
        stops = (4 * total[ends]).tolist()
        return [data[a:b] for a, b in zip([0, *stops], stops)]


def vocabulary(kind: type, tokenizer_json: str):
    """The vocabulary of a tokenizer file, loaded once per Python process."""
    key = (kind.__name__, tokenizer_json)
    if key not in _loaded:
        _loaded[key] = kind(tokenizer_json)
    return _loaded[key]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Record batches cut so that each holds about a MB of text, or one longer text.

    Arrow keeps what it frees for later use, in each Python process. It gives that back after every slice, so that a
    worker holds little more than its vocabulary and one batch.
    """
    for batch in batches:
        size = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(column)]) // SLICE_BYTES
        starts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(size)]
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
                pa.default_memory_pool().release_unused()


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def with_ids(texts: DataFrame, tokenizer_json: str, kind: type = ByteBPE, decode: bool = False) -> DataFrame:
    """Add ``ids`` to a table with a ``text`` column, and ``decoded``, the text those ids stand for, if asked.

    Columns of these names are replaced; all others stay. One row comes out for each that goes in.
    """
    kept = texts.drop("ids", "decoded")
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = f"{kept.limit(0)._jdf.schema().toDDL()}, ids binary" + ", decoded string" * decode

    def run(batches):
        v = vocabulary(kind, shared.value)
        for part in slices(batches):
            ids = v.encode([t or "" for t in part.column("text").to_pylist()])
            out = part.append_column("ids", pa.array(ids, pa.binary()))
            if decode:
                out = out.append_column("decoded", pa.array([v.decode(np.frombuffer(i, "<u4")) for i in ids], pa.string()))
            yield out

    return kept.mapInArrow(run, schema)


def round_trip_digests(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with a byte-level vocabulary, decode the ids, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers), decoded_sha256
    (of the decoded text in UTF-8), same_text (whether decoding gave the text back).
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return with_ids(docs, tokenizer_text("byte_bpe_50k.json", tokenizer_dir), decode=True).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same_text"))

