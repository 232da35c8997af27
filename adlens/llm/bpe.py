"""Byte-level BPE as a streaming transducer with a bounded lookahead, and its decoder.

Encoding reads text piece by piece and emits ids as soon as nothing that follows can change them:

- A word (a match of the vocabulary's split pattern) whose end has been read is final.
- Inside a word that is still growing, a token is final once it ends ``lookahead`` bytes before
  the last byte read. ``sufficient_lookahead`` derives that number from the merge list.

So memory depends on the merge list, not on the length of the text or of a word. Final words are
merged many at a time as columns of a matrix, and a bounded memo keeps frequent ones.

Decoding maps ids to bytes and runs an incremental UTF-8 decoder over them, so a character whose
bytes are spread over tokens or pieces comes out whole.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import regex

# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# How a run of the pattern's last characters goes on, by the kind of its last character.
RUNS = [regex.compile(p) for p in (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+", r"\s+")]
# A single space between two other characters starts a word, whatever stands around it.
CUT = re.compile(r"(?<=\S) (?=\S)")
LOOSE_SPACE = re.compile(r" \s|\s |^ | $")
NO_RANK = np.int32(2**31 - 1)
LONG_WORD = 48
MEMO_WORDS = 400_000
PIECE_CHARS = 1 << 16


def byte_alphabet() -> dict[str, int]:
    """Character that stands for each byte: printable bytes stand for themselves, the others follow from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[int, int]], first_parts: dict[int, int], length: list[int]) -> int:
    """Bytes before the end of the text read so far beyond which no later text can change a token.

    Run the merges over a text and over the same text with more appended. Up to some boundary both
    agree. A merge (x, y) moves that boundary left only if x ends there and y starts there, and then
    by the length of x. The next merge to move it has a higher rank, and its right part begins with
    the x that was moved over, as a token built on the way to that right part. The longest such chain
    bounds the distance; it is found in one pass over the merges. ``first_parts`` gives the left part
    each merged token was built from.
    """
    reach: dict[int, int] = {}
    longest = 0
    for left, right in merges:
        best, part = 0, right
        while part is not None:
            best = max(best, reach.get(part, 0))
            part = first_parts.get(part)
        total = length[left] + best
        reach[left] = max(reach.get(left, 0), total)
        longest = max(longest, total)
    return longest


class ByteBPE:
    """A byte-level BPE vocabulary, read from the JSON text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = (bytes(alphabet[c] for c in token) if all(c in alphabet for c in token)
                                   else token.encode())
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        merges = [(vocab[a], vocab[b]) for a, b in pairs]
        merged = [vocab[a + b] for a, b in pairs]
        self.lookahead = sufficient_lookahead(merges, {m: a for m, (a, _) in zip(merged, merges)},
                                              [len(b) for b in self.token_bytes])
        self.window = 2 * (self.lookahead + max(map(len, self.token_bytes)))
        self.of_byte = np.zeros(256, np.int32)
        for char, b in alphabet.items():
            self.of_byte[b] = vocab[char]
        self.size = size
        keys = np.array([a * size + b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array(merged, np.int32)
        self.added_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
                                         + ")") if self.added else None
        self.memo: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids; NO_RANK where there is none or an id is -1."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_RANK)

    def merge_equal_lengths(self, words: list[bytes], n: int) -> list[bytes]:
        """Ids of words of n bytes each, as little-endian 32-bit integers; one matrix column a word."""
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8).reshape(-1, n).T]
        done = np.full((n, len(words)), -1, np.int32)
        count = np.full(len(words), n)
        here = np.arange(len(words))
        rank = self._rank(ids[:-1], ids[1:]) if n > 1 else np.empty((0, len(words)), np.int32)
        row = np.arange(n)[:, None]
        while len(rank) and len(here):
            at = rank.argmin(axis=0)
            cols = np.arange(len(here))
            best = rank[at, cols]
            stays = best < NO_RANK
            if not stays.all():
                done[: len(ids), here[~stays]] = ids[:, ~stays]
                ids, rank, at, best, here = ids[:, stays], rank[:, stays], at[stays], best[stays], here[stays]
                cols = np.arange(len(here))
                if not len(here):
                    break
            # Drop the right part of the merged pair from each column and put the merged id in place of the left one.
            ids = np.where(row[: len(ids) - 1] > at, ids[1:], ids[:-1])
            new = self.merged[best]
            ids[at, cols] = new
            count[here] -= 1
            if len(rank) == 1:
                rank = rank[:0]
                break
            rank = np.where(row[: len(rank) - 1] >= at, rank[1:], rank[:-1])
            left, right = at > 0, at < len(ids) - 1
            rank[at[left] - 1, cols[left]] = self._rank(ids[at[left] - 1, cols[left]], new[left])
            rank[at[right], cols[right]] = self._rank(new[right], ids[at[right] + 1, cols[right]])
        done[: len(ids), here] = ids
        data = np.ascontiguousarray(done.T).astype("<u4").tobytes()
        return [data[i * 4 * n: i * 4 * n + 4 * k] for i, k in enumerate(count.tolist())]

    def merge_words(self, words: Iterable[bytes], block: int = 8192) -> dict[bytes, bytes]:
        """Ids of each distinct word as little-endian 32-bit integers."""
        by_length: dict[int, list[bytes]] = {}
        for w in set(words):
            by_length.setdefault(len(w), []).append(w)
        out: dict[bytes, bytes] = {}
        for n, same in by_length.items():
            if n > LONG_WORD:
                out.update((w, OpenWord(self).close(w)) for w in same)
                continue
            for i in range(0, len(same), block):
                part = same[i: i + block]
                out.update(zip(part, self.merge_equal_lengths(part, n)))
        return out

    def _chunk_ids(self, chunks: Iterable[str]) -> dict[str, bytes]:
        """Ids of each chunk of whole words."""
        split = {c: [w.encode() for w in WORDS.findall(c)] for c in chunks}
        ids = self.merge_words(w for words in split.values() for w in words)
        return {c: b"".join([ids[w] for w in words]) for c, words in split.items()}

    @staticmethod
    def _chunks(text: str) -> list[str]:
        """The text cut at single spaces, each chunk after the first without its leading space."""
        return CUT.split(text) if LOOSE_SPACE.search(text) else text.split(" ")

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that end where a word ends, as little-endian 32-bit integers."""
        cut = [self._chunks(t) for t in texts]
        wanted: set[str] = set()
        for chunks in cut:
            wanted.update(chunks[1:])
        missing = {w for w in wanted if w not in self.memo}
        if len(self.memo) + len(missing) > MEMO_WORDS:
            self.memo, missing = {}, wanted
        spaced = self._chunk_ids([" " + c for c in missing] + [c[0] for c in cut])
        known = self.memo
        known.update((c, spaced[" " + c]) for c in missing)
        return [spaced[c[0]] + b"".join(map(known.__getitem__, c[1:])) for c in cut]

    def encode_stream(self, pieces: Iterable[str]) -> Iterator[bytes]:
        """Ids of one text without added tokens that arrives in pieces, in constant memory."""
        held, run, word = "", None, None
        for piece in pieces:
            held += piece
            if run is not None:
                more = run.match(held)
                end = more.end() if more else 0
                goes_on = end == len(held)
                if run is RUNS[3]:  # the last white space may belong to the next word
                    end = max(end - 1, 0)
                yield word.feed(held[:end].encode())
                held = held[end:]
                if goes_on:
                    continue
                yield word.close()
                run = None
            if len(held) < PIECE_CHARS:
                continue
            final, held = self._final_words(held)
            yield final
            if len(held) >= PIECE_CHARS:  # one word that is still growing
                run, word = next(r for r in RUNS if r.match(held[-1])), OpenWord(self)
                end = len(held) - (run is RUNS[3])
                yield word.feed(held[:end].encode())
                held = held[end:]
        if run is not None:
            yield word.close(held.encode())
        elif held:
            yield self.encode_whole([held])[0]

    def _final_words(self, held: str) -> tuple[bytes, str]:
        """Ids of the words in the text read so far that are final, and the rest of the text."""
        cut = held.rfind(" ", 1, len(held) - 1)
        if cut > 0 and not held[cut - 1].isspace() and not held[cut + 1].isspace():
            return self.encode_whole([held[:cut]])[0], held[cut:]
        words = WORDS.findall(held)
        # The last word may still grow; so may the one before it, if both are a letter ("'" and "r" become "'re").
        last = 2 if len(words) > 1 and len(words[-1]) + len(words[-2]) < 4 else 1
        done = [w.encode() for w in words[:-last]]
        ids = self.merge_words(done)
        return b"".join([ids[w] for w in done]), "".join(words[-last:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, added tokens included, as little-endian 32-bit integers."""
        parts = [self.added_split.split(t) if self.added_split else [t] for t in texts]
        short = [p for ps in parts for p in ps if p not in self.added and len(p) <= PIECE_CHARS]
        known = iter(self.encode_whole(short))
        out = []
        for ps in parts:
            ids = []
            for p in ps:
                if p in self.added:
                    ids.append(self.added[p].to_bytes(4, "little"))
                elif len(p) <= PIECE_CHARS:
                    ids.append(next(known))
                else:
                    ids.extend(self.encode_stream(p[i: i + PIECE_CHARS] for i in range(0, len(p), PIECE_CHARS)))
            out.append(b"".join(ids))
        return out

    def decode_stream(self, pieces: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of ids that arrive in pieces; bytes that are no UTF-8 become replacement characters."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in pieces:
            yield state.decode(b"".join(map(self.token_bytes.__getitem__, ids.tolist())))
        yield state.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        return "".join(self.decode_stream(ids[i: i + PIECE_CHARS] for i in range(0, len(ids), PIECE_CHARS)))


class OpenWord:
    """A word that arrives in pieces: feed() and close() return the ids that have become final."""

    def __init__(self, vocabulary: ByteBPE):
        self.vocabulary, self.held = vocabulary, b""

    def feed(self, data: bytes) -> bytes:
        v, out = self.vocabulary, []
        for i in range(0, len(data), v.window):
            self.held += data[i: i + v.window]
            if len(self.held) < v.window:
                continue
            merged = v.merge_equal_lengths([self.held], len(self.held))[0]
            ends = np.cumsum([len(v.token_bytes[t]) for t in np.frombuffer(merged, "<u4")])
            final = int(np.searchsorted(ends, len(self.held) - v.lookahead, "right"))
            if final:
                out.append(merged[: 4 * final])
                self.held = self.held[int(ends[final - 1]):]
        return b"".join(out)

    def close(self, data: bytes = b"") -> bytes:
        out, held = self.feed(data), self.held
        self.held = b""
        return out + (self.vocabulary.merge_equal_lengths([held], len(held))[0] if held else b"")
