"""Byte-pair encoding and decoding of documents, with a segment tree over
pair ranks.

A word's symbols are the leaves of a segment tree whose values are the merge
ranks of adjacent pairs, so the root names the leftmost pair of lowest rank.
Merging it changes three leaves, and only their paths to the root are renewed,
until no pair can merge. Many words are merged at once: the trees of words of
like length are the rows of one NumPy array.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NONE = np.int64(1) << 62

#: Leaves of the trees merged at a time, so that they stay in the CPU's cache.
_TREE_LEAVES = 1 << 15

#: A blank between two characters that aren't white space starts a new word.
_CUT = regex.compile(r"(?<=[^\s\x1c-\x1f])(?= [^\s\x1c-\x1f])")

#: Stands between chunks that are split into words together.
_MARK = "\x1e"

#: Split patterns of the two supported kinds of vocabulary: lower-case words
#: with an end-of-word mark, and byte-level words that carry their space.
_WORD_END = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> list[str]:
    """The printable stand-in of each byte: itself where it is printable,
    else the next free code point from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class _PairTable:
    """Merge rank and merged id of pairs of ids, looked up in bulk.

    A hashed array holds the pairs; where several share a place, it says so
    and a small sorted list of those pairs is searched.
    """

    _BITS = 20
    _MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pairs: np.ndarray, merged: np.ndarray) -> None:
        keys = self._keys(pairs[:, 0], pairs[:, 1])
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.merged = merged
        slots = self._slots(keys)
        shared = np.bincount(slots, minlength=1 << self._BITS)[slots] > 1
        self.table = np.full(1 << self._BITS, len(keys), np.int32)
        self.table[slots] = np.where(shared, -1, np.arange(len(keys)))
        order = np.flatnonzero(shared)[np.argsort(keys[shared])]
        self.rest = np.append(keys[order], np.uint64(2**64 - 1))
        self.rest_rank = np.append(order, len(keys))

    @staticmethod
    def _keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * self._MULTIPLIER) >> np.uint64(64 - self._BITS)).view(np.int64)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where the pair can't merge."""
        keys = self._keys(a, b)
        found = self.table[self._slots(keys)]
        shared = np.flatnonzero(found < 0)
        if len(shared):
            found[shared] = self.rest_rank[np.searchsorted(self.rest, keys[shared])]
        return np.where(self.keys[found] == keys, found, -1)


class BytePairEncoder:
    """Encodes and decodes text as the vocabulary file's own library does.

    ``vocabulary`` is the content of a tokenizer JSON file with a byte-level
    BPE model, with or without end-of-word marks. Special tokens written out
    in a text get their own id; none are added. At most ``cache_words``
    encoded words are kept.
    """

    def __init__(self, vocabulary: str, cache_words: int = 400_000) -> None:
        spec = json.loads(vocabulary)
        vocab: dict[str, int] = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.lower = bool(suffix)
        split = _WORD_END if suffix else _BYTE_LEVEL
        self.plain = regex.compile(split)
        self.pattern = regex.compile(_MARK + "|" + split.replace("[^\\s", "[^\\s" + _MARK))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_re = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._pairs = _PairTable(
            np.array([[vocab[a], vocab[b]] for a, b in merges], np.int64).reshape(-1, 2),
            np.array([vocab[a + b] for a, b in merges], np.int64),
        )
        letters = _byte_letters()
        self._inner = np.array([vocab[x] for x in letters], np.int64)
        self._last = np.array([vocab[x + suffix] for x in letters], np.int64)
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        as_byte = {x: b for b, x in enumerate(letters)}
        self._token_bytes = [
            t.encode() if t in self.special else bytes(as_byte[x] for x in t) for t in self.tokens
        ] if not suffix else []
        self.cache_words = cache_words
        self._cache: dict[str, bytes] = {}

    # encoding

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """``encode`` of each text; words new to the cache are merged together."""
        chunked = [self._chunks(t) for t in texts]
        known = self._cache
        new = list(set().union(*chunked).difference(known))
        if new:
            known.update(self._encode_chunks(new))
        encoded = [b"".join(map(known.__getitem__, chunks)) for chunks in chunked]
        if len(known) > self.cache_words:
            for c in new:
                del known[c]
        return encoded

    def _chunks(self, text: str) -> list[str]:
        """Cut a text where no token can span the cut, mostly at spaces."""
        if self.lower:  # white space is never part of a token
            return text.replace("\n", " ").split(" ")
        if " ".join(text.split()) != text.replace("\n", " "):
            return [_MARK + c for c in _CUT.split(text)]
        # all white space is single and inside the text: a chunk carries the
        # newline before it, and stands for itself after a blank without one
        chunks = text.replace("\n", " \n").split(" ")
        chunks[0] = _MARK + chunks[0]
        return chunks

    def _encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of each chunk. All plain ones are split into words in one go,
        each with a mark before it; the others one by one."""
        raw = [] if self.lower else [c for c in chunks if c[:1] == _MARK]
        odd: set[str] = set()
        every = "".join(chunks)
        if "<|" in every or every.count(_MARK) > len(raw) or any(c[-1:].isspace() for c in raw):
            odd = {c for c in chunks if "<|" in c or _MARK in c[not self.lower :] or c[:1] == _MARK and c[-1:].isspace()}
            raw = [c for c in raw if c not in odd]
        left_out = odd.union(raw)
        plain = [c for c in chunks if c not in left_out] if left_out else chunks
        before = _MARK if self.lower else _MARK + " "
        text = before + before.join(plain) if plain else ""
        if not self.lower:
            text = text.replace(_MARK + " \n", _MARK + "\n") + "".join(raw)
        words = self.pattern.findall(self._normal(text))
        ids, counts, marks = self._merge_words(words)
        cuts = [*(4 * np.cumsum(counts)[marks]).tolist(), 4 * len(ids)]
        encoded = ids.astype("<u4").tobytes()
        out = dict(zip([*plain, *raw], map(encoded.__getitem__, map(slice, cuts, cuts[1:])), strict=True))
        for c in odd:
            text = c if self.lower or c[:1] == "\n" else " " + c
            out[c] = self._encode_odd(c[1:] if not self.lower and c[:1] == _MARK else text)
        return out

    def _encode_odd(self, chunk: str) -> bytes:
        """Ids of a chunk with special tokens, marks or blanks at its ends."""
        out = []
        for k, part in enumerate(self._special_re.split(chunk)):
            if k % 2:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                ids, _, _ = self._merge_words(self.plain.findall(self._normal(part)), marked=False)
                out.append(ids.astype("<u4").tobytes())
        return b"".join(out)

    def _normal(self, text: str) -> str:
        if not self.lower or text.isascii():
            return text.lower() if self.lower else text
        text = unicodedata.normalize("NFC", text)
        # letter by letter where the word's end would change the lower case
        return "".join(map(str.lower, text)) if "Σ" in text else text.lower()

    def _merge_words(self, words: list[str], marked: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in a row, the number of ids of each word, and
        which words are marks; marks get no ids."""
        data = np.frombuffer("".join(words).encode(), np.uint8)
        letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        bounds = letters[np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))))]
        starts, sizes = bounds[:-1], np.diff(bounds)
        is_mark = data[starts] == ord(_MARK) if marked and len(data) else np.zeros(len(words), bool)
        width = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        merged = np.full(len(data), -1, np.int32)
        for w in np.unique(width).tolist():
            rows = np.flatnonzero((width == w) & ~is_mark)
            step = max(1, _TREE_LEAVES // w)
            for k in range(0, len(rows), step):
                part = rows[k : k + step]
                self._merge_rows(data, starts[part], sizes[part], w, merged)
        kept = merged >= 0
        counts = np.add.reduceat(kept, starts, dtype=np.int64) if len(data) else np.zeros(0, np.int64)
        return merged[kept], counts, np.flatnonzero(is_mark)

    def _merge_rows(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, w: int, out: np.ndarray) -> None:
        """Merge words of at most ``w`` bytes; ids go to ``out`` at the place
        of their first byte."""
        n, shift = len(starts), w.bit_length() - 1
        place = np.arange(w)
        inside = place < sizes[:, None]
        at = (starts[:, None] + place)[inside]
        sym = np.full((n, w), -1, np.int64)
        sym[inside] = self._inner[data[at]]
        last = starts + sizes - 1
        sym[np.arange(n), sizes - 1] = self._last[data[last]]
        sym = sym.ravel()
        flat = np.arange(n * w)
        following = np.where((flat.reshape(n, w) + 1 < (np.arange(n) * w + sizes)[:, None]).ravel(), flat + 1, -1)
        previous = np.where(flat & (w - 1) > 0, flat - 1, -1)
        leaves = np.full(n * w, _NONE)
        pairs = np.flatnonzero(following >= 0)
        leaves[pairs] = self._values(sym[pairs], sym[pairs + 1], pairs & (w - 1), w)
        levels = [leaves]
        while len(levels[-1]) > n:
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        active = np.flatnonzero(levels[-1] < _NONE)
        while len(active):
            best = levels[-1][active]
            left = active * w + (best & (w - 1))
            right = following[left]
            after = following[right]
            before = previous[left]
            sym[left] = self._pairs.merged[best >> shift]
            sym[right] = -1
            following[left] = after
            has_after, has_before = after >= 0, before >= 0
            previous[after[has_after]] = left[has_after]
            leaves[right] = _NONE
            leaves[left] = _NONE
            a = left[has_after]
            leaves[a] = self._values(sym[a], sym[after[has_after]], a & (w - 1), w)
            b = before[has_before]
            leaves[b] = self._values(sym[b], sym[left[has_before]], b & (w - 1), w)
            changed = np.concatenate((left, right, b))
            for low, high in zip(levels, levels[1:], strict=False):
                changed = changed >> 1
                high[changed] = np.minimum(low[2 * changed], low[2 * changed + 1])
            active = active[levels[-1][active] < _NONE]
        out[at] = sym.reshape(n, w)[inside]

    def _values(self, a: np.ndarray, b: np.ndarray, at: np.ndarray, w: int) -> np.ndarray:
        """Leaf values: the smallest is the lowest rank, then the leftmost."""
        rank = self._pairs.ranks(a, b)
        return np.where(rank >= 0, rank * w + at, _NONE)

    # decoding

    def decode(self, ids: bytes) -> str:
        """Text of little-endian unsigned 32-bit ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.lower:  # tokens keep their end-of-word marks, set apart by blanks
            return " ".join(map(self.tokens.__getitem__, numbers))
        return b"".join(map(self._token_bytes.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> BytePairEncoder:
    return BytePairEncoder(vocabulary)


#: Documents encoded at a time, which bounds what a task holds.
_BATCH = 256


def encoder_source(spark: SparkSession, path: str) -> Callable[[], BytePairEncoder]:
    """A function that gives each Python worker its encoder for the file at
    ``path``, which only the driver has to reach."""
    with open(path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    return lambda: _encoder(vocabulary.value)


def encoded_batches(
    encoder: BytePairEncoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Document ids and token ids of Arrow batches with the columns ``doc_id``
    and ``text``, a few documents at a time."""
    for batch in batches:
        for k in range(0, batch.num_rows, _BATCH):
            part = batch.slice(k, _BATCH)
            texts = part.column("text").to_pylist()
            yield part.column("doc_id"), encoder.encode_all([t or "" for t in texts])


def encode_documents(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Token ids of every whole text: ``doc_id, n_tokens, ids`` and, if asked
    for, ``decoded``, the text decoded from those ids.

    ``ids`` holds little-endian unsigned 32-bit integers. There is one row per
    input row, in no order; null and empty texts have no tokens. Other columns
    of ``docs`` are ignored. Very long texts are encoded whole.
    """
    encoder = encoder_source(docs.sparkSession, vocabulary_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, encoded in encoded_batches(encoder(), batches):
            columns = [doc_ids, pa.array([len(x) // 4 for x in encoded], pa.int64()), pa.array(encoded, pa.binary())]
            if decode:
                columns.append(pa.array(map(encoder().decode, encoded), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", "n_tokens", "ids", "decoded"][: 4 if decode else 3]
    id_type = plain.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids binary" + (", decoded string" if decode else "")
    return plain.mapInArrow(encode, schema)
