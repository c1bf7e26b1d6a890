"""Byte-level BPE encoding as a streaming transducer, and incremental decoding.

A merge can depend on bytes to its right, but only over a bounded distance. The
merge list gives that distance (``lookahead``): a merge's right part may lose its
own end to an earlier merge, which may in turn be undone by one further right, and
so on with ever earlier merges. A token that ends at least this far before the
last byte seen is final. Long words are thus encoded window by window, each window's
stable tokens being emitted before more bytes are read. Words that fit a window are
encoded many at a time in NumPy. Long texts are split into words piece by piece, so
beside a text and its results memory does not grow with the text.

Decoding maps ids to bytes and feeds them to an incremental UTF-8 decoder, which
holds back incomplete characters between chunks.

The vocabulary is a ``tokenizer.json`` file of the byte-level BPE kind; anything
that such a file may hold besides (normalizers, unknown tokens, other splits)
is refused. Null text is encoded like empty text: no tokens.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from payscope.sources.storage import read_text

# The split pattern of byte-level BPE vocabularies; {L} and {N} are Unicode 16's letters and numbers.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
# Letters and numbers that Unicode 17 added, as a character class body.
LATER = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    r"\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    r"\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    r"\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    r"\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    r"\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
NO_MERGE = np.int32(2**31 - 1)
CHUNK_CHARS = 1 << 20
CACHED_WORDS = 200_000
CACHED_CHARS = 1 << 22
WORDS_AT_ONCE = 100_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes that must follow a token's end before it is certain to stay."""
    right_part: dict[str, str] = {}
    reach: dict[str, int] = {}  # bytes after a token that decide whether it is merged with what follows
    for left, right in merges:
        beyond, end = 0, right
        while end:
            beyond = max(beyond, reach.get(end, 0))
            end = right_part.get(end, "")
        reach[left] = max(reach.get(left, 0), len(right) + beyond)
        right_part.setdefault(left + right, right)
    return max(reach.values(), default=0)


class ByteBpe:
    """Merge tables of one vocabulary, small enough to travel with every task."""

    def __init__(self, definition: str):
        d = json.loads(definition)
        model, split = d["model"], d.get("pre_tokenizer") or {}
        plain = model["type"] == "BPE" and not any(
            model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix",
                                   "byte_fallback", "ignore_merges"))
        if not plain or d.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") \
                or not split.get("use_regex", True):
            raise ValueError("not a plain byte-level BPE vocabulary")
        added = d.get("added_tokens", [])
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in neighbouring text are not supported")
        to_byte = byte_characters()
        vocab = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.key = hashlib.sha256(definition.encode()).hexdigest()
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * self.lookahead + 64
        self.added = {t["content"]: t["id"] for t in added}
        self.token_bytes = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()
                            if all(c in to_byte for c in token)}
        self.token_bytes |= {i: token.encode() for token, i in self.added.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in to_byte.items():
            self.byte_ids[byte] = vocab[char]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges] or [-1], np.int64)
        self.pairs, first = np.unique(pairs, return_index=True)
        self.ranks = first.astype(np.int32)
        self.results = np.array([vocab[a + b] for a, b in merges] or [0], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and each word's token count.

        All words advance together: in each step every word applies its earliest
        merge wherever it occurs; finished words leave.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        out, counts = np.zeros(len(ids), np.int64), np.zeros(len(words), np.int64)
        rank = np.full(len(ids), NO_MERGE, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        while len(ids):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            length = np.diff(np.r_[first, len(ids)])
            best = np.minimum.reduceat(rank, first)
            done = best == NO_MERGE
            if done.any():
                own = word[first[done]]
                counts[own] = length[done]
                leaves = np.repeat(done, length)
                offset = np.arange(len(ids)) - np.repeat(first, length)
                out[starts[word[leaves]] + offset[leaves]] = ids[leaves]
                stay = ~leaves
                ids, word, rank, best, length = ids[stay], word[stay], rank[stay], best[~done], length[~done]
                if not len(ids):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, length))
            if len(hit) > 1:  # in a run of one token, pairs overlap: take every second from the left
                position = np.arange(len(hit))
                new_run = np.r_[True, np.diff(hit) != 1]
                hit = hit[(position - np.maximum.accumulate(np.where(new_run, position, 0))) % 2 == 0]
            ids[hit] = self.results[rank[hit]]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            now = hit - np.arange(len(hit))
            ids, word, rank = ids[keep], word[keep], rank[keep]
            changed = np.unique(np.r_[now, now[now > 0] - 1])
            last = changed == len(ids) - 1
            after = np.minimum(changed + 1, len(ids) - 1)
            rank[changed] = np.where(last | (word[changed] != word[after]), NO_MERGE,
                                     self._rank(ids[changed], ids[after]))
        filled = np.arange(len(out)) - np.repeat(starts, sizes) < np.repeat(counts, sizes)
        return out[filled], counts

    def stream(self, chunks: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Encode one word that arrives in chunks, emitting tokens once they are stable."""
        held = b""
        for chunk in chunks:
            for at in range(0, len(chunk), self.window):
                held += chunk[at : at + self.window]
                if len(held) > self.window:
                    ids, _ = self.merge([held])
                    ends = np.cumsum([len(self.token_bytes[i]) for i in ids.tolist()])
                    stable = int(np.searchsorted(ends, len(held) - self.lookahead, "right"))
                    if stable:
                        yield ids[:stable]
                        held = held[int(ends[stable - 1]) :]
        if held:
            yield self.merge([held])[0]

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids as little-endian 32-bit integers."""
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at : at + WORDS_AT_ONCE]
            raw = [w.encode() for w in part]
            short = [i for i, b in enumerate(raw) if len(b) <= self.window]
            if len(short) < len(raw):
                for i, b in enumerate(raw):
                    if len(b) > self.window:
                        yield part[i], b"".join(x.astype("<u4").tobytes() for x in self.stream([b]))
            ids, counts = self.merge([raw[i] for i in short])
            packed, end = ids.astype("<u4").tobytes(), 0
            for i, n in zip(short, (4 * counts).tolist()):
                yield part[i], packed[end : end + n]
                end += n


class Encoder:
    """Splits texts into words and encodes them, remembering a bounded number of words."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.known: dict[str, bytes] = {}
        self.known_chars = 0
        self.split = regex.compile(SPLIT.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}"))
        self.later = regex.compile(f"[{LATER}]")
        earlier = SPLIT.replace(r"[^\s{L}{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{LATER}])")
        for name in "LN":
            earlier = earlier.replace(f"{{{name}}}", rf"[\p{{{name}}}--[{LATER}]]")
        self.split_later = regex.compile(earlier, regex.V1)
        self.special = regex.compile("(" + "|".join(map(regex.escape, bpe.added)) + ")") if bpe.added else None

    def splitter(self, text: str) -> regex.Pattern:
        return self.split_later if not text.isascii() and self.later.search(text) else self.split

    def words(self, text: str) -> list[str]:
        find = self.splitter(text).findall
        if self.special is None or not self.special.search(text):
            return find(text)
        parts = self.special.split(text)
        return list(chain.from_iterable([p] if p in self.bpe.added else find(p) for p in parts))

    def encode(self, texts: list[str], piece: int = CHUNK_CHARS) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; longer texts than ``piece`` are read in pieces."""
        if any(len(t) > piece for t in texts):
            return [b"".join(self.pieces(t, piece)) if len(t) > piece else self.encode_split([self.words(t)])[0] for t in texts]
        return self.encode_split([self.words(t) for t in texts])

    def pieces(self, text: str, piece: int) -> Iterator[bytes]:
        """Ids of a text, about ``piece`` characters at a time."""
        split, at = self.splitter(text), 0
        for added in chain(self.special.finditer(text) if self.special else (), [None]):
            end = added.start() if added else len(text)
            while at < end:
                stop = min(end, at + piece)
                words, cut = split.findall(text, at, stop), stop
                while stop < end and words and cut > stop - 3:  # what follows may change the last words
                    cut -= len(words.pop())
                if words:
                    yield self.encode_split([words])[0]
                else:  # a word longer than a piece
                    cut = split.match(text, at, end).end()
                    word = (text[i : min(i + piece, cut)].encode() for i in range(at, cut, piece))
                    yield from (ids.astype("<u4").tobytes() for ids in self.bpe.stream(word))
                at = cut
            if added:
                yield self.encode_split([[added[0]]])[0]
                at = added.end()

    def encode_split(self, split: list[list[str]]) -> list[bytes]:
        """Ids of each list of words."""
        if len(self.known) > CACHED_WORDS or self.known_chars > CACHED_CHARS:
            self.known.clear()
            self.known_chars = 0
        if not self.known:
            self.known.update((t, np.uint32(i).astype("<u4").tobytes()) for t, i in self.bpe.added.items())
        new = set(chain.from_iterable(split)) - self.known.keys()
        self.known_chars += sum(map(len, new))
        self.known.update(self.bpe.encode_words(list(new)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def decode(token_bytes: dict[int, bytes], ids: bytes, chunk: int = 1 << 16) -> str:
    """Text of packed ids; invalid bytes become replacement characters."""
    decoder, out = codecs.getincrementaldecoder("utf-8")("replace"), []
    numbers = np.frombuffer(ids, "<u4")
    for at in range(0, len(numbers), chunk):
        out.append(decoder.decode(b"".join(map(token_bytes.__getitem__, numbers[at : at + chunk].tolist()))))
    return "".join([*out, decoder.decode(b"", True)])


_ENCODERS: dict[str, Encoder] = {}


def _encoder(bpe: ByteBpe) -> Encoder:
    """This process's encoder, so that known words outlive a task."""
    if bpe.key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[bpe.key] = Encoder(bpe)
    return _ENCODERS[bpe.key]


def text_chunks(texts: list[str | None], chars: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of consecutive texts with about so many characters in all, one text at least."""
    start = total = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > start and total + size > chars:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield slice(start, len(texts))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_bpe(docs: DataFrame, vocabulary: str | None = None) -> ByteBpe:
    """Read a vocabulary file, from any file system that Spark reaches."""
    path = vocabulary or default_vocabulary()
    if os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return ByteBpe(f.read())
    return ByteBpe(read_text(docs.sparkSession, path))


def encode_documents(docs: DataFrame, vocabulary: str | None = None, with_decoded: bool = False) -> DataFrame:
    """Per document: doc_id, n_tokens and ``token_ids`` (packed little-endian 32-bit integers).

    ``with_decoded`` adds ``decoded``, the text that the ids decode to.
    """
    bpe = load_bpe(docs, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(bpe)
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id")
            for part in text_chunks(texts):
                packed = encoder.encode([t or "" for t in texts[part]])
                columns = [ids[part.start : part.stop], pa.array([len(p) // 4 for p in packed], pa.int64()),
                           pa.array(packed, pa.binary())]
                if with_decoded:
                    columns.append(pa.array([decode(bpe.token_bytes, p) for p in packed], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_tokens", "token_ids"] + ["decoded"] * with_decoded
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, token_ids binary" + ", decoded string" * with_decoded
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
