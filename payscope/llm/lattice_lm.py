"""Score text with a subword language model that sums over all segmentations.

The pieces are those of an existing vocabulary, which isn't changed. Its scores
order the pieces; read as ranks they give each a starting weight (by Zipf's law),
to which the pieces' counts in the training documents are added. A word's
probability is the sum over all ways to cut it into pieces, found by a forward
recursion in log space, and a text's is the product over its words and its end.

What depends on a word alone is computed once per distinct word of the corpus.
Documents look up the ``frequent`` commonest words in memory, a table of bounded
size, and meet all others in a join.

Words are lower-cased (A-Z) and separated by ASCII white space. Null text is empty
text: just its end. Without training documents the starting weights remain.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.bpe import text_chunks
from payscope.llm.storage import written

END = " "  # the end of a text among the words, none of which holds a space
FREQUENT_WORDS = 200_000
PRIOR_TOKENS = 10_000
CHUNK_CHARS = 4 << 20
START_MARK = "▁"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()  # bytes: ASCII letters and white space only


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """The pieces of a vocabulary file, in its order."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.model = f.read()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        size = range(self.processor.get_piece_size())
        self.names = [self.processor.id_to_piece(i) for i in size]
        self.scores = np.array([self.processor.get_score(i) for i in size])
        self.control = np.array([self.processor.is_control(i) or self.processor.is_unknown(i) for i in size])
        self.end = self.processor.eos_id()


@dataclass
class Lattice:
    """log10 probabilities of pieces; a mere beginning of pieces has 0."""

    pieces: dict[str, float]
    byte_pieces: list[float]
    end: float

    @staticmethod
    def of(vocabulary: Pieces, counts: np.ndarray) -> Lattice:
        usable = ~vocabulary.control
        usable[vocabulary.end] = True
        rank = np.argsort(np.argsort(-vocabulary.scores, kind="stable"), kind="stable")
        prior = np.where(usable, 1 / (rank + 1.0), 0)
        weight = np.where(usable, counts + PRIOR_TOKENS * prior / prior.sum(), 0)
        with np.errstate(divide="ignore"):
            log = np.log10(weight / weight.sum()).tolist()
        names = {name: i for i, name in enumerate(vocabulary.names)}
        in_bytes = [log[names[f"<0x{b:02X}>"]] for b in range(256)]
        plain = {name: log[i] for i, name in enumerate(vocabulary.names)
                 if usable[i] and i != vocabulary.end and not vocabulary.processor.is_byte(i)}
        starts = {name[:n]: 0.0 for name in plain for n in range(1, len(name))}
        return Lattice(starts | plain, in_bytes, log[vocabulary.end])

    def log_probability(self, word: str) -> float:
        """log10 of the sum over all segmentations of a word.

        A character that is no piece by itself can also be spelled in bytes.
        """
        if word == END:
            return self.end
        text, find = START_MARK + word, self.pieces.get
        size, none = len(text), -math.inf
        reached = [none] * (size + 1)
        reached[0] = 0.0
        for i in range(size):
            here = reached[i]
            if here == none:
                continue
            if not find(text[i]):
                steps = [(i + 1, sum(self.byte_pieces[b] for b in text[i].encode()))]
            else:
                steps = []
            for j in range(i + 1, size + 1):
                piece = find(text[i:j])
                if piece is None:
                    break
                if piece:
                    steps.append((j, piece))
            for j, piece in steps:
                new, old = here + piece, reached[j]
                if old == none:
                    reached[j] = new
                else:
                    high, low = (new, old) if new > old else (old, new)
                    reached[j] = high + math.log10(1 + 10 ** (low - high))
        return reached[size]


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """Every distinct word of the documents, and END, with its count in those for training."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, learn = batch.column("text").to_pylist(), batch.column("learn").to_pylist()
            for part in text_chunks(texts, 4 * CHUNK_CHARS):
                counts: Counter = Counter()
                seen: set[bytes] = {END.encode()}
                for text, used in zip(texts[part], learn[part]):
                    if used:
                        counts.update(words_of(text))
                        counts[END.encode()] += 1
                    else:
                        seen.update(words_of(text))
                for word in seen - counts.keys():
                    counts[word] = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())],
                    ["word", "n"])

    rows = docs.select("text", F.coalesce(training, F.lit(False)).alias("learn"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pieces(words: DataFrame, vocabulary: Pieces) -> np.ndarray:
    """How often each piece occurs when the vocabulary's own tokenizer cuts the training words."""
    model, size = vocabulary.model, len(vocabulary.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, total = sentencepiece.SentencePieceProcessor(model_proto=model), np.zeros(size)
        for batch in batches:
            cut = processor.encode(batch.column("word").to_pylist(), num_threads=1)
            lengths = np.fromiter(map(len, cut), np.int64, len(cut))
            ids = np.fromiter(chain.from_iterable(cut), np.int64, int(lengths.sum()))
            total += np.bincount(ids, np.repeat(batch.column("n").to_numpy(), lengths), size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    found = words.where(F.col("n") > 0).where(F.col("word") != END).mapInArrow(count, "piece long, n double")
    counts = np.zeros(size)
    for row in found.groupBy("piece").agg(F.sum("n").alias("n")).collect():  # a row for each piece at most
        counts[row["piece"]] = row["n"]
    return counts


def score_words(words: DataFrame, lattice: Lattice) -> DataFrame:
    """Add ``log_p``, the log10 probability of each word."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [lattice.log_probability(w) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())], ["word", "n", "log_p"])

    return words.select("word", "n").mapInArrow(score, "word string, n long, log_p double")


def _frequent(words: DataFrame, most: int) -> list:
    """The commonest words, whole classes of similar counts, ``most`` at most."""
    size_class = F.floor(4 * F.log2(F.col("n"))).cast("int")
    used = words.where(F.col("n") > 0)
    classes = used.groupBy(size_class.alias("c")).count().orderBy(F.desc("c")).collect()
    total, least = 0, None
    for row in classes:
        total += row["count"]
        if total > most:
            break
        least = row["c"]
    return [] if least is None else used.where(size_class >= least).collect()


def score_documents(docs: DataFrame, training: Column, vocabulary: str | None = None,
                    frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are words and one end. ``training`` selects the documents to learn from.
    base_score is the text's log10 probability under word counts plus one; score is
    the subword model's.
    """
    pieces = Pieces(vocabulary or default_vocabulary())
    counted = written(count_words(docs, training), "word-counts")
    counts = count_pieces(counted, pieces)
    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
                         F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0))).first()
    n_train, n_distinct, counts[pieces.end] = totals
    words = written(score_words(counted, Lattice.of(pieces, counts)), "word-scores")
    common = _frequent(words, frequent)
    number = {r["word"].encode(): i for i, r in enumerate(common)}
    # The last row serves words that are not among them.
    values = np.array([[1, math.log10(r["n"] + 1), r["log_p"]] for r in common] + [[0, 0, 0]], float)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, other = number.get, len(number)
        for batch in batches:
            texts, ids, rows = batch.column("text").to_pylist(), batch.column("doc_id"), batch.column("row").to_pylist()
            for part in text_chunks(texts, CHUNK_CHARS):
                sums, sizes = [], []
                row_of, word_of, times = [], [], []
                for row, text in zip(rows[part], texts[part]):
                    words = [*words_of(text), END.encode()]
                    at = np.array([find(w, other) for w in words])
                    sums.append(values[at].sum(0))
                    sizes.append(len(words))
                    rare = Counter([words[i] for i in np.flatnonzero(at == other).tolist()])
                    row_of += [row] * len(rare)
                    word_of += rare
                    times += rare.values()
                known, base, score = np.array(sums).T
                own = rows[part]
                yield pa.RecordBatch.from_arrays([
                    pa.array(own), pa.array([f"{END}{END}{r}" for r in own]), pa.nulls(len(own), pa.int64()),
                    ids[part.start : part.stop], pa.array(sizes, pa.int64()), pa.array(known.astype(np.int64)),
                    pa.array(base), pa.array(score)], names)
                n = len(row_of)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row_of, pa.int64()), pa.array(word_of, pa.binary()).cast(pa.string()),
                    pa.array(times, pa.int64()), pa.nulls(n, ids.type), pa.nulls(n, pa.int64()),
                    pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64()), pa.nulls(n, pa.float64())], names)

    names = ["row", "word", "times", "doc_id", "n_tokens", "known", "base", "score"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        look_up, f"row long, word string, times long, doc_id {id_type}, n_tokens long, known long, base double, score double")
    met = parts.join(words, "word", "left")
    each = met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("known", F.when(F.col("n") > 0, F.col("times")))).alias("n_known"),
        F.sum(F.coalesce("base", F.col("times") * F.log10(F.col("n") + 1))).alias("base"),
        F.sum(F.coalesce("score", F.col("times") * F.col("log_p"))).alias("score"),
    )
    each_token = math.log10(n_train + n_distinct + 1)
    return each.select("doc_id", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * each_token).alias("base_score"), "score")
