"""Identify languages with a linear-chain conditional random field over words.

Each word is scored for every language from its character n-grams, whose ends
mark prefixes and suffixes, and from lexicons of each language's frequent words.
Learned transitions say how likely the language changes from word to word, and
forward-backward gives every word's probabilities in its context. A document's
language is the one with the largest mean probability over its words; that mean is
its score (ties: the first in code-point order).

Training takes a bounded number of labelled documents per language
(``per_language``, by a hash of their ids) and splices short runs of their words
into mixed sequences, so that the model also learns to follow a change of language.
Prediction reads every text whole. Long texts are cut into blocks that advance side by
side: a small matrix sums up what each block does to the probabilities that enter it, so
all blocks start and end as they would in one long pass.

Null text, and text without a letter, is ``und`` with score 0. With no labelled
document to learn from, every text is ``und``.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from payscope.llm.bpe import text_chunks

UNKNOWN = "und"
PER_LANGUAGE = 150
MAX_LANGUAGES = 200
LEXICON_WORDS = 1000
HASH_BITS = 17
NGRAM_SIZES = (2, 3, 4)
SEQUENCE_WORDS = 64
RUN_WORDS = (4, 40)
STEPS = 40
CHUNK_CHARS = 4 << 20
# Texts of more than so many words are cut into blocks.
LONG_WORDS = 4096
BLOCK_WORDS = 512
CACHED_WORDS = 200_000
LETTERS = regex.compile(r"\p{L}+")


def words_of(text: str | None) -> list[str]:
    return LETTERS.findall(text.lower()) if text else []


def ngram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of ``^word$``: pairs of word number and feature number."""
    codes = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    owners, features = [], []
    mixed = codes * np.uint64(0x9E3779B97F4A7C15)
    for n in range(2, max(NGRAM_SIZES) + 1):
        mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[n - 1 :]
        if n in NGRAM_SIZES:
            inside = owner[: len(mixed)] == owner[n - 1 :]
            owners.append(owner[: len(mixed)][inside])
            hashed = mixed[inside] * np.uint64(0x94D049BB133111EB)
            features.append((hashed >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(features)


def forward_backward(scores: np.ndarray, active: np.ndarray, transitions: np.ndarray,
                     enter: np.ndarray | None = None, leave: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities, and expected transition counts.

    ``scores`` holds non-negative emission weights of several sequences, ordered by
    word position and, within one, by sequence; the longest sequence comes first and
    ``active[t]`` sequences have a word at position t. ``enter`` and ``leave`` weigh the
    states before and after each sequence, where it continues others.
    """
    at = np.r_[0, np.cumsum(active)]
    forward = np.empty_like(scores)
    state = scores[: at[1]] * (1 if enter is None else enter)
    state /= state.sum(1, keepdims=True)
    forward[: at[1]] = state
    for t in range(1, len(active)):
        state = (state[: active[t]] @ transitions) * scores[at[t] : at[t + 1]]
        state /= state.sum(1, keepdims=True)
        forward[at[t] : at[t + 1]] = state
    expected = np.zeros_like(transitions)
    behind = np.ones((active[0], scores.shape[1]), scores.dtype) if leave is None else leave.copy()
    back = transitions.T.copy()
    for t in range(len(active) - 1, -1, -1):
        if t + 1 < len(active):
            n = active[t + 1]
            ahead = scores[at[t + 1] : at[t + 2]] * behind[:n]
            before = forward[at[t] : at[t] + n]
            now = ahead @ back
            expected += transitions * ((before / (before * now).sum(1, keepdims=True)).T @ ahead)
            behind[:n] = now / now.sum(1, keepdims=True)
        own = forward[at[t] : at[t + 1]]
        if t + 1 < len(active) or leave is not None:  # the forward values of this position are no longer needed
            own *= behind[: active[t]]
            own /= own.sum(1, keepdims=True)
    return forward, expected


def block_borders(scores: np.ndarray, transitions: np.ndarray, size: int = BLOCK_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """What enters and leaves each block of so many words of one text, up to a factor."""
    blocks, k = -(-len(scores) // size), scores.shape[1]
    enter, leave = np.ones((blocks, k)), np.ones((blocks, k))
    if blocks == 1:
        return enter, leave
    # Weights from each state before a full block to each state at its last word.
    full = scores[: (blocks - 1) * size].reshape(blocks - 1, size, k).astype(np.float64)
    through = np.eye(k) * full[:, 0, None, :]
    for t in range(1, size):
        through = (through @ transitions) * full[:, t, None, :]
        through /= through.max((1, 2), keepdims=True)
    for b in range(blocks - 1):
        enter[b + 1] = enter[b] @ through[b] @ transitions
        enter[b + 1] /= enter[b + 1].max()
    last, after = scores[(blocks - 1) * size :].astype(np.float64), np.ones(k)
    for t in range(len(last) - 1, -1, -1):
        after = transitions @ (last[t] * after)
        after /= after.max()
    leave[blocks - 2] = after
    for b in range(blocks - 2, 0, -1):
        leave[b - 1] = transitions @ (through[b] @ leave[b])
        leave[b - 1] /= leave[b - 1].max()
    return enter, leave


@dataclass
class LanguageModel:
    """Weights of one trained field, and a bounded memory of scored words."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def emissions(self, words: list[str]) -> np.ndarray:
        owner, feature = word_features(words, self.lexicon)
        total = np.stack([np.bincount(owner, w[feature], len(words)) for w in self.weights.T], 1)
        return np.exp(total - total.max(1, keepdims=True)).astype(np.float32) + np.float32(1e-12)

    def word_probabilities(self, texts: list[str | None]) -> list[tuple[list[str], np.ndarray]]:
        """For each text its words and their probabilities, one column per label."""
        out = []
        for text in texts:
            words = words_of(text)
            if words:
                out.append((words, forward_backward(self.emissions(words), np.ones(len(words), int), self.transitions)[0]))
            else:
                out.append((words, np.zeros((0, len(self.labels)))))
        return out


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """N-gram features, and one for each word in a language's lexicon."""
    owner, feature = ngram_features(words)
    listed = np.array([lexicon.get(w, -1) for w in words])
    known = np.flatnonzero(listed >= 0)
    return np.r_[owner, known], np.r_[feature, (1 << HASH_BITS) + listed[known]]


def train(texts: list[str], languages: list[str], seed: int = 7, steps: int = STEPS) -> LanguageModel | None:
    """Fit weights and transitions on spliced runs of the texts' words."""
    rng, labels = np.random.default_rng(seed), sorted(set(languages))
    counts = {label: Counter() for label in labels}
    runs: list[tuple[int, list[str]]] = []
    for text, language in zip(texts, languages):
        words, at = words_of(text), 0
        counts[language].update(words)
        while at < len(words):
            size = int(rng.integers(*RUN_WORDS))
            runs.append((labels.index(language), words[at : at + size]))
            at += size
    if not runs:
        return None
    frequent = {label: dict(c.most_common(LEXICON_WORDS)) for label, c in counts.items()}
    total = {label: max(1, c.total()) for label, c in counts.items()}
    lexicon = {w: max(range(len(labels)), key=lambda k: counts[labels[k]][w] / total[labels[k]])
               for w in sorted(set(chain.from_iterable(frequent.values())))}
    order = rng.permutation(len(runs))
    stream = [w for i in order for w in runs[i][1]]
    truth = np.repeat([runs[i][0] for i in order], [len(runs[i][1]) for i in order])
    length = min(SEQUENCE_WORDS, len(stream))
    n = len(stream) // length
    distinct = {w: i for i, w in enumerate(dict.fromkeys(stream))}
    words = np.array([distinct[w] for w in stream[: n * length]]).reshape(n, length).T.ravel()
    truth = truth[: n * length].reshape(n, length).T.ravel()
    owner, feature = word_features(list(distinct), lexicon)
    k = len(labels)
    weights, links = np.zeros(((1 << HASH_BITS) + k, k)), np.zeros((k, k))
    seen = np.bincount(truth[:-n] * k + truth[n:], minlength=k * k).reshape(k, k)
    squares, link_squares = np.full_like(weights, 1e-8), np.full_like(links, 1e-8)
    for _ in range(steps):
        total_score = np.stack([np.bincount(owner, w[feature], len(distinct)) for w in weights.T], 1)
        emission = np.exp(total_score - total_score.max(1, keepdims=True)) + 1e-12
        chance, expected = forward_backward(emission[words], np.full(length, n), np.exp(links))
        chance[np.arange(len(words)), truth] -= 1
        for j in range(k):
            per_word = np.bincount(words, chance[:, j], len(distinct))
            slope = np.bincount(feature, per_word[owner], len(weights)) / n + 1e-5 * weights[:, j]
            squares[:, j] += slope**2
            weights[:, j] -= 0.3 * slope / np.sqrt(squares[:, j])
        slope = (expected - seen) / n
        link_squares += slope**2
        links -= 0.3 * slope / np.sqrt(link_squares)
    return LanguageModel(labels, weights.astype(np.float32), np.exp(links).astype(np.float32), lexicon)


def fit_language_model(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Train on up to ``per_language`` labelled documents of each language (``MAX_LANGUAGES`` at most)."""
    labelled = docs.where("lang is not null and text is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy("_hash", "doc_id")
    chosen = (labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("_hash"))
              .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language)
              .orderBy("_rank", "lang").limit(per_language * MAX_LANGUAGES).select("doc_id").distinct())
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    rows = texts.groupBy("doc_id", "lang").agg(F.min("text").alias("text")).collect()  # a repeated id counts once
    rows.sort(key=lambda r: (r["doc_id"], r["lang"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


class _Memory:
    """Scores of the words this process has met, for one model."""

    def __init__(self, key: str, n_labels: int):
        self.key, self.rows = key, {}
        self.scores = np.zeros((0, n_labels), np.float32)


_MEMORY: list[_Memory] = []


def document_languages(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and score of each text, all texts advancing together word by word."""
    if not _MEMORY or _MEMORY[0].key != model.key or len(_MEMORY[0].rows) > CACHED_WORDS:
        _MEMORY[:] = [_Memory(model.key, len(model.labels))]
    memory = _MEMORY[0]
    numbered = []
    for part in text_chunks(texts, 1 << 20):
        split = [words_of(t) for t in texts[part]]
        new = list(set(chain.from_iterable(split)) - memory.rows.keys())
        if new:
            memory.rows.update(zip(new, range(len(memory.rows), len(memory.rows) + len(new))))
            memory.scores = np.concatenate([memory.scores, model.emissions(new)])
        numbered += [np.fromiter(map(memory.rows.__getitem__, words), np.int32, len(words)) for words in split]
    language, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
    alone = np.ones((1, len(model.labels)))

    whose, blocks, enter, leave = [], [], [], []
    for i, numbers in enumerate(numbered):
        if len(numbers):
            cut, before, after = [numbers], alone, alone
            if len(numbers) > LONG_WORDS:
                cut = [numbers[at : at + BLOCK_WORDS] for at in range(0, len(numbers), BLOCK_WORDS)]
                before, after = block_borders(memory.scores[numbers], model.transitions)
            whose += [i] * len(cut)
            blocks += cut
            enter.append(before)
            leave.append(after)
    if not blocks:
        return language, score
    sizes = np.array([len(x) for x in blocks])
    order = np.argsort(-sizes, kind="stable")
    lengths = sizes[order]
    active = len(order) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
    at = np.r_[0, np.cumsum(active)]
    owner = np.repeat(np.arange(len(order)), lengths)
    position = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = at[position] + owner
    ordered = np.empty(len(owner), np.int32)
    ordered[place] = np.concatenate([blocks[i] for i in order])
    borders = [np.concatenate(x)[order].astype(np.float32) for x in (enter, leave)]
    chance, _ = forward_backward(memory.scores[ordered], active, model.transitions, *borders)
    owners = np.empty(len(owner), np.int64)
    owners[place] = np.array(whose)[order][owner]
    n_words = np.maximum(1, np.bincount(owners, minlength=len(texts)))
    mean = np.stack([np.bincount(owners, c, len(texts)) for c in chance.T], 1) / n_words[:, None]
    for i in set(whose):
        best = int(mean[i].argmax())
        language[i], score[i] = model.labels[best], float(min(1.0, mean[i, best]))
    return language, score


def with_letters(docs: DataFrame) -> DataFrame:
    """The documents whose text has a letter."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([LETTERS.search(t.as_py() or "") is not None for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def predict_languages(docs: DataFrame, model: LanguageModel | None, language: str = "lang_pred",
                      score: str = "lang_score") -> DataFrame:
    """All columns of the documents, then the predicted language and its score under the names given.

    Columns of the documents that have these names already are replaced.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in text_chunks(texts, CHUNK_CHARS):
                found = ([UNKNOWN] * len(texts[part]), [0.0] * len(texts[part]))
                if model is not None:
                    found = document_languages(model, texts[part])
                own = batch.slice(part.start, part.stop - part.start)
                columns = [own.column(i) for i in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found[0], pa.string()),
                                                  pa.array(found[1], pa.float64())], names)

    plain = [c for c in docs.columns if c not in (language, score)]
    rows = docs.select(plain)
    kept, names = range(len(plain)), [*plain, language, score]
    schema = StructType([*rows.schema.fields, StructField(language, StringType()), StructField(score, DoubleType())])
    return rows.mapInArrow(predict, schema)
