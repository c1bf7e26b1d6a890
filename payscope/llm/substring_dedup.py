"""Remove word sequences that occur earlier in the corpus.

A window is a number of consecutive words of one document. Every word that lies in a
window which also starts earlier (in a document with a smaller id, or further up in
the same one) is removed. Four Spark steps find these windows:

1. Recompression (see ``recompression``) gives each window a name from its inside.
   Neighbouring windows named after the same place form a stretch of words.
2. Stretches meet by name and content. Of equal ones all but the earliest are repeats as
   a whole. A name that always has the same content rules out other repeats.
3. Where one name has different stretches, their windows are compared one by one, by
   96-bit hashes of their words.
4. The words of all repeated windows are taken out.

Before each shuffle a task merges what its own texts share, so a passage that very
many documents hold costs a row per task, not one per document.

A document is known by its ``doc_id`` and, in tables where ids repeat, by a hash of its
text as well; rows equal in both are one document. Null ids sort first. Null text has
no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.bpe import text_chunks
from payscope.llm.recompression import Words, mixed, stretch_hashes, window_anchors, window_hashes
from payscope.llm.storage import written

WINDOW_WORDS = 20
CHUNK_CHARS = 2 << 20


def _merged_ranges(text: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges of one text that touch; they come in order."""
    new = np.r_[True, (text[1:] != text[:-1]) | (at[1:] != at[:-1] + size[:-1])][: len(at)]
    starts = np.flatnonzero(new)
    return text[starts], at[starts], np.add.reduceat(size, starts) if len(starts) else size


def _places(batch: pa.RecordBatch, part: slice, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Numbers that order word positions by document, then position."""
    ids, tags = (batch.column(c)[part.start : part.stop].to_pylist() for c in ("doc_id", "tag"))
    keys = [(i is not None, i or 0, t) for i, t in zip(ids, tags)]
    rank = {k: n for n, k in enumerate(sorted(set(keys)))}
    return np.array([rank[k] for k in keys], np.int64)[owner] << 32 | at


def _first_and_later(first: np.ndarray, second: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows equal in both hashes: one with the smallest place, and all with larger places."""
    order = np.lexsort((place, second, first))
    a, b, c = first[order], second[order], place[order]
    group = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)])
    later = order[c > np.repeat(c[group], np.diff(np.r_[group, len(c)]))]
    return order[group], later[np.argsort(place[later], kind="stable")]


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    """Stretches of windows: name, content, doc_id, tag, at (first window), size, known.

    ``known`` rows are ranges of windows that repeat earlier ones of the same task.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in text_chunks(texts, CHUNK_CHARS):
                words = Words.of([(t or "").encode() for t in texts[part]])
                start, key, place = window_anchors(words, window)
                if not len(start):
                    continue
                runs = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)])
                size = np.diff(np.r_[runs, len(start)])
                start, key = start[runs], key[runs]
                content = stretch_hashes(words, start, size, window)
                text = np.searchsorted(words.first, start, "right") - 1
                at = start - words.first[text]
                first, later = _first_and_later(key, content, _places(batch, part, text, at))
                known = _merged_ranges(text[later], at[later], size[later])
                n, spread = len(known[0]), mixed(known[0].astype(np.uint64) + key[:1])
                rows = pa.array(np.r_[text[first], known[0]] + part.start)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.r_[key[first], spread].view(np.int64)),
                    pa.array(np.r_[content[first], np.zeros(n, np.uint64)].view(np.int64)),
                    batch.column("doc_id").take(rows), batch.column("tag").take(rows),
                    pa.array(np.r_[at[first], known[1]].astype(np.int32)),
                    pa.array(np.r_[size[first], known[2]].astype(np.int32)),
                    pa.array(np.r_[np.zeros(len(first), bool), np.ones(n, bool)])],
                    ["name", "content", "doc_id", "tag", "at", "size", "known"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(name, f"name long, content long, doc_id {id_type}, tag int, at int, size int, known boolean")


def _earlier_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Hashes of candidate windows: a row for the earliest of equal ones in a task, ranges for the others."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ranges = batch.column("text").to_pylist(), batch.column("ranges").to_pylist()
            for part in text_chunks(texts, CHUNK_CHARS):
                words = Words.of([t.encode() for t in texts[part]])
                owner = np.repeat(np.arange(len(words.first) - 1), [sum(r["size"] for r in x) for x in ranges[part]])
                at = np.array([i for x in ranges[part] for r in x for i in range(r["at"], r["at"] + r["size"])], np.int64)
                first, second = window_hashes(words, words.first[owner] + at, window)
                firsts, later = _first_and_later(first, second, _places(batch, part, owner, at))
                known = _merged_ranges(owner[later], at[later], np.ones(len(later), np.int64))
                rows = pa.array(np.r_[owner[firsts], known[0]] + part.start)
                spread = mixed(known[0].astype(np.uint64) + first[:1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.r_[first[firsts], spread].view(np.int64)),
                    pa.array(np.r_[second[firsts], np.zeros(len(spread), np.uint32)].view(np.int32)),
                    batch.column("doc_id").take(rows), batch.column("tag").take(rows),
                    pa.array(np.r_[at[firsts], known[1]].astype(np.int32)),
                    pa.array(np.r_[0 * firsts, known[2]].astype(np.int32))],
                    ["h1", "h2", "doc_id", "tag", "at", "size"])

    id_type = candidates.schema["doc_id"].dataType.simpleString()
    return candidates.select("doc_id", "tag", "text", "ranges").mapInArrow(
        compare, f"h1 long, h2 int, doc_id {id_type}, tag int, at int, size int")


def _with_ranges(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Documents with the array of their ranges."""
    each = ranges.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("at", "size")).alias("ranges"))
    each = each.select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), "ranges")
    return docs.join(each, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag")), how).drop("_id", "_tag")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and ``kept``, the remaining words joined by spaces."""
    repeated_ids = docs.groupBy("doc_id").count().where("count > 1")
    tag = F.lit(0) if repeated_ids.isEmpty() else F.hash("text")
    texts = docs.select("doc_id", tag.alias("tag"), "text")
    place = ["doc_id", "tag", "at"]
    named = written(_stretches(texts, window), "stretches")
    differ = named.groupBy("name").agg((F.min("content") != F.max("content")).alias("differ")).where("differ")
    met = named.withColumn("rank", F.rank().over(Window.partitionBy("name", "content").orderBy(*place)))
    met = met.join(written(differ, "names-to-compare"), "name", "left")
    met = met.withColumn("repeats", F.col("known") | (F.col("rank") > 1)).where("repeats or differ")
    met = written(met.select(*place, "size", "repeats"), "shared-stretches")
    found = _earlier_windows(_with_ranges(texts, met.where("not repeats"), "inner"), window)
    found = found.withColumn("rank", F.rank().over(Window.partitionBy("h1", "h2").orderBy(*place)))
    single = found.where("rank > 1 or size > 0").select(*place, F.greatest("size", F.lit(1)).alias("size"))
    marked = _with_ranges(texts, met.where("repeats").select(*place, "size").union(single), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                words = (text.as_py() or "").encode().split()  # bytes: ASCII white space only
                stay = np.ones(len(words), bool)
                for r in ranges.as_py() or ():
                    stay[r["at"] : r["at"] + r["size"] + window - 1] = False
                n_words.append(len(words))
                n_removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(words if stay.all() else [words[i] for i in np.flatnonzero(stay).tolist()]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {id_type}, n_words long, n_removed long, kept string")
