"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has a bit set if more than half of its word shingles'
hashes have it set. Two fingerprints that differ in at most ``max_bits`` of 64 bits
differ in at most ``max_bits // segments`` bits of some segment. Every distinct
fingerprint therefore looks up, per segment, all values in that small Hamming ball;
what it meets there is kept if the whole distance is small enough. Documents with
equal fingerprints are one vertex of the graph whose components are the groups.

Null and empty text, and text of white space only, has fingerprint zero and links
like any other. Documents shorter than a shingle hash their whole word sequence.
Rows without a ``doc_id`` have a fingerprint but no group (null); rows that repeat
an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.components import connected_components
from payscope.llm.storage import written

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 2
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's lower-cased (A-Z) word shingles, as an unsigned integer."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts = np.r_[0, ends[: n - 1]]
    stops = ends[-n:] - 1
    hashed, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [hashed(joined[a:b], HASH_SEED) for a, b in zip(starts[part].tolist(), stops[part].tolist())]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id and fingerprint (the 64 bits as a signed long)."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            signed = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), signed], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {id_type}, fingerprint long")


def _segments(value: Column, segments: int) -> list[tuple[int, int, Column]]:
    """Number, width and bits of each segment."""
    edges = [64 * i // segments for i in range(segments + 1)]
    return [(i, b - a, F.shiftrightunsigned(value, a).bitwiseAND((1 << (b - a)) - 1))
            for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links (a, b) between the ids of ``distinct`` (fingerprint, id) within ``max_bits``."""
    if segments < 2:
        raise ValueError("at least two segments are needed")
    tables, probes = [], []
    for number, width, bits in _segments(F.col("fingerprint"), segments):
        flips = [sum(1 << i for i in c) for r in range(max_bits // segments + 1) for c in combinations(range(width), r)]
        tables.append(F.struct(F.lit(number).alias("segment"), bits.alias("bits")))
        probes += [F.struct(F.lit(number).alias("segment"), bits.bitwiseXOR(F.lit(flip).cast("long")).alias("bits"))
                   for flip in flips]
    index = distinct.select(F.explode(F.array(*tables)).alias("at"), F.col("fingerprint").alias("f"), F.col("id").alias("b"))
    index = index.select("at.*", "f", "b")
    probe = distinct.select(F.explode(F.array(*probes)).alias("at"), "fingerprint", F.col("id").alias("a"))
    probe = probe.select("at.*", "fingerprint", "a")
    near = (F.col("fingerprint") < F.col("f")) & (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("f"))) <= max_bits)
    same = (probe["segment"] == index["segment"]) & (probe["bits"] == index["bits"])
    return probe.join(index.hint("shuffle_hash"), same & near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint and component_id, the smallest doc_id of its group."""
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    known = marked.where("doc_id is not null")
    distinct = written(known.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct, max_bits))
    labelled = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    stored = written(labelled, "fingerprint-groups")
    out = marked.join(stored, "fingerprint", "left")
    return out.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents that come first in their group, with all their columns.

    Documents without an id stay. In tables where ids repeat, a document is known by its
    id and a hash of its text; of rows equal in both, one stays.
    """
    known = F.col("doc_id").isNotNull()
    unique = docs.where(known).groupBy("doc_id").count().where("count > 1").isEmpty()
    key = F.col("doc_id") if unique else F.when(known, F.struct("doc_id", F.xxhash64("text").alias("tag")))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"), "text")
    groups = near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "text"), shingle_words, max_bits)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct()
    kept = keyed.select("row", "key").join(written(gone, "near-duplicates"), "key", "left_anti").select("row", "key")
    if not unique:
        kept = kept.where("key is not null").dropDuplicates(["key"]).union(kept.where("key is null"))
    return kept.select("row.*")
