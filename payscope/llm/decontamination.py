"""Find benchmark text in a corpus with a distributed positional inverted index.

Benchmark items are cut into windows of consecutive words. The corpus is searched for
them as a search engine would:

1. Count how often the benchmark's words occur in the corpus.
2. Store the postings (document, position) of the words that the search looks up:
   the ``LISTS`` rarest of each window.
3. Shift every posting back by its word's place in the window. Where the shifted lists
   of a window agree on a start, it may occur there.
4. Compare all words at these places. A window matches exactly, or, with ``slack``, by
   proximity: every word lies within so many places of where the phrase, laid on its
   rarest word, has it.

Only words that are looked up are stored, a small part of the corpus, and only places
where the lists agree are shuffled. Everything runs as DataFrame expressions.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z
lower-cased. An item of fewer words than a window is one window. Null and empty texts
have no words, items without words match nothing, and items without an id are left
out. Items that repeat an id count once. Rows that repeat a document each get its result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.storage import written

WINDOW_WORDS = 10
LISTS = 2
# Tables of up to so many benchmark words are sent to every task; longer ones are shuffled.
MAX_BROADCAST_WORDS = 1_000_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: str) -> Column:
    """Words of a text column in their own case; none for null."""
    return F.coalesce(F.array_remove(F.split(text, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, phrase) for every window of every item; a phrase is its words joined by spaces."""
    words = items.where("item_id is not null").select("item_id", F.transform(words_of("text"), _lower).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = words.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
    phrase = F.array_join(F.slice("words", F.col("start"), F.lit(window)), " ")
    return cut.select("item_id", phrase.alias("phrase")).distinct()


def _only(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """The tokens whose word is listed."""
    small = terms.limit(MAX_BROADCAST_WORDS + 1).count() <= MAX_BROADCAST_WORDS
    return tokens.join(F.broadcast(terms) if small else terms, "term", "left_semi")


def _lookups(phrases: DataFrame, tokens: DataFrame, lists: int) -> DataFrame:
    """(phrase, turn, term, offset, n_lists): the rarest words of every phrase that the corpus can hold."""
    words = phrases.select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "term"))
    terms = written(words.groupBy("phrase", "term").agg(F.min("offset").alias("offset")), "benchmark-words")
    counts = written(_only(tokens, terms.select("term").distinct()).groupBy("term").count(), "word-counts")
    ranked = terms.join(counts, "term", "left").withColumn(
        "turn", F.row_number().over(Window.partitionBy("phrase").orderBy(F.col("count").asc_nulls_first(), "term")))
    known = ranked.withColumn("absent", F.max(F.col("count").isNull()).over(Window.partitionBy("phrase")))
    n_lists = F.least(F.count("*").over(Window.partitionBy("phrase")), F.lit(lists))
    return written(known.withColumn("n_lists", n_lists).where(~F.col("absent") & (F.col("turn") <= lists)).select(
        "phrase", "turn", "term", "offset", "n_lists"), "rarest-words")


def _common_starts(postings: DataFrame, lookups: DataFrame, slack: int) -> DataFrame:
    """(doc, phrase, start) where all of a phrase's lists agree, within ``slack`` of the rarest word's."""
    shifted = postings.join(lookups, "term").withColumn("start", F.col("at") - F.col("offset"))
    if slack:
        reach = F.when(F.col("turn") == 1, F.lit(0)).otherwise(slack)
        shifted = shifted.withColumn("start", F.explode(F.sequence(F.col("start") - reach, F.col("start") + reach)))
    agreed = shifted.groupBy("doc", "phrase", "start", "n_lists").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("turn"))).alias("met"))
    return agreed.where((F.bit_count("met") == F.col("n_lists")) & (F.col("met").bitwiseAND(2) != 0)).drop("met", "n_lists")


def _covered(found: Column) -> Column:
    """Number of words that the exact matches cover together."""
    ranges = F.transform(F.filter(found, lambda m: m["exact"]), lambda m: F.struct(m["start"], m["size"]))
    none = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("words"))

    def add(sum_: Column, m: Column) -> Column:
        end = m["start"] + m["size"]
        return F.struct(F.greatest(sum_["upto"], end).alias("upto"),
                        (sum_["words"] + F.greatest(end - F.greatest(sum_["upto"], m["start"]), F.lit(0))).alias("words"))

    return F.aggregate(F.array_sort(ranges), none, add)["words"]


def find_phrases(docs: DataFrame, phrases: DataFrame, slack: int = 0, lists: int = LISTS) -> DataFrame:
    """Per document: doc_id, doc (its key), n_words and ``found``, the phrases that occur in it.

    Each of ``found`` has the phrase, its start (in words from 0), its size in words and
    whether it is ``exact``. With ``slack`` above 0, matches by proximity are found too.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")
    tokens = keyed.select("doc", F.posexplode(words_of("text")).alias("at", "word")).select("doc", "at", _lower(F.col("word")).alias("term"))
    lookups = _lookups(phrases.select("phrase").distinct(), tokens, lists)
    postings = written(_only(tokens, lookups.select("term").distinct()), "postings")
    places = _common_starts(postings.distinct(), lookups, slack)
    per_doc = written(places.groupBy("doc").agg(F.collect_list(F.struct("phrase", "start")).alias("places")), "common-starts")

    def compare(place: Column) -> Column:
        phrase = F.split(place["phrase"], " ")
        size = F.size(phrase)
        there = F.slice("words", F.greatest(place["start"] + 1, F.lit(1)), size)
        exact = (place["start"] >= 0) & (_lower(F.array_join(there, " ")) == place["phrase"])
        near = exact
        if slack:
            def around(word: Column, i: Column) -> Column:
                low = F.greatest(place["start"] + i - slack, F.lit(0))
                width = F.greatest(place["start"] + i + slack + 1 - low, F.lit(0))
                return F.array_contains(F.transform(F.slice("words", low + 1, width), _lower), word)
            near = exact | F.forall(F.transform(phrase, around), lambda x: x)
        return F.struct(place["phrase"].alias("phrase"), place["start"].alias("start"), size.alias("size"),
                        exact.alias("exact"), near.alias("near"))

    texts = keyed.join(per_doc, "doc", "left").select("doc_id", "doc", words_of("text").alias("words"), "places")
    compared = texts.select("doc_id", "doc", F.size("words").alias("n_words"), F.transform("places", compare).alias("found"))
    found = F.coalesce(F.filter("found", lambda m: m["near"]), F.array())
    return compared.select("doc_id", "doc", "n_words", F.transform(found, lambda m: m.dropFields("near")).alias("found"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside exact matches) and item_ids, sorted as text.

    ``docs`` has doc_id and text, ``items`` has item_id and text.
    """
    windows = written(benchmark_windows(items, window), "benchmark-windows")
    checked = written(find_phrases(docs, windows), "checked-documents")
    hits = checked.select("doc", F.explode("found").alias("m")).where("m.exact").select("doc", "m.phrase").distinct()
    per_doc = hits.join(windows, "phrase").groupBy("doc").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    none = F.array().cast("array<string>")
    return checked.join(per_doc, "doc", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), _covered(F.col("found")).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"))
