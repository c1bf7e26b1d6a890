"""One function per result table, each taking (spark, data_dir).

They apply this package's operators to the whole ``documents``, ``embeddings`` or
``pages`` table and derive compact digests from the operators' results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    language,
    lattice_lm,
    mixing,
    neighbours,
    secret_scan,
    simhash,
    substring_dedup,
    url_filter,
)
from payscope.sources.tables import read_table


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts per base rule, their digest, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    names = [rule.name for rule in secret_scan.BASE_RULES]
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(name)).cast("long").alias(f"n_{name}") for name in names],
        F.sha2(_span_text(of(*names)).cast("binary"), 256).alias("base_sha256"),
        _span_text(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the target mix takes of every document."""
    return mixing.mixing_plan(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode_documents(docs, with_decoded=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address, with the rule that gave it."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit_language_model(docs.where(~held_out))
    found = language.predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under word counts and under the subword model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = lattice_lm.score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and keep decision of every embedding among those with its label."""
    return embedding_dedup.duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier passage, and a digest of the words kept."""
    cut = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark windows, and the items these belong to."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return decontamination.contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
