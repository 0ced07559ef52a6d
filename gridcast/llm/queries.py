"""One job per corpus operator over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import backoff, contamination, licenses, mixing, neighbours, pages, passages, ranking, simhash, tokens, toxicity


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed a context of 1024 tokens."""
    return tokens.token_counts(_table(spark, source_dir, "documents"), tokens.read_vocabulary(), limit=1024)


def documents_mixed_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus with small sources lifted: documents repeated by their source's rate, in random order."""
    return mixing.mixed_by_source(_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that belong to passages of benchmark items, and which items."""
    found = contamination.contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "item_ids", "spans",
    )


def in_training(doc_id: str = "doc_id"):
    """Four fifths of the documents, by a checksum of their id; the rest is held out."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) != 0


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and offending words of every document; a fifth of the labels is held out."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(in_training()))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", (~in_training()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page, without what its site repeats."""
    return pages.extracted_text(_table(spark, source_dir, "pages"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one by inner product, searched in all."""
    vectors = _table(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_perplexity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stupid-backoff score and perplexity of every document against all others."""
    return backoff.backoff_scores(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that passages from earlier text account for, and a digest of the rest."""
    found = passages.repeated_spans(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "spans")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License names and notices in every document: how often and where names stand, and the labels of both."""
    found = licenses.license_notices(_table(spark, source_dir, "documents"))
    names = F.filter("notices", lambda n: n["wording"].isin([n.text for n in licenses.NAMES]))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda n: n["label"]))), ",")
    starts = F.transform("names", lambda n: n["start"])
    return found.withColumn("names", names).select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("names").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"), "notices",
    )


def documents_ranked_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return ranking.ranked_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), k=50)
