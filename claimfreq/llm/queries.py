"""The jobs of this subpackage over a data folder: functions of (spark, data_dir)
that run an operator over whole tables and return its result in brief."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfreq.llm import (
    bpe,
    decontaminate,
    fill_in_middle,
    filter_audit,
    importance,
    line_dedup,
    lm_score,
    minhash,
    packing,
    toxicity,
    vector_dedup,
    warc,
    wavelet,
)
from claimfreq.llm.tokens import read_tokenizer
from claimfreq.sources.tables import read_table, table_path


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word runs."""
    return minhash.near_duplicates(read_table(spark, table_path(data_dir, "documents")), shingle=2, percent=80)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    docs = read_table(spark, table_path(data_dir, "documents"))
    return packing.places(docs, read_tokenizer(), size=1024, end=2)


def binary_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens written to wavelet-matrix files and read back."""
    docs = read_table(spark, table_path(data_dir, "documents"))
    shards = wavelet.write_corpus(docs, read_tokenizer(), end=0)
    return wavelet.read_corpus(spark, shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of ten-word passages of benchmark items."""
    docs, benchmark = (read_table(spark, table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return decontaminate.contamination(docs, benchmark, size=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document already has."""
    return line_dedup.repeated_lines(read_table(spark, table_path(data_dir, "documents")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    archives = warc.write_archives(read_table(spark, table_path(data_dir, "pages")), least_bytes=100)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of at least 0.95."""
    return vector_dedup.near_duplicates(read_table(spark, table_path(data_dir, "embeddings")), least_cosine=0.95)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document. A third of the ids is held out: their
    labels are never learned from, so they measure how good the scores are."""
    docs, labels = (read_table(spark, table_path(data_dir, t)) for t in ("documents", "labels"))
    network = toxicity.fit(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score(docs, network).select(
        "doc.doc_id",
        toxicity.held_out(F.col("doc.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DECISION).cast("int").alias("predicted"),
        "threshold",
        "toxic",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four fifths of all documents, drawn by their likeness to those labelled good."""
    docs, labels = (read_table(spark, table_path(data_dir, t)) for t in ("documents", "labels"))
    return importance.resample(docs, labels.where("quality = 1"), fraction=0.8)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document is from the word pairs of all others."""
    return lm_score.scores(read_table(spark, table_path(data_dir, "documents")))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged to learn filling in a missing middle, and restored."""
    output = fill_in_middle.rearrange(read_table(spark, table_path(data_dir, "documents")), seed=1)
    return output.select(
        "doc.doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five cleaning filters removes in every order of them, by language."""
    return filter_audit.audit(*(read_table(spark, table_path(data_dir, t)) for t in ("documents", "labels")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, in digests."""
    docs, tokenizer = read_table(spark, table_path(data_dir, "documents")), read_tokenizer()
    encoded = bpe.encode(docs, tokenizer, bpe.share_lexicon(docs, tokenizer))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
