"""Ready-made jobs over a folder of corpus tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm import (
    bpe,
    decontamination,
    fingerprints,
    language,
    near_duplicates,
    passages,
    phrases,
    quality,
    shards,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)

LONGEST_SEQUENCE = 512
SHARDS = 40
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(parts: int):
    """A document's part of so many, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """List every passage of 50 words or more that an earlier document already has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return passages.repeats(docs).drop("row_key")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document its class of near duplicates, and the one that stands for it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.classes(docs).drop("row_key")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from prototypes of three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold(4) == 2)
    prototypes = language.learn_prototypes(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), prototypes).select("doc_id", "held_out", "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those longer than a training sequence."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_path()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LONGEST_SEQUENCE).alias("over_limit"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    path = tokenizer_path()
    docs = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), path)
    ids = F.col("token_ids")
    return docs.select("doc_id", F.size(ids).cast("long").alias("n_tokens"), bpe.ids_digest(ids).alias("ids_sha256"),
                       F.sha2(bpe.decode(spark, ids, path), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List every benchmark item that a document contains, with its number of edits."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy, whose second half comes from
    the next document, and compare the document with both."""
    rows = fingerprints.with_next(table(spark, folder, "documents"), "doc_id", "text", "next")
    edited = F.concat(F.expr("left(text, char_length(text) - cast(char_length(text) div 2 as int))"),
                      F.expr("left(next, cast(char_length(text) div 2 as int))"))
    made = rows.withColumn("edited", edited).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *(fingerprints.sketch(c).alias(f"_{c}") for c in ("text", "edited", "next")))
    own, new, after = F.col("_text"), F.col("_edited"), F.col("_next")
    return made.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(new).alias("edited_fingerprint"), fingerprints.resemblance(own, new).alias("near_edited"),
        fingerprints.resemblance(own, after).alias("near_next"), fingerprints.containment(own, new).alias("kept_in_edited"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with trees grown on four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    forest = quality.train(docs, table(spark, folder, "labels").where(fold(5) != 0))
    return quality.score(docs, forest).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by the list of hosts and paths."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 40 shards by its id, and show where it would be with one more."""
    dealt = shards.assign_shards(table(spark, folder, "documents"), [1.0] * SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                        shards.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """List the 2,000 phrases of each language whose words go together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, with its offending sentences, by four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, folder, "labels").where(fold(5) != 0))
    return toxicity.score(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "offending")


def white_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project every embedding on the 32 directions of greatest spread, scaled to unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))
