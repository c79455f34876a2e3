"""Each operator applied to a folder of tables, returning one row per document."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.alignment import align_tokens
from eventide.llm.components import shared_folder
from eventide.llm.contamination import benchmark_overlap
from eventide.llm.language import identify_language, language_profiles
from eventide.llm.licenses import license_scan
from eventide.llm.pieces import encode_pieces
from eventide.llm.pii import BASE, listing, personal_data
from eventide.llm.quality import language_references, quality_rules
from eventide.llm.credentials import KINDS, credentials
from eventide.llm.repeats import without_repeats
from eventide.llm.simhash import near_duplicates
from eventide.llm.tokens import token_counts
from eventide.llm.warc import read_archives, write_archives


def held_out() -> Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and which exceed 512 tokens."""
    return token_counts(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return license_scan(table(spark, root, "documents"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and the groups of near duplicates."""
    return near_duplicates(table(spark, root, "documents"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of all documents that stand in passages seen earlier, and a digest of what is left."""
    left = without_repeats(table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the common kinds, and all places."""
    found = personal_data(table(spark, root, "documents"))
    common = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return found.select(
        "doc_id", *(_count("found", kind) for kind in BASE), F.sha2(listing(common), 256).alias("base_sha256"),
        listing(F.col("found")).alias("spans"), "found")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts, a digest of the strong kinds, and all places."""
    found = credentials(table(spark, root, "documents"))
    return found.select(
        "doc_id", *(_count("base", kind) for kind in KINDS), F.sha2(listing(F.col("base")), 256).alias("base_sha256"),
        listing(F.array_sort(F.concat("base", "linked"))).alias("spans"))


def _count(found: str, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdicts of all documents, against references from the same documents."""
    docs = table(spark, root, "documents")
    return quality_rules(docs, language_references(docs))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of all documents."""
    return encode_pieces(table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_overlap(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them and held out from the rest."""
    docs = table(spark, root, "documents")
    predicted = identify_language(docs, language_profiles(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in all documents."""
    return align_tokens(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, and list the records read back."""
    folder = f"{shared_folder(spark)}/archives-{uuid4().hex}"
    write_archives(table(spark, root, "pages"), folder)
    return read_archives(spark, folder, payload=False).where("problem is null").select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))
