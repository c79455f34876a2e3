"""Prepare the documents of a folder for training: identify, deduplicate, decontaminate, redact, encode.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the
step before it kept, and the folder of tables.  All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import shared_folder
from eventide.llm.contamination import benchmark_overlap
from eventide.llm.language import UNKNOWN, identify_language, language_profiles
from eventide.llm.pieces import encode_pieces
from eventide.llm.pii import redact
from eventide.llm.queries import table, vocabulary
from eventide.llm.simhash import near_duplicates


def with_row(docs: DataFrame) -> DataFrame:
    """``text`` beside the whole row as a struct, which no result column can clash with."""
    return docs.select("text", F.struct("*").alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents in which no language can be told: null, empty or without letters.

    Without any labelled text to learn from, documents with a letter stay.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_language(with_row(docs), profiles, keep=("row",))
    return judged.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, by ``doc_id``, null ids last.

    Rows are told apart by id and text.  Those equal in both are in one group, so of
    them one row is kept after the join, whose shuffle has brought them together.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.sha2("text", 256).alias("digest"))
    placed = docs.select(place.alias("doc_id"), "text", F.struct("*").alias("row"))
    first = near_duplicates(placed).where("doc_id = component_id").select("doc_id")
    return placed.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    judged = benchmark_overlap(with_row(docs), table(spark, root, "benchmark"), keep=("row",))
    return judged.where("not contaminated").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    clean = redact(docs)
    return clean.select(*(F.char_length("text").cast(kind).alias(c) if c == "n_chars" else F.col(f"`{c}`")
                          for c, kind in clean.dtypes))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    return encode_pieces(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("pieces", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, keeping what each returns in the shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, root)
