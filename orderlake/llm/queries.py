"""Jobs over the tables of a corpus folder: (spark, folder) to one result table.

Each applies one operator with its production parameters to a whole table and
condenses texts and lists to digests, so results stay small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, encoding, filter_audit, grading, language, page_text, passages, quality_rules, similarity
from . import token_counts, token_files
from . import personal_data as personal

#: Tokens that a training sequence may have.
TOKEN_LIMIT = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of which benchmark items."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    found = encoding.encode_and_decode(table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))
    return found.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a training sequence."""
    found = token_counts.count_tokens(table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay after the quality rules have voted."""
    return quality_rules.judge(table(spark, folder, "documents"))


def grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document, learnt from the labelled ones."""
    return grading.grade(table(spark, folder, "documents"), table(spark, folder, "labels"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, by id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify(table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document."""
    count_of = lambda kind: lambda total, k: total + F.when(k == kind, 1).otherwise(0)
    found = personal.find_personal_data(table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[
            F.aggregate(F.col("base.kind"), F.lit(0).cast("long"), count_of(kind)).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract_text(table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similarity.group_similar(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return passages.find_repeated_passages(table(spark, folder, "documents"))


def filter_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of the filters."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to packed files and read them back, as checksums."""
    files = token_files.write_token_files(table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))
    found = token_files.read_token_files(files)
    return found.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
