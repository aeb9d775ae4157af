"""The operators applied to the text tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm import benchmark_leaks, byte_pairs, filter_audit, hard_negatives, language_id, license_scan, line_dedup, page_text, personal_data, shards, simhash, vector_search
from linkflow.llm.tables import read, remainder


def in_steps(vector: Column) -> Column:
    """A vector's components in steps of 1/256, rounded down."""
    scaled = lambda x: x.cast("double") * 256
    whole = lambda x: F.when(F.abs(scaled(x)) < 2**53, F.floor(scaled(x)).cast("double")).otherwise(scaled(x))
    return F.transform(vector, whole)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every 50th vector by inner product, components in steps of 1/256."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", in_steps(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the bytes they decode to."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode(read(spark, tables_dir, "documents").select("doc_id", "text"), ranks, decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_pairs.joined(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of near-equal size.

    The order is that of the texts' checksums, so equal texts are neighbours and
    stay in one shard unless a cut goes through them.
    """
    sized = read(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return shards.balanced_shards(sized, 40, order=("text_crc32", "doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group at three differing bits."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=3, most=3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share found."""
    return benchmark_leaks.benchmark_matches(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.fit(docs))
    count = lambda kind: F.size(F.filter("confirmed", lambda span: span["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(personal_data.listed(F.col("confirmed")), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, tables_dir, "pages")
    return page_text.main_text(pages, page_text.fit(pages)).withColumn("n_chars", F.length("text").cast("long"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.license_notices(read(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the long lines that at least five documents share."""
    cut = line_dedup.without_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_filters(text: Column) -> dict[str, Column]:
    """Whether a text is too short, repetitive, in capitals or full of signs."""
    inner = F.btrim(text, F.lit(line_dedup.WHITE))
    words = F.when(inner != "", F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What four quality filters and one for repeated texts (E) remove from each source in every order."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables_dir, "documents").select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        *line_dedup.digest(text),
        *(fails.alias(name) for name, fails in quality_filters(text).items()),
    )
    docs = filter_audit.labelled(docs, read(spark, tables_dir, "labels")).checkpoint()
    failing = {name: docs.where(name) for name in "ABCD"} | {"E": filter_audit.repeats(docs, ["_h1", "_h2"])}
    return filter_audit.interactions(docs, failing)


def hard_negative_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten hard negatives for each of the five positives of every 100th vector; every seventh label is off by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", moved.alias("label"), in_steps(F.col("embedding")).alias("vector"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
