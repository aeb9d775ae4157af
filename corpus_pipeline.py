"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, tables_dir) and works on all that the one before
it kept.  ``run`` applies them in order to the ``documents`` table and writes
every stage's result to the shared checkpoint folder, so that a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm import benchmark_leaks, byte_pairs, language_id, personal_data, simhash
from linkflow.llm.tables import read
from linkflow.session import work_folder


#: From this score on a text counts as meaningless, if it has so many letters; clean texts with fewer may look so, too.
MEANINGLESS, ENOUGH_LETTERS = 0.99, 100


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which a language can be told; ``lang`` stays as it is.

    Null texts and texts without a letter go, and so do those that the
    classifier, fitted on the documents' own labels, takes for meaningless;
    text in a language that no label names can be among them.  It has no say
    where no document has a label, on labels it hasn't learned and on short texts.
    """
    model = language_id.fit(docs, meaningless=True)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    told = (F.col("lang_pred") != language_id.UNDETERMINED) | (F.col("score") < MEANINGLESS)
    unlearned = F.coalesce(~F.col("lang").isin(model.languages), F.lit(False))
    short = F.length(F.regexp_replace("text", r"\P{L}+", "")) < ENOUGH_LETTERS
    return found.where((F.col("score") > 0) & (told | unlearned | short)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id."""
    groups = simhash.near_duplicates(docs, shingle=3, most=3)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold none of the items in ``benchmark``."""
    return benchmark_leaks.without_benchmark(docs, read(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; ``n_chars`` follows the text."""
    redacted = personal_data.redact(docs, personal_data.fit(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, lang, source and ids, and whether the ids decode to the very text.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode(docs.select("doc_id", "lang", "source", "text"), ranks, decoded="decoded")
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("language ID", in_a_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("personal data", without_personal_data),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one wrote."""
    folder = work_folder(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
