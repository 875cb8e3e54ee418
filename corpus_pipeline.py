"""Preparing a document corpus for language-model training, in stages that each write their result.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)``, where
``docs`` is what the stage before it wrote, and returns a DataFrame. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm import byte_bpe, language_id, mixing, near_dedup, queries, substring_dedup
from roadcast.llm.storage import stored
from roadcast.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language from its text, and drop documents without text in any language."""
    found = language_id.identify_languages(docs, language_id.fit_language_model(docs))
    return found.where("lang_pred != 'und'").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose sets of five-word shingles are 80 % alike or more."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has, and drop documents of which nothing is left."""
    cut = substring_dedup.remove_repeated_passages(docs).where("n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents, each at most once, so that domains, languages and sources come near their target weights."""
    mixed = mixing.mix_sources(docs, queries.LEVELS, queries.WEIGHTS, budget_share=0.9, max_epochs=1)
    return mixed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents: token ids as little-endian unsigned 32-bit integers, and the text decoded from them."""
    return byte_bpe.encode_documents(docs, queries.tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next one starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
