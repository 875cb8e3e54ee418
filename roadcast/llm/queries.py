"""The corpus operators applied to whole tables: one function of (spark, data folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm import byte_bpe, html_template, inner_products, language_id, mixing, near_dedup, neighbour_graph, private_data
from roadcast.llm import source_divergence as divergence
from roadcast.llm import substring_dedup, token_counts, vector_codes, warc
from roadcast.session import fresh_path
from roadcast.sources.tables import read_table

#: The tree of the mixture: what kind of source, then language, then source.
DOMAIN = "CASE WHEN source IS NULL THEN 'unknown' WHEN source = 'src0' THEN 'crawl' ELSE 'curated' END"
LEVELS = {"domain": DOMAIN, "lang": "lang", "source": "source"}
#: Target weights by level; sources share their language's budget in proportion to their tokens.
WEIGHTS = {"domain": {"crawl": 0.4, "curated": 0.6}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back: payload size and digest, record type, and what revisits refer to."""
    path = fresh_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    number = lambda column: F.regexp_extract(column, r"^<urn:record:(-?\d+)>$", 1).try_cast("bigint")
    return warc.read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), number("refers_to").alias("refers_to")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that earlier documents have: words, removed words, and a digest of the rest."""
    cut = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten nearest others that a search of the neighbour graph finds."""
    return neighbour_graph.nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of four-word shingles are 80 % alike or more."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), size=4)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose documents for a training run so that domains, languages and sources meet their target weights."""
    docs = read_table(spark, data_dir, "documents").withColumn("domain", F.expr(DOMAIN))
    mixed = mixing.mix_sources(docs, LEVELS, WEIGHTS)
    return mixed.select("doc_id", "domain", "lang", "source", "n_tokens", "n_copies")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the byte-level vocabulary and decode them again: token counts and digests of both."""
    encoded = byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return byte_bpe.digests(encoded)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, scaled to integers, the five others with the highest inner product."""
    scaled = inner_products.scale_to_integers(read_table(spark, data_dir, "embeddings"), 256)
    return inner_products.top_inner_products(scaled.where("vec_id % 50 = 0"), scaled, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, with a model fitted on three quarters of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.fit_language_model(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, found with its host's template."""
    pages = html_template.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4096 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"), limit=4096)


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by pattern, a digest of what the patterns found, and all spans with those of the tagger."""
    tagger = private_data.fit_tagger(private_data.shipped_examples(spark))
    found = private_data.find_private_data(read_table(spark, data_dir, "documents"), tagger)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"CAST(size(filter(found, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}") for kind in private_data.PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("found"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embeddings to four bytes each, and sum what the codes lose by label."""
    return vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of each source of a language differ from the other sources', and which terms set it apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
