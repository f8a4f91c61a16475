"""Corpus jobs: each applies one operator to a whole table below ``base`` and returns its full result."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.llm import (
    context_mixing,
    decontamination,
    importance,
    main_text,
    mixing,
    neighbours,
    personal_data,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
    web_archive,
)
from rateflow.session import table_path

#: Url rules: verdict, host (with its subdomains) and start of the path.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

#: Documents scored at least this high are called toxic.
TOXIC_FROM = 0.3


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that a document's id puts it in."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold which benchmark items, and with how many edits: doc_id, item_id, edits."""
    return decontamination.matches(table(spark, base, "documents"), table(spark, base, "benchmark"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the weighted mix of all sources takes from each document.

    Columns doc_id, size, source_size, target (of its source), taken (repeats
    counted) and copies.
    """
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.copies(table(spark, base, "documents")).select("doc_id", "size", "source_size", "target", taken, "copies")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return main_text.extract(table(spark, base, "pages"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest rows by cosine for every fiftieth embedding: query_id, rank, vec_id, score."""
    return neighbours.nearest(table(spark, base, "embeddings"), "vec_id % 50 = 0")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: doc_id, counts of the well-known forms, their digest, and all spans."""
    return secret_scan.scan(table(spark, base, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to crawl each page's url: page_id, host, path, rule, verdict."""
    pages = table(spark, base, "pages")
    judged = url_filter.judge(pages.select("page_id", "url"), url_filter.train(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: doc_id, counts of the well-formed kinds, their digest, and all spans."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return personal_data.report(docs, personal_data.train(docs))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted.

    Labels of the held-out quarter of the documents are not learned from.
    """
    docs, held_out = table(spark, base, "documents").select("doc_id", "text"), fold(4) == 2
    model = toxicity.train(docs, table(spark, base, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint in hex, component_id."""
    groups = simhash.near_duplicates(table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """How probable every document is to models of the corpus.

    Columns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (word
    counts), score (the byte model) and bits_per_byte.  The held-out seventh of
    the documents is not learned from.
    """
    docs, held_out = table(spark, base, "documents").select("doc_id", "text"), fold(7) == 2
    scored = context_mixing.score(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page's record after all pages went into WARC archives and were read back.

    Columns page_id, payload_bytes, payload_digest, record_type (response or
    revisit), refers_to, and where the record lies: archive, frame, offset.
    """
    path = table_path(spark, "page-archives")
    web_archive.write(table(spark, base, "pages"), path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    held = web_archive.read(spark, path, payloads=False)
    return held.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "frame", "offset")


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark, by single words.

    Columns doc_id, n_features, weight, score, rank (null if not drawn).
    """
    return importance.resample(table(spark, base, "documents"), table(spark, base, "benchmark"), longest=1)
