"""The operators applied to the stored tables with production settings.

Each function takes a session and the folder of the tables and returns the
operator's full result over the whole table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.llm import byte_bpe, class_lm, decontamination, html_text, language_id, license_scan, near_duplicates, quality, sharding, url_filter
from hopline.llm.url_filter import Rule
from hopline.sources.tables import read_table

#: Rules of the page table: a host with its subdomains, and how the path starts.
URL_RULES = (
    Rule("net", "/", block=True),
    Rule("example.net", "/en/", block=False),
    Rule("example.com", "/de/", block=True),
    Rule("org", "/fr/", block=False),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_vocabulary(folder: str | None = None) -> bytes:
    with open(tokenizer_file("piece_bpe_32k.model", folder), "rb") as model:
        return model.read()


def bpe_model(folder: str | None = None) -> bytes:
    return byte_bpe.sentencepiece_model(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", folder)))


def _remainder(modulus: int):
    """A text's part in training and testing, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    model = language_id.train(docs.where(_remainder(4) != 2), "text", "lang", piece_vocabulary())
    found = docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"]).select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.shard_rows(docs, "doc_id", ["size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or nearly so."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return decontamination.leaks(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    texts = pages.select("page_id", "url", html_text.extract_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    model = class_lm.train(docs.where(_remainder(7) != 2))
    scored = class_lm.score(docs, model)
    return scored.select(
        "doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity",
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, folder, "pages", ["page_id", "url"]), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge(read_table(spark, folder, "documents", ["doc_id", "text", "source"]))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids (as little-endian
    unsigned 32-bit integers) and of the bytes they decode to."""
    model = bpe_model()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe.coder(model)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text)
                rows.append((len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(bpe.decode(ids)).hexdigest()))
            found = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield pd.concat([batch[["doc_id"]], found], axis=1)

    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return docs.mapInPandas(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and rights notices in every document."""
    found = license_scan.scan(read_table(spark, folder, "documents", ["doc_id", "text"]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").cast("long").alias("first_word"),
        F.array_max("phrases.first_word").cast("long").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "matches.label")).alias("labels"),
        "score",
    )
