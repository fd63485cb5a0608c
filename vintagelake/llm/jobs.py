"""Named jobs over a folder of Parquet tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from . import bpe, decontamination, language_model, neighbours, packing, pages, repeats, simhash, toxicity, urls, warc
from .tables import table

URL_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"),
                                         shingle_words=4, radius=4)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"),
                                    table(spark, folder, "labels"), folds=5)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Share of every document that repeats 13-word phrases of the benchmark."""
    return decontamination.contamination(table(spark, folder, "documents"),
                                         table(spark, folder, "benchmark"), width=13, share=0.05)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), window=4096)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and read the records back."""
    archive = run_folder(spark, "warc")
    warc.write_archive(table(spark, folder, "pages"), archive)
    return warc.read_records(spark, archive)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return urls.url_verdicts(table(spark, folder, "pages"), URL_RULES)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), every=100, k=10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    return repeats.repeat_report(table(spark, folder, "documents"), length=400)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from those that are not held out."""
    return language_model.score_texts(table(spark, folder, "documents"),
                                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract_main_text(table(spark, folder, "pages"))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's token ids, and checksum of the text they decode to."""
    coded = bpe.decode_documents(bpe.encode_documents(table(spark, folder, "documents")))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
