"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept. Its result is written to the shared
work folder and read again, so a lost executor never repeats an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from vintagelake.llm import decontamination, packing, repeats, simhash, toxicity
from vintagelake.llm.tables import table
from vintagelake.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, radius=4)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes, some 40 words, and more that occur more than once."""
    return repeats.drop_repeats(docs, length=200)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more repeats the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"), width=13, share=0.05)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, window=4096)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn over the documents of ``sf_dir``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
