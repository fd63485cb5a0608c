"""Benchmark passages in training text, found through a positional inverted index.

The index holds a posting (term, doc_id, place) for every occurrence of a test
term in the training texts, and for the empty term, which marks both ends of a
text. A test phrase is looked up by its rarest terms: their posting lists,
shifted by each term's offset in the phrase, are intersected, and the places
left over are compared with the phrase word by word.

Everything is built from DataFrame functions. The table of test terms is joined
to the words as they are read, so only postings of test terms are ever written;
Spark sends that table to the tasks when it is small and shuffles otherwise.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

#: What separates words: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Posting lists intersected per phrase before words are compared.
RAREST = 3


def padded_words(text: Column) -> Column:
    """The text's words between two empty ones; words keep their case."""
    return F.split(F.concat(F.lit(" "), F.coalesce(text.cast("string"), F.lit("")), F.lit(" ")),
                   SEPARATORS)


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, other letters as they are."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.lower(text) == text, text).otherwise(lowered)


def test_phrases(items: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """(phrase, words) of all runs of ``width`` words, and (phrase, item_id) of their items.

    An item with fewer words is one phrase; one without words has none.
    """
    words = items.select("item_id", padded_words(ascii_lower(F.col("text"))).alias("w"))
    words = words.select("item_id", F.slice("w", 2, F.size("w") - 2).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - width + 1))
    runs = (words.select("item_id", "w", F.explode(starts).alias("at"))
            .select("item_id", F.slice("w", F.col("at"), width).alias("words"))
            .withColumn("phrase", F.xxhash64("words")))
    runs = materialize(runs, "test_phrases")
    return (runs.select("phrase", "words").distinct(),
            runs.select("phrase", F.col("item_id").cast("string").alias("item_id")).distinct())


def positional_index(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Postings (term, doc_id, place) of the phrases' terms and of the empty term.

    Places count from 1; the empty term is at 0 and right behind the last word.
    """
    ends = docs.sparkSession.range(1).select(F.lit("").alias("term"))
    terms = phrases.select(F.explode("words").alias("term")).unionByName(ends).distinct()
    terms = materialize(terms, "test_terms")
    words = (docs.select("doc_id", F.posexplode(padded_words(F.col("text"))).alias("place", "word"))
             .select("doc_id", "place", ascii_lower(F.col("word")).alias("term")))
    return materialize(words.join(terms, "term"), "postings")


def _rarest_lists(index: DataFrame, phrases: DataFrame, found_terms: bool = False) -> DataFrame:
    """phrase, lists, start, rank, doc_id: offset-adjusted postings of each phrase's rarest terms.

    ``found_terms`` passes over terms that no text holds.
    """
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    rank = Window.partitionBy("phrase").orderBy("postings", "offset")
    chosen = (phrases.select("phrase", F.size("words").alias("n"),
                             F.posexplode("words").alias("offset", "term"))
              .join(counts, "term", "inner" if found_terms else "left")
              .withColumn("postings", F.coalesce("postings", F.lit(0)))
              .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= RAREST)
              .select("term", "phrase", "offset", "rank", F.least("n", F.lit(RAREST)).alias("lists")))
    chosen = materialize(chosen, "rarest_terms")
    return index.join(chosen, "term").select(
        "doc_id", "phrase", "lists", "rank", (F.col("place") - F.col("offset")).alias("start"))


def phrase_matches(docs: DataFrame, index: DataFrame, phrases: DataFrame) -> DataFrame:
    """doc_id, start, phrase, n: every place where a phrase of n words occurs whole."""
    # A text that begins inside a phrase has its terms at starts before the first word.
    places = (_rarest_lists(index, phrases).where(F.col("start") >= 1)
              .groupBy("doc_id", "phrase", "start", "lists")
              .agg(F.count_distinct("rank").alias("found")).where(F.col("found") == F.col("lists"))
              .join(phrases, "phrase"))
    by_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "phrase", "words")).alias("at"))
    same = lambda p: F.slice("w", p["start"] + 1, F.size(p["words"])) == p["words"]
    return (docs.select("doc_id", "text").join(by_doc, "doc_id")
            .select("doc_id", "at", padded_words(ascii_lower(F.col("text"))).alias("w"))
            .select("doc_id", F.explode(F.filter("at", same)).alias("p"))
            .select("doc_id", "p.start", "p.phrase", F.size("p.words").alias("n")).distinct())


def proximity_matches(index: DataFrame, phrases: DataFrame, slack: int = 5) -> DataFrame:
    """doc_id, phrase, start: places where a phrase's rarest terms lie near their offsets.

    Each of them must occur at most ``slack`` words from where it would stand if
    the phrase began at ``start``, which the rarest term sets. This finds passages
    with words changed, added or left out.
    """
    lists = materialize(_rarest_lists(index, phrases, found_terms=True), "rarest_lists")
    first = lists.where("rank = 1").drop("rank")
    others = lists.where("rank > 1").select("doc_id", "phrase", "rank", F.col("start").alias("other"))
    near = F.when(F.abs(F.col("other") - F.col("start")) <= slack, F.col("rank"))
    return (first.join(others, ["doc_id", "phrase"], "left")
            .groupBy("doc_id", "phrase", "start", "lists")
            .agg(F.count_distinct(near).alias("found")).where(F.col("found") + 1 == F.col("lists"))
            .select("doc_id", "phrase", "start"))


def contamination(docs: DataFrame, items: DataFrame, width: int = 13, share: float = 0.05) -> DataFrame:
    """How much of each training text lies in phrases of the test items.

    One row per doc_id: n_words, n_hit (words inside any occurrence of a phrase of
    ``width`` words), n_items (test items with such a phrase), items_sha256 (of
    their ids, sorted as text and joined by commas) and contaminated (some words
    are hit, and at least ``share`` of all). Null and empty texts have no words.
    A repeated doc_id counts as one document, as long as its longest row; rows
    without a doc_id are left out, and so are test items without one or without
    words. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
    phrases, owners = test_phrases(items.where(F.col("item_id").isNotNull()), width)
    index = positional_index(docs, phrases)
    sizes = (index.where(F.col("term") == "").groupBy("doc_id")
             .agg((F.max("place") - 1).cast("long").alias("n_words")))
    matches = materialize(phrase_matches(docs, index, phrases), "matches")
    hits = (matches.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)))
            .distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")))
    found = (matches.select("doc_id", "phrase").distinct().join(owners, "phrase").groupBy("doc_id")
             .agg(F.array_sort(F.collect_set("item_id")).alias("ids")))
    n_hit, ids = F.coalesce("n_hit", F.lit(0)), F.coalesce("ids", F.array().cast("array<string>"))
    return (sizes.join(hits, "doc_id", "left").join(found, "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                    ((n_hit > 0) & (n_hit >= share * F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 13, share: float = 0.05) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not contaminated."""
    bad = contamination(docs, items, width, share).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
