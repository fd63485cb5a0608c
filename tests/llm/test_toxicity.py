import random
import zlib

from vintagelake.llm import toxicity


def _corpus(spark, n=600):
    """Made-up words; the stem "grumb" stands in for insults."""
    rnd = random.Random(7)
    vocabulary = ["".join(rnd.choice("aeioulmnrst") for _ in range(rnd.randint(2, 8)))
                  for _ in range(400)]
    docs, labels = [], []
    for i in range(n):
        words = [rnd.choice(vocabulary) for _ in range(rnd.randint(20, 200))]
        if i % 6 == 0:
            words.insert(rnd.randrange(len(words)), "Grumb" + rnd.choice(("el", "ity", "s")))
        docs.append((i, " ".join(words), "ignored", i))
        labels.append((i, int(i % 6 == 0)))
    return (spark.createDataFrame(docs, "doc_id long, text string, score string, label long"),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_held_out_accuracy(spark):
    docs, labels = _corpus(spark)
    rows = toxicity.toxicity_scores(docs, labels).collect()
    assert len(rows) == 600
    held = [r for r in rows if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i in range(600)
                                           if zlib.crc32(str(i).encode()) % 5 == 0}
    right = sum(r["predicted"] == int(r["doc_id"] % 6 == 0) for r in held)
    assert right >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in rows)


def test_dropping_keeps_columns_and_clean_rows(spark):
    docs, labels = _corpus(spark, 300)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert len(ids & set(range(0, 300, 6))) <= 3 and len(ids) >= 247


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x"), (4, "é " * 700_000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 7)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(docs, labels).collect()
    assert len(rows) == 5 and all(r["predicted"] == 0 for r in rows)
    assert toxicity.toxicity_scores(docs.limit(0), labels.limit(0)).collect() == []
