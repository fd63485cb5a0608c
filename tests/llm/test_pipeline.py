import random

import corpus_pipeline


def _collection(spark, folder):
    """Made-up documents: plain, toxic, near copies, with a shared passage, with benchmark text."""
    rnd = random.Random(8)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(3, 7))) for _ in range(900)]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    texts, kinds = [], {}
    passage, question = prose(55), prose(30)
    for i in range(400):
        kind = ("plain", "plain", "toxic", "shared", "asked")[i % 5] if i > 10 else "plain"
        text = {"plain": prose(60), "toxic": prose(30) + " vile scum you idiot " * 3 + prose(20),
                "shared": f"{prose(40)} {passage} {prose(40)}", "asked": f"{prose(30)} {question}"}[kind]
        texts.append((i, text, "en", "web", len(text)))
        kinds[i] = kind
    texts += [(1000 + i, texts[i][1], "en", "web", 5) for i in range(5)] + [(2000, None, None, None, None)]
    labels = [(i, 1, int(k == "toxic")) for i, k in kinds.items()]
    for name, rows, schema in (
            ("documents", texts, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int, toxic int"),
            ("benchmark", [("q1", question), ("q2", None)], "item_id string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return kinds, {i: t for i, t, *_ in texts}, passage


def test_every_stage_takes_out_what_it_should(spark, tmp_path):
    kinds, texts, passage = _collection(spark, str(tmp_path))
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        path = f"{tmp_path}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["toxicity"]) == {i for i in texts if kinds.get(i) != "toxic"}
    assert set(kept["toxicity"]) - set(kept["near_duplicates"]) == {1000 + i for i in range(5)}
    cut = kept["repeated_passages"]
    assert all(passage[20:-20] not in (t or "") for t in cut.values())
    assert all(cut[i] == texts[i] for i, kind in kinds.items() if kind == "plain")
    assert set(cut) - set(kept["benchmark"]) == {i for i, kind in kinds.items() if kind == "asked"}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in pieces.collect()} == set(kept["benchmark"])
