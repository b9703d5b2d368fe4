"""The stages of the document pipeline on made-up rows that each stage should act on."""

import random

import corpus_pipeline
from weft.llm.storage import saved


def test_stages(spark, tmp_dir):
    rng = random.Random(11)
    say = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    item, passage, copied = say(12), say(90), say(200)
    texts = {
        1: copied, 2: copied + " end", 3: None, 4: "123 --", 5: say(50) + " " + item + " " + say(50),
        6: say(60) + " " + passage + " é", 7: say(70) + " " + passage, 8: say(3000), 9: say(5),
    }
    rows = [(i, t, "x", "made up", 0) for i, t in texts.items()]
    # The row of the longest text was delivered twice.
    docs = spark.createDataFrame([*rows, rows[-2]], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    left = [{1, 2, 5, 6, 7, 8, 9}, {1, 5, 6, 7, 8, 9}, {1, 5, 6, 7, 8, 9}, {1, 6, 7, 8, 9}]
    for (_, stage), want in zip(corpus_pipeline.STAGES, left):
        columns = docs.columns
        docs = saved(stage(spark, docs, tmp_dir), "stage")
        assert {r.doc_id for r in docs.collect()} == want and docs.columns == columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert kept[8].text == texts[8] and passage[10:-10] not in kept[6].text + kept[7].text
    assert all(r.n_chars == len(r.text) for r in kept.values())
    packed = corpus_pipeline.run(spark, tmp_dir).collect()
    assert {r.doc_id for r in packed} == left[-1]


def test_clashing_names_missing_ids_and_empty_tables(spark, tmp_dir):
    rng = random.Random(12)
    say = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    item, own = say(12), {name: name for name in ("same", "removed", "kept", "n_bytes", "lang_pred", "rest", "row", "a.b")}
    texts = [(None, say(40) + " " + item), (None, say(30)), (None, None), (4, say(50)), (5, say(30) + " " + item)]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"`{c}` string" for c in own)
    documents = spark.createDataFrame([(i, t, "x", *own.values()) for i, t in texts], schema)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    for docs, want in ((documents, {(None, texts[1][1]), texts[3]}), (documents.limit(0), set())):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = saved(stage(spark, docs, tmp_dir), "stage")
            assert docs.columns == documents.columns
            assert all(tuple(r)[3:] == tuple(own) for r in docs.collect())
        assert {(r.doc_id, r.text) for r in docs.collect()} == want
        assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, tmp_dir).collect()} == {i for i, _ in want}
