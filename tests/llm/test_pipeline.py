"""The stages from documents to training sequences, on made-up documents."""

import random

import corpus_pipeline
from tests.llm.test_operators import prose


def test_stages_take_effect(spark, tmp_path):
    item = prose(70, 30)
    shared = prose(71, 60)
    copy = prose(1, 400)
    texts = {1: copy, 2: copy, 3: "la " * 300, 4: f"{prose(4, 200)} {item} {prose(5, 200)}", 5: f"{prose(6, 200)} {shared}",
             6: f"{shared} {prose(7, 200)}", 7: None, 8: prose(8, 5000)} | {k: prose(k, random.Random(k).randrange(40, 300)) for k in range(10, 60)}
    rows = [(k, t, "en", f"host{k % 3}", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{k}")
        docs = spark.read.parquet(f"{tmp_path}/stage{k}")
        assert docs.columns == columns
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert texts.keys() - left[0].keys() == {3, 7}
    assert left[0].keys() - left[1].keys() == {2}
    assert left[2].keys() == left[1].keys() and left[2][6] == texts[6][len(shared) + 1:] and left[2][5] == texts[5]
    assert left[2].keys() - left[3].keys() == {4}
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) == left[3].keys() and packed.groupby("sequence_id")["length"].sum().max() <= 2048


def test_rows_without_ids_of_their_own(spark, tmp_path):
    """Repeated rows, texts that share a doc_id, and texts without one, through every stage."""
    item, other, passage = prose(70, 30), prose(72, 30), prose(71, 60)
    texts = [(1, prose(1, 200)), (1, prose(2, 200)), (None, prose(3, 200)), (None, prose(4, 200)), (5, prose(5, 200)), (5, prose(5, 200)),
             (6, "too short"), (None, "too short as well"), (1, f"{prose(6, 90)} {item}"), (None, f"{prose(7, 90)} {other}"),
             (8, f"{prose(8, 90)} {passage}"), (9, f"{prose(9, 90)} {passage}"), (9, prose(10, 90))]
    docs = spark.createDataFrame([(k, t, "en", "host", len(t)) for k, t in texts], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(1, item), (2, other)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{k}")
        docs = spark.read.parquet(f"{tmp_path}/stage{k}")
        left.append(sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=repr))
    good = [x for x in texts if "short" not in x[1]]
    once = list(dict.fromkeys(good))
    cut = [(k, t.removesuffix(f" {passage}") if k == 9 else t) for k, t in once]
    assert left == [sorted(x, key=repr) for x in (good, once, cut, [x for x in cut if item not in x[1] and other not in x[1]])]
    packed = corpus_pipeline.training_sequences(spark, docs, str(tmp_path))
    assert packed.count() == len(left[-1])
