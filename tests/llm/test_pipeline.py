"""The stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

WORDS = "the of and river stone cloud market seven letters paper window garden engine copper valley signal".split()
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def sentence(seed, n=80):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice("abcdefgh") * pick.randint(0, 5) for _ in range(n))


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    item = sentence(99, 30)
    texts = {1: sentence(1), 2: sentence(2), 3: sentence(1), 4: None, 5: "123 !!", 6: sentence(6) + " " + item,
             7: sentence(7) + " ann@mail.example", 8: sentence(8)}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = [{1, 2, 3, 6, 7, 8}, {1, 2, 6, 7, 8}, {1, 2, 7, 8}, {1, 2, 7, 8}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, left):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == COLUMNS and {r.doc_id for r in docs.collect()} == ids, name
    masked = {r.doc_id: r for r in docs.collect()}
    assert masked[7].text == sentence(7) + " [EMAIL]" and masked[7].n_chars == len(masked[7].text)
    assert masked[8].text == texts[8]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left[-1]


def test_unlabelled_documents_are_kept(spark, tmp_path):
    docs = spark.createDataFrame([(1, sentence(1)), (2, None), (3, "123 !!"), (4, "été")], "doc_id long, text string") \
        .selectExpr("doc_id", "text", "cast(null as string) lang", "'s' source", "cast(length(text) as long) n_chars")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.columns == COLUMNS and {r.doc_id for r in kept.collect()} == {1, 4}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, sentence(1))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
