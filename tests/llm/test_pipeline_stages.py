"""What each filtering stage of the corpus pipeline does to null, empty and repeated texts."""

import random

import corpus_pipeline as pipeline
from blockwise.session import work_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_drop_what_they_name_and_keep_clean_documents(spark):
    rng = random.Random(21)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    shared, question = text(60), text(20)
    # All texts are made up; "zzfool" stands for a word of abuse.
    texts = {1: text(90), 2: None, 3: "", 4: "", 5: f"{shared}\n{text(30)}", 6: f"{text(30)}\n{shared}", 7: f"{text(20)} {question}"}
    texts[8] = texts[1]
    texts |= {k: text(40) + " zzfool" * (k % 2) for k in range(20, 60)}
    docs = spark.createDataFrame([(k, t, "en", "made", len(t or "")) for k, t in texts.items()], DOCS)
    folder = work_path(spark, "stage-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, k % 2) for k in range(20, 60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", question), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    def after(stage):
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns and stage(spark, docs.limit(0), folder).count() == 0
        return {r.doc_id: r for r in got.collect()}

    assert set(after(pipeline.without_toxic)) == {k for k in texts if k < 20 or k % 2 == 0}
    cut = after(pipeline.without_repeated_lines)
    assert cut[5].text == texts[5] and shared not in cut[6].text and cut[6].n_chars == len(cut[6].text)
    assert {2, 3, 4} <= set(cut) and 8 not in cut
    assert set(texts) - set(after(pipeline.without_near_duplicates)) == {3, 4, 8}  # no words: alike
    assert set(texts) - set(after(pipeline.without_benchmark_passages)) == {7}
