import random

import corpus_pipeline
from tests.llm.rows import DOCS, ODD

#: Made-up questions and documents: copies, a leaked question, personal data and odd rows.
QUESTION = "which of the seven red boats did leave the small harbour first on monday morning"


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices(["an", "to", "ri", "el", "os", "mu"], k=3)) for _ in range(300)]
    clean = {i: " ".join(rng.choices(words, k=90)) for i in range(100, 130)}
    texts = [*clean.items(), (200, clean[100]), (201, clean[101]), (202, f"{clean[102][:200]} {QUESTION} {clean[103][:200]}"), *ODD]
    texts.append((203, f"{' '.join(rng.choices(words, k=60))} mail a.b@site.example.com"))
    docs = spark.createDataFrame([(i, t, "xx", None, None, "x", 1, "y") for i, t in texts], DOCS)
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    now = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, now, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        now = spark.read.parquet(f"{tmp_path}/{k}")
        seen[name] = now.collect()
        if k < 4:
            assert now.columns == docs.columns
    left = {name: sorted((r.doc_id for r in rows), key=str) for name, rows in seen.items()}
    assert not {1, 2, 3} & set(left["identify languages"]) and {4, None, 203} <= set(left["identify languages"])
    once = left["drop near duplicates"]
    assert len(once) == len(set(once)) and len({100, 200} & set(once)) == len({101, 201} & set(once)) == 1
    assert set(once) - set(left["drop benchmark questions"]) == {202}
    assert next(r.text for r in seen["mask personal data"] if r.doc_id == 203).endswith("mail <EMAIL>")
    assert set(left["encode tokens"]) >= set(range(102, 130)) and all(r.n_tokens == len(r.token_ids) > 0 for r in seen["encode tokens"])
