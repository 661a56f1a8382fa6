import random

from tests.llm.rows import ODD, documents

from bondflow.llm.language_id import identify_language, keep_identified, train_language_model

#: Syllables of two made-up languages.
SYLLABLES = {"aa": ["tha", "ing", "ow", "wer"], "bb": ["ção", "lho", "que", "nã"]}


def made_up_text(lang, rng, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def labelled(spark, first, count, seed):
    rng = random.Random(seed)
    langs = {first + i: ("aa", "bb")[i % 2] for i in range(count)}
    return documents(spark, [(i, made_up_text(k, rng)) for i, k in langs.items()], langs), langs


def test_held_out_languages_and_odd_rows(spark):
    train, _ = labelled(spark, 1000, 80, 1)
    model = train_language_model(train)
    held_out, langs = labelled(spark, 5000, 60, 2)
    rows = identify_language(held_out.unionByName(documents(spark, ODD + [(6, "12345 !!")])), model).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 60 + len(ODD) + 1
    assert sum(found[i].lang_pred == lang for i, lang in langs.items()) >= 58
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (1, 2, 3, 6))
    assert all(0 <= r.score <= 1 for r in rows)


def test_filter_keeps_rows_and_columns(spark):
    train, _ = labelled(spark, 1000, 40, 3)
    kept = keep_identified(train.unionByName(documents(spark, [(1, None), (2, "123")])), train_language_model(train))
    assert kept.columns == train.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in train.collect()}


def test_nothing_to_learn_from(spark):
    docs = documents(spark, [(1, "some words")])
    model = train_language_model(docs)
    assert model is None
    assert [(r.lang_pred, r.score) for r in identify_language(docs, model).collect()] == [("und", 0.0)]
    assert identify_language(documents(spark, []), model).collect() == []
