import random
import re
from collections import Counter

from tests.llm.rows import ODD, documents

from bondflow.llm.compression_quality import score_quality, train_compression_model
from bondflow.llm.quality_rules import judge_quality, labelled_statistics, learn_rules, text_statistics


def counts(text):
    """The base statistics by their definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def made_up_corpus(count, seed):
    """Plain prose, and prose littered with symbols or in capitals, with labels 1 and 0."""
    rng = random.Random(seed)
    for i in range(count):
        words = ["".join(rng.choices(["an", "to", "ri", "el", "os"], k=rng.randint(1, 3))) for _ in range(80)]
        if i % 3 == 0:
            words = [w + "###" for w in words] if i % 2 else [w.upper() + "!!" for w in words]
        yield i, " ".join(words), int(i % 3 > 0)


def tables(spark, count, seed):
    rows = list(made_up_corpus(count, seed))
    return documents(spark, [r[:2] for r in rows]), spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id bigint, quality int")


def test_statistics_match_their_definitions(spark):
    rng = random.Random(1)
    texts = [(100 + i, "".join(rng.choices(["a ", "b ", "c\n", "a b c d e f g h ", "#|", "\n", "é x ", "\t"], k=rng.randint(0, 40)))) for i in range(150)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    wanted = dict(texts + ODD)
    rows = text_statistics(documents(spark, texts + ODD)).collect()
    assert len(rows) == len(texts + ODD)
    for r in rows:
        assert tuple(r[n] for n in names) == counts(wanted[r.doc_id]), wanted[r.doc_id]


def test_rules_learned_on_one_half_hold_on_the_other(spark):
    rules = learn_rules(labelled_statistics(*tables(spark, 400, 2)))
    assert rules
    docs, labels = tables(spark, 200, 3)
    judged = judge_quality(docs, rules).join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.quality) for r in judged) >= 195
    odd = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(documents(spark, ODD), rules).collect()}
    assert all(odd[i] == (True, False) for i in odd)


def test_one_label_or_no_rows_give_no_rules(spark):
    docs, labels = tables(spark, 30, 4)
    assert learn_rules(labelled_statistics(docs, labels.where("quality = 1"))) == []
    assert learn_rules(labelled_statistics(docs.limit(0), labels)) == []
    assert judge_quality(docs.limit(0), []).collect() == []


def test_compression_tells_held_out_texts_apart(spark):
    docs, labels = tables(spark, 500, 5)
    model = train_compression_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    held_out, truth = tables(spark, 200, 6)
    rows = score_quality(held_out, model).join(truth, "doc_id").collect()
    assert sum((r.score >= 0.3) == bool(r.quality) for r in rows) >= 190
    odd = score_quality(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_no_labels_give_an_even_score(spark):
    docs = documents(spark, ODD)
    assert train_compression_model(docs.selectExpr("text", "1 AS quality")) is None
    assert {r.score for r in score_quality(docs, None).collect()} == {0.5}
