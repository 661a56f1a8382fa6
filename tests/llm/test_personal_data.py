"""All addresses, numbers and keys below are made up for these tests."""

import random
import re

from tests.llm.rows import ODD, documents

from bondflow.llm.personal_data import (
    SpanModel, Taken, find_personal_data, find_spans, format_matches, label_passage, mask_personal_data, passes_luhn, train_span_model,
)

KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def plain_matches(text):
    """The four formats as plain patterns over the whole text."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_formats_match_plain_patterns():
    rng = random.Random(3)
    parts = ["1", "12", "255", "300", ".", ".", "@", "a", "b-", "-", " ", "+", "(", ")", "4111111111111111", "%", "é", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert format_matches(text) == plain_matches(text), text
    assert format_matches("9" * 200_000) == []


def passages():
    rng = random.Random(4)
    for i in range(120):
        kind = rng.choice(["a.{0}@site{1}.example.com", "10.{0}.{1}.7", "+1 (2{0:02}) 555-01{1:02}", 'token = "{2}"', "4111 1111 1111 1111", "version {0}."])
        key = "".join(rng.choices("0123456789abcdef", k=40))
        yield 100 + i, f"some words about {kind.format(rng.randrange(99), rng.randrange(99), key)} and then more words"


def test_model_adds_quoted_keys_and_keeps_formats(spark):
    model = train_span_model(documents(spark, list(passages())))
    text = f'call +1 (212) 555-0199 or token = "{KEY}" in version 3. End'
    rows = find_personal_data(documents(spark, [(7, text), *ODD]), model).collect()
    assert len(rows) == 1 + len(ODD)
    found = {r.doc_id: [(s.kind, text[s.start : s.end], s.by_format) for s in r.spans] for r in rows}
    assert found[7] == [("phone", "+1 (212) 555-0199", True), ("secret", KEY, False)]
    assert all(not spans for i, spans in found.items() if i != 7)


def test_labels_behind_other_numbers_are_learned(spark):
    dated = [(i, f"On 12 May {1900 + i % 100} at 10:30 we met. {'Plain words follow here. ' * 30}{text}") for i, text in passages()]
    text = f'Dated 3 June 1999. Use token = "{KEY}" and go'
    spans = find_personal_data(documents(spark, [(7, text)]), train_span_model(documents(spark, dated))).first().spans
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [("secret", KEY)]


def test_masking_keeps_rows_and_columns(spark):
    model = train_span_model(documents(spark, []))
    docs = documents(spark, [(7, "mail a.b@site.example.com now"), *ODD])
    masked = mask_personal_data(docs, model)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("doc_id = 7").first().text == "mail <EMAIL> now"
    assert masked.where("doc_id = 1").first().text is None


def test_long_logs_and_numbers_with_thousands_of_zeros():
    # A made-up log; time that grew with the square of its addresses would take hours here.
    log = "".join(f"{i % 250}.1.2.{i % 7} GET /page\n" for i in range(60_000))
    found = find_spans(log + "0" * 5000 + "1.2.3.4", SpanModel())
    assert len(found) == 60_001 and found[-1][0] == "ip"
    assert len(label_passage(log)) == 60_000
    taken = Taken([("ip", 5, 9), ("card", 7, 12), ("ip", 20, 22)])
    assert [taken.free(*s) for s in [(0, 5), (0, 6), (11, 13), (12, 20), (12, 21), (22, 30)]] == [True, False, False, True, False, True]
