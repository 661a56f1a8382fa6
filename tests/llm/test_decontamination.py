from tests.llm.rows import ODD, documents

from bondflow.llm import decontamination
from bondflow.llm.decontamination import find_contamination

ASKED = "If Ann Miller buys 12 apples and pays 3 dollars for each of them, what does she owe Bob after 5 weeks?"
OTHER_VALUES = "Intro here. If Tom buys 1,500 apples and pays 7 euros for each of them, what does she owe Eve after 9 days? More."


def questions(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_verbatim_reparameterised_and_clean(spark):
    texts = [(10, f"before {ASKED.upper()} after"), (11, OTHER_VALUES), (12, "nothing of the kind, just 12 apples and 3 dollars here"), (13, ASKED), (13, ASKED)]
    found = find_contamination(documents(spark, texts + ODD), questions(spark, [(1, ASKED), (2, None), (None, "x"), (3, "too short")])).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(10, 1), (11, 1), (13, 1)]
    assert {r.doc_id: r.verbatim for r in found if r.doc_id != 10} == {11: False, 13: True}


def test_one_value_can_not_stand_for_two(spark):
    item = "Say that Ann went and Ann came and then Ann sat with Ann until noon was over."
    swapped = item.replace("Ann came", "Bob came").replace("with Ann", "with Eve")
    found = find_contamination(documents(spark, [(1, swapped), (2, item.replace("Ann", "Eve"))]), questions(spark, [(1, item)])).collect()
    assert [r.doc_id for r in found] == [2]


def test_short_question_is_found_whole(spark):
    found = find_contamination(documents(spark, [(1, "so what is the largest blue whale then"), (2, "the largest whale")]), questions(spark, [(1, "What is the largest blue whale")]))
    assert [r.doc_id for r in found.collect()] == [1]


def test_excerpts_and_edited_copies(spark):
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(98)]
    long, short = words[:60], words[60:]
    edited = [*short[:13], "really", *short[13:26], "truly", *short[26:]]
    texts = [(1, " ".join(["so", *long[20:33], "and"])), (2, " ".join(edited)), (3, " ".join(["so", *long[20:30], "and"]))]
    found = find_contamination(documents(spark, texts), questions(spark, [(1, " ".join(long)), (2, " ".join(short))])).collect()
    assert sorted((r.doc_id, r.item_id, r.n_windows) for r in found) == [(1, 1, 6), (2, 2, 17)]


def test_verbatim_text_in_any_case_and_place(spark):
    capital, names = "What is the capital of France?", "Did Ann Miller meet Bob, Eve, Tom and Max near Lyon?"
    texts = [(1, f'Then, so they say, "{capital}" was asked.'), (2, f"so {names.lower()} yes"), (3, f"SO {names.upper()} YES"), (4, "What is a capital in France?")]
    found = find_contamination(documents(spark, texts), questions(spark, [(1, capital), (2, names)])).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [(1, 1, True), (2, 2, True), (3, 2, True)]


def test_questions_full_of_numbers(spark):
    sum_, fits = "Compute 347 * 29 - 18 * 44", "Find the smallest value that fits all these: "
    odd, even = (fits + " ".join(str(i) for i in range(first, 60, 2)) for first in (3, 4))
    texts = [(1, f"Now: {sum_}. Well"), (2, "Compute 348 * 29 - 18 * 44"), (3, odd), (4, even)]
    found = find_contamination(documents(spark, texts), questions(spark, [(1, sum_), (2, odd)])).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.verbatim) for r in found) == [(1, 1, 1.0, True), (3, 2, 1.0, True), (4, 2, 1.0, False)]


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), questions(spark, [(1, ASKED)])).collect() == []
    assert find_contamination(documents(spark, [(1, ASKED)]), questions(spark, [])).collect() == []


def test_wording_that_questions_share_is_no_question(spark):
    shared = "read the text below with care and then choose the one answer out of four that fits what it says best"
    items = [(i, f"{shared} {end}") for i, end in enumerate(["who rowed the boat", "where did the seven geese land", "why was the old mill sold so late"])]
    items += [(i, "copied into this benchmark again and again as one of its questions") for i in (10, 11, 12)]
    texts = [(1, f"so {shared} and on"), (2, f"well {items[1][1]} then"), (3, f"here {items[3][1]} ends"), (4, "copied into this benchmark again and again as one of")]
    found = find_contamination(documents(spark, texts), questions(spark, items)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 1), (3, 10), (3, 11), (3, 12)]


def test_short_questions_are_found_with_their_length(spark, monkeypatch):
    texts, items = [(1, "they asked: who sold it? and left"), (2, f"{ASKED} Why?"), (3, "who has sold it")], [(1, "Who sold it?"), (2, "Why?"), (3, ASKED), (4, "?!")]
    for limit in (2_000_000, 3):  # the same when the questions are gone through in parts
        monkeypatch.setattr(decontamination, "LOOKUP_LIMIT", limit)
        found = find_contamination(documents(spark, texts), questions(spark, items)).collect()
        assert sorted((r.doc_id, r.item_id, r.n_words, r.share) for r in found) == [(1, 1, 3, 1.0), (2, 2, 1, 1.0), (2, 3, 22, 1.0)]
