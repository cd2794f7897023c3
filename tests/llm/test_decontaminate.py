"""Benchmark search on made-up questions and documents."""

from lakeforge.llm import decontaminate

ITEMS = [(1, "If Maria buys 12 apples at 3 dollars each and gives 12 apples to Peter, how much did the apples cost her?"),
         (2, "The quick brown fox jumps over the lazy dog near the river bank at dawn."),
         (3, "short item"), (None, "an item without any identifier is never looked for in any text"), (4, None),
         (5, "why is the sky blue?")]
FILLER = "some plain words that no question holds, written only to fill the text. "


def leaks(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as item_id", "0 as window")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, items).collect()}


def test_copies_and_other_values_are_found(spark):
    texts = [ITEMS[0][1], FILLER * 300 + ITEMS[1][1].upper() + FILLER,
             FILLER + "If Anna buys 7 apples at 5 dollars each and gives 7 apples to Omar, how much did the apples cost her?",
             "the QUICK, brown fox jumps over -- the lazy dog near the river", FILLER + "Why is the sky blue? " + FILLER]
    assert leaks(spark, texts) == {(0, 1), (1, 2), (2, 1), (3, 2), (4, 5)}


def test_clean_and_odd_texts_are_left_alone(spark):
    texts = [None, "", "12 13 14 15 16 17 18 19 20", "short item", "the quick brown fox jumps over a fence", FILLER * 50,
             "the quick brown fox jumps over the cat near the river bank at dusk"]
    assert leaks(spark, texts) == set()
    assert leaks(spark, []) == set()


def test_slots_must_map_one_to_one(spark):
    items = spark.createDataFrame([(1, "take 12 red balls and then put 12 red balls back into the bag")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "take 9 red balls and then put 9 red balls back"), (2, "take 9 red balls and then put 4 red balls back")],
                                 "doc_id long, text string")
    found = {r.doc_id: r.n_windows for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert found[1] == 4 and 2 not in found


def test_leaking_documents_go(spark):
    docs = spark.createDataFrame([(1, ITEMS[1][1]), (2, FILLER), (None, FILLER), (None, ITEMS[1][1]), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    left = decontaminate.without_leaks(docs, items).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, FILLER), (2, FILLER), (3, "")]


def test_copies_in_other_letter_case_are_found(spark):
    item = "On Monday, the old Baker sold bread, cakes, rolls, pies, tarts and buns to Maria, Peter and Anna in \u0130zmir."
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [item, item.upper(), item.lower().replace("i\u0307", "i"), item.title(), FILLER.upper() * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.share for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert found == {0: 1, 1: 1, 2: 1, 3: 1}


def test_items_of_numbers_and_names_are_found_as_copies(spark):
    items = spark.createDataFrame([(1, "Sum 3, 5, 8, 13, 21, 34, 55 and 89"), (2, "Add 2.5, 7 and 9"),
                                   (3, "Multiply 4, 6, 9, 12, 15 and then name every city that Anna, Omar, Peter, Maria, Ivan and Lena saw")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, FILLER + "sum 3, 5, 8, 13, 21, 34, 55 and 89. " + FILLER), (2, "Sum 3, 5, 8, 13, 22, 34, 55 and 89"),
                                  (3, "so add 2.5, 7 and 9 now"), (4, "so add 2.5, 7 and 8 now"),
                                  (5, "Multiply 4, 6, 9, 12, 15 and then name every city that Olga, Omar, Peter, Maria, Ivan and Lena saw")],
                                 "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert set(found) == {(1, 1), (3, 2), (5, 3)} and found[1, 1] == found[3, 2] == 1
