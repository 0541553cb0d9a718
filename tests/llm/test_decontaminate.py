from cohortkit.llm.decontaminate import find_benchmark_items

DOCS = "doc_id long, text string, window string"
ITEMS = "item_id long, text string, window string"
QUESTION = "A train leaves at 8.30 and travels 120 km towards Arden while another train waits for 45 minutes before it follows to Arden at twice the speed"


def found(spark, docs, items):
    rows = find_benchmark_items(spark.createDataFrame([(*d, "") for d in docs], DOCS), spark.createDataFrame([(*i, "") for i in items], ITEMS)).collect()
    return {(r.doc_id, r.item_id): r.same_values for r in rows}


def test_finds_copies_and_reworded_slots_only(spark):
    filler = "some other words stand here before the question and "
    other = QUESTION.replace("8.30", "9").replace("120", "75").replace("Arden", "Selby").replace("45", "10")
    mixed = QUESTION.replace("follows to Arden", "follows to Selby")
    docs = [(1, filler + QUESTION + " " + filler), (2, filler + other), (3, filler * 20), (4, " ".join(QUESTION.split()[:12])), (5, None), (6, ""),
            (7, filler * 3000 + QUESTION.upper().lower().replace("arden", "Arden")), (1, filler + QUESTION), (None, QUESTION), (8, mixed)]
    result = found(spark, docs, [(1, QUESTION), (2, None), (3, "too short"), (None, QUESTION), (1, QUESTION)])
    assert {k: result[k] for k in [(1, 1), (2, 1), (7, 1)]} == {(1, 1): True, (2, 1): False, (7, 1): True}
    assert result.keys() <= {(1, 1), (2, 1), (7, 1), (8, 1)}


def test_case_and_names_at_the_start_of_sentences_do_not_matter(spark):
    apples = "Tom has 5 apples. Tom gives 2 apples to Mary. How many apples does Tom have?"
    road = "On the long road, Weiß met Anna, Bob and Cleo, who said that the great river, Maran, was 20 km away"
    others = apples.replace("Tom", "Jim").replace("Mary", "Sue")
    docs = [(1, QUESTION.upper()), (2, QUESTION.lower()), (3, others), (4, others.lower()), (5, road.upper()), (6, road.lower()), (7, apples),
            (8, "Who found the old map"), (9, "Who found Ann Lee Moor")]
    assert found(spark, docs, [(1, QUESTION), (2, apples), (3, road), (4, "Who found Eve May Hill")]) == {
        (1, 1): True, (2, 1): True, (3, 2): False, (4, 2): False, (5, 3): True, (6, 3): True, (7, 2): True, (9, 4): False}


def test_slots_must_be_filled_consistently(spark):
    item = " ".join(f"then we gave {n} coins away to Bob and" for n in (7, 7, 7, 7, 7, 7))
    scattered = " ".join(f"then we gave {n} coins away to {who} and" for n, who in zip((1, 2, 3, 4, 5, 6), "Ann Bea Cid Dan Eve Flo".split()))
    assert found(spark, [(1, item), (2, scattered)], [(1, item)]) == {(1, 1): True}


def test_each_occurrence_is_judged_by_itself(spark):
    other = QUESTION.replace("8.30", "9").replace("120", "75").replace("Arden", "Selby").replace("45", "10")
    third = other.replace("9", "7").replace("75", "80").replace("Selby", "Thorne").replace("10", "25")
    common = " and travels 33 km towards Oakley while" * 40
    twice = "Ann has 5 apples and 3 pears in a box, while Bob has 7 apples and 4 pears in a bag"
    docs = [(1, QUESTION + " " + other), (2, f"{other}. {third}. {QUESTION}"), (3, QUESTION + common), (4, other + " " + third), (5, twice)]
    assert found(spark, docs, [(1, QUESTION), (2, "So " + twice[:1].lower() + twice[1:]), (3, "So " + twice)]) == {
        (1, 1): True, (2, 1): True, (3, 1): True, (4, 1): False, (5, 2): True, (5, 3): True}


def test_short_items_and_scripts_without_spaces(spark):
    chinese, sum_ = "小明有五个苹果他给了小红两个还剩几个", "What is 12 + 30?"
    docs = [(1, f"Practice sheet. {sum_} Write it down"), (2, "What is 7 + 5? What is 12 + 31?"), (3, f"今天的题目：{chinese}？请回答"), (4, "小红今天去学校，老师给了她五个苹果"), (5, "what is it")]
    assert found(spark, docs, [(1, sum_), (2, chinese + "？"), (3, "What is")]) == {(1, 1): True, (3, 2): True}


def test_empty_tables(spark):
    assert found(spark, [], [(1, QUESTION)]) == {}
    assert found(spark, [(1, QUESTION)], []) == {}
