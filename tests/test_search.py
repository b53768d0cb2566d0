import pyarrow as pa

from quire.operators import search


def test_only_the_best_chunks_of_a_part_leave_its_task():
    chunks = pa.table({
        "uri": [f"{k:03}" for k in range(200)], "index": pa.array([0] * 200, pa.int32()),
        "words": [["common"]] * 199 + [["common", "rare"]],
    })
    terms = pa.table({"query": [7, 7, 9, 11], "word": ["common", "rare", "common", "absent"], "rarity": [0.1, 2.0, 0.1, 3.0]})
    found = search._ranker(3, 1.0)(chunks, terms).to_pydict()
    assert found["query"] == [7, 7, 7, 9, 9, 9]
    assert found["uri"] == ["199", "000", "001", "000", "001", "002"]


def test_equal_chunks_rank_by_address_and_index(spark):
    chunks = spark.createDataFrame(
        [(f"u{k % 40:02}", k // 40, "Shared words, shared") for k in range(200)] + [("none", 0, None), ("empty", 0, "")],
        "uri string, index int, text string",
    )
    questions = spark.createDataFrame(
        [(1, "shared?"), (2, "SHARED shared"), (3, None), (4, "elsewhere"), (5, "!")], "question_id long, question string"
    )
    rows = search.search(questions, chunks).orderBy("question_id", "rank").collect()
    expected = [(f"u{k // 5:02}", k % 5) for k in range(10)]
    assert [(r.question_id, r.rank) for r in rows] == [(q, k) for q in (1, 2) for k in range(1, 11)]
    assert [(r.uri, r["index"]) for r in rows] == expected * 2
    assert len({r.score for r in rows}) == 1
    assert search.search(questions, chunks.limit(0)).count() == 0


def test_a_part_passes_on_one_card_for_each_question():
    # The fixed wording of schema cards is in all of them.
    cards = pa.table({"uri": ["b", "a", "c"], "index": pa.array([0] * 3, pa.int32()), "words": [["workbook", "x"]] * 3})
    terms = pa.table({"query": [1, 2], "word": ["workbook", "x"], "rarity": [0.1, 0.1]})
    assert search._ranker(1, 2.0)(cards, terms).to_pydict()["uri"] == ["a", "a"]
