import random

from quire.llm import decontaminate
from quire.llm.texts import plain_words
from tests.llm.conftest import prose


def plain_search(docs, items):
    """Every window of every item's length compared with the item."""
    found = set()
    for doc, text in docs:
        words = plain_words((text or "").encode())
        for item, wanted in items:
            wanted = plain_words((wanted or "").encode())
            if not wanted:
                continue
            weights, best = decontaminate.shingles(wanted), (0.0, 0)
            for start in range(max(len(words) - len(wanted), 0) + 1):
                window = decontaminate.shingles(words[start : start + len(wanted)])
                best = max(best, (decontaminate.similarity(window, weights), -start))
            if best[0] >= 0.8:
                found.add((doc, item, -best[1] if best[0] == 1 else None, round(best[0], 9)))
    return found


def test_finds_what_comparing_all_windows_finds(spark):
    items = [(1, prose(100, 40)), (2, prose(101, 60)), (3, prose(102, 6)), (4, "Two words"), (5, None), (6, "..."),
             (7, "again and again and again and again and again and again")]
    words = items[1][1].split()
    changed = " ".join([*words[:3], "other", *words[4:]])
    longer = " ".join([*words[:55], "put", "in", *words[55:]])
    docs = [
        (1, f"{prose(1, 50)} {items[0][1].upper()}!! {prose(2, 90)}"),
        (2, f"{prose(3, 20)} {changed} {prose(4, 20)}"),
        (3, f"{prose(5, 20)} {longer}"),
        (4, f"{prose(6, 30)} {' '.join(words[:30])}"),
        (5, f"- {items[2][1].replace(' ', ' | ')}"),
        (6, "so, two (words) here"),
        (7, None), (8, ""), (9, prose(7, 3000)),
        (10, "and again and again and again and again and again and again and again and again"),
        (10, items[0][1]), (10, items[0][1]),
    ]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for per_pass in (20_000, 2):
        found = decontaminate.contaminated(table, benchmark, items_per_pass=per_pass).collect()
        rows = {(r[0], r[1], r[2] if r[3] == 1 else None, round(r[3], 9)) for r in found}
        assert rows == plain_search(docs, items)
    assert sum(r["doc_id"] == 10 and r["item_id"] == 1 for r in found) == 2


def test_index_returns_all_items_of_a_length_within_the_radius():
    index = decontaminate.ItemIndex.build([(k, prose(k, 20 + k % 3).encode()) for k in range(300)])
    pick, seen = random.Random(1), 0
    for n, known in enumerate(index.prints):
        changed = known
        for bit in pick.sample(range(64), pick.randrange(decontaminate.RADIUS + 1)):
            changed ^= 1 << bit
        near = {
            k for k, (p, size) in enumerate(zip(index.prints, index.lengths))
            if size == index.lengths[n] and (p ^ changed).bit_count() <= decontaminate.RADIUS
        }
        assert n in near and index.near(index.lengths[n], changed) == near
        seen += len(near) > 1
    assert seen


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert decontaminate.contaminated(some, items).count() == 0
    assert decontaminate.contaminated(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
