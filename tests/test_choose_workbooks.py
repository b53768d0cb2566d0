import math
import re
from collections import Counter

import pytest

from quire.plans import workbooks
from quire.sources.tables import read_table


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def best_cards(questions, cards):
    """Every question against every card, one by one."""
    counts = {uri: Counter(words(card)) for uri, card in cards.items()}
    mean = sum(c.total() for c in counts.values()) / max(len(counts), 1)
    found = {}
    for number, question in questions:
        scores = []
        for uri, held in counts.items():
            score = 0.0
            for word in set(words(question)) & held.keys():
                d = sum(word in c for c in counts.values())
                f = held[word]
                length = 0.25 + 0.75 * held.total() / mean
                score += math.log(1 + (len(cards) - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * length)
            if set(words(question)) & held.keys():
                scores.append((-round(score, 6), uri))
        if scores:
            score, uri = min(scores)
            found[number] = (uri, pytest.approx(-score, abs=2e-6), cards[uri])
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_best_card_for_each_question(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    questions = [(r.question_id, r.question) for r in read_table(spark, root, "questions").collect()]
    cards = {r.uri: r.card for r in workbooks.schema_cards(spark, root).collect()}
    rows = workbooks.choose_workbooks(spark, root).collect()
    found = {r.question_id: (r.uri, r.score, r.card) for r in rows}
    assert found and len(found) == len(rows)
    assert found == best_cards(questions, cards)
