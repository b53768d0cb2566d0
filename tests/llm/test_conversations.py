import itertools
import random
import re
from hashlib import sha256

from quire.llm import conversations as c

COST = {"K": 0, "R": 3, "D": 4, "I": 3}


def brute_force(initials, faults):
    """The cheapest repair among all edits, with up to three turns put in anywhere."""
    best = None
    places = range(len(initials) + 1)
    for edits in itertools.product("KRD", repeat=len(initials)):
        if any(f in (c.BLANK, c.DUPLICATE) and e != "D" for e, f in zip(edits, faults)):
            continue
        cost = sum(COST[e] + 3 * (f == c.UNFINISHED and e != "D") for e, f in zip(edits, faults))
        for n in range(4):
            for put in itertools.combinations_with_replacement(places, n):
                audit, roles = "", ""
                for k in places:
                    audit += "I" * put.count(k)
                    roles += "?" * put.count(k)
                    if k < len(initials):
                        audit += edits[k]
                        roles += {"K": initials[k] or "-", "R": "?", "D": ""}[edits[k]]
                # A question mark may become a user's or an assistant's turn.
                sound = any(
                    all(have in ("?", want) for have, want in zip(roles, wanted))
                    for wanted in ("ua" * 9, "s" + "ua" * 9)
                    if wanted[0] != "s" or roles[:1] == "s"
                    if (len(roles) - (wanted[0] == "s")) % 2 == 0 and roles != "s"
                )
                if sound and (best is None or (cost + 3 * n, audit) < best):
                    best = cost + 3 * n, audit
    return best


def test_cheapest_repairs_equal_brute_force():
    pick = random.Random(3)
    for _ in range(300):
        n = pick.randrange(5)
        initials = [pick.choice(["u", "a", "u", "a", "s", "x", ""]) for _ in range(n)]
        faults = bytes(pick.choice([0, 0, 0, 1, 2, 3]) for _ in range(n))
        assert c.lightest_repair(initials, faults) == brute_force(initials, faults), (initials, faults)


def test_long_conversations():
    cost, audit = c.lightest_repair("ua" * 20_000 + "u", bytes(40_001))
    assert (cost, audit) == (3, "K" * 40_000 + "K" + "I")
    cost, audit = c.lightest_repair("u" * 20_000, bytes(20_000))
    assert cost == 30_000 and len(audit) == 20_000


def test_conversations_are_mended(spark):
    rows = [  # made up for the test
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 5, "assistant", "Hello!\n"),
        (2, None, None, "No role."),
        (2, 1, "assistant", None),
        (2, 3, "user", "cut"),
        (3, 0, "user", ""),
        (None, 0, "", "What?"),
        (None, 1, "assistant", "That."),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, place int")
    repairs, mended = c.repair_conversations(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    assert found == {
        1: (3, 0, 1, 0, 1, 4, "KKDK"),
        2: (1, 1, 0, 1, 1, 12, "DDD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 1, 3, "RK"),
    }
    lines = {}
    for r in mended.orderBy("conv_id", "place").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines[1] == ["system:Be kind.", "user:Hi.", "assistant:Hello!\n"]
    assert lines[None] == ["user:What?", "assistant:That."] and 3 not in lines
    for turns_ in lines.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in turns_))
    digests = {r["conv_id"]: r["sha256"] for r in c.conversation_digests(mended).collect()}
    assert digests == {k: sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_no_conversations(spark):
    repairs, mended = c.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert repairs.count() == 0 and mended.count() == 0 and c.conversation_digests(mended).count() == 0
