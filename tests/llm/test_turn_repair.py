"""Repairs against a plain search over all edits."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st

from tracecarbon.llm import turn_repair as tr

#: Which role may follow which; a conversation ends before its first turn or after an assistant.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Cheapest edits of ``[(initial, fault)]``, by trying everything."""

    @lru_cache(maxsize=None)
    def best(i, state, inserts):
        ways = []
        if i == len(turns):
            if state in ("", "a"):
                ways.append((0, ""))
        else:
            initial, fault = turns[i]
            ways.append((4 + best(i + 1, state, 0)[0], "D" + best(i + 1, state, 0)[1]))
            if fault not in "bd":
                extra = 3 * (fault == "t")
                for role in NEXT[state]:
                    if initial == role or role != "s":
                        cost, edits = best(i + 1, role, 0)
                        ways.append((extra + 3 * (initial != role) + cost, "KR"[initial != role] + edits))
        if inserts < 3:
            for role in NEXT[state].replace("s", ""):
                cost, edits = best(i, role, inserts + 1)
                ways.append((3 + cost, "I" + edits))
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


turn = st.tuples(st.sampled_from("suuuaaa "), st.sampled_from("-----tbd"))


@settings(max_examples=600, deadline=None)
@given(st.lists(turn, min_size=1, max_size=14), st.integers(1, 14))
def test_edits_are_the_cheapest(turns, size):
    codes = ["".join(a + b for a, b in turns[i: i + size]) for i in range(0, len(turns), size)]
    cost, edits = tr.repair_roles(codes)
    assert (cost, "".join(edits)) == plain_repair(tuple(turns))
    assert [len(e.replace("I", "")) for e in edits] == [len(c) // 2 for c in codes]
    given_roles = [a for a, _ in turns]
    roles = "".join((own or given_roles[run * size + at])[0] for run, left in enumerate(tr.apply_edits(codes, edits)) for at, own in left)
    assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_conversation():
    # Every seventh turn is missing.
    codes = "".join("ua"[i % 2] + "-" for i in range(3000) if i % 7)
    cost, edits = tr.repair_roles([codes[i: i + 2 * tr.RUN] for i in range(0, len(codes), 2 * tr.RUN)])
    missing = len(range(0, 3000, 7))
    assert cost == 3 * missing and "".join(edits).count("I") == missing


def test_conversations(spark):
    # Made-up chat turns with each kind of fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 3, "assistant", "Two"), (2, 6, "user", " \t\r"),
        (3, 5, "system", "Alone."), (4, None, None, None), (5, 2, "assistant", "Late."), (5, None, "user", "Early."),
        (6, 1, "tool", "Value."), (6, 2, "assistant", "Done.\n"), (None, 1, "user", "Who?"), (None, 2, "assistant", "Nobody."),
        (7, 10, "user", "Far."), (7, 5000, "user", "Far."), (7, 5001, "assistant", "Near."),
    ]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, run int")
    out = {r["conv_id"]: r for r in tr.repair_digest(tr.repair_conversations(df)).collect()}
    figures = {k: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for k, r in out.items()}
    assert figures == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 1, 11, "KDKD"), 3: (0, 0, 0, 0, 0, 4, "D"), 4: (0, 1, 0, 0, 0, 4, "D"),
        5: (0, 0, 0, 0, 0, 0, "KK"), 6: (0, 0, 0, 0, 1, 3, "RK"), None: (0, 0, 0, 0, 0, 0, "KK"), 7: (4989, 0, 1, 0, 1, 4, "KDK")}
    texts = {1: "system:Be kind.\nuser:Hello?\nassistant:Hello!", 2: "user:One.\nassistant:Two", 3: "", 4: "",
             5: "user:Early.\nassistant:Late.", 6: "user:Value.\nassistant:Done.\n", 7: "user:Far.\nassistant:Near."}
    assert all(out[k]["repaired_sha256"] == hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items())
    assert tr.repair_digest(tr.repair_conversations(df.limit(0))).count() == 0
