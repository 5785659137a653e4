"""Windows hold every turn once, respect the budget and can be read back."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tracecarbon.llm import chat_format as chat

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def made_up_turns():
    # Made-up chats with control strings, backslashes, repeated and missing turn numbers.
    rng = random.Random(6)
    bits = ["<|end|>", "<\\|end|>", "</s>", "[INST] ok [/INST]", "<<SYS>>", "word ", "été 🙂 ", "\n", "\\", "<", "[", "|", "<|turn|>", ". "]
    rows = []
    for conv in [*range(12), None]:
        for turn in range(rng.choice([1, 5, 90])):
            role = "system" if turn == 0 and (conv or 0) % 2 else ("user", "assistant")[turn % 2]
            text = "".join(rng.choices(bits, k=rng.randint(0, 40))) if rng.random() < 0.95 else None
            rows.append((conv, turn if rng.random() < 0.97 else None, role, text, "x"))
    rows += [rows[30], rows[30], (77, 0, None, "a", "x"), (78, 0, "assistant", "long " * 5000, "x"), (78, 1, "<|text|>", "b", "x")]
    return rows


def by_conversation(rows):
    order = lambda r: (r[1] is not None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode())
    out = defaultdict(list)
    for r in sorted(rows, key=order):
        out[r[0]].append((r[2] or "", r[3] or ""))
    return out


def test_windows_read_back(spark):
    rows = made_up_turns()
    df = spark.createDataFrame(rows, SCHEMA)
    windows = chat.format_windows(df, budget=100, history=40, part_turns=7)
    read = windows.withColumns({"turns": chat.read_turns(F.col("text")),
                                "targets": chat.read_targets(F.col("text"), F.col("loss_spans"))}).collect()
    got, learnt = defaultdict(list), defaultdict(list)
    want = by_conversation(rows)
    repeats = 0
    for w in sorted(read, key=lambda w: w["window"]):
        turns = [(t["role"], t["text"]) for t in w["turns"]]
        seen, n = got[w["conv_id"]], w["n_repeated"]
        repeats += n
        if n:  # the system turn, then the turns just before this window
            system = want[w["conv_id"]][0][0] == "system" and turns[0] == want[w["conv_id"]][0]
            assert turns[int(system):n] == seen[len(seen) - n + int(system):] or turns[:n] == seen[-n:]
        if want[w["conv_id"]][0][0] == "system":
            assert turns[0] == want[w["conv_id"]][0]
        seen += turns[n:]
        learnt[w["conv_id"]] += w["targets"]
    assert repeats and got == want
    assert learnt == {c: [t for r, t in turns if r == "assistant"] for c, turns in want.items()}
    used = windows.select(F.aggregate(chat.read_turns(F.col("text")), F.lit(0), lambda a, t: a + chat.count_tokens(t["text"]) + 4).alias("n"),
                          F.size(chat.read_turns(F.col("text"))).alias("turns"), "n_repeated").collect()
    assert all(r["n"] <= 100 + 60 or r["turns"] - r["n_repeated"] == 1 for r in used)


def test_digest_covers_each_turn_once(spark):
    rows = made_up_turns()
    out = {r["conv_id"]: r for r in chat.conversation_digest(chat.format_windows(spark.createDataFrame(rows, SCHEMA), budget=100, history=10)).collect()}
    for conv, turns in by_conversation(rows).items():
        spoken, learnt = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(t for r, t in turns if r == "assistant")
        got = out[conv]
        assert (got["n_turns"], got["loss_chars"]) == (len(turns), len(learnt))
        assert got["turns_sha256"] == hashlib.sha256(spoken.encode()).hexdigest()
        assert got["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()


def test_empty_table(spark):
    assert chat.format_windows(spark.createDataFrame([], SCHEMA)).count() == 0
