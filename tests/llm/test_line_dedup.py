"""Dropped lines equal a plain count over documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from tracecarbon.llm.line_dedup import drop_common_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def test_equals_a_plain_count(spark):
    # Made-up lines, some of which repeat in other case, spacing or letters beyond ASCII.
    rng = random.Random(3)
    pool = ["Read more", " read MORE\t", "ÉTÉ", "été", "Été ", "", "  ", "\x85x", "x", "Über uns", "über uns", "a "]
    texts = ["\n".join(rng.choice(pool + [str(rng.random())] * 9) for _ in range(rng.randint(1, 9))) for _ in range(80)]
    texts += [None, "", "\n", "x\n", texts[0], texts[0], "Read more\n" * 20000 + "end"]
    docs = spark.createDataFrame([(i if i % 9 else None, t, -i) for i, t in enumerate(texts)], "doc_id long, text string, n_lines long")
    for least in (1, 10):
        counts = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if len(k) >= least)
        want = Counter()
        for i, t in enumerate(texts):
            lines = (t or "").split("\n")
            left = [x for x in lines if counts[key(x)] < 10]
            want[i if i % 9 else None, "\n".join(left), len(lines), len(lines) - len(left)] += 1
        out = drop_common_lines(docs, min_documents=10, min_chars=least)
        assert out.columns == ["doc_id", "text", "n_lines", "n_dropped"]
        assert Counter(tuple(r) for r in out.collect()) == want
        assert least > 1 or any(n for *_, n in want)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
