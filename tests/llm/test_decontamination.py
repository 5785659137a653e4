"""Shared benchmark passages equal a plain search for every window."""

from __future__ import annotations

import random
import re

from tracecarbon.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window=13):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        w = words_of(item)
        n = min(window, len(w))
        grams = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in grams:
                hit |= {*range(i, i + n)}
                found.add(str(name))
    return len(words), len(hit), sorted(found)


def made_up_texts(seed):
    # Made-up prose over a small vocabulary, so that windows overlap and repeat.
    rng = random.Random(seed)
    vocab = ["Ape", "bee", "čáp", "dog", "7", "eel", "Übel", "x-ray"]
    prose = lambda n: " ".join(rng.choice(vocab) for _ in range(n)) + rng.choice([".", "", "\n"])
    items = [(i, prose(n)) for i, n in enumerate([40, 25, 13, 14, 12, 5, 30, 30])]
    items += [(90, items[0][1]), (91, ""), (92, None), (93, "?!")]
    docs = [prose(rng.randint(0, 90)) for _ in range(40)]
    for _, text in items[:8]:
        docs.append(f"{prose(20)} {text.upper() if 'Ü' not in text and 'č' not in text else text} {prose(30)}")
        docs.append(" ".join(text.split()[2:]))
    return items, [*docs, None, "", "...", docs[0], docs[0], "long " * 30000 + items[0][1]]


def check(spark, items, docs, **options):
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(docs)], "doc_id long, text string, n_hit long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = {r["doc_id"]: r for r in find_contamination(table, bench, **options).collect()}
    assert len(out) == len(docs)
    for i, text in enumerate(docs):
        n, hit, found = plain(text, items)
        assert (out[i]["n_words"], out[i]["n_hit"], out[i]["item_ids"]) == (n, hit, found)
        assert out[i]["contaminated"] == (hit > 0 and 20 * hit >= n)
        inside = [w for s in out[i]["contaminated_spans"] for w in words_of(text[s["start"]:s["end"]])]
        assert len(inside) == hit


def test_equals_a_plain_search(spark):
    check(spark, *made_up_texts(1))


def test_blocks_of_items_give_the_same(spark):
    items, docs = made_up_texts(2)
    check(spark, items, docs[:60], max_block_chars=150)


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    row = find_contamination(docs, items).first()
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (3, 0, False)
    assert find_contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
