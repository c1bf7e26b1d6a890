"""Benchmark text found in made-up documents, against a search of every window."""

import random
import re

from pyspark.sql import functions as F

from payscope.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id int, text string"


def words(text):
    return WORD.findall((text or "").translate(ASCII))


def expected(text, items, window):
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(window, len(w))
        for s in range(max(1, len(w) - window + 1)) if w and item_id is not None else ():
            for at in range(len(own) - size + 1):
                if own[at : at + size] == w[s : s + size]:
                    hit.update(range(at, at + size))
                    ids.add(str(item_id))
    return len(own), len(hit), sorted(ids)


def test_hits_and_items_equal_a_search_of_every_window(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "Ça", "the", "É1", "x9", "Kelvin"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(3, text(6)), (None, "a b"), (50, None), (51, "!?"), (52, "zebra a b c d")]
    texts = [text(rng.randint(0, 60)) for _ in range(60)] + [None, "", "...", items[0][1], items[0][1], "a " * 3000]
    rows = [(i, t, "kept out") for i, t in enumerate(texts)] + [(7, texts[7], None), (7, "a b a", None), (None, texts[8], None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = decontamination.contamination(docs, spark.createDataFrame(items, ITEMS), window=4).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *map(str, r[1:]))
    assert sorted([tuple(r) for r in got], key=key) == sorted([(r[0], *expected(r[1], items, 4)) for r in rows], key=key)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "one two", "")], DOCS), spark.createDataFrame([(1, "one two")], ITEMS)
    assert decontamination.contamination(docs.limit(0), items).isEmpty()
    assert [tuple(r) for r in decontamination.contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]


def test_proximity_matches_allow_each_word_some_places(spark):
    texts = ["x red green blue fox", "x red and green blue fox", "fox blue green red", "red green so blue and also fox"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    phrases = spark.createDataFrame([("red green blue fox",)], "phrase string")

    def found(slack):
        rows = decontamination.find_phrases(docs, phrases, slack).select("doc_id", F.explode("found").alias("m")).collect()
        return {r.doc_id for r in rows}, {r.doc_id for r in rows if r.m.exact}

    assert found(0) == ({0}, {0})
    assert found(1) == ({0, 1}, {0})
    assert found(3) == ({0, 1, 3}, {0})
    assert found(4) == ({0, 1, 2, 3}, {0})
