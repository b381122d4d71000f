"""Leaks against a search for every window."""

import random
import re
import time

import pyarrow as pa

from ledgerflow.llm import decontaminate


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def every_window(docs, items, n):
    windows = {}
    for name, text in items:
        own = words(text)
        size = min(n, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k:k + size]), set()).add(name)
    for text in docs:
        own, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        yield len(own), len(hit), sorted(found)


def test_finds_what_a_search_for_every_window_finds():
    rng = random.Random(3)
    for _ in range(200):
        letters = "abc"[:rng.randint(1, 3)]
        text = lambda most: " ".join(rng.choices(letters, k=rng.randint(0, most))) + rng.choice(["", ".", "É"])
        items, n = [(str(k), text(9)) for k in range(rng.randint(1, 6))], rng.randint(1, 6)
        docs = [*(text(25) for _ in range(5)), None, ""]
        found = decontaminate.Finder(items, n).find(pa.array(docs, pa.string()))
        assert [(r[0], sum(b - a for a, b, _, _ in r[1]), sorted(r[2])) for r in found] == list(every_window(docs, items, n))


def test_repeated_words_take_linear_time():
    text = "same " * 100_000
    begin = time.process_time()
    (n, spans, items), = decontaminate.Finder([("long", text), ("short", "same same")], 10).find(pa.array([text]))
    assert n == 100_000 and [s[:2] for s in spans] == [(0, n)] and items == {"long", "short"}
    assert time.process_time() - begin < 20


def test_leaks_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (None, "short item here")], "item_id long, text string")
    before, after = "a b c d e f g h i j k l", "m n o p q r s t u v w x"
    docs = spark.createDataFrame([(1, f"{before} {item.upper()}, {after}"), (2, item), (3, before), (4, None), (5, ""),
                                  (6, f"{before} one two three four one two three four five six seven eight nine ten five six seven eight nine ten eleven {after}")],
                                 "doc_id long, text string")
    kept = {r.doc_id: r.text for r in decontaminate.remove_leaks(docs, items).collect()}
    assert kept.keys() == {1, 3, 4, 5, 6} and words(kept[1]) == words(f"{before} {after}") and kept[3] == before
    assert not any(r.n_hit for r in decontaminate.find_leaks(spark.createDataFrame(list(kept.items()), "doc_id long, text string"), items).collect())
    assert decontaminate.find_leaks(docs, items.limit(0)).where("n_hit > 0").count() == 0
