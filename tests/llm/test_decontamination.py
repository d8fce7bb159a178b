"""Benchmark items in documents, held against all pairs of texts."""

from __future__ import annotations

import random
import re

from viewrank.llm.decontamination import find_benchmark_items, partition_of, sketch_size
from viewrank.llm.jobs import benchmark_leaks

WORDS = [f"w{i}" for i in range(300)]


def _shingles(text: str | None, width: int) -> set:
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def _brute(docs, items) -> set:
    """(document, item, containment) of every pair from 0.8."""
    found = set()
    for item_id, item in items:
        width = min(5, len(re.findall(r"\w+", item or "")))
        wanted = _shingles(item, width) if width else set()
        for doc_id, text in docs:
            share = len(wanted & _shingles(text, width)) / len(wanted) if wanted else 0
            if share >= 0.8:
                found.add((doc_id, item_id, round(share, 9)))
    return found


def test_partly_contained_items_of_all_sizes_are_found(spark):
    """Items of 1 to 400 words, some words of which are replaced in the documents, so that shares lie around 0.8."""
    rng = random.Random(5)
    items = [(i, " ".join(rng.choices(WORDS, k=n))) for i, n in enumerate([1, 3, 5, 6, 9, 14, 30, 31, 64, 90, 200, 400])]
    items += [(50, None), (51, " ., "), (52, items[6][1]), (None, items[8][1])]
    docs = [(900, None), (901, ""), (902, items[7][1]), (902, items[7][1])]
    for n in range(150):
        words = rng.choice(items[3:12])[1].split()
        for _ in range(rng.randint(0, 1 + len(words) // 40)):
            words[rng.randrange(len(words))] = "other"
        around = rng.choices(WORDS, k=rng.choice([0, 20, 3000]))
        docs.append((n, " ".join(around + words + around[:9])))
    found = find_benchmark_items(
        spark.createDataFrame([(*d, "mine", 1) for d in docs], "doc_id long, text string, text_key string, partition int"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    rows = found.collect()
    assert found.columns == ["doc_id", "text", "text_key", "partition", "found_items"]
    assert len(rows) == len(docs) and {r.text_key for r in rows} == {"mine"}
    assert {(r.doc_id, x.item_id, round(x.containment, 9)) for r in rows for x in r.found_items} == _brute(docs, items)


def test_sketches_are_large_enough_for_every_size():
    for n in range(1, 500):
        may_miss = n - next(k for k in range(n + 1) if k >= 0.8 * n - 1e-9)
        assert sketch_size(partition_of(n, 5), 0.8) > may_miss


def test_leaks_of_the_tables_equal_all_pairs(spark, odd):
    tables = [spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "benchmark")]
    docs, items = [[tuple(r) for r in t.select(t.columns[0], "text").collect()] for t in tables]
    got = {(r.doc_id, r.item_id, round(r.containment, 9)) for r in benchmark_leaks(spark, odd).collect()}
    assert got == _brute(docs, items) and got
