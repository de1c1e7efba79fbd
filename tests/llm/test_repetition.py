"""Periodic runs against brute force.  All texts are made up."""

from __future__ import annotations

import hashlib

import numpy as np

from tessera.llm import repetition


def plain_runs(words, least_length=6, least_turns=4):
    """Every stretch with its smallest period, found by comparing all words with those q before."""
    runs = []
    for q in range(1, len(words) // least_turns + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            length, stretch = i - start + q, words[start:i + q]
            smallest = not any(all(a == b for a, b in zip(stretch, stretch[d:], strict=False)) for d in range(1, q))
            if i > start and length >= max(least_length, least_turns * q) and smallest:
                runs.append((start, length, q))
            start = i + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = np.random.default_rng(7)
    for case in range(600):
        words = rng.integers(0, 1 + case % 4, rng.integers(0, 70)).tolist()
        if case % 3 == 0 and len(words) > 8:
            start, period = int(rng.integers(0, len(words) // 2)), 1 + int(rng.integers(0, 8))
            words = [w if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i, w in enumerate(words)]
        assert repetition.word_runs(words) == plain_runs(words), words
        assert repetition.word_runs(words, 7, 3) == plain_runs(words, 7, 3), words


def test_long_texts_of_one_phrase():
    assert repetition.word_runs([1] * 60_000) == [(0, 60_000, 1)]
    assert repetition.word_runs([i % 9 for i in range(50_000)] + [11, 12]) == [(0, 50_000, 9)]


def test_documents_with_runs(spark):
    texts = [None, "", " \t\n", "a b c", "x " * 6, "so " + "la li " * 4 + "end", "é\x1cé " * 7, "la li " * 4, "la li " * 4]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n_words int")
    found = {r.doc_id: r for r in repetition.find_runs(docs).collect()}
    assert [(found[i].n_words, found[i].collapsed, [tuple(r) for r in found[i].runs]) for i in range(9)] == [
        (0, "", []), (0, "", []), (0, "", []), (3, "a b c", []), (6, "x", [(0, 6, 1)]), (10, "so la li end", [(1, 8, 2)]),
        (7, "é\x1cé", [(0, 7, 1)]), (8, "la li", [(0, 8, 2)]), (8, "la li", [(0, 8, 2)])]
    assert repetition.find_runs(docs.limit(0)).count() == 0


def test_digests_name_the_run_with_most_turns(spark):
    text = "a b " * 5 + "c " * 6 + "d e f " * 4 + "g " * 6
    digests = repetition.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    first, second = sorted(digests)
    listed = "0,10,2\n10,6,1\n16,12,3\n28,6,1\n"
    assert tuple(first) == (1, 4, 10, 6, 1, 6000, hashlib.sha256(listed.encode()).hexdigest(),
                            hashlib.sha256(b"a b c d e f g").hexdigest())
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(second) == (2, 0, None, None, None, None, empty, empty)
