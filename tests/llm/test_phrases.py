"""Collocations against brute force.  All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import phrases


def plain_collocations(rows, least_count, cover_percent, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, seen in counts.items():
        often = {p: a for p, a in seen.items() if len(p) > 1 and a >= least_count}
        rows = []
        for phrase, a in often.items():
            if any(100 * b >= cover_percent * a for q, b in often.items() if len(q) > len(phrase) and phrase in (q[:2], q[1:])):
                continue
            score, cut = min((10**6 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:cut]], seen[phrase[cut:]]))
        found |= {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(11)
    words = np.array(["the", "Old", "stone", "house", "été", "of", "Über", "x", "river", "bank"])
    marks = np.array([" ", " ", " ", " ", " ", ", ", "\t", "\n", ".", "  "])
    texts = ["".join(w + m for w, m in zip(draw.choice(words, n), draw.choice(marks, n), strict=True)) for n in draw.integers(0, 300, 60)]
    rows = [(("en", "fr", None)[i % 3], t) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], ("en", None), ("xx", None), ("yy", "Too few words"), (None, "New York is New York; " * 40)]


@pytest.mark.parametrize(("least_count", "cover_percent", "most"), [(10, 50, 2000), (3, 30, 25)])
def test_collocations_equal_brute_force(spark, rows, least_count, cover_percent, most):
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, n long, phrase string").repartition(5)
    found = phrases.collocations(docs, least_count, cover_percent, most).collect()
    assert {tuple(r) for r in found} == plain_collocations(rows, least_count, cover_percent, most)
    assert len(found) == len({(r.lang, r.rank) for r in found})


def test_no_rows(spark, rows):
    assert phrases.collocations(spark.createDataFrame(rows, "lang string, text string").limit(0)).count() == 0


def test_automata_add_up():
    text = b"A b c a b. b c a b d\nA b c"
    union = phrases.Union()
    for part in (text, text, b"a b d"):
        for _, automaton in phrases.count_block(part, 3):
            union.add(phrases.CountAutomaton.from_bytes(automaton.to_bytes()))
    found = {phrase: count for phrase, _, count in union.phrases(1)}
    assert found == {b"": 29, b"a": 9, b"b": 11, b"c": 6, b"d": 3, b"a b": 9, b"b c": 6, b"c a": 4, b"b d": 3,
                     b"a b c": 4, b"b c a": 4, b"c a b": 4, b"a b d": 3}
