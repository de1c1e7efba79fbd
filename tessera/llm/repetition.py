"""Periodic runs of words: passages in which the same words come round again and again.

A run is a stretch of words in which words ``period`` apart are identical,
with the smallest such period, that no neighbouring word extends.  Runs count
from a least length and a least number of turns.

``OccurrenceAutomaton`` holds the suffixes of the words appended so far.  Each
of its states knows where its words last ended; states on one path of suffix
links that share that place form a segment.  Appending a word visits the
segments of its path, recolours them with the new place, and compares both
places: where they are no further apart than the segment's words are long, the
text repeats itself.  A link-cut tree keeps segments in balanced trees, so a
word costs logarithmic time on average, also in a text of one repeated word.

Only stretches whose word groups recur nearby are appended, since no run can
lie elsewhere; the automaton takes about 1 kB per word of such a stretch.
Texts are worked on one by one inside their partition and never shuffled.

Defined results: a null, empty or blank text has no words, no runs and an
empty collapsed text.  Repeated rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH, LEAST_TURNS = 6, 4
RESULT = "runs array<struct<start: long, length: long, period: long>>, n_words long, collapsed string"


class OccurrenceAutomaton:
    """Suffix automaton whose suffix-link tree is kept as a link-cut tree of last occurrences.

    State 1 is the empty text and 0 stands for no state.  ``left``, ``right``
    and ``up`` form the balanced trees, ordered from short to long states; a
    tree's top holds the place where all its states last ended, and its ``up``
    leads to the segment above.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}, {}]
        self.link, self.length = [0, 0], [0, 0]
        self.left, self.right, self.up, self.ended = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.whole, self.words = 1, 0

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        for column in (self.left, self.right, self.up):
            column.append(0)
        self.ended.append(-1)
        return len(self.link) - 1

    def _turn(self, x: int) -> None:
        """Swaps ``x`` with its parent in their balanced tree."""
        left, right, up = self.left, self.right, self.up
        parent = up[x]
        above = up[parent]
        if left[parent] == x:
            child = left[parent] = right[x]
            right[x] = parent
        else:
            child = right[parent] = left[x]
            left[x] = parent
        if child:
            up[child] = parent
        if left[above] == parent:
            left[above] = x
        elif right[above] == parent:
            right[above] = x
        else:  # the parent was the top
            self.ended[x] = self.ended[parent]
        up[parent], up[x] = x, above

    def _raise(self, x: int) -> None:
        """Makes ``x`` the top of its balanced tree."""
        left, right, up = self.left, self.right, self.up
        while left[up[x]] == x or right[up[x]] == x:
            parent = up[x]
            above = up[parent]
            if left[above] == parent or right[above] == parent:
                self._turn(parent if (left[above] == parent) == (left[parent] == x) else x)
            self._turn(x)

    def _extend(self, word: int) -> int:
        """The new state of the whole text with ``word`` at its end."""
        following, link, length = self.next, self.link, self.length
        state, new = self.whole, self._state(length[self.whole] + 1, {}, 1)
        while state and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state:
            target = following[state][word]
            if length[target] != length[state] + 1:
                # The target's shorter words now end in more places: they become a state between it and its link.
                shorter = self._state(length[state] + 1, dict(following[target]), link[target])
                while state and following[state].get(word) == target:
                    following[state][word] = shorter
                    state = link[state]
                self._raise(target)
                self.left[shorter] = self.left[target]
                if self.left[shorter]:
                    self.up[self.left[shorter]] = shorter
                self.left[target], self.up[shorter], link[target] = shorter, target, shorter
                target = shorter
            link[new] = target
        self.up[new], self.whole = link[new], new
        return new

    def append(self, word: int) -> list[tuple[int, int]]:
        """Appends a word; returns the end of an earlier occurrence and its length, longest last, for each segment passed."""
        below, place, passed = self._extend(word), self.words, []
        state = self.up[below]
        while state:
            self._raise(state)
            before, longer = self.ended[state], self.right[state]
            if self.length[state]:
                passed.append((before, self.length[state]))
            if longer:
                self.ended[longer] = before
            self.right[state] = below
            below, state = state, self.up[state]
        self.ended[below] = place
        self.words += 1
        return passed[::-1]


def repeating_stretches(words: np.ndarray, least_length: int = LEAST_LENGTH, least_turns: int = LEAST_TURNS) -> Iterator[tuple[int, int]]:
    """(start, stop) of the stretches that can hold runs.

    In a run, every group of ``size`` words recurs one period before or after,
    and a period is at most a ``least_turns``-th of the stretch around it.
    """
    size = min(max(least_length, least_turns * q) - 2 * q + 1 for q in range(1, least_length + 1))
    waiting = [(0, len(words))]
    while waiting:
        start, stop = waiting.pop()
        n = stop - start
        if n < least_length:
            continue
        group = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            group = group * np.uint64(0x9E3779B97F4A7C15) + words[start + k:stop - size + 1 + k]
        order = np.argsort(group, kind="stable")
        near = (group[order[1:]] == group[order[:-1]]) & (np.diff(order) <= n // least_turns)
        if not near.any():
            continue
        change = np.zeros(n + 1, np.int64)
        recurring = np.union1d(order[1:][near], order[:-1][near])
        change[recurring] += 1
        change[recurring + size] -= 1
        covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        edges = (np.flatnonzero(covered[1:] != covered[:-1]) + start).tolist()
        for a, b in zip(edges[::2], edges[1::2], strict=True):
            if (a, b) == (start, stop):
                yield a, b
            else:
                waiting.append((a, b))


def word_runs(words: Sequence[int], least_length: int = LEAST_LENGTH, least_turns: int = LEAST_TURNS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of the numbered words, by start and then period.

    ``least_turns`` must be at least 3.
    """
    numbers = np.asarray(words, np.uint64)
    runs = []
    for start, stop in repeating_stretches(numbers, least_length, least_turns):
        stretch = numbers[start:stop].tolist()
        automaton, last = OccurrenceAutomaton(), stop - start - 1
        for i, word in enumerate(stretch):
            for before, shared in automaton.append(word):
                period = i - before
                length = shared + period
                # The run is reported at its last word, where the next one breaks the period.
                if length >= least_turns * period and length >= least_length and (i == last or stretch[i + 1] != stretch[i + 1 - period]):
                    runs.append((start + i - length + 1, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay when every run is cut to its first turn."""
    kept = np.ones(n, bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return kept


def find_runs(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_turns: int = LEAST_TURNS) -> DataFrame:
    """``docs`` with runs (start, length, period in words), n_words, and collapsed: the text with each run cut to one turn.

    Columns of ``docs`` with these names are replaced.
    """
    @F.pandas_udf(RESULT)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for content in batch:
                words = (content or b"").split()
                first: dict[bytes, int] = {}
                runs = word_runs(list(map(first.setdefault, words, range(len(words)))), least_length, least_turns)
                if runs:
                    kept = kept_words(len(words), runs)
                    collapsed = b" ".join([w for w, keep in zip(words, kept.tolist(), strict=True) if keep])
                else:
                    collapsed = b" ".join(words)
                found.append(([{"start": s, "length": n, "period": p} for s, n, p in runs], len(words), collapsed.decode("utf-8", "replace")))
            yield pd.DataFrame(found, columns=["runs", "n_words", "collapsed"])

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "n_words", "collapsed")]
    return docs.select(*others, find(F.col(text).cast("binary")).alias("_found")).select(*others, "_found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with most turns, and checksums of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text"))
    # Of two runs, the one with the larger length / period comes first; then the earlier one, then the shorter period.
    better = """(a, b) -> case when a.length * b.period > b.length * a.period then -1
                               when a.length * b.period < b.length * a.period then 1
                               when a.start < b.start or a.start = b.start and a.period < b.period then -1 else 1 end"""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.col("top")
    return found.withColumn("top", F.expr(f"try_element_at(array_sort(runs, {better}), 1)")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"), top["length"].alias("length"),
        top["period"].alias("period"), F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
