"""Removal of benchmark passages from training documents.

The words of all benchmark items go into one suffix automaton, which knows every
passage of every item. Each document streams through it word by word; the
automaton's state tells the longest run of words, ending here, that some item
holds too. Runs of a full window, or of a whole item shorter than a window, are hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.session import reliable_checkpoint
from auditflow.llm.common import utf8

WINDOW_WORDS = 13
# A document is contaminated when at least one word in this many is hit.
COVERAGE = 20
# Benchmark words that one automaton holds. It takes about 1 KB of memory a word in each worker.
BLOCK_WORDS = 200_000

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKS_TYPE = "struct<n_words: long, items: array<string>, spans: array<struct<start: int, stop: int>>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Words of ASCII letters and digits and all characters beyond ASCII; A-Z count as a-z."""
    return WORD.findall((text or b"").lower())


class PassageAutomaton:
    """Suffix automaton over the words of many items."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.items: list[set] = [set() for _ in self.moves]
        self.whole: dict[int, dict[int, set]] = {}
        for item, words in items:
            state = 0
            for word in words:
                state = self.moves[state][word]
                self.items[state].add(item)
            if len(words) < window:
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(item)
        by_length = sorted(range(1, len(self.moves)), key=self.length.__getitem__)
        for state in reversed(by_length):
            self.items[self.link[state]] |= self.items[state]
        # The shortest hit among the passages that end in a state.
        self.shortest = [window] * len(self.moves)
        for state in by_length:
            self.shortest[state] = min([self.shortest[self.link[state]], *self.whole.get(state, ())])

    def _add(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1

    def _step(self, state: int, word: bytes) -> int:
        """The state after ``word``, split off if it also stands for longer passages."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._add(self.length[state] + 1, self.link[target], dict(self.moves[target]))
        self.link[target] = split
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = split
            state = self.link[state]
        return split

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._step(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._step(last, word)
        return new

    def hits(self, words: list[bytes]) -> tuple[set, list[tuple[int, int]]]:
        """Items with a hit in ``words``, and the merged spans of words hit (end exclusive)."""
        moves, link, length, shortest = self.moves, self.link, self.length, self.shortest
        found: set = set()
        spans: list[tuple[int, int]] = []
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in moves[state]:
                state = link[state]
                matched = length[state]
            state = moves[state].get(word, 0)
            if not state:
                continue
            matched += 1
            if matched >= shortest[state]:
                start = at + 1 - self._collect(state, matched, found)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at + 1))
        return found, spans

    def _collect(self, state: int, matched: int, found: set) -> int:
        """Add the items hit by a run of ``matched`` words ending in ``state``; how many of these words are hit."""
        longest = matched if matched >= self.window else 0
        while state:
            if matched >= self.window and self.length[self.link[state]] < self.window <= self.length[state]:
                found |= self.items[state]
            for size, items in self.whole.get(state, {}).items():
                if size <= matched:
                    found |= items
                    longest = max(longest, size)
            state = self.link[state]
        return longest


def automata(benchmark: DataFrame, window: int, block_words: int) -> Iterator[PassageAutomaton]:
    """Automata over all items with text, each of about ``block_words`` words at most; one at least."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), utf8(F.col("text"))).toLocalIterator():
        words = words_of(row[1])
        if block and size + len(words) > block_words:
            yield PassageAutomaton(block, window)
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield PassageAutomaton(block, window)


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each row of ``docs`` as ``doc`` beside ``marks``: its words, the words hit, and which items were found.

    One automaton holds at most ``block_words`` benchmark words. A larger benchmark
    takes one pass per automaton, stored in between so that workers hold one at a time.
    """
    marked = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(MARKS_TYPE).alias("marks"))
    for k, automaton in enumerate(automata(benchmark, window, block_words)):
        if k:
            marked = reliable_checkpoint(marked)
        found = passage_marks(automaton)(utf8(F.col("doc.text")))
        marked = marked.select("doc", _both(F.col("marks"), found).alias("marks")) if k else marked.select("doc", found.alias("marks"))
    return marked.select("doc", F.col("marks").withField("n_hit", _covered(F.col("marks.spans"))).alias("marks"))


def passage_marks(automaton: PassageAutomaton):
    """Function of a text column that gives ``MARKS_TYPE`` by the automaton."""

    @F.pandas_udf(MARKS_TYPE)
    def marks(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            found, spans = automaton.hits(words)
            rows.append((len(words), sorted(item for item in found if item is not None), [{"start": a, "stop": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["n_words", "items", "spans"])

    return marks


def _both(earlier: Column, found: Column) -> Column:
    return F.struct(
        found["n_words"].alias("n_words"),
        F.array_sort(F.array_union(earlier["items"], found["items"])).alias("items"),
        F.array_sort(F.concat(earlier["spans"], found["spans"])).alias("spans"),
    )


def _covered(spans: Column) -> Column:
    """Number of words in sorted spans that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(
        spans,
        start,
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(seen["reach"], span["start"]))).alias("n"),
            F.greatest(seen["reach"], span["stop"]).alias("reach"),
        ),
        lambda seen: seen["n"],
    )


def _contaminated(coverage: int) -> Column:
    return (F.col("marks.n_hit") > 0) & (F.col("marks.n_hit") * coverage >= F.col("marks.n_words"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, coverage: int = COVERAGE) -> DataFrame:
    """How much of each document is benchmark text: ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``spans``, ``contaminated``.

    ``spans`` are positions of words, end exclusive. Null and wordless texts have no
    words and are clean. An item without an id hits words but is not listed; items
    without words are never found.
    """
    return mark_passages(docs, benchmark, window).select(
        "doc.doc_id", "marks.n_words", "marks.n_hit", "marks.items", "marks.spans", _contaminated(coverage).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, coverage: int = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    return mark_passages(docs, benchmark, window).where(~_contaminated(coverage)).select("doc.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, coverage: int = COVERAGE) -> DataFrame:
    """``docs`` with the benchmark passages cut out of the contaminated texts."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(text, own) for text, own in zip(texts, spans)], dtype="object")

    text = F.when(_contaminated(coverage), cut(utf8(F.col("doc.text")), F.col("marks.spans"))).otherwise(F.col("doc.text"))
    return mark_passages(docs, benchmark, window).select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def without_spans(text: bytes | None, spans: Iterable[dict]) -> str | None:
    """The text without the bytes from each span's first word to its last."""
    if text is None:
        return None
    places = [word.span() for word in WORD.finditer(text.lower())]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : places[span["start"]][0]])
        at = max(at, places[span["stop"] - 1][1])
    return b"".join([*kept, text[at:]]).decode()
