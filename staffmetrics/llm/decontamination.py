"""Removal of benchmark passages from training texts.

The words of all benchmark items form one generalised suffix automaton.  A
text's words run through it, and after each word the automaton knows the
longest passage ending there that some item contains.  Where that passage has
as many words as a window, the text repeats the window.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmetrics.llm.storage import new_folder, open_folder

WINDOW_WORDS = 10
#: One automaton holds at most so many item words, which bounds what is sent to each task.
AUTOMATON_WORDS = 100_000
TEXTS_AT_ONCE = 500
#: Texts in which benchmark words exceed this share are dropped whole.
COVERAGE_LIMIT = 0.8

_WORD_BYTES = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: A-Z become a-z; what is no digit, letter or non-ASCII byte becomes a blank.
_TO_WORDS = bytes(x if _WORD_BYTES.match(bytes([x])) else 32 for x in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    For each state: the next states by word, the suffix link, the length of the
    longest passage.  ``windows`` maps a state to the state of the last
    ``window`` words of its passages, ``items`` that state to the items which
    contain them.  ``short`` has the items of fewer words that end at a state.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        holders: dict[int, set[int]] = {}
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        ends: dict[int, list[tuple[int, int]]] = {}
        for item, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    holders.setdefault(self._suffix(state), set()).add(item)
            if 0 < len(words) < window:
                ends.setdefault(state, []).append((len(words), item))
        self.items = {state: tuple(sorted(x)) for state, x in holders.items()}
        self.windows = [self._suffix(s) if n >= window else -1 for s, n in enumerate(self.length)]
        self.short: dict[int, list[tuple[int, int]]] = {}
        if ends:
            for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
                if found := self.short.get(self.link[state], []) + ends.get(state, []):
                    self.short[state] = found

    def _suffix(self, state: int) -> int:
        """The state of the last ``window`` words of a state's passages."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the passages that end in ``state`` and ``word`` a state of their own."""
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word to the passage that ends in ``last``; returns the state of the longer one."""
        if (target := self.next[last].get(word)) is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words, end exclusive, that repeat item windows, and the items concerned."""
        following, link, length, windows, short = self.next, self.link, self.length, self.windows, self.short
        window, state, matched = self.window, 0, 0
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for at, word in enumerate(words, 1):
            after = following[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = following[state].get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            if matched >= window:
                # The passage may be shorter than its state's longest one, but holds the same window.
                found.update(self.items[windows[state]])
                spans.append((at - window, at))
            if state in short:
                for n, item in short[state]:
                    if n <= matched:
                        found.add(item)
                        spans.append((at - n, at))
        return _merged(spans), found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    data, out, at = text.encode("utf-8", "replace"), [], 0
    places = [m.span() for m in _WORD_BYTES.finditer(data.lower())]
    for start, end in spans:
        out.append(data[at:places[start][0]])
        at = places[end - 1][1]
    return b"\n".join([*out, data[at:]]).decode("utf-8").strip()


@lru_cache(maxsize=2)
def _load(folder: str, name: str) -> ItemAutomaton:
    files, path = open_folder(folder)
    with files.open_input_stream(f"{path}/{name}") as stream:
        return pickle.loads(stream.read())


@dataclass(frozen=True)
class Benchmark:
    """The items as automata of bounded size in files of the shared folder; each text runs through all of them.

    Tasks load one automaton at a time, so a larger benchmark takes longer, not
    more memory.
    """

    folder: str
    names: tuple[str, ...]

    @classmethod
    def of(cls, items: DataFrame, window: int = WINDOW_WORDS) -> Benchmark:
        """From a table of item_id and text; items without id or words take no part."""
        folder, names, part, size = new_folder(items.sparkSession, "benchmark"), [], [], 0
        files, path = open_folder(folder)
        files.create_dir(path)

        def write() -> None:
            names.append(f"{len(names):05d}.automaton")
            with files.open_output_stream(f"{path}/{names[-1]}") as stream:
                stream.write(pickle.dumps(ItemAutomaton(part, window)))

        for row in items.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
            words = words_of(row["text"])
            if part and size + len(words) > AUTOMATON_WORDS:
                write()
                part, size = [], 0
            part.append((row["item_id"], words))
            size += len(words)
        write()
        return cls(folder, tuple(names))

    def scan(self, texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int]], set[int]]]:
        """Spans and items of each text's words, over all automata."""
        found = [([], set()) for _ in texts]
        for name in self.names:
            automaton = _load(self.folder, name)
            for k, words in enumerate(texts):
                spans, items = automaton.scan(words)
                if spans:
                    found[k] = (_merged(found[k][0] + spans), found[k][1] | items)
        return found

    def column(self, text: str | Column, clean: bool = False) -> Column:
        """n_words, n_hit, items and, if ``clean``, the text without its benchmark passages.

        A null text has no words and stays null.  Removal goes on until what has
        moved together repeats no window either.
        """
        benchmark = self

        def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                rows = []
                for at in range(0, len(texts), TEXTS_AT_ONCE):
                    part = list(texts[at:at + TEXTS_AT_ONCE])
                    words = [words_of(t) for t in part]
                    for text, own, (spans, items) in zip(part, words, benchmark.scan(words)):
                        kept, left = text, spans
                        while clean and left:
                            kept = without_spans(kept, left)
                            left = benchmark.scan([words_of(kept)])[0][0]
                        rows.append((len(own), sum(e - s for s, e in spans), sorted(items), kept if clean else None))
                yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "kept"])

        return F.pandas_udf(scan, "n_words long, n_hit long, items array<long>, kept string").asNondeterministic()(text)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark overlap per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    found = docs.select("doc_id", Benchmark.of(items).column("text").alias("r"))
    names = F.array_sort(F.transform("r.items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "r.n_words", "r.n_hit", F.size("r.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("r.n_hit") > 0).alias("contaminated"))


def cleaned(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE_LIMIT) -> DataFrame:
    """``docs`` with benchmark passages cut from ``text``; texts that are mostly such passages go."""
    columns = docs.columns
    found = docs.select(F.struct("*").alias("doc"), Benchmark.of(items).column("text", clean=True).alias("r"))
    kept = found.where((F.col("r.n_hit") == 0) | (F.col("r.n_hit") <= coverage * F.col("r.n_words")))
    text = F.when(F.col("r.n_hit") > 0, F.col("r.kept")).otherwise(F.col("doc.text"))
    return kept.select(*(text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in columns))
