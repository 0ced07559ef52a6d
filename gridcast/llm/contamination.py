"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton accepts every word sequence that occurs in any item. Documents stream
through it word by word; its state gives the longest sequence ending at each word that an
item also holds. Where that reaches a window's length the words are contaminated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.words import ALPHANUMERIC, Words, slices, split_words

WINDOW = 10
#: Item texts of one automaton, in characters; more items make more automata.
SHARD_CHARS = 20_000_000


class ItemAutomaton:
    """Suffix automaton over the words of many items, built one word at a time."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[list[int]] = []

    def _state(self, length: int, next_: dict[int, int], link: int) -> int:
        self.next.append(next_)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Separate from ``target`` the sequences that ``state`` reaches it with."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """Add the sequences that end in ``word`` after those of ``last``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def add(self, words: list[int]) -> None:
        self.items.append(words)
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a sequence in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def finish(self) -> None:
        """Note at each state the items of its window and the short items that end there."""
        self.window_items: dict[int, set[int]] = {}
        self.short_items: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(self.items):
            if not words:
                continue
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= self.window:
                    self.window_items.setdefault(self._holding(state, self.window), set()).add(item)
            if len(words) < self.window:
                self.short_items.setdefault(self._holding(state, len(words)), []).append((len(words), item))
        self.shortest = min([self.window, *(n for v in self.short_items.values() for n, _ in v)])

    def matches(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words inside occurring windows, and the items of those windows."""
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            hit = 0
            if matched >= self.window:
                hit = matched
                items |= self.window_items[self._holding(state, self.window)]
            if self.short_items:
                suffix = state
                while suffix > 0:
                    for length, item in self.short_items.get(suffix, ()):
                        if length <= matched:
                            hit = max(hit, length)
                            items.add(item)
                    suffix = self.link[suffix]
            if hit:
                start = at - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, items


@dataclass
class ItemMatcher:
    """An automaton with its items' ids and the sorted hashes of its vocabulary."""

    automaton: ItemAutomaton
    ids: list
    vocabulary: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None], window: int) -> ItemMatcher:
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
        automaton = ItemAutomaton(window)
        for a, b in zip(words.first, words.first[1:]):
            automaton.add(numbers[a:b].tolist())
        automaton.finish()
        return cls(automaton, ids, vocabulary)

    def search(self, words: Words) -> list[tuple[list[tuple[int, int]], set[int]]]:
        """Per text its contaminated word spans and the matched items.

        Only stretches of item vocabulary as long as the shortest window enter the automaton:
        any other word takes it back to its start.
        """
        found: list[tuple[list, set]] = [([], set()) for _ in words.counts]
        if not len(self.vocabulary) or not len(words.starts):
            return found
        hashes = words.hashes()
        numbers = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[numbers] == hashes, [False]])
        breaks = np.zeros(len(hashes) + 1, bool)
        breaks[words.first] = True
        starts = np.flatnonzero(known[1:-1] & (~known[:-2] | breaks[:-1]))
        ends = np.flatnonzero(known[1:-1] & (~known[2:] | breaks[1:])) + 1
        long = ends - starts >= self.automaton.shortest
        starts, ends = starts[long], ends[long]
        for text, a, b in zip(np.searchsorted(words.first, starts, side="right") - 1, starts, ends):
            spans, items = self.automaton.matches(numbers[a:b].tolist())
            shift = int(a - words.first[text])
            found[text][0].extend((s + shift, e + shift) for s, e in spans)
            found[text][1].update(items)
        return found


def _matchers(items: DataFrame, id_column: str, text_column: str, window: int, shard_chars: int):
    """One broadcast matcher per shard of items; a shard's size is bounded."""
    spark = items.sparkSession
    texts = items.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-total // shard_chars) or 1
    for shard in range(n):
        rows = texts.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == shard).collect()
        yield spark.sparkContext.broadcast(ItemMatcher.of([r.id for r in rows], [r.text for r in rows], window))


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _search_all(matchers, words: Words):
    """Contaminated word spans and item ids per text, over the shards given."""
    found = [([], set()) for _ in words.counts]
    for matcher in matchers:
        m = matcher.value
        for (spans, ids), (more, items) in zip(found, m.search(words)):
            spans.extend(more)
            ids.update(m.ids[i] for i in items)
    return [(_united(spans), ids) for spans, ids in found]


def contamination(
    docs: DataFrame, items: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Per document: id, ``n_words``, ``n_hit``, ``spans`` (first word, word after the last) and ``item_ids``.

    Words are lower-cased runs of letters, digits and non-ASCII characters. A window is
    ``window`` consecutive words of an item, or all words of a shorter one; null and empty
    texts have none. ``item_ids`` are sorted as strings; repeated items count once by id.
    """
    matchers = list(_matchers(items, item_id, item_text, window, shard_chars))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_hit long, spans array<struct<start: long, end: long>>, item_ids array<string>"

    def search(batches):
        for b in slices(batches, "text"):
            words = split_words(b.column("text"), ALPHANUMERIC, lower=True)
            found = _search_all(matchers, words)
            yield pa.RecordBatch.from_arrays([
                b.column("id"), pa.array(words.counts, pa.int64()),
                pa.array([sum(e - s for s, e in spans) for spans, _ in found], pa.int64()),
                pa.array([[{"start": s, "end": e} for s, e in spans] for spans, _ in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array([sorted(map(str, ids)) for _, ids in found], pa.list_(pa.string())),
            ], ["id", "n_words", "n_hit", "spans", "item_ids"])

    return texts.mapInArrow(search, schema).withColumnRenamed("id", id_column)


def decontaminated(
    docs: DataFrame, items: DataFrame, *, text_column: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW, max_coverage: float = 0.5, shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """The documents without the text of contaminated spans.

    A document is dropped whole once such spans cover over ``max_coverage`` of its words.
    All columns and all other rows, null texts too, stay as they are.
    """
    matchers = list(_matchers(items, item_id, item_text, window, shard_chars))
    fields = [T.StructField(f"c{i}", f.dataType, True) for i, f in enumerate(docs.schema.fields)]
    at = docs.columns.index(text_column)

    def clean(batches):
        for b in slices(batches, f"c{at}"):
            words = split_words(b.column(at), ALPHANUMERIC, lower=True)
            texts, keep = b.column(at).to_pylist(), np.ones(b.num_rows, bool)
            for i, (spans, _) in enumerate(_search_all(matchers, words)):
                if not spans:
                    continue
                keep[i] = sum(e - s for s, e in spans) <= max_coverage * words.counts[i]
                raw, first, base = texts[i].encode(), words.first[i], words.offsets[i]
                cuts = [(words.starts[first + s] - base, words.ends[first + e - 1] - base) for s, e in spans]
                edges = [0, *(x for cut in cuts for x in cut), len(raw)]
                texts[i] = b"".join(raw[a:z] for a, z in zip(edges[::2], edges[1::2])).decode()
            columns = list(b.columns)
            columns[at] = pa.array(texts, b.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=b.schema).filter(pa.array(keep))

    return docs.toDF(*(f.name for f in fields)).mapInArrow(clean, T.StructType(fields)).toDF(*docs.columns)
