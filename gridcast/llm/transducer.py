"""A byte-pair vocabulary compiled into a finite-state transducer that counts tokens.

Reading a pre-token byte by byte, the transducer's state holds, for the positions at
which a vocabulary entry could still be open, the last token of the encoding up to that
position and its token count relative to now. That is all the next byte depends on: of
the entries ending at it, exactly one may follow the encoding before it. Each transition
is annotated with the change in the number of tokens. States are compiled when first
reached and kept, up to a bound, for later texts.

A chunk of text maps the transducer's state before it to the state after it and a count.
The map is stored as the text before the chunk's first certain token boundary, the count
between its first and last one, and the text after the last; such maps compose
associatively, so chunks can be mapped anywhere and combined in any grouping.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import regex

#: The byte-level pre-tokenizer's pattern.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the text after it: what lies between certain token boundaries.
_SPACED_TEXT = re.compile(f"[{_WHITE}]+[^{_WHITE}]*|[^{_WHITE}]+")


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


_NEVER = 1 << 60


class _Counts(dict):
    """Token counts of spaced text already seen, short ones only; others are counted on demand."""

    def __init__(self, count):
        super().__init__()
        self._count = count

    def __missing__(self, text: str) -> int:
        n = self._count(text)
        if len(text) <= 64:
            self[text] = n
        return n


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to any state before it; ``count`` is None without a certain boundary."""

    head: str
    count: int | None = None
    tail: str = ""


class TokenCounter:
    """Counts the tokens of texts by a byte-level BPE vocabulary file's content."""

    def __init__(self, vocabulary: str, *, max_kept: int = 300_000):
        spec = json.loads(vocabulary)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("a byte-level BPE vocabulary without normalizer is needed")
        if spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("prefix spaces are not supported")
        to_byte = _byte_characters()
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        added = spec["added_tokens"]
        if any(regex.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens must be plain and without white space")
        plain = {t["content"] for t in added}
        self._tokens = {as_bytes(t) for t in spec["model"]["vocab"] if t not in plain}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self._ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self._made = {a + b: (rank, a, b) for (a, b), rank in self._ranks.items()}
        self._open = {t[:i] for t in self._tokens for i in range(1, len(t))}
        self._pattern = regex.compile(PRE_TOKEN)
        self._added = regex.compile("|".join(map(regex.escape, sorted(plain, key=len, reverse=True)))) if plain else None
        self._max_kept = max_kept
        self._counts = _Counts(self._count_spaced)
        self._forget_states()

    def _forget_states(self) -> None:
        start = (b"", (None,), (0,))
        self._states, self._ids = [start], {start: 0}
        self._steps: dict[int, tuple[int, int]] = {}
        self._follows: dict[tuple[bytes | None, bytes], bool] = {}

    def _stands_alone(self, token: bytes) -> bool:
        """Whether a token's own text is encoded as that token, by merging in order of rank."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, at = min((self._ranks.get(p, _NEVER), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return True

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge across the border of two tokens comes before those that made them.

        Their merges are undone, latest first; at each point a merge across the border
        would have won if it ranks before the one undone, or equals it and lies left of it.
        """
        before = _NEVER
        while True:
            if self._ranks.get((left, right), _NEVER) < before:
                return False
            made_left, made_right = self._made.get(left), self._made.get(right)
            if made_right and (not made_left or made_right[0] >= made_left[0]):
                before, right = made_right[0] + 1, made_right[1]
            elif made_left:
                before, left = made_left[0], made_left[2]
            else:
                return True

    def _may_follow(self, last: bytes | None, token: bytes) -> bool:
        key = (last, token)
        if key not in self._follows:
            self._follows[key] = self._stands_alone(token) if last is None else (
                self._may_follow(None, token) and self._stay_apart(last, token)
            )
        return self._follows[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition for ``byte``: the next state and the change in the number of tokens."""
        recent, lasts, counts = self._states[state]
        recent += bytes([byte])
        for at in range(len(recent)):
            token = recent[at:]
            if token in self._tokens and self._may_follow(lasts[at], token):
                break
        change = counts[at] + 1
        keep = next((i for i in range(len(recent)) if recent[i:] in self._open), len(recent))
        after = (recent[keep:], (*lasts[keep:], token), (*(c - change for c in counts[keep:]), 0))
        if after not in self._ids:
            self._ids[after] = len(self._states)
            self._states.append(after)
        self._steps[state << 8 | byte] = step = (self._ids[after], change)
        return step

    def _count_spaced(self, text: str) -> int:
        """Run the transducer over each pre-token of a text between certain boundaries."""
        parts = self._added.split(text) if self._added else [text]
        total = len(parts) - 1
        for part in parts:
            for piece in self._pattern.findall(part):
                state = 0
                for byte in piece.encode():
                    state, change = self._steps.get(state << 8 | byte) or self._compile(state, byte)
                    total += change
        return total

    def count(self, text: str) -> int:
        """Tokens of a text that begins and ends at certain boundaries."""
        if len(self._counts) > 2 * self._max_kept:
            self._counts.clear()
        if len(self._states) > self._max_kept:
            self._forget_states()
        return sum(map(self._counts.__getitem__, _SPACED_TEXT.findall(text)))

    def map_chunk(self, chunk: str) -> ChunkMap:
        """The state map of a chunk; white space after other text always starts a token."""
        parts = _SPACED_TEXT.findall(chunk)
        if len(parts) < 2:
            return ChunkMap(chunk)
        return ChunkMap(parts[0], self.count("".join(parts[1:-1])), parts[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if a.count is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.count is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.count(a.tail + b.head) + b.count, b.tail)

    def total(self, whole: ChunkMap) -> int:
        """The tokens of a text from the map of all of it."""
        return self.count(whole.head) + (whole.count or 0) + self.count(whole.tail)
