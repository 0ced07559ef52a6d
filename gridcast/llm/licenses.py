"""License notices in documents, found through a positional index of their rarest words.

Each known notice is indexed by the words of it that fewest documents hold. A document's words
are looked up there, and every hit says where the notice would have to begin. Places on which
enough rare words agree are then checked for the notice's key phrases.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import ALPHANUMERIC, Words, slices, split_words

#: Words of a notice that are looked up, at most, and the share of them that must agree on a place.
RARE_WORDS, AGREEING = 8, 0.7


@dataclass(frozen=True)
class Notice:
    """A license notice: its label, its wording and the phrases without which it doesn't count.

    The notice's words may stand up to ``shift`` words from where they belong, for names and
    years put between them. Without ``phrases`` the whole wording is one key phrase.
    """

    label: str
    text: str
    phrases: tuple[str, ...] = ()
    shift: int = 0

    @property
    def key_phrases(self) -> tuple[str, ...]:
        return self.phrases or (self.text,)


#: Short phrases that name a license wherever they stand.
NAMES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

#: Customary notices of common licenses.
NOTICES = NAMES + (
    Notice("agpl", "GNU Affero General Public License"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license", "version 2 0"), 3),
    Notice("apache-2.0", "you may not use this file except in compliance with the License", ("in compliance with the license",), 3),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
           ("source and binary forms", "following conditions are met"), 6),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc0", "CC0 1.0 Universal"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
           "as published by the Free Software Foundation", ("free software", "gnu general public license"), 6),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
           ("with or without fee is hereby granted",), 4),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("mit", "Released under the MIT License", ("mit license",), 2),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
           "to deal in the Software without restriction", ("permission is hereby granted free of charge", "without restriction"), 6),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",), 3),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("released into the public domain",), 3),
)


def _hashed(texts: Sequence[str]) -> list[np.ndarray]:
    """The hashes of each text's words."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    return np.split(words.hashes(), words.first[1:-1])


def _numbered(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Places in the sorted vocabulary, -1 for other words."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


@dataclass
class NoticeIndex:
    """Postings (notice, position) of the rarest words of every notice."""

    notices: Sequence[Notice]
    vocabulary: np.ndarray
    rarity: np.ndarray  # inverse document frequency of each vocabulary word
    first: np.ndarray = field(init=False)
    notice: np.ndarray = field(init=False)
    position: np.ndarray = field(init=False)
    looked_up: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.words = [_numbered(h, self.vocabulary) for h in _hashed([n.text for n in self.notices])]
        self.phrases = [[_numbered(h, self.vocabulary) for h in _hashed(n.key_phrases)] for n in self.notices]
        postings = [
            (int(words[p]), i, int(p)) for i, words in enumerate(self.words)
            for p in np.argsort(-self.rarity[words], kind="stable")[:RARE_WORDS]
        ]
        word, self.notice, self.position = np.array(sorted(postings)).T
        self.first = np.searchsorted(word, np.arange(len(self.vocabulary) + 1))
        self.looked_up = np.bincount(self.notice, minlength=len(self.notices))
        self.shift = np.array([n.shift for n in self.notices])
        self.length = np.array([len(w) for w in self.words])

    def _places(self, numbers: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, ...]:
        """Notice, text, earliest and latest beginning and agreeing share of each place that rare words agree on."""
        hits = np.flatnonzero(numbers >= 0)
        begin, n = self.first[numbers[hits]], np.diff(self.first)[numbers[hits]]
        posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin, n)
        at = np.repeat(hits, n)
        notice, text, start = self.notice[posting], text_of[at], at - self.position[posting]
        order = np.lexsort((start, text, notice))
        notice, text, start, posting = notice[order], text[order], start[order], posting[order]
        new = np.ones(len(start), bool)
        new[1:] = (np.diff(notice) != 0) | (np.diff(text) != 0) | (np.diff(start) > self.shift[notice[1:]])
        edges = np.flatnonzero(new)
        place = np.cumsum(new) - 1
        different = np.unique(place * len(self.notice) + posting) // max(len(self.notice), 1)
        share = np.bincount(different, minlength=len(edges)) / self.looked_up[notice[edges]]
        good = share >= AGREEING
        last = np.append(edges[1:], len(start))[good] - 1
        edges = edges[good]
        return notice[edges], text[edges], start[edges], start[last], share[good]

    def search(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """Per text the notices found: number, first word and the share of rare words in place."""
        found: list[list[tuple[int, int, float]]] = [[] for _ in words.counts]
        numbers = _numbered(words.hashes(), self.vocabulary)
        text_of = np.repeat(np.arange(len(found)), words.counts)
        notice, text, start, latest, share = self._places(numbers, text_of)
        for i in np.unique(notice).tolist():
            mine = np.flatnonzero(notice == i)
            low = np.maximum(start[mine] - self.shift[i], words.first[text[mine]])
            high = np.minimum(latest[mine] + self.length[i] + self.shift[i], words.first[text[mine] + 1])
            good = np.ones(len(mine), bool)
            for phrase in self.phrases[i]:
                places = np.flatnonzero(numbers[: len(numbers) - len(phrase) + 1] == phrase[0])
                for k, word in enumerate(phrase[1:], 1):
                    places = places[numbers[places + k] == word]
                following = np.append(places, len(numbers) + 1)[np.searchsorted(places, low)]
                good &= following + len(phrase) <= high
            for at in np.flatnonzero(good).tolist():
                t = int(text[mine[at]])
                found[t].append((i, int(low[at] if self.shift[i] else start[mine[at]]) - int(words.first[t]), float(share[mine[at]])))
        return found


def notice_index(texts: DataFrame, notices: Sequence[Notice] = NOTICES) -> NoticeIndex:
    """The index for a corpus: how rare the notices' words are is counted over all of its ``text``."""
    vocabulary = np.unique(np.concatenate(_hashed([x for n in notices for x in (n.text, *n.phrases)])))

    def count(batches):
        holding, every = np.zeros(len(vocabulary), np.int64), 0
        for b in slices(batches, "text"):
            words = split_words(b.column("text"), ALPHANUMERIC, lower=True)
            numbers = _numbered(words.hashes(), vocabulary)
            at = np.flatnonzero(numbers >= 0)
            pairs = np.unique((np.searchsorted(words.first, at, side="right") - 1) * len(vocabulary) + numbers[at])
            holding += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            every += b.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(vocabulary))), pa.array(np.append(every, holding))], ["word", "n"])

    counts = {r.word: r.n for r in texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    rarity = [math.log((1 + counts.get(-1, 0)) / (1 + counts.get(i, 0))) for i in range(len(vocabulary))]
    return NoticeIndex(notices, vocabulary, np.array(rarity))


def license_notices(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Per document: id, ``n_words`` and the license notices in its whole text, in order: ``notices``.

    Each has its ``label``, the ``wording`` it follows, its first word (``start``, from 0) and
    the ``share`` of the wording's rare words that stand in place (1 for a phrase that stands
    word for word). Words are lower-cased runs of letters, digits and non-ASCII characters. A
    notice without ``shift`` counts at every place; others count once where copies overlap.
    Null and empty texts have no words; repeated rows and null ids give a row each.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    index = texts.sparkSession.sparkContext.broadcast(notice_index(texts, notices))
    one = pa.struct([("label", pa.string()), ("wording", pa.string()), ("start", pa.int64()), ("share", pa.float64())])

    def search(batches):
        for b in slices(batches, "text"):
            words = split_words(b.column("text"), ALPHANUMERIC, lower=True)
            rows = [
                [{"label": notices[i].label, "wording": notices[i].text, "start": start, "share": share} for i, start, share in sorted(f, key=lambda x: (x[1], x[0]))]
                for f in index.value.search(words)
            ]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(words.counts, pa.int64()), pa.array(rows, pa.list_(one))], ["id", "n_words", "notices"])

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(search, f"id {kind}, n_words long, notices array<struct<label: string, wording: string, start: long, share: double>>")
    return found.withColumnRenamed("id", id_column)
