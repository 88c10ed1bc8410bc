"""Finding licence notices in texts by their rarest words.

How rare each licence word is comes from all documents. A key phrase is looked
up by its rarest word: the places of that word in a text give possible starts,
and the places of the other words, rarest first, have to agree with them. So
most texts are left after a few look-ups, and no place is missed. A notice
counts where all its key phrases stand as far apart as in the notice, and its
score is the share of the notice, by rareness, whose words stand in place.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.frames import read_table

#: Phrases that name a licence wherever they stand, each with its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Notice(NamedTuple):
    """A licence's wording: its label, its words, and the phrases that may not be missing."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


#: Usual wordings of common licences, in plain words.
NOTICES = (
    Notice("agpl", "under the terms of the gnu affero general public license", ("affero general public license",)),
    Notice("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        ("redistribution and use", "source and binary forms"),
    ),
    Notice("cc-by", "licensed under cc by 4 0", ("cc by",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc0", "to the extent possible under law the author has waived all copyright and related rights", ("waived all copyright and related",)),
    Notice("gpl", "this work is licensed under the gnu general public license version 3", ("general public license",)),
    Notice(
        "gpl",
        "it under the terms of the gnu general public license as published by the free software foundation",
        ("general public license", "published by the free software foundation"),
    ),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", ("permission to use copy modify", "with or without fee")),
    Notice("lgpl", "under the terms of the gnu lesser general public license", ("lesser general public license",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        ("permission is hereby granted free of charge", "obtaining a copy of this software"),
    ),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Notice("reserved", "all rights reserved", ("all rights reserved",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of a text that are split into words at once.
PIECE = 1_000_000
FOUND = "n_words long, phrases array<struct<label string, start long>>, notices array<struct<label string, start long, share double>>"
_FOUND_TYPES = [
    pa.int64(),
    pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())])),
    pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())])),
]


def _words(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().lower())


def _pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, some at a time; A-Z are lower-cased, other letters stay as they are."""
    data, at = (text or "").encode().lower(), 0
    while at < len(data):
        end = at + PIECE
        while end < len(data) and _WORD.match(data, end):
            end = _WORD.match(data, end).end()
        yield _WORD.findall(data, at, end)
        at = end


def _texts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, Iterator[str | None]]]:
    for batch in batches:
        yield batch, (value.as_py() for value in batch[column])


def _frequencies(vocabulary: frozenset[bytes]):
    """How many texts each word of the vocabulary occurs in, and how many texts there are, under an empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch, texts in _texts(batches, "text"):
            counts[b""] += batch.num_rows
            for text in texts:
                counts.update(set().union(*(vocabulary.intersection(words) for words in _pieces(text))))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "texts"])

    return count


class LicenseIndex:
    """Key phrases by their rarest word, and notices by their key phrases."""

    def __init__(self, phrases: Mapping[str, str], notices: Sequence[Notice], rareness: Mapping[bytes, float]):
        self.rareness, self.labels = rareness, {tuple(_words(p)): label for p, label in phrases.items()}
        self.by_rarest: dict[bytes, list[tuple[bytes, ...]]] = {}
        for phrase in {*self.labels, *(tuple(_words(p)) for n in notices for p in n.key_phrases)}:
            self.by_rarest.setdefault(max(phrase, key=rareness.__getitem__), []).append(phrase)
        self.notices = []
        for notice in notices:
            words = _words(notice.text)
            keys = [tuple(_words(p)) for p in notice.key_phrases]
            offsets = [next(i for i in range(len(words)) if tuple(words[i : i + len(k)]) == k) for k in keys]
            self.notices.append((notice.label, words, list(zip(keys, offsets, strict=True))))

    def starts(self, phrase: tuple[bytes, ...], places: Mapping[bytes, np.ndarray]) -> np.ndarray:
        """Where the words of ``phrase`` stand one after another."""
        order = sorted(range(len(phrase)), key=lambda i: -self.rareness[phrase[i]])
        starts = None
        for i in order:
            here = places.get(phrase[i], _NOWHERE) - i
            starts = here if starts is None else np.intersect1d(starts, here, assume_unique=True)
            if not len(starts):
                break
        return starts

    def look_up(self, places: Mapping[bytes, np.ndarray]) -> tuple[list[tuple], list[tuple]]:
        """(label, start) of every phrase and (label, start, share) of every notice in a text, given its words' places."""
        rarest = sorted(places.keys() & self.by_rarest.keys(), key=lambda w: (-self.rareness[w], w))
        found = {phrase: self.starts(phrase, places) for word in rarest for phrase in self.by_rarest[word]}
        phrases = [(label, start) for phrase, label in self.labels.items() for start in found.get(phrase, _NOWHERE).tolist()]
        notices = []
        for label, words, keys in self.notices:
            starts = None
            for key, offset in keys:
                here = found.get(key, _NOWHERE) - offset
                starts = here if starts is None else np.intersect1d(starts, here, assume_unique=True)
            if len(starts):
                weight = sum(self.rareness[w] for w in words)
                share = sum(np.isin(starts + i, places.get(w, _NOWHERE)) * self.rareness[w] for i, w in enumerate(words)) / weight
                notices += [(label, *x) for x in zip(starts.tolist(), np.minimum(share, 1.0).tolist(), strict=True)]
        return sorted(phrases, key=lambda p: (p[1], p[0])), sorted(notices, key=lambda n: (n[1], n[0], -n[2]))


_NOWHERE = np.zeros(0, np.int64)


def _scan(index: LicenseIndex):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches, "text"):
            rows = []
            for text in texts:
                n_words, places = 0, {}
                for words in _pieces(text):
                    for i, word in enumerate(words, n_words):
                        if word in index.rareness:
                            places.setdefault(word, array("q")).append(i)
                    n_words += len(words)
                rows.append((n_words, *index.look_up({w: np.frombuffer(p, np.int64) for w, p in places.items()})))
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), _FOUND_TYPES, strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch["key"], *columns], names=["key", "n_words", "phrases", "notices"])

    return scan


def find_licenses(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[Notice] = NOTICES,
) -> DataFrame:
    """``(key, n_words, phrases, notices)`` for every row: what names a licence, and where.

    ``phrases`` has (label, start) of every place of a phrase, and ``notices``
    (label, start, share) of every place of a notice. Starts count words from
    0, and a notice may start before the text does. Words are runs of digits,
    letters and non-ASCII characters, with A-Z lower-cased. Null and empty
    texts have no words. Repeated rows each count; other columns are ignored.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    vocabulary = frozenset(w for t in [*phrases, *(n.text for n in notices), *(k for n in notices for k in n.key_phrases)] for w in _words(t))
    counted = source.select("text").mapInArrow(_frequencies(vocabulary), "word binary, texts long").groupBy("word").agg(F.sum("texts"))
    texts = {bytes(word): n for word, n in counted.collect()}  # one row for each licence word
    rareness = {w: 1 + math.log((1 + texts.get(b"", 0)) / (1 + texts.get(w, 0))) for w in sorted(vocabulary)}
    schema = f"key {source.schema['key'].dataType.simpleString()}, {FOUND}"
    return source.mapInArrow(_scan(LicenseIndex(phrases, notices, rareness)), schema).withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, the places of licence phrases, and how complete the best notice is."""
    starts = F.transform("phrases", lambda p: p["start"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, other = (F.transform(c, lambda x: x["label"]) for c in ("phrases", "notices"))
    return find_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, other)).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
