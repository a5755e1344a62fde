"""Licence notices in documents by an exact set-similarity join with templates."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names that count wherever their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Clauses of common notices, each one sentence.
TEMPLATES = (
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "licensed under the gnu general public license version 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "this work is licensed under the gnu lesser general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license version 2 1"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "this work is licensed under the gnu affero general public license version 3"),
    ("agpl", "licensed under the gnu affero general public license version 3 0"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nd", "licensed under cc by nd 4 0"),
    ("cc-by-nd", "licensed under a creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0"),
    ("cc-by-nc-sa", "licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4 0"),
    ("cc-by-nc-nd", "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "licensed under the mozilla public license version 2 0"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
)
#: A-Z to lower case; other ASCII characters that are not letters or digits to blanks.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
SENTENCE = re.compile(r"\n|[.!?;:](?=\s)")
#: A template's match: minus its words found, minus their share of the template, length, first and last word, label. The least is the most specific.
Match = tuple[int, float, int, int, int, str]


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORDS).split(b" ")


def index(frequency: dict[bytes, int], threshold: float) -> tuple[dict[bytes, list[tuple[int, int]]], list[tuple[str, list[bytes], int]]]:
    """Templates with their words from rare to common, and where each prefix word stands in them.

    A block that shares ``need`` words of a template holds one of its first
    ``len - need + 1`` words, so only these are indexed.
    """
    ordered, prefixes = [], {}
    for label, text in TEMPLATES:
        words = sorted(set(text.encode().split()), key=lambda w: (frequency.get(w, 0), w))
        need = math.ceil(threshold * len(words) - 1e-9)
        for place, word in enumerate(words[: len(words) - need + 1]):
            prefixes.setdefault(word, []).append((len(ordered), place))
        ordered.append((label, words, need))
    return prefixes, ordered


def sentence_matches(block: list[bytes], start: int, prefixes: dict, ordered: list) -> Iterator[Match]:
    """Templates whose share of words in the block reaches the threshold; the block begins at word ``start``."""
    own, first = set(block), {}
    for word in own & prefixes.keys():
        for template, place in prefixes[word]:
            first[template] = min(place, first.get(template, place))
    for template, place in first.items():
        label, words, need = ordered[template]
        if len(own) >= need and len(words) - place >= need:  # length and position leave room for enough words
            common = own.intersection(words[place:])
            if len(common) >= need:
                places = [i for i, word in enumerate(block) if word in common]
                yield -len(common), -len(common) / len(words), places[-1] - places[0], start + places[0], start + places[-1], label


def running_matches(words: list[bytes], threshold: float, prefixes: dict, ordered: list) -> Iterator[Match]:
    """Templates whose share of words reaches the threshold in some row of words, wherever lines and sentences end.

    A row is as long as the template, plus the other words that the threshold allows. Of rows that overlap, the best counts.
    """
    for template in {template for word in prefixes.keys() & set(words) for template, _ in prefixes[word]}:
        label, own, need = ordered[template]
        width = int(len(TEMPLATES[template][1].split()) / threshold + 1e-9)
        known = set(own)
        places = [i for i, word in enumerate(words) if word in known]
        inside: Counter[bytes] = Counter()
        first, best = 0, None
        for place in places:
            inside[words[place]] += 1
            while place - places[first] >= width or inside[words[places[first]]] > 1:
                gone = words[places[first]]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
                first += 1
            if len(inside) >= need:
                start = places[first]
                match = -len(inside), -len(inside) / len(own), place - start, start, place, label
                if best and best[4] < start:
                    yield best
                    best = None
                best = min(best or match, match)
        if best:
            yield best


def most_specific(found: Iterable[Match]) -> dict[str, float]:
    """Labels with their best share of words, without matches that overlap a more specific one."""
    taken: list[tuple[int, int]] = []  # places of what is labelled, in order and apart
    labels: dict[str, float] = {}
    for _, share, _, start, end, label in sorted(found):
        at = bisect_left(taken, (start, start))
        if not (at and taken[at - 1][1] >= start or at < len(taken) and taken[at][0] <= end):
            taken.insert(at, (start, end))
            labels[label] = max(-share, labels.get(label, 0.0))
    return labels


def scan_licences(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Licence names and notices in every text of ``docs`` (doc_id, text).

    A notice is looked for in each sentence or line, and in rows of words that run across
    their ends, as notices are often wrapped. Where several templates match, the one with the most
    words found gives the label; names from ``PHRASES`` always give theirs. The score is 1 with a name from ``PHRASES``, else the
    best share of a matching template's words, else 0. Null texts have no words.
    Rows that repeat a doc_id each get their own result; other columns are ignored.
    Word frequencies are counted over all documents, for the templates' words.
    """
    vocabulary = {w for _, text in TEMPLATES for w in text.encode().split()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch["text"]:
                for word in vocabulary & set(words_of(text or "")):
                    total[word] += 1
        yield pd.DataFrame({"word": [w.decode() for w in total], "n": list(total.values())})

    counted = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    prefixes, ordered = index({r.word.encode(): r.n for r in counted.collect()}, threshold)
    rare = prefixes.keys()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = [w for w in words_of(text or "") if w]
                line = b" " + b" ".join(words) + b" "
                places, base = [], set()
                for phrase, label in PHRASES.items():
                    number = before = 0
                    while (at := line.find(b" " + phrase.encode() + b" ", before)) >= 0:
                        number += line.count(b" ", before, at)
                        places.append(number)
                        base.add(label)
                        number, before = number + 1, at + 1
                found: dict[str, float] = {}
                if not rare.isdisjoint(words):
                    matches, start = list(running_matches(words, threshold, prefixes, ordered)), 0
                    for sentence in SENTENCE.split(text):
                        block = [w for w in words_of(sentence) if w]
                        matches += sentence_matches(block, start, prefixes, ordered)
                        start += len(block)
                    found = most_specific(matches)
                rows.append((
                    len(words), len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | found.keys())), 1.0 if base else max(found.values(), default=0.0),
                ))
            out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"}).assign(doc_id=batch["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )


def document_licences(spark, lake: str) -> DataFrame:
    """Licence notices in every document of the lake."""
    return scan_licences(spark.read.parquet(f"{lake}/documents.parquet"))
