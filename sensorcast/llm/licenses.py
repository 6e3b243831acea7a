"""License mentions in documents by an ordered list of signature rules.

Texts are reduced to lower-case words with one space between them, so that line
breaks, comment signs and punctuation do not matter. Each rule has keywords, and its
expression runs only if an automaton has found one of them. Where detections overlap, one that
lies inside another of equal or higher priority is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorcast.llm.words import plain_words, slices, utf8
from sensorcast.session import read_table

#: Phrases whose every place is reported, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, expression for the name, keyword, versions. Names are as words: no punctuation, lower case.
FAMILIES = [
    ("agpl", "(?:gnu )?affero general public licen[sc]e|gnu agpl", "affero|agpl", "1 0,3 0"),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public licen[sc]e|gnu lgpl", "general public|lgpl", "2 0,2 1,3 0"),
    ("gpl", "(?:gnu )?general public licen[sc]e|gnu gpl", "general public|gpl", "1 0,2 0,3 0"),
    ("gfdl", "(?:gnu )?free documentation licen[sc]e|gnu fdl", "free documentation|gnu fdl", "1 1,1 2,1 3"),
    ("apache", "apache (?:software )?licen[sc]e", "apache", "1 0,1 1,2 0"),
    ("mit", "mit licen[sc]e|expat licen[sc]e", "mit lic|expat", ""),
    ("bsd-2-clause", "(?:2|two) clause bsd licen[sc]e|bsd 2 clause|simplified bsd licen[sc]e|freebsd licen[sc]e", "bsd", ""),
    ("bsd-3-clause", "(?:3|three) clause bsd licen[sc]e|bsd 3 clause|(?:new|modified|revised) bsd licen[sc]e", "bsd", ""),
    ("bsd-4-clause", "(?:4|four) clause bsd licen[sc]e|bsd 4 clause|original bsd licen[sc]e", "bsd", ""),
    ("0bsd", "zero clause bsd(?: licen[sc]e)?|bsd zero clause(?: licen[sc]e)?", "zero clause", ""),
    ("bsd", "bsd licen[sc]e|berkeley software distribution licen[sc]e", "bsd|berkeley", ""),
    ("isc", "isc licen[sc]e", "isc lic", ""),
    ("mpl", "mozilla public licen[sc]e", "mozilla", "1 0,1 1,2 0"),
    ("epl", "eclipse public licen[sc]e", "eclipse", "1 0,2 0"),
    ("cddl", "common development and distribution licen[sc]e", "common development", "1 0,1 1"),
    ("cpl", "common public licen[sc]e", "common public", "1 0"),
    ("eupl", "european union public licen[sc]e", "european union", "1 0,1 1,1 2"),
    ("osl", "open software licen[sc]e", "open software", "1 0,2 0,2 1,3 0"),
    ("afl", "academic free licen[sc]e", "academic free", "1 1,1 2,2 0,2 1,3 0"),
    ("artistic", "artistic licen[sc]e", "artistic", "1 0,2 0"),
    ("bsl", "boost software licen[sc]e", "boost software", "1 0"),
    ("busl", "business source licen[sc]e", "business source", "1 1"),
    ("sspl", "server side public licen[sc]e", "server side", "1 0"),
    ("elastic", "elastic licen[sc]e", "elastic", "2 0"),
    ("zlib", "zlib(?: libpng)? licen[sc]e", "zlib", ""),
    ("libpng", "libpng licen[sc]e", "libpng", "2 0"),
    ("openssl", "openssl licen[sc]e", "openssl", ""),
    ("php", "php licen[sc]e", "php lic", "3 0,3 01"),
    ("python", "python software foundation licen[sc]e|psf licen[sc]e", "python software|psf lic", "2 0"),
    ("postgresql", "postgresql licen[sc]e", "postgresql", ""),
    ("ruby", "ruby licen[sc]e", "ruby lic", ""),
    ("vim", "vim licen[sc]e", "vim lic", ""),
    ("wtfpl", "do what the fuck you want to public licen[sc]e|wtfpl", "what the|wtfpl", "2"),
    ("unlicense", "the unlicen[sc]e|unlicen[sc]e org", "unlicen", ""),
    ("ms-pl", "microsoft public licen[sc]e", "microsoft public", ""),
    ("ms-rl", "microsoft reciprocal licen[sc]e", "microsoft reciprocal", ""),
    ("ncsa", "university of illinois ncsa open source licen[sc]e|ncsa licen[sc]e", "ncsa", ""),
    ("ofl", "(?:sil )?open font licen[sc]e", "open font", "1 0,1 1"),
    ("odbl", "open (?:data commons open )?database licen[sc]e", "database lic", "1 0"),
    ("odc-by", "open data commons attribution licen[sc]e", "open data", "1 0"),
    ("pddl", "(?:open data commons )?public domain dedication and licen[sc]e", "domain dedication", "1 0"),
    ("cecill", "cecill(?: free software)? licen[sc]e", "cecill", "1 0,2 0,2 1"),
    ("mulan-psl", "mulan permissive software licen[sc]e", "mulan", "1,2"),
    ("upl", "universal permissive licen[sc]e", "universal permissive", "1 0"),
    ("cc0", "cc0|creative commons zero|cc zero", "cc0|commons zero|cc zero", "1 0"),
    ("cc-by-nc-nd", "cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative|ative work)s", "cc by|creative", "2 0,3 0,4 0"),
    ("cc-by-nc-sa", "cc by nc sa|creative commons attribution non ?commercial share ?alike", "cc by|creative", "2 0,3 0,4 0"),
    ("cc-by-nc", "cc by nc|creative commons attribution non ?commercial", "cc by|creative", "2 0,3 0,4 0"),
    ("cc-by-nd", "cc by nd|creative commons attribution no ?deriv(?:ative|ative work)s", "cc by|creative", "2 0,3 0,4 0"),
    ("cc-by-sa", "cc by sa|creative commons attribution share ?alike", "cc by|creative", "2 0,3 0,4 0"),
    ("cc-by", "cc by|creative commons attribution", "cc by|creative", "2 0,3 0,4 0"),
]

#: Label, expression, keyword and confidence for wording that names no license, or marks reserved rights.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted", 0.9),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use", 0.9),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution", 0.9),
    ("zlib", "altered source versions must be plainly marked as such", "plainly marked", 0.9),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered", 0.9),
    ("public-domain", "(?:released|dedicated|placed|is) (?:in|into|to) the public domain", "public domain", 0.6),
    ("proprietary", "proprietary and confidential|confidential and proprietary", "proprietary", 0.6),
    ("all-rights-reserved", "all rights reserved", "rights reserved", 0.3),
]


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    keywords: frozenset[str]
    priority: int
    confidence: float


def _rules() -> list[Rule]:
    """For each family: its identifier, its name with each version, a reference to it, and its bare name."""
    rules = []

    def add(label: str, text: str, keyword: str, priority: int, confidence: float) -> None:
        rules.append(Rule(label, re.compile(f"(?<= )(?:{text})(?= )".encode()), frozenset(keyword.split("|")), priority, confidence))

    for label, name, keyword, versions in FAMILIES:
        for version in filter(None, versions.split(",")):
            short = f"{label}-{version.replace(' ', '.')}"
            number = f"{version[:-2]}(?: 0)?" if version.endswith(" 0") else version
            add(short, f"(?:{name})(?: international)?(?: version| v)? ?v?{number}", keyword, 4, 0.95)
            add(short, f"spdx license identifier {label.replace('-', ' ')} {number}(?: only| or later)?", "spdx", 5, 1.0)
        add(label, f"spdx license identifier {label.replace('-', ' ')}", "spdx", 4, 1.0)
        add(label, f"(?:licen[sc]ed|released|distributed|available) under (?:the )?(?:terms of the )?(?:{name})", keyword, 3, 0.9)
        add(label, name, keyword, 3, 0.8)
    for label, text, keyword, confidence in SENTENCES:
        add(label, text, keyword, 2, confidence)
    return rules


RULES = _rules()
_KEYWORDS = ahocorasick.Automaton()
for _keyword in {k for rule in RULES for k in rule.keywords} | {*PHRASES}:
    _KEYWORDS.add_word(_keyword, _keyword)
_KEYWORDS.make_automaton()
_PHRASES = [(re.compile(f"(?<= ){phrase}(?= )".encode()), label) for phrase, label in PHRASES.items()]


def detect(text: bytes, keywords: set[str]) -> list[tuple[int, int, Rule]]:
    """Start, end and rule of the detections that stand, in a text of words with a space around each."""
    found = [(m.start(), m.end(), rule) for rule in RULES if rule.keywords & keywords for m in rule.pattern.finditer(text)]
    # Wider before narrower, then by priority: what holds a detection comes before it.
    found.sort(key=lambda d: (d[0], -d[1], -d[2].priority))
    kept: list[tuple[int, int, Rule]] = []
    open_: list[tuple[int, int, Rule]] = []
    for start, end, rule in found:
        open_ = [o for o in open_ if o[1] > start]
        if not any(o[1] >= end and o[2].priority >= rule.priority for o in open_):
            kept.append((start, end, rule))
            open_.append((start, end, rule))
    return kept


def license_mentions(text: bytes | None) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = plain_words(text)
    joined = b" " + b" ".join(words) + b" "
    keywords = {keyword for _, keyword in _KEYWORDS.iter(joined.decode("latin-1"))}
    if not keywords:
        return len(words), 0, None, None, "", "", 0.0
    base = [(m.start(), label) for pattern, label in _PHRASES for m in pattern.finditer(joined)]
    places = [joined.count(b" ", 0, at) - 1 for at in (min(base)[0], max(base)[0])] if base else [None, None]
    found = detect(joined, keywords)
    labels = {label for _, label in base}
    score = max([1.0 if base else 0.0, *(rule.confidence for _, _, rule in found)])
    every = labels | {rule.label for _, _, rule in found}
    return len(words), len(base), *places, ",".join(sorted(labels)), ",".join(sorted(every)), score


_RESULT = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        columns = zip(*(license_mentions(t) for t in utf8(batch.column("text"))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, _RESULT.values()))], names=["doc_id", *_RESULT]
        )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License mentions of each row of ``docs``.

    n_base counts the places of ``PHRASES``, first_word and last_word are the first
    and last of them (words from 0, null without any), base_labels their labels.
    labels adds those of the rules; score is the confidence of the surest mention.
    A null text counts as empty.
    """
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(_scan, schema)


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """License mentions of the whole ``documents`` table; see ``scan_licenses``."""
    return scan_licenses(read_table(spark, source, "documents"))
