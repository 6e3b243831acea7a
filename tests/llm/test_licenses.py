"""License rules on made-up texts, and phrase places against a word-by-word search."""

from __future__ import annotations

import random
import re

from sensorcast.llm.licenses import PHRASES, RULES, license_mentions, scan_licenses


def labels(text: str) -> set[str]:
    return set(license_mentions(text.encode())[5].split(",")) - {""}


def test_rules_and_suppression():
    assert len(RULES) > 200
    assert labels("Licensed under the Apache License,\n * Version 2.0 (the License)") == {"apache", "apache-2.0"}
    assert labels("GNU Lesser General Public License v2.1") == {"lgpl-2.1"}
    assert labels("GNU General Public License version 3 or later") == {"gpl", "gpl-3.0"}
    assert labels("SPDX-License-Identifier: BSD-3-Clause") == {"bsd-3-clause"}
    assert labels("under CC BY-NC-SA 4.0") == {"cc-by", "cc-by-nc-sa-4.0"}
    assert labels("Permission is hereby granted, free of charge, to any person obtaining a copy") == {"mit"}
    assert labels("der Hund mit Lizenz, the apache tribe, summit licenses") == set()


def test_places_equal_word_search(spark):
    rng = random.Random(9)
    pool = sorted({w for p in PHRASES for w in p.split()}) + ["é", "MIT", "License", "x"]
    texts = [None, "", "--", "mit license"] + [rng.choice(" -\n").join(rng.choices(pool, k=rng.randrange(60))) for _ in range(200)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        base = [(k, name) for p, name in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        places = [k for k, _ in base]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(base))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted({name for _, name in base}))
        assert {name for _, name in base} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
