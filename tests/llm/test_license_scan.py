"""Licence detection against patterns tried on whole texts, and on worded notices. All texts are made up."""

import re

import numpy as np
import pytest

from cryoledger.llm.license_rules import CONFIDENCE, parse_rules
from cryoledger.llm.license_scan import scan_licenses

SCHEMA = "doc_id long, text string, found string, n_words int"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 2.": "gpl-2.0",
    "GNU Lesser General Public License v2.1 or (at your option) any later version": "lgpl-2.1-or-later",
    "Released under the MIT License.": "mit",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "(c) 2020, CC BY-NC-SA 4.0": "cc-by-nc-sa-4.0",
    "Dieses Buch kam mit der Post": None,
    "Tous droits réservés.": "reserved",
}


def words_of(text):
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_whole_text(text, rules):
    """All matches of all patterns, less those inside another of the same or a higher rank."""
    plain = " ".join(words_of(text))
    found = {}
    for i, rule in enumerate(rules):
        for m in re.finditer(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", plain):
            start = plain[: m.start()].count(" ")
            key = start, start + m.group().count(" ") + 1, rule.rank
            found.setdefault(key, (i, rule.label))
    inside = lambda a, b: a != b and b[0] <= a[0] and a[1] <= b[1] and b[2] >= a[2]
    return sorted((label, *k) for k, (_, label) in found.items() if not any(inside(k, other) for other in found))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(6)
    parts = [*NOTICES, "gpl", "license", "later", "version 2.0", "cc by", "ALL RIGHTS\n reserved", "general public", "license 3", "and so on", "copyright 1999"]
    mixed = [" ".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(150)]
    return [*NOTICES, *mixed, None, "", "...", "cc", "by", "x" * 9000, "cc by " * 4000, "é" * 3 + " cc BY"]


def test_same_as_whole_texts(spark, texts):
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA).coalesce(2)
    found = {r.doc_id: r for r in scan_licenses(table, phrases=PHRASES).collect()}
    assert len(found) == len(texts)
    rules = parse_rules()
    for i, text in enumerate(texts):
        words = words_of(text)
        places = [(label, k) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        assert found[i].n_words == len(words)
        assert sorted((s.label, s.start) for s in found[i].phrases) == sorted(places)
        if len(words) < 500:
            assert sorted(tuple(s) for s in found[i].found) == by_whole_text(text, rules)
        assert (found[i].certainty > 0) == bool(places or found[i].found) and found[i].certainty <= 1


def test_notices(spark):
    rows = scan_licenses(spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(NOTICES)], SCHEMA)).collect()
    for row, (text, label) in zip(sorted(rows), NOTICES.items(), strict=True):
        assert {s.label for s in row.found if s["rank"] > 1} == {label} - {None}, text


def test_rules():
    rules = parse_rules()
    assert len(rules) > 200 and {r.rank for r in rules} == set(CONFIDENCE)
    assert all(re.fullmatch(r"\S+", k) for r in rules for k in r.keywords)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
