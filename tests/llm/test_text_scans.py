"""Secrets, licenses, toxicity and the pipeline on texts made up for the test; no credential is real."""

from __future__ import annotations

import base64
import math
import random
import string
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm import secrets
from gridcast.llm.licenses import LICENSE_RULES, LICENSE_SENTENCES, match_rules, scan_licenses, sentence_sequence
from gridcast.llm.toxicity import minimise, severity_loss, toxicity_scores

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_patterns_keep_leftmost_matches_of_full_length():
    text = 'Api_Key : "abcdefghijkl" token=short secret = token=0123456789ab AKIAABCDEFGHIJKLMN ' + "ab12" * 4 + " ab12ab12ab12ab1"
    found = {kind: [text[a:b] for k, a, b in secrets.find_secrets(text) if k == kind] for kind in secrets.KINDS}
    assert found["assign"] == ['Api_Key : "abcdefghijkl', "secret = token=0123456789ab"]
    assert found["access"] == ["AKIAABCDEFGHIJKLMN"] and found["hex"] == ["ab12" * 4]


def test_random_strings_are_told_from_ordinary_long_ones():
    rng = random.Random(6)
    drawn = [base64.b64encode(rng.randbytes(36)).decode() for _ in range(100)]
    assert sum(bool(secrets.random_strings(f"The value {s} is set.")) for s in drawn) >= 90
    ordinary = ["https://example.com/path/to/some/long/document/index", "getUserAccountNameFromDatabase", "2024-10-12T10-11-12-000000", "SOME_CONSTANT_NAME_WITH_123", "-" * 60, "a" * 50]
    assert not any(secrets.random_strings(s) for s in ordinary)


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, string.ascii_lowercase + "234567", string.ascii_uppercase + "234567", string.ascii_lowercase, string.ascii_uppercase])
def test_random_strings_of_one_case_are_found(alphabet):
    rng = random.Random(8)
    drawn = ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    assert sum(bool(secrets.random_strings(f"The value {s} is set.")) for s in drawn) >= 180
    ordinary = ["thequickreplyofthecommitteesurprisedeveryone", "donaudampfschifffahrtsgesellschaft", "internationalization2024conference", "pneumonoultramicroscopicsilicovolcanoconiosis", "abcdefghijklmnopqrstuvwxyz", "x" * 50]
    assert not any(secrets.random_strings(t) for s in ordinary for t in (s, s.upper()))


@pytest.mark.parametrize(("alphabet", "length", "share"), [("0123456789ABCDEF", 40, 0.95), ("0123456789ABCDEF", 24, 0.9), (string.ascii_letters + string.digits, 24, 0.95), (string.ascii_letters + string.digits, 20, 0.9)])
def test_short_random_strings_are_found(alphabet, length, share):
    rng = random.Random(9)
    drawn = ["".join(rng.choices(alphabet, k=length)) for _ in range(400)]
    assert sum(bool(secrets.random_strings(f"The value {s} is set.")) for s in drawn) >= share * len(drawn)


def test_identifiers_in_hyphenated_groups_are_found_but_not_dates_and_names():
    rng = random.Random(10)
    drawn = [str(uuid.UUID(int=rng.getrandbits(128), version=4)) for _ in range(200)]
    assert sum(secrets.random_strings(f"id {s}!") == [(3, 39)] for s in drawn) >= 190
    ordinary = ["20240110-20240111-20240112", "FF0000-00FF00-0000FF-FFFFFF", "0123456789ABCDEF0123456789ABCDEF", "AbstractSingletonProxyFactoryBean", "iPhone15ProMaxCaseWithMagSafe2023Edition", "the-quick-brown-fox-jumps-over-the-lazy-dog"]
    assert not any(secrets.random_strings(s) for s in ordinary)


def longest_matches(text: str, begins, allowed: str, least: int) -> list[tuple[int, int]]:
    """Leftmost spans, by trying every place: a beginning (its length from ``begins(text, at)``), then all allowed characters."""
    found, at = [], 0
    while at < len(text):
        start = begins(text, at)
        end = at + (start or 0)
        while start is not None and end < len(text) and text[end] in allowed:
            end += 1
        value = end - at - (start or 0)
        if start is None or value == 0:
            at += 1
            continue
        if value >= least:
            found.append((at, end))
        at = end
    return found


def assignment(text: str, at: int) -> int | None:
    """Length of a secret's name, sign and quotes at a place; None if there are none."""
    names = ["password", "passwd", "secret", "token", "api_key", "apikey"]
    name = next((n for n in names if text[at : at + len(n)].lower() == n), None)
    if name is None:
        return None
    end = at + len(name)
    end += text[end : end + 1] in ("'", '"')
    end += len(text[end:]) - len(text[end:].lstrip(" "))
    if text[end : end + 1] not in (":", "="):
        return None
    end += 1
    end += len(text[end:]) - len(text[end:].lstrip(" "))
    return end + (text[end : end + 1] in ("'", '"')) - at


def test_patterns_equal_a_search_from_every_place():
    rng = random.Random(11)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "passwd", "AKIA", "=", ":", " ", '"', "'", "abc123", "0f0f0f0f", "ABCDEFGHIJKLMN", "xyz+/_.", "é", "\n", "K"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=14))
        base = {kind: [(a, b) for k, a, b in secrets.find_secrets(text) if k == kind] for kind in ("assign", "access", "hex")}
        letters = string.ascii_letters + string.digits
        assert base["assign"] == longest_matches(text, assignment, letters + "+/_.=-", 12)
        assert base["access"] == longest_matches(text, lambda t, at: 4 if t.startswith("AKIA", at) else None, string.ascii_uppercase + string.digits, 14)
        assert base["hex"] == longest_matches(text, lambda t, at: 0, "0123456789abcdef", 16)


def test_secret_rows_and_redaction(spark):
    rows = [(1, "password=abcdefghijkl1 end", None, None, 5), (None, None, None, None, None), (2, "", None, None, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: (r.n_assign, r.n_hex, r.spans) for r in secrets.scan_secrets(table).collect()}
    assert found == {1: (1, 0, "assign:0:22"), None: (0, 0, ""), 2: (0, 0, "")}
    assert [r.text for r in secrets.redact_secrets(table).collect()] == ["[SECRET] end", None, ""]
    assert secrets.scan_secrets(table.limit(0)).count() == 0


def test_license_rules_read_texts_and_notices(spark):
    bsd = f"{LICENSE_SENTENCES['bsd-grant']}:\n\n1. {LICENSE_SENTENCES['bsd-source']}.\n2. {LICENSE_SENTENCES['bsd-binary']}.\n"
    names = f"3. {LICENSE_SENTENCES['bsd-names']}."
    assert match_rules(sentence_sequence(bsd)) == ["BSD-2-Clause"]
    assert match_rules(sentence_sequence(bsd + names)) == ["BSD-3-Clause"]
    rows = [(1, "Some prose\nReleased under the MIT License.\nMore prose.", None, None, 0), (2, "The license of this work is unknown.", None, None, 0), (3, None, None, None, 0)]
    found = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: ["MIT"], 2: [], 3: []}


@pytest.mark.parametrize(
    ("name", "version", "mark", "license"),
    [
        ("GNU General Public License", "2", ";", "GPL-2.0"),
        ("GNU General Public License", "3", ";", "GPL-3.0"),
        ("GNU General Public License", "3", ",", "GPL-3.0"),
        ("GNU Library General Public License", "2", ";", "LGPL-2.0"),
        ("GNU Lesser General Public License", "2.1", ";", "LGPL-2.1"),
        ("GNU Lesser General Public License", "3", ",", "LGPL-3.0"),
        ("GNU Affero General Public License", "3", ",", "AGPL-3.0"),
    ],
)
def test_gnu_headers_are_told_apart(name, version, mark, license):
    start = f"# This library is free software: you can redistribute it and/or modify\n# it under the terms of the {name} as published by\n# the Free Software Foundation{mark} "
    assert match_rules(sentence_sequence(f"{start}either version {version} of the License, or\n# (at your option) any later version.\n")) == [f"{license}-or-later"]
    assert match_rules(sentence_sequence(f"{start}version {version} of the License.\n")) == [f"{license}-only"]
    assert match_rules(sentence_sequence(f"Either version {version} of the License, or (at your option) any later version.")) == []


@pytest.mark.parametrize(
    ("notice", "license"),
    [
        ("This project is licensed under the MIT License - see the LICENSE file for details", "MIT"),
        ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", "MIT"),
        ("Distributed under the MIT License. See `LICENSE` for more information.", "MIT"),
        ("Use of this source code is governed by an MIT license that can be found in the LICENSE file.", "MIT"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("// SPDX-License-Identifier: GPL-2.0-only\n// Copyright of the authors", "GPL-2.0-only"),
        ("/* SPDX-License-Identifier: GPL-3.0-or-later */", "GPL-3.0-or-later"),
        ("# SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0", "GPL-2.0-or-later"),
        ("License: MIT", "MIT"),
        ("MIT License\n\nCopyright (c) the authors", "MIT"),
        ("        Apache License\n    Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\nTERMS", "Apache-2.0"),
        ("  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright", "GPL-3.0"),
        ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/", "EPL-2.0"),
        ("This code is released under the zlib License.", "Zlib"),
    ],
)
def test_usual_notices_are_read(notice, license):
    assert match_rules(sentence_sequence(notice)) == [license]


def test_every_license_of_an_expression_is_read():
    assert match_rules(sentence_sequence("SPDX-License-Identifier: (MIT OR Apache-2.0)")) == ["MIT", "Apache-2.0"]


def test_rules_equal_a_search_by_place_and_order():
    rng = random.Random(12)
    identifiers = sorted({i for _, rule in LICENSE_RULES[:16] for i in rule})
    for _ in range(500):
        sequence = rng.choices(identifiers, k=12) + LICENSE_RULES[rng.randrange(16)][1]
        matches = [(at, order) for at in range(len(sequence)) for order, (_, rule) in enumerate(LICENSE_RULES) if sequence[at : at + len(rule)] == rule]
        want, free = [], 0
        for at, order in sorted(matches):
            if at >= free:
                want.append(LICENSE_RULES[order][0])
                free = at + len(LICENSE_RULES[order][1])
        assert match_rules(sequence) == want


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(7)
    words = ["river", "stone", "walking", "morning", "letters", "window", "garden", "silver", "paper", "engine"]
    rows = []
    for i in range(600):
        text = [rng.choice(words) + rng.choice(["", "s", "ly"]) for _ in range(60)]
        if i % 6 == 0:
            text[rng.randrange(60)] = text[rng.randrange(60)] = rng.choice(["awful", "rotten", "vilely", "vileness"])
        rows.append((i, " ".join(text), "en", "made up", 0))
    rows += [(1000, rows[1][1], "en", "copy", 0), (1001, None, None, None, None), (1002, "", "en", "", 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_severity_finds_held_out_toxic_documents(spark, documents):
    labels = documents.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 6 == 0).cast("int").alias("toxic"))
    found = toxicity_scores(documents, labels).where("doc_id >= 300").collect()
    held_out = [r for r in found if r.doc_id < 600]
    assert sum(r.toxic == (r.doc_id % 6 == 0) for r in held_out) >= 0.98 * len(held_out)
    assert not any(r.toxic for r in found if r.doc_id > 1000)
    assert toxicity_scores(documents, labels.limit(0)).where("toxic").count() == 0
    assert toxicity_scores(documents.limit(0), labels).count() == 0


def test_severity_model_has_the_greatest_likelihood():
    rng = np.random.default_rng(5)
    held = rng.random((400, 4)) < 0.4
    chance = 1 / (1 + np.exp([[0.5], [1.5], [3.0]] - held @ [2.0, 1.0, 0.5, -1.0]))
    grade = (rng.random(400) < chance).sum(axis=0)

    def plain(x):
        """Negative log-likelihood, row by row."""
        thresholds = [-math.inf, x[4], x[4] + math.exp(x[5]), x[4] + math.exp(x[5]) + math.exp(x[6]), math.inf]
        reach = [[0.0 if t == math.inf else 1.0 if t == -math.inf else 1 / (1 + math.exp(t - sum(x[:4][h]))) for t in thresholds] for h in held]
        return -sum(math.log(r[g] - r[g + 1]) for r, g in zip(reach, grade, strict=True)) / 400 + 5e-7 * sum(x[:4] ** 2)

    rows, terms = np.nonzero(held)
    loss = severity_loss(rows, terms, grade, np.ones(400), 4, 1e-6)
    for x in (np.zeros(7), rng.normal(size=7)):
        value, slope = loss(x)
        assert value == pytest.approx(plain(x), rel=1e-12)
        steps = np.eye(7) * 1e-6
        np.testing.assert_allclose(slope, [(plain(x + s) - plain(x - s)) / 2e-6 for s in steps], atol=1e-7)
    best = minimise(loss, np.zeros(7))
    assert np.abs(loss(best)[1]).max() < 1e-6
    assert all(plain(best) <= plain(best + rng.normal(size=7) / 20) for _ in range(50))


def test_pipeline_drops_toxic_documents_and_copies(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    documents.where("doc_id < 600").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 6 == 0).cast("int").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept == {i for i in range(600) if i % 6} | {1001}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Ids that repeat or are missing are made up for the test.
    texts = [" ".join(random.Random(k).choices(["river", "stone", "garden", "silver", "paper", "engine", "window", "letter"], k=60)) for k in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[0]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (7, texts[3])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(texts[0], 1), (texts[1], 2), (texts[2], 0), (texts[3], 7)])
