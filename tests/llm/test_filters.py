"""Decontamination, personal data and licences against plain forms of their rules; learned models on held-out rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from auditflow.llm import decontamination, licenses, pii, quality, toxicity
from llm.rows import documents, prose


def slow_hits(words: list[str], items: dict[int, list[str]]) -> tuple[set[int], set[str]]:
    hit, found = set(), set()
    for item, own in items.items():
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(str(item))
    return hit, found


def test_benchmark_words_equal_brute_force(spark):
    draw = random.Random(2)
    # Few different words, so that passages overlap and repeat.
    items = {i: draw.choices("abc", k=draw.choice([0, 3, 5, 12, 13, 14, 30])) for i in range(30)}
    texts = {}
    for doc in range(60):
        words = draw.choices("abcd", k=draw.randint(0, 60))
        own = items[draw.randrange(30)]
        texts[doc] = words[:20] + own[draw.randint(0, 5) :] + words[20:]
    docs = documents(spark, [(doc, "! ".join(words).upper()) for doc, words in texts.items()] + [(99, None)])
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()] + [(77, None)], "item_id long, text string")
    for block_words in (10_000, 60):
        marked = decontamination.mark_passages(docs, benchmark, block_words=block_words).select("doc.doc_id", "marks.*").collect()
        for row in marked:
            words = texts.get(row["doc_id"], [])
            hit, found = slow_hits(words, items)
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found)), row


def test_contaminated_texts_go_or_lose_their_passage(spark):
    item = prose(1, 20)
    docs = documents(spark, [(1, f"Før: {item}. Etter!"), (2, prose(2, 900) + " " + item), (3, prose(3, 50)), (4, None)])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4}
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_passages(docs, benchmark).collect()}
    assert cut[1] == "Før: . Etter!" and cut[2].endswith(item) and cut[4] is None


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}


def luhn(number: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(number))) % 10 == 0


def test_strict_finds_equal_the_plain_patterns(spark):
    # Invented addresses and numbers in the reserved ranges for examples, and random runs of their characters.
    texts = [
        "é ann.b@mail.example.com_x@b.c and a@b, @c.d, a@b@c.de",
        "4111 1111 1111 1111 or 4111-1111-1111-1112, 1.2.3.4.5.6.7.8 and 300.1.1.1 007.008.009.010",
        "call +1 (555) 555-0100. or +15555550100 4111111111111111",
        "a" * 50_000,
        "1" * 50_000,
        None,
        "",
    ]
    draw = random.Random(4)
    texts += ["".join(draw.choices("a1-. @+()é_\n0", k=120)) for _ in range(300)]
    found = pii.scan(documents(spark, list(enumerate(texts)))).collect()
    for row in found:
        text = texts[row["doc_id"]] or ""
        want = [(m.start(), k, m.end()) for k, (p, keep) in enumerate(RULES.values()) for m in re.finditer(p, text) if keep(m.group())]
        assert [tuple(span) for span in row["base"]] == sorted(want), text[:200]


def test_trees_add_a_card_that_runs_into_another_number(spark):
    draw = random.Random(6)

    def card() -> str:
        body = "4" + "".join(draw.choices("0123456789", k=14))
        return next(body + d for d in "0123456789" if luhn(body + d))

    # Invented card numbers, and as many numbers of that length, most of which fail the checksum.
    texts = [f"paid by {card()} today, order {draw.randrange(10**15, 10**16)} sent" for _ in range(400)]
    joined = f"{card()} 9876"
    rows = {r["doc_id"]: r for r in pii.personal_data(documents(spark, list(enumerate([*texts, joined])))).collect()}
    last = rows[len(texts)]
    assert not last["base"] and [tuple(s) for s in last["spans"]] == [(0, 2, 16)]
    assert all(set(map(tuple, r["base"])) <= set(map(tuple, r["spans"])) for r in rows.values())


def test_redaction_leaves_the_rest(spark):
    row = documents(spark, [(1, "to a@b.example or +1 555 555 0100!")])
    spans = pii.personal_data(row).select("doc_id", "spans")
    assert row.join(spans, "doc_id").select(pii.redacted(F.col("text"), F.col("spans"))).first()[0] == "to [email] or [phone]!"


def test_licences_come_from_the_nearest_folder(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [
        ("a/LICENSE", mit),
        ("a/b/c/x.txt", "text"),
        ("a/b/LICENSE.txt", gpl),
        ("a/y.txt", None),
        ("a/b/own.txt", f"# {mit}\ncode"),
        ("z/none.txt", "A driving license is a card."),
        ("top.txt", "text"),
        (None, mit),
    ]
    frame = spark.createDataFrame(files + files[:2], "path string, text string")
    found = {r["path"]: (r["license"], r["source"], r["license_folder"]) for r in licenses.file_licenses(frame).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "own", None),
        "a/b/c/x.txt": ("GPL-3.0", "inherited", "a/b"),
        "a/b/LICENSE.txt": ("GPL-3.0", "own", None),
        "a/y.txt": ("MIT", "inherited", "a"),
        "a/b/own.txt": ("MIT", "own", None),
        "z/none.txt": (None, None, None),
        "top.txt": (None, None, None),
    }
    assert licenses.file_licenses(frame.limit(0)).count() == 0


def test_common_notices_name_their_licence(spark):
    gnu = "# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# later."
    wanted = {
        "Licensed under the MIT License.": "MIT",
        "MIT License\n\nCopyright (c) 2020 A. Writer": "MIT",
        "This project is licensed under the terms of the MIT license, see LICENSE.md.": "MIT",
        "Apache License": "Apache-2.0",
        "// SPDX-License-Identifier: MIT\npackage main": "MIT",
        "/* SPDX-License-Identifier: Apache-2.0 */": "Apache-2.0",
        "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "Licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n The licenses for most software": "GPL-2.0",
        gnu.format("", 3): "GPL-3.0",
        gnu.format("Affero ", 3): "AGPL-3.0",
        gnu.format("Lesser ", 2.1): "LGPL-2.1",
        "Distributed under the GPLv3 license": "GPL-3.0",
        "Licensed under the GPL.": "GPL-1.0-or-later",
        "This work is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": "CC-BY-NC-SA-3.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
        f"{prose(1, 400)}. Released under the MIT License. {prose(2, 400)}.": "MIT",
        "Licensed under the Elastic License 2.0.": None,
        "All rights reserved. This software is licensed, not sold.": None,
        "You need a fishing license from the town hall in 3 of these districts.": None,
        "The use of a licensed copy is subject to these conditions.": None,
        "Free software license": None,
    }
    frame = spark.createDataFrame([(str(at), text) for at, text in enumerate(wanted)], "path string, text string")
    found = {int(r["path"]): r["license"] for r in licenses.file_licenses(frame).collect()}
    assert {text: found[at] for at, text in enumerate(wanted)} == wanted


def test_ordinal_regression_orders_grades():
    draw = np.random.default_rng(1)
    has = draw.random((3000, 6)) < 0.3
    grades = np.clip(has[:, 0] * 1 + has[:, 1] * 2, 0, 3)
    rows, features = np.nonzero(has)
    weights, thresholds = toxicity.fit_ordinal(rows, features, grades, 6)
    assert (np.diff(thresholds) > 0).all()
    assert weights[1] > weights[0] > 1 > abs(weights[2:]).max()
    expected = toxicity.sigmoid((has @ weights)[:, None] - thresholds).sum(axis=1)
    assert [expected[grades == g].mean() for g in range(4)] == sorted(expected[grades == g].mean() for g in range(4))


def test_toxic_and_poor_texts_are_told_apart_on_held_out_rows(spark):
    # Invented labels: texts with the words "grumf" or "snarl" are toxic, shouted ones are poor.
    texts, labels = [], []
    for doc in range(400):
        words = prose(doc, 80).split()
        toxic, poor = doc % 5 == 0, doc % 3 == 0
        if toxic:
            words[10:12] = ["grumf", "snarl"]
        text = " ".join(words)
        texts.append((doc, "!! ".join(words).upper() if poor else text))
        labels.append((doc, int(not poor), int(toxic)))
    docs, marked = documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    known = marked.where("doc_id < 300")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, known).collect()}
    assert all(found[doc]["toxic"] == bool(toxic) for doc, _, toxic in labels[300:])
    kept = toxicity.drop_toxic(docs, known)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {d for d in range(400) if d % 5}
    model = quality.fit_quality(docs, known)
    scores = dict(docs.select("doc_id", quality.quality(model, F.col("text"))).collect())
    assert all((scores[doc] >= 0.7) == bool(good) for doc, good, _ in labels[300:])


def test_trees_learn_from_every_known_span(spark):
    rows = spark.range(45_000).selectExpr(
        "id as row", "named_struct('start', 0, 'kind', 2, 'stop', 16) as span", "if(id % 3 = 2, null, double(id % 3)) as strict", "array(double(id % 7)) as values"
    )
    known = pii.known_spans(rows.withColumn("features", array_to_vector("values"))).collect()
    assert len(known) == 14
    assert sum(r["fitted"] + r["held"] for r in known) == 30_000
    assert 5_500 < sum(r["held"] for r in known) < 6_500
