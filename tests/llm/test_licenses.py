import random
import re

from demandgrid.llm.licenses import LOWER, NOTICES, PHRASES, SHARE, UPPER, scan_licenses


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER)))
    found = [(t.label, i) for t in PHRASES for i in range(len(words)) if words[i : i + len(t.words)] == t.words]
    return len(words), sorted(found)


def test_phrases_are_found_wherever_they_stand(spark):
    rng = random.Random(12)
    texts = [None, "", "...", "CC-BY-NC", "(Under the MIT License)", "cc by nc cc by nc", "under the\x00mit\nlicense!", "é" * 9, "under the MİT license"]
    pieces = ["under", "The", "mit", "License", "apache", "version", "2", "cc", "BY", "nc", "x", "é", "2.0", "under the mit license", "apache license, version 2"]
    texts += ["".join(rng.choice(pieces) + rng.choice([" ", "-", "\n", ""]) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts.append("word " * 40_000 + "cc by nc " * 2000)
    rows = [(i, t, "old", None) for i, t in enumerate(texts)] + [(None, "cc by nc", None, None)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, labels string, n int").repartition(3)
    found = scan_licenses(frame).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row["doc_id"]] if row["doc_id"] is not None else "cc by nc"
        assert (row["n_words"], sorted((p["label"], p["start"]) for p in row["places"])) == brute_force(text), repr(text)[:200]
        assert row["phrase_labels"] == sorted({p["label"] for p in row["places"]})
    assert scan_licenses(frame.limit(0)).count() == 0


def test_notices_may_miss_some_words(spark):
    texts = [
        "x Permission is hereby granted, free of charge, to any individual obtaining a copy of the software",
        "permission is granted free of charge to any person obtaining a copy of this software",
        "the mozilla public license",
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == [["mit"], [], []]
    assert 0.7 <= found[0]["score"] < 1 and found[1]["score"] == 0


def test_one_line_notices(spark):
    lines = {
        "This work is licensed under the GNU General Public License, version 3.": ["gpl"],
        "Distributed under the terms of the GNU General Public License.": ["gpl"],
        "See the GNU General Public License, version 2": ["gpl"],
        "Released under the GNU GPL.": ["gpl"],
        "Under the BSD license": ["bsd"],
        "Mozilla Public License, version 2.0": ["mpl-2"],
        "Released under the Unlicense": ["unlicense"],
        "Licensed under CC BY 4.0.": ["cc-by"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "All rights reserved.": ["all-rights-reserved"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2"],
        "# SPDX-License-Identifier: LGPL-2.1-only": ["lgpl"],
        "The MIT License (MIT)": ["mit"],
        "BSD 3-Clause License": ["bsd"],
        "GNU Affero General Public License": ["agpl"],
        "GNU Lesser General Public License": ["lgpl"],
        "All rights are reserved for members of the general public": [],
    }
    rows = [(i, f"Some text.\n{line}\nMore text.") for i, line in enumerate(lines)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == list(lines.values())
    assert [r["score"] for r in found] == [float(bool(x)) for x in lines.values()]
    assert [r["phrase_labels"] for r in found] == [x if x == ["cc-by-nc"] else [] for x in lines.values()]


def test_same_labels_as_comparing_every_template_everywhere(spark):
    """Made-up texts: pieces of all notices with words changed, left out or moved."""
    rng = random.Random(13)
    templates = (*PHRASES, *NOTICES)

    def holds(words, template):
        first, last = template.key_places
        for start in range(-len(template.words), len(words)):
            fits = [0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(template.words)]
            if all(fits[first:last]) and sum(fits) >= (1 if template in PHRASES else SHARE) * len(fits):
                return True
        return False

    texts, expected = [], []
    for _ in range(400):
        words = []
        for template in rng.choices(templates, k=rng.randrange(4)):
            piece = [rng.choice([w] * 12 + ["other", "license"]) for w in template.words[rng.choice([0, 0, 0, 2]) :]]
            words += piece + ["x"] * rng.randrange(2)
        texts.append(" ".join(words))
        expected.append(sorted({t.label for t in templates if holds(words, t)}))
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == expected
    assert len({label for labels in expected for label in labels}) > 8
