"""Licence notices in files. The files are made up for the tests; titles and headers are the standard ones."""

import math
import random
import re
from collections import Counter

from statefold.llm import license_scan

GNU = """/* x.c - made up
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */ int x;"""


def test_standard_titles_and_headers(spark):
    expected = {
        "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n text": "LGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C)": "GPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n Copyright (C)": "GPL-2.0",
        "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007": "AGPL-3.0",
        "Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/": "Apache-2.0",
        GNU.format("", 3): "GPL-3.0",
        GNU.format("", 2): "GPL-2.0",
        GNU.format("Lesser ", 3): "LGPL-3.0",
        GNU.format("Affero ", 3): "AGPL-3.0",
        "// Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD-3-Clause",
        "x = 1  # a long line of other words before it: Licensed under the MIT License, and many words after it as well": "MIT",
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use': "Apache-2.0",
        "This general text on public software mentions a license of June 2007 and no more": None,
    }
    df = spark.createDataFrame([(str(i), text, "x") for i, text in enumerate(expected)], "path string, text string, by string")
    found = {r.path: r.license for r in license_scan.file_licenses(df).collect()}
    assert {text: found[str(i)] for i, text in enumerate(expected)} == expected
    assert license_scan.file_licenses(df.limit(0)).count() == 0


def plain_notice(text, notices):
    """The best (similarity, licence) over every place of every notice."""
    split = lambda line: re.sub(r"[^a-z0-9.]+|\.(?![a-z0-9])", " ", line.lower()).split()
    lines = [(name, split(line)) for name, of in notices.items() for line in of]
    having = Counter(t for _, terms in lines for t in set(terms))
    idf = lambda t: math.log(1 + len(lines) / having[t]) if t in having else math.log(1 + len(lines))
    norm = lambda counts: math.sqrt(sum((n * idf(t)) ** 2 for t, n in counts.items()))
    words, best = split(text), []
    for (name, terms), template in zip(lines, license_scan.notice_templates(notices)[0]):
        notice, anchors = Counter(terms), {(i, t) for t, i in template.anchors}
        for start in range(1 - len(terms), len(words)):
            passage = words[max(start, 0) : start + len(terms)]
            anchored = any(0 <= start + i < len(words) and words[start + i] == t for i, t in anchors)
            if anchored and len(set(passage) & set(terms)) >= 2 / 3 * len(set(terms)):
                held = Counter(passage)
                likeness = sum(n * notice[t] * idf(t) ** 2 for t, n in held.items()) / norm(held) / norm(notice)
                best.append((-round(likeness, 6), name))
    likeness, name = min(best, default=(0, None))
    return (name, -likeness) if -likeness >= license_scan.SIMILARITY else None


def test_similarity_equals_a_plain_search(spark):
    rng = random.Random(0)
    notices = {"A": ["alpha license version one of two", "the long alpha notice"], "B": ["beta license version one of two", "beta beta gamma"]}
    words = " ".join(line for of in notices.values() for line in of).split() + ["other", "words"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    texts += [" ".join(rng.sample(line.split(), len(line.split()) - 1)) for of in notices.values() for line in of for _ in range(20)]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, text string")
    got = {r.path: (r.license, round(r.similarity, 6)) for r in license_scan.license_notices(df, notices).collect()}
    want = {str(i): plain_notice(t, notices) for i, t in enumerate(texts)}
    assert got and got == {i: w for i, w in want.items() if w}
