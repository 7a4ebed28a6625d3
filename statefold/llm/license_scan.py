"""Finding the licence of every file in a tree of files.

Licences are recognised by their titles, standard headers and other notices.
Passages of a file are compared with them as sparse vectors of their terms,
weighted by how few notices have them (TF-IDF, cosine). A file without a notice of its own takes the
licence of the licence file in the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold.operators.materialize import checkpointed

# Titles, standard source headers and other notices by SPDX identifier. Line breaks in them don't matter.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
NOTICES = {
    "AGPL-3.0": [
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        _GNU_HEADER.format(name="Affero General Public License", version=3),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license",
        "BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "GPL-2.0": [
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        _GNU_HEADER.format(name="General Public License", version=2),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _GNU_HEADER.format(name="General Public License", version=3),
    ],
    "LGPL-2.1": [
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        _GNU_HEADER.format(name="Lesser General Public License", version=2.1),
    ],
    "LGPL-3.0": [
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _GNU_HEADER.format(name="Lesser General Public License", version=3),
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "The MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
SIMILARITY = 0.8
LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying"
_SEPARATORS = r"[^a-z0-9.]+|\.(?![a-z0-9])"


class Template(NamedTuple):
    """A notice as a unit vector of its terms, and where it has its anchors."""

    license: str
    size: int
    weights: dict[str, float]
    # Terms, with their places, of which every similar passage has one.
    anchors: list[tuple[str, int]]


def notice_templates(notices: dict[str, list[str]]) -> tuple[list[Template], dict[str, float], float]:
    """All notices as vectors weighted by how few notices have a term (TF-IDF), these weights, and that of other terms."""
    lines = [(name, re.sub(_SEPARATORS, " ", line.lower()).split()) for name, of in notices.items() for line in of]
    having = Counter(term for _, terms in lines for term in set(terms))
    idf = {term: math.log(1 + len(lines) / n) for term, n in having.items()}
    templates: list[Template] = []
    telling: set[str] = set()
    for name, terms in lines:
        counts = Counter(terms)
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in counts.items()))
        weights = {t: n * idf[t] / norm for t, n in counts.items()}
        # A passage without any of these terms cannot reach the similarity with the remaining ones.
        # Any such set will do; one of long terms that other notices need as well meets the fewest texts.
        needed, rest = set(), 1.0
        for t, w in sorted(weights.items(), key=lambda v: (v[0] not in telling, len(v[0]) < 4, -round(v[1], 9), v[0])):
            if rest < SIMILARITY**2 - 1e-9:
                break
            needed.add(t)
            rest -= w * w
        telling |= needed
        templates.append(Template(name, len(terms), weights, [(t, i) for i, t in enumerate(terms) if t in needed]))
    return templates, idf, math.log(1 + len(lines))


def _any_of(terms: list[str]) -> str:
    """A pattern for any of the sorted ``terms`` as a word; grouped by first letter, as trying each term in turn is slow."""
    groups = [(first, "|".join(re.escape(t[1:]) for t in of)) for first, of in groupby(terms, lambda t: t[0])]
    letters = "".join(first for first, _ in groups)
    return rf"\b(?=[{letters}])(?:" + "|".join(f"{first}(?:{rest})" for first, rest in groups) + r")\b"


def license_notices(files: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Columns ``path``, ``license``, ``similarity``: the best notice of each file that has one.

    A notice may stand anywhere in the text, across lines and within them. It is
    compared with every passage of its own length in which one of its anchors
    stands in its place. It must hold two thirds of the notice's different terms,
    and may lack what lies beyond an end of the text.
    Of equally similar notices the licence that comes first in alphabetical order wins.
    Each passage is compared within its text's row, so only results are shuffled.
    """
    templates, idf, other = notice_templates(notices)
    anchors = files.sparkSession.createDataFrame(
        [(term, at, *t[:3]) for t in templates for term, at in t.anchors],
        "term string, offset int, license string, size int, weights map<string, double>",
    )
    idf_of = F.create_map(*[F.lit(x) for pair in idf.items() for x in pair])
    telling = sorted({term for t in templates for term, _ in t.anchors})
    longest = max(t.size for t in templates)
    lower = F.lower("text")
    terms = F.array_remove(F.split(F.regexp_replace(lower, _SEPARATORS, " "), " "), "")
    texts = files.where(lower.rlike(_any_of(telling))).select("path", terms.alias("terms"))
    # Each anchor leaves its text with the terms around it only.
    places = F.filter(F.transform("terms", lambda term, i: F.when(term.isin(telling), i)), lambda i: i.isNotNull())

    def around(at: Column) -> Column:
        first = F.greatest(at - longest, F.lit(0))
        return F.struct(F.get("terms", at).alias("term"), (at - first).alias("at"), F.slice("terms", first + 1, F.lit(2 * longest)).alias("near"))

    # An outer explode keeps Spark from computing the places once more, only to skip texts without any.
    found = texts.select("path", F.explode_outer(F.transform(places, around)).alias("found")).select("path", "found.*")
    placed = found.join(F.broadcast(anchors), "term")
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    passage = F.slice("near", start + 1, F.col("at") - F.col("offset") + F.col("size") - start)

    def weight(term: Column) -> Column:
        return F.coalesce(F.try_element_at(idf_of, term), F.lit(other))

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)

    compared = placed.select("path", "license", "weights", passage.alias("passage")).where(
        F.size(F.array_intersect("passage", F.map_keys("weights"))) * 3 >= F.size("weights") * 2
    )
    product = total(F.transform("passage", lambda t: F.coalesce(F.try_element_at("weights", t), F.lit(0.0)) * weight(t)))
    square = total(F.transform("passage", lambda t: weight(t) * weight(t) * F.size(F.filter("passage", lambda u: u == t))))
    similar = compared.select("path", "license", F.round(product / F.sqrt(square), 9).alias("similarity")).where(
        F.col("similarity") >= SIMILARITY
    )
    best = F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("best")
    return similar.groupBy("path").agg(best).select("path", "best.license", (-F.col("best.s")).alias("similarity"))


def file_licenses(files: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """``files`` without ``text``, with ``license``, ``similarity``, ``found_in`` and ``licensed_by``.

    ``files`` needs ``path`` (parts joined by slashes) and ``text``. ``found_in``
    is 'notice' if the file has a notice of its own and 'directory' if the
    licence file ``licensed_by`` in the nearest directory above gives the
    licence; of several licence files in a directory the first by path counts.
    All four are null where no licence is found, and for files with a null path.
    Null and empty texts have no notice. Columns that have the new names are
    replaced; rows that repeat a path share what is found in any of them.
    """
    files = files.drop("license", "similarity", "found_in", "licensed_by")
    own = checkpointed(license_notices(files.select("path", "text").where("path IS NOT NULL"), notices))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    name = F.element_at(F.split("path", "/"), -1)
    license_files = (
        own.where(name.rlike(LICENSE_FILE))
        .groupBy(folder.alias("above"))
        .agg(F.min(F.struct("path", "license")).alias("_by"))
    )
    # Each directory looks through itself and all directories above it, the top one ('') included.
    above = F.expr("transform(sequence(0, size(parts)), n -> array_join(slice(parts, 1, n), '/'))")
    folders = files.where("path IS NOT NULL").select(folder.alias("folder")).distinct()
    inherited = (
        folders.select("folder", F.when(F.col("folder") == "", F.array().cast("array<string>")).otherwise(F.split("folder", "/")).alias("parts"))
        .select("folder", F.explode(above).alias("above"))
        .join(license_files, "above")
        .groupBy("folder")
        .agg(F.max_by("_by", F.length("above")).alias("_by"))
    )
    named = own.select("path", F.col("license").alias("_own"), "similarity")
    result = (
        files.drop("text")
        .withColumn("folder_", folder)
        .join(named, "path", "left")
        .join(inherited.withColumnRenamed("folder", "folder_"), "folder_", "left")
    )
    found_in = F.when(F.col("_own").isNotNull(), "notice").when(F.col("_by").isNotNull(), "directory")
    return result.select(
        *[F.col(f"`{c}`") for c in files.columns if c != "text"],
        F.coalesce("_own", "_by.license").alias("license"),
        "similarity",
        found_in.alias("found_in"),
        F.when(F.col("_own").isNull(), F.col("_by.path")).alias("licensed_by"),
    )
