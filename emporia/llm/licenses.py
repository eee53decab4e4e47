"""Licences of files: notices in the files themselves, else those of the directories above.

Lines and paragraphs are compared with licence templates by the cosine of their
TF-IDF vectors.  Only terms that both sides share are multiplied, each text
where it is read, so no terms cross the network.  Only texts that hold at least
one of a template's heaviest terms are looked at: without them, the template's
remaining terms cannot reach the score asked for.  SPDX lines name their
licence and are read as they stand.
A file without a notice takes the licence of the nearest directory above it
that has a licence file.  Everything runs as built-in DataFrame operations.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import stored

MIN_SCORE = 0.7
MIN_SHARED_TERMS = 3
#: SPDX identifiers with notices and opening clauses as they stand in files.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                "later version"),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any "
                "later version"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                 "later version"),
    ("LGPL-2.1", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any "
                 "later version"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                 "later version"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
                "this software to the public domain worldwide. This software is distributed without any warranty"),
)
#: Words that any English text holds; a template's other terms are looked for first.
ORDINARY = frozenset("a all and any are as at be by can do for form from in is it of on or that the this to under use was with".split())
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX = _SPDX_TAG + r"\s*(\(*[\w.+\-]*\w\+?\)*(?:\s+(?:AND|OR|WITH)\s+\(*[\w.+\-]*\w\+?\)*)*)"
_LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.\-_].*)?$"


class TermWeights:
    """Template vectors of length one, and term weights by how few templates use a term."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        bags = [Counter(re.findall(r"[a-z0-9]+", text.lower())) for _, text in templates]
        used = Counter(term for bag in bags for term in bag)
        self.idf = {term: log((1 + len(bags)) / (1 + n)) + 1 for term, n in used.items()}
        self.unseen = log(1 + len(bags)) + 1
        self.vectors = []
        for bag in bags:
            length = sqrt(sum((n * self.idf[t]) ** 2 for t, n in bag.items()))
            self.vectors.append({t: n * self.idf[t] / length for t, n in bag.items()})

    def needed(self, min_score: float) -> list[str]:
        """Terms of which a text must hold one to reach ``min_score`` with any template."""
        out = set()
        for vector in self.vectors:
            left = 1.0
            for term, weight in sorted(vector.items(), key=lambda x: (x[0] in ORDINARY, -x[1], x[0])):
                if left < min_score ** 2:
                    break
                out.add(term)
                left -= weight ** 2
        return sorted(out)


def _terms(text: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _table(weights: dict[str, float]) -> Column:
    return F.map_from_arrays(F.array(*map(F.lit, weights)), F.array(*map(F.lit, weights.values())))


def _length(terms: Column, weights: TermWeights) -> Column:
    """The length of a text's TF-IDF vector; a term's n-th occurrence adds ``2 n - 1`` to the square of its count."""
    idf = _table(weights.idf)

    def add(seen: Column, term: Column) -> Column:
        n = F.when(term == seen["term"], seen["n"] + 1).otherwise(1)
        weight = F.coalesce(F.try_element_at(idf, term), F.lit(weights.unseen))
        return F.struct(term.alias("term"), n.alias("n"), (seen["squares"] + (2 * n - 1) * weight * weight).alias("squares"))

    start = F.struct(F.lit("").alias("term"), F.lit(0).alias("n"), F.lit(0.0).alias("squares"))
    return F.aggregate(F.array_sort(terms), start, add, lambda seen: F.sqrt(seen["squares"]))


def _declared(part: Column) -> Column:
    """The licence that an SPDX line names, or NULL; versions are named alike whether or not later ones may be chosen."""
    named = F.regexp_replace(F.regexp_extract(part, _SPDX, 1), r"(?:-only|-or-later|\+)(?![\w.\-])", "")
    return F.when(F.contains(part, F.lit(_SPDX_TAG)), F.nullif(named, F.lit("")))


def notices(files: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_score: float = MIN_SCORE) -> DataFrame:
    """``(path, license, score)`` for every path of ``files(path, text)`` with a notice; ties go to the first identifier."""
    weights = TermWeights(templates)
    needed = F.array(*map(F.lit, weights.needed(min_score)))
    # What each occurrence of a term adds to the product with each template; as large as the templates, whatever the corpus.
    vectors = F.array(*(F.struct(F.lit(name).alias("license"), _table({t: w * weights.idf[t] for t, w in vector.items()}).alias("gains"))
                        for (name, _), vector in zip(templates, weights.vectors)))
    # In comments, the lines between paragraphs hold comment signs.
    paragraphs = F.transform(F.split("text", r"\n[^\p{L}\p{N}\n]*\n"), lambda p: F.replace(p, F.lit("\n"), F.lit(" ")))
    parts = files.where("text is not null").select("path", F.explode(F.array_union(F.split("text", "\n"), paragraphs)).alias("part"))
    held = parts.select("path", _terms("part").alias("terms"), _declared(F.col("part")).alias("declared")).where(
        F.arrays_overlap("terms", needed) | F.col("declared").isNotNull())
    known = F.filter("terms", lambda t: F.array_contains(F.array(*map(F.lit, weights.idf)), t))
    measured = held.select("path", "declared", known.alias("known"), _length(F.col("terms"), weights).alias("length"))

    def compared(template: Column) -> Column:
        dot = F.aggregate("known", F.lit(0.0), lambda s, t: s + F.coalesce(F.try_element_at(template["gains"], t), F.lit(0.0)))
        shared = F.size(F.array_intersect("known", F.map_keys(template["gains"])))
        score = F.when(shared >= MIN_SHARED_TERMS, F.least(F.lit(1.0), F.round(dot / F.col("length"), 6)))
        return F.struct((-score).alias("low"), template["license"].alias("license"))

    declared = F.struct(F.when(F.col("declared").isNotNull(), F.lit(-1.0)).alias("low"), F.col("declared").alias("license"))
    scored = measured.select("path", F.explode(F.concat(F.transform(vectors, compared), F.array(declared))).alias("best"))
    return (scored.where(F.col("best.low") <= -min_score).groupBy("path").agg(F.min("best").alias("best"))
            .select("path", "best.license", (-F.col("best.low")).alias("score")))


def file_licenses(files: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_score: float = MIN_SCORE) -> DataFrame:
    """``(path, license, score, license_path)`` for every path of ``files(path, text)``.

    ``license_path`` is the file itself, or the licence file in the nearest
    directory above it; all three are NULL if there is neither.  Repeated
    paths count as one file, as do rows without a path, which inherit nothing.
    """
    own = stored(notices(files, templates, min_score), "notices")
    folder, name = F.regexp_extract("path", r"^(.*)/[^/]*$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    declared = own.where(name.rlike(_LICENSE_FILE)).groupBy(folder.alias("above")).agg(
        F.min(F.struct((-F.col("score")).alias("low"), "path", "license")).alias("file"))
    every = files.select("path", folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = every.where("path is not null").select("folder").distinct().select(
        "folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")).withColumn(
        "above", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
    nearest = stored(above.join(declared, "above").groupBy("folder").agg(F.max_by("file", "depth").alias("file")), "folders")
    placed = every.join(nearest, "folder", "left")
    found = placed.join(own, placed["path"].eqNullSafe(own["path"]), "left")
    has = own["license"].isNotNull()
    return found.select(placed["path"], F.coalesce(own["license"], "file.license").alias("license"),
                        F.when(has, own["score"]).otherwise(-F.col("file.low")).alias("score"),
                        F.when(has, placed["path"]).otherwise(F.col("file.path")).alias("license_path"))
