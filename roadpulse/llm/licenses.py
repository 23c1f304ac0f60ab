"""Find the licence of every file of a source tree.

Passages are compared with templates by the cosine of their term vectors
(TF-IDF). A template is laid over a text wherever its anchor word occurs, so
line breaks, comment marks and text around a notice do not matter. A file
without a licence of its own takes that of the nearest directory above it that
has a licence file. Everything runs as DataFrame operations; each distinct
passage is scored once.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored
from roadpulse.operators.joins import broadcast_if_small

_GNU_GRANT = ("is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {}")
# Licence by SPDX identifier, anchor word, and a passage of the licence's text or of the notices it asks for.
TEMPLATES = [
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "mit", "Licensed under the MIT License."),
    ("MIT", "hereby", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                      "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                      "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                      "sublicense, and/or sell copies of the Software"),
    ("ISC", "fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                   "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                             "except in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "apache", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "gnu", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "gnu", "Licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "gnu", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "gnu", "Licensed under the GNU Affero General Public License, version 3."),
    ("GPL-3.0", "gnu", "This program " + _GNU_GRANT.format("General Public License", 3)),
    ("GPL-2.0", "gnu", "This program " + _GNU_GRANT.format("General Public License", 2)),
    ("LGPL-3.0", "gnu", "This library " + _GNU_GRANT.format("Lesser General Public License", 3)),
    ("LGPL-2.1", "gnu", "This library " + _GNU_GRANT.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0", "gnu", "This program " + _GNU_GRANT.format("Affero General Public License", 3)),
    ("GPL-3.0", "gnu", "GNU General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation"),
    ("GPL-2.0", "gnu", "GNU General Public License Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation"),
    ("LGPL-3.0", "gnu", "GNU Lesser General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation"),
    ("LGPL-2.1", "gnu", "GNU Lesser General Public License Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software "
                        "Foundation"),
    ("GPL-1.0", "gnu", "GNU General Public License Version 1, February 1989 Copyright (C) 1989 Free Software Foundation"),
    ("LGPL-2.0", "gnu", "GNU Library General Public License Version 2, June 1991 Copyright (C) 1991 Free Software Foundation"),
    ("GFDL-1.2", "gnu", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "gnu", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("AGPL-3.0", "gnu", "GNU Affero General Public License Version 3, 19 November 2007 Copyright (C) 2007 Free Software "
                        "Foundation"),
    ("BSD-2-Clause", "redistribution", "Redistribution and use in source and binary forms, with or without modification, are "
                                       "permitted"),
    ("BSD-3-Clause", "endorse", "nor the names of its contributors may be used to endorse or promote products derived from "
                                "this software without specific prior written permission"),
    ("BSD-3-Clause", "bsd", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "mozilla", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "mozilla", "Mozilla Public License Version 1.1"),
    ("Artistic-1.0", "artistic", "The \"Artistic License\" Preamble The intent of this document is to state the conditions "
                                 "under which a Package may be copied"),
    ("CC0-1.0", "cc0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "cc0", "CC0 1.0 Universal"),
    ("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", "reserved", "All rights reserved."),
    ("Proprietary", "reserved", "All rights reserved. Unauthorized copying of this file is prohibited."),
]
for _kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    TEMPLATES.append((f"CC-{_kind}-4.0", "cc", f"Licensed under CC {_kind} 4.0."))
TEMPLATES += [(name, "spdx", f"SPDX-License-Identifier: {name}")
              for name in dict.fromkeys(t[0] for t in TEMPLATES) if name != "Proprietary"]
# Only texts with one of these words are searched for notices.
_HEADER = r"(?i)licen[cs]e|redistribution|hereby|public\W+domain|rights\W+reserved|spdx|cc0"
_LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying|notice)([.-][^/]*)?$"
LEAST_COSINE = 0.75


def _words(notice: str) -> list[str]:
    return re.findall(r"[^\W_]+", notice.lower())


def _terms(text):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def _passages(column: str):
    """Distinct (template, passage) of a text's terms: the words a template covers when laid on its anchor."""
    places: dict[str, list] = {}
    for i, (_, anchor, notice) in enumerate(TEMPLATES):
        words = _words(notice)
        places.setdefault(anchor, []).append(F.struct(
            F.lit(i).alias("template"), F.lit(words.index(anchor)).alias("before"), F.lit(len(words)).alias("length"),
            # Version numbers have to be there: they tell licences apart that differ in nothing else.
            F.array(*map(F.lit, sorted({w for w in words if w.isdigit()}))).cast("array<string>").alias("numbers")))
    by_anchor = F.create_map(*(x for anchor, found in places.items() for x in (F.lit(anchor), F.array(*found))))
    terms = F.col(column)
    hits = F.filter(F.transform(terms, lambda term, at: F.struct(term.alias("term"), at.alias("at"))),
                    lambda hit: hit["term"].isin(*places))

    def laid(hit):
        def cut(place):
            first = hit["at"] - place["before"]
            words = F.slice(terms, F.greatest(first, F.lit(0)) + 1, place["length"] + F.least(first, F.lit(0)))
            return F.struct(place["template"].alias("template"), words.alias("words"), place["numbers"].alias("numbers"))
        return F.transform(F.element_at(by_anchor, hit["term"]), cut)

    whole = F.filter(F.flatten(F.transform(hits, laid)), lambda p: F.size(F.array_except(p["numbers"], p["words"])) == 0)
    return F.array_distinct(F.transform(whole, lambda p: F.struct(
        p["template"].alias("template"), F.array_join(p["words"], " ").alias("passage"))))


def score_passages(passages: DataFrame) -> DataFrame:
    """key, licence, cosine and evidence of passages (key, template, passage) that are near enough to their template.

    Terms are weighted by how few templates hold them; terms of no template
    weigh most. The evidence grows with the length of the notice, so that a
    whole licence outweighs a short line beside it.
    """
    spark = passages.sparkSession
    counts = [Counter(_words(notice)) for _, _, notice in TEMPLATES]
    held = Counter(term for c in counts for term in c)
    n = len(TEMPLATES)
    rarity = {term: math.log((1 + n) / (1 + k)) + 1 for term, k in held.items()}
    weights = [{t: k * rarity[t] for t, k in c.items()} for c in counts]
    norms = [math.sqrt(sum(w * w for w in ws.values())) for ws in weights]
    rarities = spark.createDataFrame(list(rarity.items()), "term string, idf double")
    weighted = spark.createDataFrame([(i, t, w) for i, ws in enumerate(weights) for t, w in ws.items()],
                                     "template int, term string, weight double")
    templates = spark.createDataFrame([(i, t[0], norm) for i, (t, norm) in enumerate(zip(TEMPLATES, norms))],
                                      "template int, licence string, template_norm double")

    terms = passages.select("key", "template", F.explode(F.split("passage", " ")).alias("term")).groupBy(
        "key", "template", "term").count()
    own = F.col("count") * F.coalesce("idf", F.lit(math.log(1 + n) + 1))
    sums = terms.join(F.broadcast(rarities), "term", "left").join(F.broadcast(weighted), ["template", "term"], "left").groupBy(
        "key", "template").agg(F.sum(own * F.coalesce("weight", F.lit(0.0))).alias("dot"), F.sqrt(F.sum(own * own)).alias("norm"))
    scored = sums.join(F.broadcast(templates), "template").withColumn(
        "cosine", F.round(F.col("dot") / (F.col("norm") * F.col("template_norm")), 9))
    return scored.where(F.col("cosine") >= LEAST_COSINE).select(
        "key", "licence", "cosine", (F.col("cosine") * F.col("cosine") * F.col("template_norm")).alias("evidence"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """path, licence, cosine, found_in and inherited for every file (path, text), and its other columns.

    ``found_in`` is the file whose text names the licence. Files without one,
    and without one in a directory above, have null. A null text counts as
    empty, a null path inherits nothing; of several notices the one with most
    evidence counts, then the first by name. Rows that repeat a path are kept.
    """
    rows = files.select("path", F.struct(*(c for c in files.columns if c != "text")).alias("row"))
    named = files.where(F.col("text").rlike(_HEADER)).select("path", _terms(F.col("text")).alias("terms"))
    each = stored(named.select("path", F.explode(_passages("terms")).alias("found")).select(
        "path", "found.*", F.sha2(F.concat_ws(" ", "found.template", "found.passage"), 256).alias("key")), "licence-passages")
    distinct = each.groupBy("key", "template").agg(F.first("passage").alias("passage"))
    scores = broadcast_if_small(stored(score_passages(distinct), "licence-scores"))
    own = stored(each.select("path", "key").join(scores, "key").groupBy("path").agg(
        F.max_by(F.struct("licence", "cosine"), F.struct("evidence", "cosine", "licence")).alias("own")).select(
        "path", F.coalesce(F.col("path").rlike(_LICENCE_FILE), F.lit(False)).alias("licence_file"), "own.*"), "licence-own")

    folder = F.regexp_replace("path", "[^/]*$", "")
    held = own.where("licence_file").groupBy(folder.alias("above")).agg(
        F.max(F.struct("cosine", "path", "licence")).alias("held"))
    # Directories are resolved once each, then joined to their files.
    folders = rows.select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.when(i == 0, "").otherwise(
        F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))
    nearest = folders.select("folder", F.explode(above).alias("above")).join(held, "above").groupBy("folder").agg(
        F.max_by("held", F.length("above")).alias("held"))
    nearest = broadcast_if_small(stored(nearest, "licence-folders"))

    own = broadcast_if_small(own.select("path", "licence", "cosine"))
    files = rows.select("path", "row", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    has_own = F.col("licence").isNotNull()
    return files.select(
        "row.*", F.coalesce("licence", "held.licence").alias("licence"), F.coalesce("cosine", "held.cosine").alias("cosine"),
        F.when(has_own, F.col("path")).otherwise(F.col("held.path")).alias("found_in"),
        (~has_own & F.col("held").isNotNull()).alias("inherited"))
