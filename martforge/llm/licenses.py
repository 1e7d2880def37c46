"""Licences of files, from statements in their text or from the folders above them.

Statements that mention a licence, and all paragraphs, file headers and whole
files, are compared with known licence texts by the cosine of their TF-IDF vectors.  Files without a licence of their own
take that of the nearest folder above them that holds a licence file: one that
is named so, or whose whole text is that of a licence.  All steps are joins and
aggregates over sparse (statement, term, weight) rows; equal statements are
compared once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.session import stored

# Short names of licences and the statements that declare them.
TEMPLATES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 Universal License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software under this license."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
]
GNU_NOTICE = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation; either version {1} of the License, or (at your option) any later version."
)
GNU_WARRANTY = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have "
    "received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
GNU = [
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
APACHE_WARRANTY = (
    " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
    "language governing permissions and limitations under the License."
)
# Standard headers; those of the short licences are their full texts.
HEADERS = [(short, text.format(name, version)) for short, name, version in GNU for text in (GNU_NOTICE, GNU_NOTICE + GNU_WARRANTY)] + [
    ("Apache-2.0", APACHE_NOTICE), ("Apache-2.0", APACHE_NOTICE + APACHE_WARRANTY),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
# One of these words is in every template of a single statement; only texts with one are compared with those.
MENTIONS = "licen[cs]|public domain"
STATEMENT_END = r"\n|(?<=[.!?;])\s+(?=[A-Z])"
# Lines without a letter or digit, comment signs or not, part paragraphs.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
# Least cosine of a statement with a template, and of a whole file with a full licence text to count as a licence file.
SIMILAR, SAME_TEXT = 0.6, 0.9
# How a file begins that states its licence in a comment and is no licence text itself.
COMMENT = r'^\s*+(?:#|//|/\*|--|;|%|<!--|""")'
# The comment at the top of a file.
HEADER = (
    r'^\s*+(?:#![^\n]*+\s++)?(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|"""[\s\S]*?"""'
    r"|(?:[ \t]*+(?:#|//|--|;|%)[^\n]*+(?:\n|$))++)"
)


def full_texts() -> list[tuple[str, str]]:
    """Short names and full texts of licences."""
    folder = resources.files("martforge.llm") / "license_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def terms(text: str | Column) -> Column:
    """The lower-case words and numbers of a text."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


class Templates:
    """Unit vectors of the known licence texts, and the rarity of their terms among them."""

    def __init__(self):
        kinds = {"statement": TEMPLATES, "header": HEADERS, "full": full_texts()}
        every = [(name, kind, text) for kind, texts in kinds.items() for name, text in texts]
        self.known = [(i, name, kind) for i, (name, kind, _) in enumerate(every)]
        counts = [Counter(re.findall("[a-z0-9]+", text.lower())) for *_, text in every]
        frequencies = Counter(t for c in counts for t in c)
        # Terms that no template holds are the rarest.
        self.rarest = math.log(1 + len(counts)) + 1
        self.rarity = {t: self.rarest - math.log(1 + n) for t, n in frequencies.items()}
        self.weights = []
        for i, c in enumerate(counts):
            raw = {t: (1 + math.log(n)) * self.rarity[t] for t, n in c.items()}
            norm = math.sqrt(sum(w * w for w in raw.values()))
            self.weights += [(i, t, w / norm) for t, w in raw.items()]

    def may_match(self, text: str | Column) -> Column:
        """False only for texts whose cosine with every template is below ``SIMILAR``.

        The known terms of a similar text hold at least SIMILAR**2 of its squared
        norm.  A term that occurs n times adds at most 1.48 n to theirs and at
        least 1 to that of the others, in units of the rarest term's weight.
        """
        def likely(held: Column) -> Column:
            known = F.size(F.filter(held, lambda t: t.isin(list(self.rarity))))
            others = F.size(F.array_distinct(F.filter(held, lambda t: ~t.isin(list(self.rarity)))))
            return (known > 0) & (1.48 * (1 - SIMILAR**2) * known >= SIMILAR**2 * others)

        # Within a lambda function, the terms are split off once.
        return F.exists(F.array(terms(text)), likely)


def passages(text: str, templates: Templates) -> Column:
    """The parts of a text that may declare a licence: (statement, whole), the latter for a whole text without comment signs.

    They are statements that mention one, and of paragraphs, all likely
    paragraphs together, the header and the whole text those that may match.
    """
    def part(whole: bool):
        return lambda s: F.struct(F.trim(s).alias("statement"), (~s.rlike(COMMENT) if whole else F.lit(False)).alias("whole"))

    mentioned = F.filter(F.split(text, STATEMENT_END), lambda s: F.lower(s).rlike(MENTIONS))
    likely = F.filter(F.split(text, PARAGRAPH_END), templates.may_match)
    joined = F.transform(F.array(likely), lambda found: F.concat(found, F.array(F.array_join(found, "\n\n"))))[0]
    larger = F.filter(F.array(F.regexp_extract(text, HEADER, 0)), templates.may_match)
    return F.concat(
        F.transform(F.array_distinct(F.concat(mentioned, joined, larger)), part(False)),
        F.transform(F.filter(F.array(text), templates.may_match), part(True)),
    )


def match_statements(statements: DataFrame, templates: Templates) -> DataFrame:
    """The most similar licence of each distinct ``statement``, by its hash ``sid``: license, similarity, full_text.

    ``full_text`` is the similarity with the nearest full licence text.  Texts
    that do not mention a licence are compared with headers and full texts only.
    """
    spark = statements.sparkSession
    distinct = statements.select("sid", "mentions", "statement").dropDuplicates(["sid"])
    counts = distinct.select("sid", "mentions", F.explode(terms("statement")).alias("term")).groupBy("sid", "mentions", "term").count()
    # Some thousand rows, one for each word of the templates; the templates are a few dozen.
    rarity = F.broadcast(spark.createDataFrame(list(templates.rarity.items()), "term string, rarity double"))
    known = F.broadcast(spark.createDataFrame(templates.weights, "tid int, term string, known_weight double"))
    names = F.broadcast(spark.createDataFrame(templates.known, "tid int, license string, kind string"))
    weight = (1 + F.log("count")) * F.coalesce("rarity", F.lit(templates.rarest))
    weighed = counts.join(rarity, "term", "left").withColumn("weight", weight)
    # One row a statement: its norm over all terms, and those terms that templates hold, so no more than they have.
    vectors = weighed.groupBy("sid", "mentions").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
        F.collect_list(F.when(F.col("rarity").isNotNull(), F.struct("term", "weight"))).alias("held"),
    )
    dots = vectors.select("sid", "mentions", "norm", F.inline("held")).join(known, "term").groupBy("sid", "mentions", "tid").agg(
        F.sum(F.col("weight") * F.col("known_weight")).alias("dot"), F.max("norm").alias("norm")
    )
    similar = dots.withColumn("similarity", F.least(F.lit(1.0), F.round(F.col("dot") / F.col("norm"), 9)))
    matching = similar.where(F.col("similarity") >= SIMILAR).join(names, "tid").where("mentions or kind <> 'statement'")
    return matching.groupBy("sid").agg(
        F.max_by("license", F.struct("similarity", -F.col("tid"))).alias("license"), F.max("similarity").alias("similarity"),
        F.max(F.when(F.col("kind") == "full", F.col("similarity"))).alias("full_text"),
    )


def folder(path: str | Column) -> Column:
    """The folder of a path, ending in a slash; empty for a file at the top."""
    return F.regexp_extract(path, "^(.*/)?", 0)


def folders_above(place: str) -> Column:
    """A folder and all folders that hold it, down to the empty name of the top."""
    names = F.split(place, "(?<=/)")
    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), ""))
    )


def find_licenses(files: DataFrame) -> DataFrame:
    """``path``, ``license``, ``similarity`` and ``found_in`` for each distinct path in ``files``.

    ``files`` has ``path`` and ``text``.  ``found_in`` is the file itself or the
    folder whose licence file decides.  Of several licences in one file or
    folder the most similar one counts, then the first by name.  Without any,
    all three are null.  Missing texts count as empty; rows without a path
    are left out; rows that share a path count as one file.
    """
    files = files.where(F.col("path").isNotNull()).select("path", "text")
    templates = Templates()
    statements = stored(
        files.select("path", F.explode(passages("text", templates)).alias("s")).select(
            "path", "s.*", F.xxhash64("s.statement").alias("sid"), F.lower("s.statement").rlike(MENTIONS).alias("mentions")
        ),
        "license-statements",
    )
    declared = statements.select("path", "whole", "sid").join(match_statements(statements, templates), "sid")
    choice = F.struct("similarity", "license")
    own = stored(
        declared.groupBy("path").agg(
            F.max_by("license", choice).alias("license"), F.max("similarity").alias("similarity"),
            F.max(F.when(F.col("whole"), F.col("full_text"))).alias("full_text"),
        ),
        "declared-licenses",
    )
    license_files = own.where(F.col("path").rlike(LICENSE_FILE) | (F.col("full_text") >= SAME_TEXT))
    folders = license_files.groupBy(folder("path").alias("folder")).agg(
        F.max_by("license", choice).alias("license"), F.max("similarity").alias("similarity")
    )
    paths = files.select("path").distinct()
    # Folders are few beside files: each looks up the folders above it once, for all its files.
    places = paths.select(folder("path").alias("place")).distinct()
    inherited = places.select("place", F.explode(folders_above("place")).alias("folder")).join(folders, "folder").groupBy(
        "place"
    ).agg(F.max_by(F.struct("license", "similarity", "folder"), F.length("folder")).alias("nearest"))
    return (
        paths.join(own.select("path", F.struct("license", "similarity", F.col("path").alias("found_in")).alias("own")), "path", "left")
        .withColumn("place", folder("path")).join(inherited, "place", "left")
        .select(
            "path", F.coalesce("own.license", "nearest.license").alias("license"),
            F.coalesce("own.similarity", "nearest.similarity").alias("similarity"),
            F.coalesce("own.found_in", "nearest.folder").alias("found_in"),
        )
    )
