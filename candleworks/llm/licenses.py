"""Finds the licence that covers each file of a source tree.

Whole licence files and the comments at the top of other files are compared
with full licence texts and their standard headers, by the cosine of TF-IDF
vectors.  Where these are not alike, single paragraphs and lines that speak of
rights are compared in the same way.  An SPDX tag is taken at its word.
A file without a statement of its own takes the licence of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.texts import join_spread, stored

LEAST_SIMILARITY = 0.75
#: Lines that may state a licence.
STATEMENT = (
    r"(?i)licen[sc]e|copyright|rights reserved|public domain|permission is hereby|spdx|redistribution and use"
)
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice|unlicense)([.-].*)?$"

TAG = r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)"
#: Lines of a comment, or empty ones; and a comment with an end, after a first line for the interpreter.
COMMENT_LINE = r"^\s*(#|//|/\*|\*|--|;|%|$)"
COMMENT = r"""(?s)\A(?:(?:#!|<\?)[^\n]*\n)?\s*(?:/\*|<!--|\"{3}|'{3})(.*?)(?:\*/|-->|\"{3}|'{3})"""
PARAGRAPH_END = r"\n[^A-Za-z0-9]*\n"

#: SPDX identifiers and the sentences by which works usually name the licence.
SENTENCES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC0-1.0", "The author has waived all copyright and related rights to this work"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Proprietary", "All rights reserved."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
#: The GNU licences, by the name and version that their common header gives.
GNU = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as"
    " published by the Free Software Foundation, either version {1} of the License, or (at your option) any later"
    " version.",
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
    " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."
    " You should have received a copy of the GNU {0} along with this program. If not, see"
    " <https://www.gnu.org/licenses/>.",
)
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
     " compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
     " compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
     " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed"
     ' on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License'
     " for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the"
     " MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *[(k, GNU_HEADER[0].format(*names)) for k, names in GNU.items()],
    *[(k, "".join(GNU_HEADER).format(*names)) for k, names in GNU.items()],
]


def templates() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of all sentences, standard headers and full licence texts."""
    folder = Path(__file__).with_name("license_texts")
    full = {file.stem: file.read_text(encoding="utf-8") for file in sorted(folder.glob("*.txt"))}
    # The Affero licence is the GPL under another name, but for one section.
    for plain, affero in (("General Public", "Affero General Public"), ("GENERAL PUBLIC", "AFFERO GENERAL PUBLIC")):
        full["AGPL-3.0"] = full.get("AGPL-3.0", full["GPL-3.0"]).replace(f"GNU {plain}", f"GNU {affero}")
    return [*SENTENCES, *HEADERS, *full.items()]


def _terms(text: Column) -> Column:
    words = F.split(F.lower(text), r"[^a-z0-9.-]+")
    return F.filter(F.transform(words, lambda w: F.btrim(w, F.lit(".-"))), lambda w: w != "")


def similar_templates(statements: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The most similar template of each distinct ``statement``: (key, license, similarity).

    ``key`` is the SHA-256 of the statement, which may be a long text.  Terms
    are weighed by how few of all statements and templates have them.
    Statements below ``least`` have no row; ties go to the first identifier.
    """
    spark = statements.sparkSession
    known = spark.range(1).select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("license"), F.lit(t).alias("statement")) for k, t in templates()])).alias("t")
    ).select("t.*")
    key = F.sha2("statement", 256).alias("key")
    texts = statements.select(F.lit(None).cast("string").alias("license"), key, "statement").dropDuplicates(["key"])
    counts = stored(
        texts.unionByName(known.select("license", key, "statement"))
        .select("license", "key", F.explode(_terms(F.col("statement"))).alias("term"))
        .groupBy("license", "key", "term").agg(F.count(F.lit(1)).alias("tf"))
    )
    all_ = counts.select("license", "key").distinct().count()
    rarity = counts.groupBy("term").agg((F.log(F.lit(1.0 + all_) / (1 + F.count(F.lit(1)))) + 1).alias("idf"))
    weighed = join_spread(counts, rarity, "term", "key").withColumn("w", F.col("tf") * F.col("idf"))
    norms = weighed.groupBy("license", "key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    of_templates = weighed.where("license IS NOT NULL").select(
        "license", F.col("key").alias("template"), "term", F.col("w").alias("tw")
    )
    dots = (
        weighed.where("license IS NULL").select("key", "term", "w").join(F.broadcast(of_templates), "term")
        .groupBy("key", "license", "template").agg(F.sum(F.col("w") * F.col("tw")).alias("dot"))
    )
    template_norms = norms.where("license IS NOT NULL").select(
        "license", F.col("key").alias("template"), F.col("norm").alias("template_norm")
    )
    cosine = F.round(F.col("dot") / F.col("norm") / F.col("template_norm"), 6)
    return (
        dots.join(norms.where("license IS NULL").drop("license"), "key")
        .join(F.broadcast(template_norms), ["license", "template"])
        .select("key", "license", cosine.alias("similarity"))
        .where(F.col("similarity") >= least)
        .groupBy("key")
        .agg(F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("best"))
        .select("key", F.col("best.license").alias("license"), (-F.col("best.s")).alias("similarity"))
    )


def file_licenses(files: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The licence of every file: (doc_id, path, license, similarity, origin, licensed_by).

    ``files`` has (doc_id, path, text).  ``origin`` is ``stated`` if the file
    has a statement of its own and ``inherited`` if ``licensed_by``, the
    nearest directory above or beside it with a licence file, gives it.  Files
    that nothing covers, null texts and null paths among them, have a null
    licence.  An SPDX tag counts before a whole text, that before a single
    paragraph or line, and reserved rights count last; among equals the most
    similar counts, for a file as for a directory.
    """
    read = files.select(F.col("doc_id").cast("long"), "path", F.col("text"))
    parts = F.split("path", "/")
    read = read.withColumn("_dir", F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/"))
    all_lines = F.split("text", r"\r?\n")
    lines = F.transform(F.filter(all_lines, lambda x: x.rlike(STATEMENT)), F.trim)
    code = F.array_position(F.transform(all_lines, lambda x: ~x.rlike(COMMENT_LINE)), True)
    top = F.array_join(F.slice(all_lines, F.lit(1), F.when(code > 0, code - 1).otherwise(F.size(all_lines)).cast("int")), "\n")
    comment = F.regexp_extract("text", COMMENT, 1)
    is_license = F.coalesce(F.element_at(parts, -1).rlike(LICENSE_FILE), F.lit(False))
    whole = F.when(is_license, F.col("text")).when(F.length(comment) > F.length(top), comment).otherwise(top)
    states = F.col("text").rlike(STATEMENT)
    speaking = lambda texts: F.filter(texts, lambda x: x.rlike(STATEMENT))
    stating = stored(
        read.withColumn("_whole", F.when(states, whole)).select(
            "doc_id", "path", "_dir",
            F.when(states, F.regexp_replace(F.regexp_extract("text", TAG, 1), r"(GPL-[0-9.]+)(-only|-or-later|\+)", "$1")).alias("_tag"),
            F.when(states, speaking(F.array("_whole"))).alias("_texts"),
            F.when(states, F.array_union(lines, speaking(F.split("_whole", PARAGRAPH_END)))).alias("_lines"),
        )
    )
    file = ["doc_id", "path", "_dir"]
    own = stating.select(*file, F.lit(1).alias("rank"), F.explode("_texts").alias("statement")).unionByName(
        stating.select(*file, F.lit(2).alias("rank"), F.explode("_lines").alias("statement"))
    )
    found = similar_templates(own, least)
    rank = F.when(F.col("license") == "Proprietary", 3).otherwise(F.col("rank")).alias("rank")
    keyed = own.select(*file, "rank", F.sha2("statement", 256).alias("key"))
    compared = join_spread(keyed, found, "key", "doc_id")
    tagged = stating.where("_tag <> ''").select(*file, F.lit(0).alias("rank"), F.col("_tag").alias("license"), F.lit(1.0).alias("similarity"))
    best = F.min(F.struct(rank, (-F.col("similarity")).alias("s"), "license")).alias("_own")
    stated = stored(compared.drop("key").unionByName(tagged).groupBy(*file).agg(best))
    covering = (
        stated.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE))
        .groupBy(F.col("_dir").alias("_above")).agg(F.min("_own").alias("_given"))
    )
    folder = F.split("_dir", "/")
    above = (
        stating.select("_dir").where("_dir IS NOT NULL").distinct()
        .select("_dir", F.explode(F.sequence(F.lit(0), F.size(folder))).alias("_depth"))
        .select("_dir", "_depth", F.array_join(F.slice(folder, F.lit(1), F.col("_depth")), "/").alias("_above"))
    )
    inherited = (
        join_spread(above, covering, "_above", "_dir").groupBy("_dir")
        .agg(F.max_by(F.struct("_above", "_given"), "_depth").alias("_near"))
    )
    stated = stated.select(F.col("doc_id").alias("_id"), F.col("path").alias("_path"), "_own")
    rows = stating.select("doc_id", "path", "_dir").join(
        stated, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("path").eqNullSafe(F.col("_path")), "left"
    )
    rows = join_spread(rows, inherited, "_dir", "doc_id", "left")
    chosen = F.coalesce("_own", "_near._given")
    return rows.select(
        "doc_id", "path", chosen["license"].alias("license"), (-chosen["s"]).alias("similarity"),
        F.when(F.col("_own").isNotNull(), "stated").when(F.col("_near").isNotNull(), "inherited").alias("origin"),
        F.when(F.col("_own").isNull(), F.col("_near._above")).alias("licensed_by"),
    )
