"""License scans: notices matched to templates, then inherited down the directories.

Lines, paragraphs and whole texts that speak of licensing are compared with
license templates by the cosine of their sparse TF-IDF vectors.  Each distinct
notice is scored once, however many files repeat it.  A file without a notice
of its own takes the license of the nearest directory above it that holds a
license file.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.session import Workspace

# One-line notices, as authors word them.
SHORT_NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

# The headings of license files.
TITLES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]

# The wording of the short licenses and of the standard headers.
BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ")
BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, "
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed.")
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction")
APACHE_HEADER = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
    "the License. You may obtain a copy of the License at")
WORDINGS = [
    ("MIT", MIT_GRANT),
    ("MIT", MIT_GRANT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
            "the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", BSD_TERMS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_TERMS + BSD_THIRD + BSD_DISCLAIMER),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", APACHE_HEADER + " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

# The GNU licenses: identifier, name, version, and what their headers call the work.
GNU = [
    ("GPL-2.0", "General", "2", "program"),
    ("GPL-3.0", "General", "3", "program"),
    ("LGPL-2.1", "Lesser General", "2.1", "library"),
    ("LGPL-3.0", "Lesser General", "3", "library"),
    ("AGPL-3.0", "Affero General", "3", "program"),
]


def _gnu_headers(license_id: str, name: str, version: str, work: str) -> list[tuple[str, str]]:
    """The standard header's first paragraph for one version or later ones, and the whole header."""
    terms = (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
             f"License as published by the Free Software Foundation, either version {version} of the License")
    later = terms + ", or (at your option) any later version."
    whole = (later + f" This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
             f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more "
             f"details. You should have received a copy of the GNU {name} Public License along with this {work}.")
    return [(license_id, text) for text in (terms, later, whole)]


def _spdx_lines(license_id: str) -> list[tuple[str, str]]:
    endings = ["", "-only", "-or-later"] if "GPL" in license_id else [""]
    return [(license_id, f"SPDX-License-Identifier: {license_id}{ending}") for ending in endings]


TEMPLATES = [*SHORT_NOTICES, *TITLES, *WORDINGS]
TEMPLATES += [header for gnu in GNU for header in _gnu_headers(*gnu)]
TEMPLATES += [line for license_id in sorted({i for i, _ in TEMPLATES}) for line in _spdx_lines(license_id)]
# A notice says at least one of these words; each template does.
SPEAKS = r"(?i)licen[cs]e|permission (is|to use)|redistribut|public domain"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
CERTAIN = 0.7  # the least cosine of a match


def _words(text: Column) -> Column:
    """Lower-case runs of letters, digits, and dots or dashes between them."""
    runs = F.transform(F.split(F.lower(text), "[^a-z0-9.-]+"), lambda w: F.regexp_replace(w, "^[.-]+|[.-]+$", ""))
    return F.filter(runs, lambda w: w != "")


def template_terms(spark: SparkSession) -> DataFrame:
    """(template, license, word, weight): unit TF-IDF vectors; idf holds each word's weight in a text."""
    rows = F.from_json(F.lit(json.dumps([{"license": i, "text": t} for i, t in TEMPLATES])), "array<struct<license:string,text:string>>")
    counts = (spark.range(1).select(F.posexplode(rows).alias("template", "t"))
              .select("template", "t.license", F.explode(_words(F.col("t.text"))).alias("word"))
              .groupBy("template", "license", "word").agg(F.count("*").alias("tf")))
    idf = counts.groupBy("word").agg(_idf(F.count("*")).alias("idf"))
    weighed = counts.join(idf, "word").withColumn("weight", F.col("tf") * F.col("idf"))
    norm = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighed.join(norm, "template").select("template", "license", "word", "idf", (F.col("weight") / F.col("norm")).alias("weight"))


def _idf(templates: Column) -> Column:
    return F.log((F.lit(1.0) + len(TEMPLATES)) / (templates + 1)) + 1


def match_notices(notices: DataFrame, workspace: Workspace) -> DataFrame:
    """(key, license, score) for each distinct text that matches a template; ties go to the first template.

    ``notices`` holds the texts and a key for each distinct one.  A word that
    no template has weighs as much as the rarest.
    """
    terms = workspace.save(template_terms(notices.sparkSession), "templates")
    idf = terms.select("word", "idf").distinct()
    counts = (notices.groupBy("key").agg(F.first("notice").alias("notice")).select("key", F.explode(_words(F.col("notice"))).alias("word"))
              .groupBy("key", "word").agg(F.count("*").alias("tf"))
              .join(F.broadcast(idf), "word", "left")
              .withColumn("w", F.col("tf") * F.coalesce("idf", _idf(F.lit(0)))))
    counts = workspace.save(counts.select("key", "word", "w"), "notice-words")
    norm = counts.groupBy("key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    shared = (counts.join(F.broadcast(terms), "word").groupBy("key", "template", "license")
              .agg(F.sum(F.col("w") * F.col("weight")).alias("product")))
    best = F.max_by(F.struct("license", "score"), F.struct("score", (-F.col("template")).alias("first")))
    return (shared.join(norm, "key").withColumn("score", F.col("product") / F.col("norm")).where(F.col("score") >= CERTAIN)
            .groupBy("key").agg(best.alias("best")).select("key", "best.*"))


def scan_licenses(files: DataFrame, workspace: Workspace) -> DataFrame:
    """(path, license, found, score, from_path) for each distinct path of ``files`` (path, text).

    ``found`` is 'notice' for a notice in the file, 'directory' for the license
    file of the nearest directory at or above the file's own, which
    ``from_path`` names, or null without any license.  Rows that share a path
    count as one file; rows without a path are left out, and null texts are
    empty.  If a file has several notices, the best match counts.
    """
    pieces = F.concat(F.split("text", r"\n"), F.split("text", r"\n\s*\n"), F.array("text"))
    named = files.where(F.col("path").isNotNull())
    units = workspace.save(
        named.where(F.col("text").rlike(SPEAKS)).select("path", F.explode(F.array_distinct(
            F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p.rlike(SPEAKS)))).alias("notice"))
        .withColumn("key", F.md5("notice")), "notices")
    matched = workspace.save(match_notices(units.select("key", "notice"), workspace), "matched")
    own = workspace.save(
        units.select("path", "key").join(matched, "key").groupBy("path")
        .agg(F.max(F.struct("score", "license")).alias("own")), "own")

    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    holders = (own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder(F.col("path")).alias("above"))
               .agg(F.max_by(F.struct("own.license", F.col("own.score").alias("score"), "path"), F.struct("own.score", "path")).alias("held")))
    paths = workspace.save(named.select("path").distinct().withColumn("folder", folder(F.col("path"))), "paths")
    parts = F.split("folder", "/")
    ancestors = (paths.select("folder").distinct()
                 .select("folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
                 .withColumn("above", F.array_join(F.slice(parts, 1, F.col("depth")), "/")))
    nearest = workspace.save(
        ancestors.join(holders, "above").groupBy("folder").agg(F.max_by("held", "depth").alias("held")), "inherited")
    found = F.when(F.col("own").isNotNull(), "notice").when(F.col("held").isNotNull(), "directory")
    return (paths.join(own, "path", "left").join(nearest, "folder", "left")
            .select("path", F.coalesce("own.license", "held.license").alias("license"), found.alias("found"),
                    F.coalesce("own.score", "held.score").alias("score"),
                    F.when(F.col("own").isNull(), F.col("held.path")).alias("from_path")))
