"""Licences of files, from their own notices or from the folder they lie in.

The notice of a file (its lines about licensing) is compared with known notices
as sparse TF-IDF vectors, and the whole of a licence file with full licence texts;
the most similar text names the licence if the cosine is high enough. An SPDX line
names it outright. A file without a notice takes the licence of the nearest licence
file in its own folder or one above it.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.session import stored

#: Licence identifiers with characteristic sentences of their notices.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0"),
)
#: What a line about licensing says, lower-cased.
NOTICE = r"licen[sc]e|copyright|permission is hereby|redistribution and use|spdx|free software|\bcc[ -](by|0)"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([.-][^/]*)?$"
MIN_SIMILARITY = 0.6
#: A licence expression after its SPDX tag.
SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)"
#: Licences whose texts hardly differ from a known one: that one, what their title says, and their identifier.
TITLES = (
    ("GPL-3.0", r"gnu affero general public license", "AGPL-3.0"),
    ("CC-BY-SA-4.0", r"attribution-noncommercial-sharealike", "CC-BY-NC-SA-4.0"),
    ("CC-BY-SA-4.0", r"attribution-noncommercial-noderiv", "CC-BY-NC-ND-4.0"),
    ("CC-BY-SA-4.0", r"attribution-noncommercial", "CC-BY-NC-4.0"),
    ("CC-BY-SA-4.0", r"attribution-noderiv", "CC-BY-ND-4.0"),
    ("CC-BY-SA-4.0", r"attribution 4\.0", "CC-BY-4.0"),
)
TITLE_CHARACTERS = 300


def full_texts() -> list[tuple[str, str]]:
    """Licence identifiers with their full texts."""
    folder = package_files("boardlens.llm") / "license_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def titled(license: Column, text: Column) -> Column:
    """The licence of a text like that of ``license``, by the title it begins with."""
    title = F.lower(F.substring(text, 1, TITLE_CHARACTERS))
    named = [F.when((license == like) & title.rlike(words), other) for like, words, other in TITLES]
    return F.coalesce(*named, license)


def terms(text: Column) -> Column:
    """Words and version numbers of a text, lower-cased, with the pairs of neighbouring ones."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), 0)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda pair: pair.contains(" ")))


def notice(text: Column) -> Column:
    """The lines of a text that speak of licensing, joined; empty if there are none."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), r"\n"), lambda line: F.lower(line).rlike(NOTICE))
    return F.array_join(lines, " ")


def most_similar() -> Column:
    """Aggregate: the (license, similarity) of the greatest similarity, ties to the first identifier."""
    return F.min_by(F.struct("license", "similarity"), F.struct(-F.round("similarity", 9), "license"))


def text_key(text: Column) -> Column:
    """A digest that stands for a text in joins."""
    return F.unhex(F.md5(text))


def join_key(text: Column) -> Column:
    """The :func:`text_key` of a text; a shorter key of its own for each row without one, so that these don't meet in one task."""
    own = F.unhex(F.hex(F.monotonically_increasing_id()))
    return F.when(F.coalesce(text, F.lit("")) != "", text_key(text)).otherwise(own)


def match_texts(texts: DataFrame, text_col: str, templates=TEMPLATES, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Distinct texts to (key, license, similarity), the most similar licence of each by its :func:`text_key`.

    Ties go to the first identifier; texts similar to nothing are left out.
    Terms no template knows count as the rarest.
    """
    spark: SparkSession = texts.sparkSession
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, text string")
    known = known.select("template", "license", F.explode(terms(F.col("text"))).alias("term"))
    known = known.groupBy("template", "license", "term").agg(F.count(F.lit(1)).alias("tf"))
    rarest = F.lit(float(len(templates)))
    idf = known.groupBy("term").agg((F.log(rarest / F.count(F.lit(1))) + 1).alias("idf"))
    known = known.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = known.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_norm"))
    vectors = known.join(norms, "template").select("template", "license", "term", (F.col("weight") / F.col("template_norm")).alias("part"))

    # Texts are dealt by key once; their terms stay with them, as the templates' terms come to every task.
    own = texts.select(text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text")).dropDuplicates(["key"])
    own = own.select("key", F.explode(terms(F.col("text"))).alias("term")).groupBy("key", "term").agg(F.count(F.lit(1)).alias("tf"))
    own = own.join(F.broadcast(idf), "term", "left").withColumn("weight", F.col("tf") * F.coalesce("idf", F.log(rarest) + 1))
    norm = own.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = own.join(F.broadcast(vectors), "term").groupBy("key", "template", "license").agg(F.sum(F.col("weight") * F.col("part")).alias("dot"))
    scored = dots.join(norm, "key").select("key", "license", (F.col("dot") / F.col("norm")).alias("similarity"))
    return scored.where(F.col("similarity") >= min_similarity).groupBy("key").agg(most_similar().alias("best")).select("key", "best.*")


def folders_above(path: Column) -> Column:
    """The folders a path lies in, the nearest first, the root ("") last."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.size(parts) - 1, F.lit(0), F.lit(-1)), lambda n: F.array_join(F.slice(parts, 1, n), "/")
    )


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per input row: doc_id, path, license, similarity, found_in.

    ``found_in`` is the file itself or the folder whose licence file applies (""
    for the root); license is NULL where neither is found. Files without path
    only have their own notice. Of several licence files in a folder the one
    with the most similar notice counts, then the first by identifier.
    """
    text = F.col(text_col)
    declared = F.regexp_extract(text, SPDX, 1)
    noticed = stored(
        files.select(
            F.col(id_col).alias("doc_id"),
            F.col(path_col).alias("path"),
            notice(text).alias("notice"),
            F.when(declared != "", declared).alias("declared"),
            F.when(F.col(path_col).rlike(LICENCE_FILE), text).alias("whole"),
        ),
        "notices",
    )
    by_notice = match_texts(noticed.where("notice <> ''"), "notice").select("key", F.struct("license", "similarity").alias("noted"))
    by_text = match_texts(noticed.where("whole IS NOT NULL"), "whole", full_texts())
    by_text = by_text.select(F.col("key").alias("whole_key"), F.struct("license", "similarity").alias("full"))
    full = F.when(F.col("full").isNotNull(), F.struct(titled(F.col("full.license"), F.col("whole")).alias("license"), "full.similarity"))
    spdx = F.when(F.col("declared").isNotNull(), F.struct(F.col("declared").alias("license"), F.lit(1.0).alias("similarity")))
    own = (
        noticed.withColumn("key", join_key(F.col("notice"))).withColumn("whole_key", join_key(F.col("whole")))
        .join(by_notice, "key", "left").join(by_text, "whole_key", "left")
        .select("doc_id", "path", F.coalesce(spdx, full, "noted").alias("own")).select("doc_id", "path", "own.*")
    )
    own = stored(own, "own-licences")
    folder = folders_above(F.col("path"))[0]
    granted = (
        own.where(F.col("license").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .groupBy(folder.alias("found_in")).agg(most_similar().alias("given"))
    )
    # Folders are far fewer than files: each is resolved once, by the deepest folder above it with a licence.
    folders = own.where("license IS NULL AND path IS NOT NULL").select(folder.alias("folder")).distinct()
    above = folders.select("folder", F.posexplode(folders_above(F.concat("folder", F.lit("/")))).alias("steps", "found_in"))
    nearest = above.join(granted, "found_in").groupBy("folder").agg(
        F.min_by(F.struct("found_in", "given"), "steps").alias("nearest")
    )
    nearest = nearest.select("folder", "nearest.found_in", "nearest.given.*")
    named = own.where("license IS NOT NULL").withColumn("found_in", F.col("path"))
    inherited = own.where("license IS NULL").select("doc_id", "path", folder.alias("folder")).join(nearest, "folder", "left")
    return named.select("doc_id", "path", "license", "similarity", "found_in").unionByName(inherited.drop("folder"))
