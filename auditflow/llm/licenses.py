"""Licences of files, from their notices and from licence files in the folders above.

A notice is a line or a sentence that speaks of licensing, in a file's header or in a licence file. Each
different notice is compared once with every template, by the cosine of their TF-IDF weights, and takes the
licence of the closest one. A file without a notice of its own inherits from the licence file in the
nearest folder above it, found by joining each folder's path with those of its ancestors.

All steps are DataFrame operations in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _gnu(name: str, short: str, version: str, dated: str) -> tuple[str, ...]:
    """Ways to name one version of a GNU licence."""
    full = f"GNU {name} General Public License".replace("  ", " ")
    return (
        f"{short} {version}",
        f"{full} version {version}",
        f"{full} version {version}, {dated}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {full} as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    )


def _creative_commons(version: str) -> dict[str, tuple[str, ...]]:
    """The six Creative Commons licences of one version."""
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    kinds = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    names = {kind: " ".join(parts[part] for part in kind.split("-")) for kind in kinds}
    return {
        f"CC-{kind}-{version}": (f"CC {kind} {version}", f"Creative Commons {name} {version}", f"Creative Commons {name} {version} International License")
        for kind, name in names.items()
    }


# Notices as projects write them, by SPDX identifier: tags and titles, short notices, and sentences of the full text.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero", "AGPL", "3", "19 November 2007"),
    "Apache-2.0": (
        "Apache 2.0",
        "Apache License",
        "Apache License, Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License.",
    ),
    "BSD-2-Clause": ("BSD 2-Clause", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": (
        "BSD",
        "BSD 3-Clause",
        "New BSD License",
        "Modified or Revised BSD License",
        "BSD-style license that can be found in the LICENSE file",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "BSL-1.0": ("BSL 1.0", "Boost Software License, Version 1.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0 Universal Public Domain Dedication"),
    **_creative_commons("4.0"),
    **_creative_commons("3.0"),
    "EPL-1.0": ("EPL 1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("EPL 2.0", "Eclipse Public License 2.0"),
    # A notice that names no version allows any.
    "GPL-1.0-or-later": ("GPL", "GNU General Public License"),
    "GPL-2.0": _gnu("", "GPL", "2", "June 1991"),
    "GPL-3.0": _gnu("", "GPL", "3", "29 June 2007"),
    "ISC": ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "LGPL-2.0-or-later": ("LGPL", "GNU Lesser General Public License", "GNU Library General Public License"),
    "LGPL-2.1": _gnu("Lesser", "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser", "LGPL", "3", "29 June 2007"),
    "MIT": (
        "MIT",
        "MIT License, see the LICENSE file for details",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal "
        "in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    "MPL-1.1": ("MPL 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    "Unlicense": ("Unlicense", "This is free and unencumbered software released into the public domain."),
    "Zlib": ("Zlib", "zlib License"),
}
NOTICE = r"(?i)\b(?:(?:un|sub)?licen[cs]ed?|spdx|redistribution|permission (?:is hereby|to use)|[al]?gpl(?:v?[0-9.]+)?)\b"
# Sentences end at a full stop or at a line without letters and digits, such as the empty ones of a comment.
SENTENCE_END = r"(?<=[.!?;])\s+|\n[^\p{L}\p{N}\n]*(?=\n)"
LICENCE_FILE = r"(?i)^(?:licen[cs]e|copying)(?:[.-][a-z0-9.-]+)?$"
# Words that tell nothing about which licence is meant.
COMMON_WORDS = (
    "a an and any are as at be by can for free from in is it of on or that the these this to under with you your v version "
    "license licensed licence licenced licenses spdx identifier released distributed available software terms only later copyright c"
).split()
# Weight of numbers, and of words that no template holds, as a share of what their rarity gives.
MINOR = 0.5
# Cosine from which a notice counts as a template's.
LEAST_COSINE = 0.5


def terms(text: Column) -> Column:
    """Lower-case words and numbers that can tell licences apart, repeats included.

    "2.0" counts as "2", "GPLv3" as "GPL 3", and "non-commercial" as one word.
    """
    plain = F.regexp_replace(F.lower(text), r"(?<![0-9.])([0-9]+)\.0(?![0-9.]*[0-9])", "$1")
    joined = F.regexp_replace(plain, r"\b(non|share|no)[ -](?=commercial|alike|deriv)", "$1")
    found = F.regexp_extract_all(joined, F.lit(r"[a-z]+?(?=v[0-9])|[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))
    return F.filter(found, lambda term: ~term.isin(COMMON_WORDS))


def matched_notices(notices: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """``notice``, ``license`` and ``cosine`` of each different notice that is close enough to a template.

    Terms weigh by how few licences have them in a template; terms of no template count as rare.
    Ties go to the first identifier in alphabetical order.
    """
    spark: SparkSession = notices.sparkSession
    rows = [(license, number, text) for license, texts in sorted(templates.items()) for number, text in enumerate(texts)]
    models = spark.createDataFrame(rows, "license string, number int, model string")
    model = ["license", "number"]
    counted = models.select(*model, F.explode(terms(F.col("model"))).alias("term")).groupBy(*model, "term").agg(F.count("*").alias("n"))
    rarest = F.lit(float(len(templates) + 1))
    share = F.when(F.col("term").rlike("^[0-9]"), MINOR).otherwise(1.0)
    held = counted.groupBy("term").agg(F.log(rarest / F.count_distinct("license")).alias("rarity")).select("term", (F.col("rarity") * share).alias("idf"))
    weights = counted.join(held, "term").select(*model, "term", (F.col("n") * F.col("idf")).alias("of_model"), "idf")
    by_term = weights.groupBy("term").agg(F.first("idf").alias("idf"), F.collect_list(F.struct(*model, "of_model")).alias("models"))
    lengths = weights.groupBy(*model).agg(F.sqrt(F.sum(F.col("of_model") ** 2)).alias("model_length"))

    words = notices.select("notice", F.explode(terms(F.col("notice"))).alias("term")).groupBy("notice", "term").agg(F.count("*").alias("n"))
    # One row per term of the templates, a fixed list of a few hundred.
    weighed = words.join(F.broadcast(by_term), "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", F.log(rarest) * MINOR))
    length = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = (
        weighed.select("notice", "weight", F.explode("models").alias("m"))
        .groupBy("notice", "m.license", "m.number")
        .agg(F.sum(F.col("weight") * F.col("m.of_model")).alias("product"))
    )
    # Rounded, so that sums in another order still tie.
    cosine = F.round(F.col("product") / (F.col("length") * F.col("model_length")), 9)
    best = Window.partitionBy("notice").orderBy(F.col("cosine").desc(), "license")
    return (
        products.join(F.broadcast(lengths), model)
        .join(length, "notice")
        .select("notice", "license", cosine.alias("cosine"))
        .where(F.col("cosine") >= least)
        .withColumn("place", F.row_number().over(best))
        .where("place = 1")
        .drop("place")
    )


def folder(path: Column) -> Column:
    """The folder of a path, empty at the top."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def ancestors(path: Column) -> Column:
    """The folder itself and all above it, the top last, each with its ``depth``."""
    parts = F.split(path, "/")
    above = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("folder"))
    )
    return F.concat(F.when(path == "", F.array().cast("array<struct<depth: int, folder: string>>")).otherwise(above), F.array(F.struct(F.lit(0).alias("depth"), F.lit("").alias("folder"))))


def file_licenses(files: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """``path``, ``license``, ``cosine``, ``source`` ('own', 'inherited' or null) and ``license_folder`` of each path.

    ``files`` has ``path`` and ``text``. Of several notices in a file the closest to a template decides, those that
    leave the version open last, and so it does among licence files of one folder. Files without text can still inherit. Rows
    without a path are left out, and rows that repeat a path count as one file.
    """
    paths = files.where("path is not null").select("path").distinct()
    # A line may stand alone among code, and a sentence may be wrapped over lines or be part of a long one.
    pieces = F.concat(F.split("text", "\n"), F.split("text", SENTENCE_END))
    lines = F.when(F.col("text").rlike(NOTICE), F.filter(pieces, lambda piece: piece.rlike(NOTICE)))
    notices = files.where("path is not null").select("path", F.explode(lines).alias("notice")).distinct()
    matched = matched_notices(notices.select("notice").distinct(), templates)
    best = F.max(F.struct((~F.col("license").endswith("-or-later")).alias("versioned"), "cosine", "license"))
    own = notices.join(matched, "notice").groupBy("path").agg(best.alias("own"))
    licensed = (
        own.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE))
        .groupBy(folder(F.col("path")).alias("license_folder"))
        .agg(F.max("own").alias("inherited"))
    )
    folders = paths.select(folder(F.col("path")).alias("folder")).distinct()
    nearest = (
        folders.select("folder", F.explode(ancestors(F.col("folder"))).alias("above"))
        .select("folder", "above.depth", F.col("above.folder").alias("license_folder"))
        .join(licensed, "license_folder")
        .groupBy("folder")
        .agg(F.max_by(F.struct("inherited", "license_folder"), "depth").alias("near"))
    )
    taken = F.coalesce("own", "near.inherited")
    return (
        paths.join(own, "path", "left")
        .withColumn("folder", folder(F.col("path")))
        .join(nearest, "folder", "left")
        .select(
            "path",
            taken["license"].alias("license"),
            taken["cosine"].alias("cosine"),
            F.when(F.col("own").isNotNull(), "own").when(F.col("near").isNotNull(), "inherited").alias("source"),
            F.when(F.col("own").isNull(), F.col("near.license_folder")).alias("license_folder"),
        )
    )
