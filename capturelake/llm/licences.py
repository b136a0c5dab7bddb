"""Licences of source files: from their own notices, else from the nearest licence file above them.

SPDX identifiers are taken as they are.  Lines that speak of a licence, with the lines around them, and
whole licence files are compared with the usual forms of the licences they name, by the cosine of their
TF-IDF vectors.  Only words of such passages are ever joined, so the work follows the
number of notices and not the size of the texts.  A file without a notice of its own takes the
licence of the closest directory above it that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capturelake.llm.stored import stored

def _gnu(name: str, short: str, version: str) -> str:
    """A sign of one version of a GNU licence, named before or after its version."""
    return (rf"{name}general public licen[cs]e (?:[a-z]+ ){{0,10}}?(?:version |v )?{version}(?![.0-9])"
            rf"|\bversion {version} (?:[a-z]+ ){{0,4}}?{name}general public|\b{short}v? (?:version |v )?{version}(?![.0-9])")


_PLAIN = "(?<!lesser )(?<!library )(?<!affero )"
_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
               "the Free Software Foundation, either version {1} of the License, or (at your option) any later version")
_GNU_FORMS = ("Licensed under the GNU {0}, version {1}", "GNU {0} Version {1}", "it under the terms of the GNU {0} as published by the Free Software Foundation, either version {1} of the License", _GNU_HEADER)
_gnu_forms = lambda name, version: tuple(form.format(name, version) for form in _GNU_FORMS)
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution. {}This software is provided by the copyright holders "
        "and contributors as is and any express or implied warranties are disclaimed")
_NO_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission. ")
#: For each licence a sign, without which a passage can't declare it, and the usual forms of its notice.
#: Signs are searched in the lower-case words and numbers of a passage, with one space between them.
TEMPLATES = {
    "AGPL-3.0": (_gnu("affero ", "agpl", r"3(?:\.0)?"), *_gnu_forms("Affero General Public License", "3")),
    "Apache-2.0": (r"\bapache (?:software )?(?:licen[cs]e )?(?:version |v )?2(?:\.0)?(?![.0-9])", "Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    "BSD-2-Clause": (r"\bbsd 2 clause|\b(?:2|two) clause bsd|\bsimplified bsd|^(?!.*neither the name).*redistribution and use in source and binary forms.*this software is provided by",
                     "Licensed under the BSD 2-Clause License", _BSD.format("")),
    "BSD-3-Clause": (r"\bbsd 3 clause|\b(?:3|three) clause bsd|\b(?:new|modified|revised) bsd|redistribution and use in source and binary forms.*neither the name",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted under the BSD 3-Clause License",
                     "Licensed under the BSD 3-Clause License", _BSD.format(_NO_NAMES)),
    "CC-BY-4.0": (r"\bcc by 4\.0|\bcreative commons attribution 4\.0", "Licensed under Creative Commons Attribution CC BY 4.0", "Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-NC-4.0": (r"\bcc by nc 4\.0|\bcreative commons attribution non ?commercial 4\.0", "Licensed under Creative Commons Attribution NonCommercial CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    "GPL-2.0": (_gnu(_PLAIN, "gpl", r"2(?:\.0)?"), *_gnu_forms("General Public License", "2")),
    "GPL-3.0": (_gnu(_PLAIN, "gpl", r"3(?:\.0)?"), *_gnu_forms("General Public License", "3")),
    "ISC": (r"\bisc licen[cs]e|permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that",
            "Released under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
            "copyright notice and this permission notice appear in all copies. The software is provided as is and the author disclaims all warranties"),
    "LGPL-2.1": (_gnu("lesser ", "lgpl", r"2\.1"), *_gnu_forms("Lesser General Public License", "2.1")),
    "LGPL-3.0": (_gnu("lesser ", "lgpl", r"3(?:\.0)?"), *_gnu_forms("Lesser General Public License", "3")),
    "MIT": (r"\bmit licen[cs]e|\blicen[cs]ed? (?:under )?(?:the )?mit\b|permission is hereby granted free of charge to any person obtaining a copy of this software", "Released under the MIT License", "The MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "MPL-2.0": (r"\bmozilla public licen[cs]e (?:version |v )?2\.0|\bmpl (?:version |v )?2\.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
                "Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
}
#: A passage is a notice if it has one of these words.
NOTICE = r"(?i)\b(licen[cs]ed?|copyright|spdx|redistribution|permission)\b"
#: Lines that begin the text of a whole licence, which is read for ``LONG`` lines.
LONG_NOTICE, LONG = r"(?i)\b(redistribution and use|permission (is hereby|to use))\b", 30
#: An identifier, or several joined to an expression, names its licences by itself.
IDENTIFIER = r"SPDX-License-Identifier:[ \t]*(?!NONE|NOASSERTION)(\(*[A-Za-z0-9.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9.+-]+\)*)*)"
WORDS = "[a-z]+|[0-9]+([.][0-9]+)*"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
LEAST_SIMILARITY = 0.5


def _terms(rows: DataFrame, *key: str) -> DataFrame:
    """(key, term, tf) with the words of ``passage``."""
    return rows.select(*key, F.explode(_words(F.col("passage"))).alias("term")).groupBy(*key, "term").agg(F.count("*").alias("tf"))


def _words(passage: Column) -> Column:
    return F.regexp_extract_all(F.lower(passage), F.lit(WORDS), F.lit(0))


def _passages(lines: Column) -> Column:
    """Each notice line alone and with its neighbours, since notices are wrapped; a licence text at length."""
    def around(line: Column, i: Column) -> Column:
        part = lambda start, count: F.array_join(F.slice(lines, start, count), "\n")
        near = F.array(line, part(i + 1, F.lit(2)), part(F.greatest(i, F.lit(1)), F.lit(4)))
        near = F.when(line.rlike(LONG_NOTICE), F.concat(near, F.array(part(i + 1, F.lit(LONG))))).otherwise(near)
        return F.when(line.rlike(NOTICE), near).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.flatten(F.transform(lines, around)))


def notice_licences(files: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """(path, licence, similarity) for each file of ``files`` (path, text) with a notice that names and resembles some licence.

    ``templates`` has a sign and the forms of each licence.  An SPDX identifier comes before other notices.  Of several notices the closest decides, and of equally close templates the first by name.
    """
    spark = files.sparkSession
    marked = files.where(F.col("text").rlike(NOTICE)).withColumn("lines", F.split("text", "\n", -1))
    identifier = F.regexp_replace(F.regexp_extract("text", IDENTIFIER, 1), r"-only\b|-or-later\b|\+", "")
    passages = F.when(F.col("path").rlike(LICENCE_FILE), F.array_union(F.array("text"), _passages(F.col("lines")))).otherwise(_passages(F.col("lines")))
    named = F.array_compact(F.array(*[F.when(F.col("words").rlike(sign), F.lit(licence)) for licence, (sign, *_) in templates.items()]))
    notices = marked.select("path", identifier.alias("identifier"), passages.alias("passages"))
    notices = notices.select("path", "identifier", F.explode(F.when(F.col("identifier") != "", F.array(F.lit(""))).otherwise(F.col("passages"))).alias("passage"))
    notices = notices.withColumn("words", F.array_join(_words(F.col("passage")), " ")).withColumn("named", named)
    notices = stored(notices.where("identifier != '' or size(named) > 0").drop("words").withColumn("digest", F.xxhash64("passage")), "notices")
    forms = [(licence, i, form) for licence, (_, *texts) in templates.items() for i, form in enumerate(texts)]
    models = spark.createDataFrame(forms, "licence string, form int, passage string")
    known = notices.where("identifier = ''").dropDuplicates(["digest"])
    seen = _terms(known, "digest")
    wanted = _terms(models, "licence", "form")
    count = len(forms)
    rarity = wanted.groupBy("term").agg((F.log((1.0 + count) / (1 + F.count("*"))) + 1).alias("idf"))
    weight = lambda rows: rows.join(F.broadcast(rarity), "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(0.3)))
    norm = lambda rows, name, *key: rows.groupBy(*key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias(name))
    seen, wanted = weight(seen), weight(wanted)
    cosine = (seen.select("digest", "term", "w").join(F.broadcast(wanted.select("licence", "form", "term", F.col("w").alias("v"))), "term")
              .groupBy("digest", "licence", "form").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
              .join(norm(seen, "a", "digest"), "digest").join(F.broadcast(norm(wanted, "b", "licence", "form")), ["licence", "form"])
              .join(known.select("digest", F.explode("named").alias("licence")), ["digest", "licence"])
              .select("digest", "licence", (F.col("dot") / F.col("a") / F.col("b")).alias("similarity")))
    best = cosine.groupBy("digest").agg(F.min(F.struct((-F.round("similarity", 9)).alias("far"), "licence")).alias("best"))
    declared = notices.where("identifier != ''").select("path", F.struct(F.lit(-1.0).alias("far"), F.col("identifier").alias("licence")).alias("best"))
    found = notices.where("identifier = ''").join(best, "digest").select("path", "best").unionByName(declared).groupBy("path").agg(F.min("best").alias("best"))
    return found.where(F.col("best.far") <= -LEAST_SIMILARITY).select("path", F.col("best.licence").alias("licence"), (-F.col("best.far")).alias("similarity"))


def with_licences(files: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Each row of ``files`` (path, text, ...) without its text, with licence, similarity and where the licence comes from.

    ``licence_from`` is the file's own path, the directory whose licence file applies, or null if
    there is no licence.  A null path has no directory, and a null text no notice.
    """
    own = stored(notice_licences(files.select("path", "text"), templates), "licences")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    granted = own.where(F.col("path").rlike(LICENCE_FILE)).select(folder.alias("above"), "licence", "similarity", "path")
    granted = granted.groupBy("above").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "path", "licence")).alias("grant"))
    rows = files.drop("text").withColumn("folder", folder)
    folders = rows.select("folder").where("folder is not null").distinct()
    parts = F.split("folder", "/", -1)
    above = folders.select("folder", F.posexplode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("depth", "above"))
    nearest = above.join(granted, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "grant")).alias("near"))
    own = own.select(F.col("path").alias("own_path"), F.col("licence").alias("own_licence"), F.col("similarity").alias("own_similarity"))
    joined = rows.join(own, F.col("path") == F.col("own_path"), "left").join(nearest.withColumnRenamed("folder", "in"), F.col("folder") == F.col("in"), "left")
    return joined.select(*[c for c in files.columns if c != "text"], F.coalesce("own_licence", "near.grant.licence").alias("licence"),
                         F.coalesce("own_similarity", -F.col("near.grant.far")).alias("similarity"),
                         F.coalesce("own_path", "near.above").alias("licence_from"))
