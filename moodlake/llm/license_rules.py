"""Licence notices found by recognising known sentences and matching their order against licence rules."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.common import let, read_documents

#: Sentences that licences and licence notices are made of, by identifier.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.",
                 "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software."],
    "apache2-name": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0.",
                     "Licensed under the Apache License, Version 2.0 (the \"License\");",
                     "SPDX-License-Identifier: Apache-2.0"],
    "apache2-use": ["you may not use this file except in compliance with the License.",
                    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                    "except in compliance with the License."],
    "apache2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "gpl3-name": ["This work is licensed under the GNU General Public License, version 3.",
                  "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "gpl-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."],
    "gpl2-free": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation; either version 2 of the "
                  "License, or (at your option) any later version."],
    "lgpl2-free": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                   "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                   "the License, or (at your option) any later version."],
    "agpl3-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "Affero General Public License as published by the Free Software Foundation, either version 3 of "
                   "the License, or (at your option) any later version."],
    "unlicense-domain": ["This is free and unencumbered software released into the public domain."],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial "
                   "applications, and to alter it and redistribute it freely, subject to the following restrictions:"],
    "epl2-name": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
                  "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "gpl-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                     "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and "
                   "the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution."],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in "
                  "all copies."],
    "mpl2-form": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by-name": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 "
                   "International License."],
    "cc-by-sa-name": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                      "Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc-name": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                      "Attribution-NonCommercial 4.0 International License."],
}

#: Sentence identifiers that must follow each other, other recognised sentences aside, for a licence to be found.
RULES = {
    "MIT": [["mit-name"], ["mit-grant", "mit-notice"]],
    "Apache-2.0": [["apache2-name"], ["apache2-use", "apache2-copy"]],
    "GPL-3.0": [["gpl3-name"], ["gpl-free", "gpl-warranty"]],
    "GPL-2.0": [["gpl2-free"]],
    "LGPL-2.1": [["lgpl2-free"]],
    "AGPL-3.0": [["agpl3-free"]],
    "Unlicense": [["unlicense-domain"]],
    "Zlib": [["zlib-grant"]],
    "EPL-2.0": [["epl2-name"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "ISC": [["isc-grant"]],
    "MPL-2.0": [["mpl2-form"]],
    "CC-BY-4.0": [["cc-by-name"]],
    "CC-BY-SA-4.0": [["cc-by-sa-name"]],
    "CC-BY-NC-4.0": [["cc-by-nc-name"]],
}
#: A licence that is also found wherever the key is found.
CONTAINED = {"BSD-3-Clause": "BSD-2-Clause"}
#: A tag begins a line, comment signs aside, and names one or more licences by their identifiers:
#: ``SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH ...)``. NONE and NOASSERTION name none.
_NAME = r"\(*[A-Za-z0-9]+(?:[.-]+[A-Za-z0-9]+)*\+?\)*"
TAG = rf"(?m)^[^\p{{L}}\p{{N}}\n]*SPDX-License-Identifier:[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)"
#: Where texts are cut, and known sentences with them.
SENTENCE_END = r"(?<=[.:;])\s+|\n\s*\n"


def _normal(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _sentences(text: Column) -> Column:
    """Pieces with their place: as they run over line ends, and each line of those that do.

    ``first`` and ``last`` tell whether a line begins and ends its piece.
    """
    ended = F.split(text, SENTENCE_END)

    def view(i: Column, j: Column, first: Column, last: Column, piece: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), first.alias("first"), last.alias("last"), piece.alias("text"))

    def views(sentence: Column, i: Column) -> Column:
        lines = let(F.split(sentence, "\n"), lambda own: F.transform(own, lambda line, j: view(i, j, j == 0, j == F.size(own) - 1, line)))
        whole = F.array(view(i, F.lit(0), F.lit(True), F.lit(True), sentence))
        return F.when(sentence.contains("\n"), F.concat(whole, lines)).otherwise(whole)

    return F.flatten(F.transform(ended, views))


def known_pieces() -> list[tuple[str, str, int, int, int]]:
    """``(text, sentence, form, part, parts)`` for every known sentence, uncut and as texts are cut.

    A sentence whose pieces are all known sentences themselves is found as those.
    """
    known = {text for texts in SENTENCES.values() for text in texts}
    forms = []
    for name, texts in SENTENCES.items():
        for text in texts:
            forms.append((name, [text]))
            pieces = re.split(SENTENCE_END, text)
            if not known.issuperset(pieces):
                forms.append((name, pieces))
    return [(piece, name, form, part, len(pieces)) for form, (name, pieces) in enumerate(forms) for part, piece in enumerate(pieces)]


def _tagged(text: Column) -> Column:
    """The licences named by tags, without exceptions and without "only" or "or later"."""
    names = F.transform(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)), lambda tag: F.split(
        F.regexp_replace(tag, r"\s+WITH\s+[^\s()]+|[()]", ""), r"\s+(?:AND|OR)\s+"))
    names = F.filter(F.flatten(names), lambda name: ~F.upper(name).isin("NONE", "NOASSERTION"))
    return F.array_distinct(F.transform(names, lambda name: F.regexp_replace(name, r"(-only|-or-later|\+)$", "")))


def find_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``row_hash`` (of the text), ``license`` and ``sentences`` (identifiers in order) of every licence found.

    Case, punctuation and line breaks do not matter. A licence that is only named in
    an SPDX tag has the single identifier ``tag``. A document can have several
    licences, each reported once. Null and empty texts have none, and repeated
    rows are reported once. Other columns are ignored.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame(known_pieces(), "text string, sentence string, form int, part int, parts int")
    known = known.select(F.xxhash64(_normal(F.col("text"))).alias("hash"), "sentence", "form", "part", "parts")
    pieces = (documents.select("doc_id", F.xxhash64("text").alias("row_hash"), F.explode(_sentences(F.col("text"))).alias("s"))
              .select("doc_id", "row_hash", "s.i", "s.j", "s.first", "s.last", F.xxhash64(_normal(F.col("s.text"))).alias("hash"))
              .join(F.broadcast(known), "hash")  # a fixed table of a few dozen rows
              .where("(part = 0 or first) and (part = parts - 1 or last)"))
    # A sentence of several pieces is there if all of them follow each other.
    whole = (pieces.groupBy("doc_id", "row_hash", "sentence", "form", "parts", (F.col("i") - F.col("part")).alias("i"),
                            F.when(F.col("parts") == 1, F.col("j")).alias("line"))
             .agg(F.collect_set("part").alias("there"), F.max(F.when(F.col("part") == 0, F.col("j"))).alias("j"))
             .where(F.size("there") == F.col("parts")))
    found = whole.groupBy("doc_id", "row_hash").agg(F.sort_array(F.collect_set(F.struct("i", "j", "sentence"))).alias("found"))
    found = found.withColumn("sentences", F.col("found.sentence"))
    line = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    rules = [F.when(F.greatest(*[line.rlike(" " + " (.* )?".join(r) + " ") for r in ways], F.lit(False)), F.lit(name))
             for name, ways in RULES.items()]
    licenses = let(F.array_compact(F.array(*rules)), lambda names: F.array_except(names, F.array_compact(F.array(*[
        F.when(F.array_contains(names, whole), F.lit(part)) for whole, part in CONTAINED.items()]))))
    tagged = documents.where(F.col("text").contains("SPDX-License-Identifier:")).select(
        "doc_id", F.xxhash64("text").alias("row_hash"), F.explode(_tagged(F.col("text"))).alias("license"))
    ruled = found.select("doc_id", "row_hash", F.explode(licenses).alias("license"), F.struct(F.lit(0).alias("tag"), "sentences").alias("by"))
    return (ruled.unionByName(tagged.withColumn("by", F.struct(F.lit(1).alias("tag"), F.array(F.lit("tag")).alias("sentences"))))
            .groupBy("doc_id", "row_hash", "license").agg(F.min("by").alias("by")).select("doc_id", "row_hash", "license", "by.sentences"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(read_documents(spark, data_dir)).drop("row_hash")
