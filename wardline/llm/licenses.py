"""License scan: passages of a text that match a known license or license notice.

Passages are the lines of a text, its blocks between blank lines, its paragraphs
(a line of comment marks alone ends one as well), runs of up to five paragraphs
and the whole text. Short licenses are known in full, long ones by their notices
and by paragraphs of their own, so that a part of them is found too. A passage and a template are compared by the Dice
coefficient of their sets of word pairs. For a coefficient of ``t`` the sizes
can differ by a factor of at most ``(2 - t) / t``, which rules out most
passages by their length alone and most templates for the rest.

A match needs more than half of a template's word pairs. So each template has
words that no match can do without, and texts with none of them are left alone.

Null and empty texts match nothing. The best match decides, then the template
name, so ties have one result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.shared import let

LEAST_DICE = 0.7


def _gnu_notice(license: str, version: str, program: str = "This program") -> str:
    return (
        f"{program} is free software: you can redistribute it and/or modify it under the terms of the GNU {license} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


#: Notices as authors put them into files, by SPDX identifier; a name may have several.
TEMPLATES: Mapping[str, tuple[str, ...]] = {
    "AGPL-3.0": (_gnu_notice("Affero General Public License", "3"),),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
    ),
    "CC-BY-4.0": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "CC-BY-NC-4.0": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ),
    "CC-BY-SA-4.0": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        _gnu_notice("General Public License", "2"),
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        _gnu_notice("General Public License", "3"),
    ),
    "LGPL-2.1": (_gnu_notice("Lesser General Public License", "2.1", "This library"),),
    "LGPL-3.0": (_gnu_notice("Lesser General Public License", "3"),),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
}


_MIT_CONDITIONS = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
_MIT_WARRANTY = (
    "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of "
    "merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for any "
    "claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software "
    "or the use or other dealings in the software."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
_BSD_WARRANTY = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not limited "
    "to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or "
    "contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
    "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of "
    "liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this "
    "software, even if advised of the possibility of such damage."
)

#: Whole short licenses, and paragraphs that only one long license has.
LICENSE_TEXTS: Mapping[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, "
        "worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly "
        "display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    ),
    "BSD-2-Clause": (_BSD_CONDITIONS + _BSD_WARRANTY,),
    "BSD-3-Clause": (_BSD_CONDITIONS + _BSD_NAMES + _BSD_WARRANTY,),
    "GPL-3.0": (
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
        "All rights granted under this License are granted for the term of copyright on the Program, and are irrevocable provided the stated "
        "conditions are met. This License explicitly affirms your unlimited permission to run the unmodified Program. The output from running a "
        "covered work is covered by this License only if the output, given its content, constitutes a covered work. This License acknowledges "
        "your rights of fair use or other equivalent, as provided by copyright law.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies. The software is provided \"as is\" and the author disclaims all "
        "warranties with regard to this software including all implied warranties of merchantability and fitness. In no event shall the author be "
        "liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, "
        "whether in an action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of "
        "this software.",
    ),
    "MIT": (TEMPLATES["MIT"][1] + " " + _MIT_CONDITIONS + _MIT_WARRANTY,),
    "MPL-2.0": (
        "All distribution of Covered Software in Source Code Form, including any Modifications that You create or to which You contribute, must be "
        "under the terms of this License. You must inform recipients that the Source Code Form of the Covered Software is governed by the terms of "
        "this License, and how they can obtain a copy of this License. You may not attempt to alter or restrict the recipients' rights in the "
        "Source Code Form.",
    ),
}
LONGEST_RUN = 5


def needed_words(templates: list[list[str]], least: float) -> list[str]:
    """Words of which every passage that matches one of the templates, given as word pairs, has at least one."""
    chosen: set[str] = set()
    for pairs in templates:
        left = [p.split(" ") for p in pairs if chosen.isdisjoint(p.split(" "))]
        while len(left) >= len(pairs) * least / (2 - least):
            counts = Counter(w for p in left for w in set(p))
            word = max(counts, key=lambda w: (min(len(w), 7), counts[w], w))
            chosen.add(word)
            left = [p for p in left if word not in p]
    return sorted(chosen)


def normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation and comment marks go."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def word_pairs(text: Column) -> Column:
    """The distinct neighbouring word pairs of a text."""

    def pairs(words: Column) -> Column:
        each = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.array_join(F.slice(words, i, 2), " "))
        return F.when(F.size(words) > 1, F.array_distinct(each)).otherwise(F.array().cast("array<string>"))

    return let(normal_words(text), pairs)


def license_matches(
    docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, texts: Mapping[str, tuple[str, ...]] = LICENSE_TEXTS, least: float = LEAST_DICE
) -> DataFrame:
    """One row per document: its ``matches``, best first, as (dice, license, passage).

    Licenses share clauses, and notices of one family differ in a word or two, so only
    the best license of a passage counts, and of ``texts`` the best in one place.
    """
    spark = docs.sparkSession
    rows = [(name, text, whole) for known, whole in ((templates, False), (texts, True)) for name, each in sorted(known.items()) for text in each]
    prepared = spark.createDataFrame(rows, "license string, text string, whole boolean").select("license", "whole", word_pairs(F.col("text")).alias("pairs"))
    known = prepared.collect()
    templates_column = F.array(*[F.struct(F.lit(t["license"]).alias("license"), F.lit(t["whole"]).alias("whole"), F.lit(t["pairs"]).alias("pairs")) for t in known])
    ratio = (2 - least) / least
    fewest = min(len(t["pairs"]) for t in known) / ratio

    def matches(passage: Column, templates: Column) -> Column:
        def compared(pairs: Column) -> Column:
            close = F.filter(templates, lambda t: (F.size(t["pairs"]) <= F.size(pairs) * ratio) & (F.size(pairs) <= F.size(t["pairs"]) * ratio))
            dice = lambda t: 2 * F.size(F.array_intersect(pairs, t["pairs"])) / (F.size(pairs) + F.size(t["pairs"]))
            return F.filter(F.transform(close, lambda t: F.struct((-dice(t)).alias("less"), t["license"].alias("license"), passage.alias("passage"), t["whole"].alias("whole"))), lambda m: -m["less"] >= least)

        return let(word_pairs(passage), compared)

    # A pair takes three characters at least, and a repeated pair counts once, so length bounds a passage from below only.
    long_enough = lambda p: F.length(p) >= 3 * fewest
    needed = "|".join(needed_words([t["pairs"] for t in known], least))
    promising = lambda p: F.lower(p).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{needed})(?![\p{{L}}\p{{N}}])")

    def runs(paragraphs: Column) -> Column:
        """Each paragraph, and it with up to four that follow."""
        lengths = F.array(*[F.lit(n) for n in range(1, LONGEST_RUN + 1)])
        return F.flatten(F.transform(paragraphs, lambda _, i: F.transform(lengths, lambda n: F.array_join(F.slice(paragraphs, i + 1, n), "\n\n"))))

    def of_text(text: Column) -> Column:
        blocks = F.filter(F.split(text, r"\n[\x20\x09\x0D]*\n"), lambda p: F.contains(p, F.lit("\n")))
        passages = F.array_distinct(F.concat(F.split(text, "\n"), blocks, let(F.split(text, r"\n(?:[^\p{L}\p{N}\n]*\n)+"), runs), F.array(text)))
        return F.flatten(F.transform(F.filter(passages, lambda p: long_enough(p) & promising(p)), lambda p: matches(p, templates_column)))

    def best_of_place(found: Column) -> Column:
        better = lambda m, b: b["whole"] & (b["less"] < m["less"]) & (b["license"] != m["license"]) & F.contains(b["passage"], m["passage"])
        closer = lambda m, b: (b["less"] < m["less"]) & (b["license"] != m["license"]) & (b["passage"] == m["passage"])
        return F.filter(found, lambda m: ~F.exists(found, lambda b: (m["whole"] & better(m, b)) | closer(m, b)))

    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<less:double,license:string,passage:string,whole:boolean>>")
    found = F.when(promising(text), let(let(text, of_text), best_of_place)).otherwise(none)
    best_first = F.transform(F.sort_array(found), lambda m: F.struct((-m["less"]).alias("dice"), m["license"].alias("license"), m["passage"].alias("passage")))
    return docs.select("doc_id", best_first.alias("matches"))


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: the best matching license with its coefficient, and all licenses found."""
    best = F.get("matches", F.lit(0))
    names = F.sort_array(F.array_distinct(F.transform("matches", lambda m: m["license"])))
    return license_matches(docs).select("doc_id", best["license"].alias("license"), F.round(best["dice"], 4).alias("dice"), F.array_join(names, ",").alias("licenses"), best["passage"].alias("passage"))
