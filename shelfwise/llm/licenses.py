"""Finding licence notices in documents.

Lines and paragraphs are normalised to lower-case words and compared with
licence templates by the Dice coefficient over their sets of word pairs.  Two
sets can only reach a coefficient if their sizes are close, so a passage meets
just the templates of a fitting size.  Notices inside longer lines or over
several paragraphs are found by windows as long as a template.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import literal_table, stored

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED."
)
GNU_NOTICE = (
    "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

#: Licence notices as projects commonly print them, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", GNU_NOTICE.format("This program", "", "3")),
    ("GPL-2.0", GNU_NOTICE.format("This program", "", "2")),
    ("LGPL-3.0", GNU_NOTICE.format("This library", "Lesser ", "3")),
    ("LGPL-2.1", GNU_NOTICE.format("This library", "Lesser ", "2.1")),
    ("AGPL-3.0", GNU_NOTICE.format("This program", "Affero ", "3")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]


def find_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: list[tuple[str, str]] | None = None,
    least: float = 0.8,
) -> DataFrame:
    """``key, license, passage, score``: each document's licences.

    A line, a run of lines between blank lines, or any stretch with as many
    words as a template is a finding if its Dice coefficient with the template
    is ``least`` or more.  Stretches inside a found line or run don't count.  Each licence is reported
    once per key, by its best passage, and a
    passage counts for the licence that it is closest to; of equals, the first in code point order.
    ``templates`` is a list of (licence, notice) given by the caller.

    Null, empty and wordless texts have no licence and give no row, nor do
    passages of a single word.  Repeated rows with the same key give one row
    per licence.  Other columns are not read.
    """
    templates = TEMPLATES if templates is None else templates
    forms = literal_table(docs.sparkSession, templates, "license string, notice string")
    forms = forms.select("license", word_pairs(F.split(plain_words(F.col("notice")), " ")).alias("_form"))
    size = F.size("_form")
    ratio = least / (2 - least)
    forms = forms.select(
        "license",
        "_form",
        F.explode(F.sequence(F.ceil(size * ratio).cast("int"), F.floor(size / ratio).cast("int"))).alias("_size"),
    )

    notices = [words for _, words in _notices(docs.sparkSession, templates)]
    telling = telling_words(notices, least)
    # A passage without a telling word is like no template, so only others are cut into pairs.
    lines = F.transform(F.split(plain_words(F.col(text), keep="\\n"), "\n"), lambda line: F.trim(line))
    passages = docs.select(F.col(key), F.explode(lines).alias("_words")).union(_paragraphs(docs, key, text))
    passages = passages.where((F.instr("_words", " ") > 0) & _has_any(F.col("_words"), telling))
    pairs = _once(passages, "_pairs", word_pairs(F.split("_words", " "))).withColumn("_size", F.size("_pairs"))
    shared = F.size(F.array_intersect("_pairs", "_form"))
    score = 2 * shared / (F.size("_pairs") + F.size("_form"))
    found = pairs.join(F.broadcast(forms), "_size").withColumn("_score", score).where(F.col("_score") >= least)
    closest = found.groupBy(key, "_words").agg(F.min(F.struct(-F.col("_score"), "license")).alias("_best"))
    # Read twice: as findings, and as places in which no further stretch counts.
    found = stored(closest.select(key, "_words", (-F.col("_best.col1")).alias("_score"), "_best.license"), "license-passages")
    inside = _windows(docs, key, text, templates, telling, least) if telling else None
    if inside is not None:
        whole = found.select(F.col(key).alias("_key"), F.col("_words").alias("_whole"))
        inside = inside.join(whole, F.col(key).eqNullSafe(F.col("_key")) & F.contains("_whole", "_words"), "left_anti")
        found = found.unionByName(inside)
    best = F.min(F.struct((-F.col("_score")).alias("s"), F.col("_words").alias("words")))
    return found.groupBy(key, "license").agg(best.alias("_best")).select(
        key,
        "license",
        F.col("_best.words").alias("passage"),
        (-F.col("_best.s")).alias("score"),
    )


def plain_words(text: Column, keep: str = "") -> Column:
    """Lower-case letters and digits, with one space for each run of anything else."""
    return F.trim(F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}{keep}]+", " "))


def _has_any(text: Column, words: list[str]) -> Column:
    """Whether plain text has one of the words."""
    return text.rlike(f"(?:^| )(?:{'|'.join(words)})(?: |$)") if words else F.lit(False)


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later filters and columns read instead of computing it again, as they would a plain one."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _notices(spark: SparkSession, templates: list[tuple[str, str]]) -> list[tuple[str, list[str]]]:
    """Licence and plain words of each template with two words or more."""
    forms = literal_table(spark, templates, "license string, notice string")
    forms = forms.select("license", F.split(plain_words(F.col("notice")), " ").alias("words")).collect()
    return [(r.license, r.words) for r in forms if len(r.words) > 1]


def word_pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_compact(F.array_distinct(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))))


def _paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Runs of two or more lines between blank lines."""
    blocks = F.filter(F.split(F.col(text), r"\n[ \t\r]*\n"), lambda block: F.contains(block, F.lit("\n")))
    return docs.where(F.col(text).contains("\n")).select(F.col(key), F.explode(F.transform(blocks, plain_words)).alias("_words"))


def telling_words(notices: list[list[str]], least: float) -> list[str]:
    """Words of which every stretch that is close enough to a notice, and as long, has one in a pair shared with it.

    Such a stretch lacks few of the notice's pairs, so words that stand in more pairs than that will do.
    """
    common = Counter(w for n in notices for w in set(n))
    chosen: set[str] = set()
    for notice in notices:
        pairs = set(zip(notice, notice[1:]))
        # A stretch with repeated words has fewer pairs, and reaches the coefficient with fewer shared ones.
        enough = len(pairs) - math.ceil(least / (2 - least) * len(pairs) - 1e-9) + 1
        for word in sorted(set(notice), key=lambda w: (w not in chosen, len(w) < 6, -common[w], -len(w), w)):
            if sum(a in chosen or b in chosen for a, b in pairs) >= enough:
                break
            chosen.add(word)
    return sorted(chosen)


def _windows(docs: DataFrame, key: str, text: str, templates: list[tuple[str, str]], telling: list[str], least: float) -> DataFrame:
    """``key, _words, _score, license`` of stretches as long as a template, laid so that a pair of telling words fits."""
    forms = literal_table(docs.sparkSession, templates, "license string, notice string")
    forms = forms.select("license", F.split(plain_words(F.col("notice")), " ").alias("_notice"))
    notices = [words for _, words in _notices(docs.sparkSession, templates)]
    known = sorted({f"{a} {b}" for words in notices for a, b in zip(words, words[1:]) if a in telling or b in telling})
    known = F.array(*map(F.lit, known))
    longest = max(map(len, notices))
    all_pairs = F.zip_with("_notice", F.slice("_notice", 2, F.size("_notice")), lambda a, b: F.concat(a, F.lit(" "), b))
    forms = forms.select("license", F.size("_notice").alias("_length"), word_pairs(F.col("_notice")).alias("_form"), F.posexplode(all_pairs).alias("_offset", "_pair"))
    forms = forms.where(F.array_contains(known, F.col("_pair")))

    rows = _once(docs.select(key, text), "_plain", plain_words(F.col(text))).where(_has_any(F.col("_plain"), telling))
    rows = _once(rows.select(key, "_plain"), "_all", F.split("_plain", " "))
    pair = lambda i: F.concat_ws(" ", F.get("_all", i), F.get("_all", i + 1))
    # Few pairs hold a telling word, and only those are looked up among the known ones.
    told = F.array(*map(F.lit, telling))
    places = F.filter(F.transform("_all", lambda w, i: F.when(F.array_contains(told, w), i)), lambda i: i.isNotNull())
    places = F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i - 1, i))))
    hits = F.filter(places, lambda i: (i >= 0) & (i < F.size("_all") - 1) & F.array_contains(known, pair(i)))
    first = lambda i: F.greatest(i - longest, F.lit(0))
    near = lambda i: F.struct(pair(i).alias("_pair"), (i - first(i)).alias("_at"), F.slice("_all", first(i) + 1, F.lit(2 * longest)).alias("_near"))
    rows = rows.select(key, F.inline(F.transform(hits, near))).join(F.broadcast(forms), "_pair")
    begin = F.col("_at") - F.col("_offset")
    stretch = F.slice("_near", F.greatest(begin, F.lit(0)) + 1, F.col("_length") + F.least(begin, F.lit(0)))
    rows = _once(_once(rows, "_stretch", stretch), "_pairs", word_pairs(F.col("_stretch")))
    score = 2 * F.size(F.array_intersect("_pairs", "_form")) / (F.size("_pairs") + F.size("_form"))
    rows = rows.withColumn("_score", score).where(F.col("_score") >= least).withColumn("_words", F.array_join("_stretch", " "))
    best = F.min(F.struct((-F.col("_score")).alias("s"), "license", "_words")).alias("_best")
    rows = rows.groupBy(key, "_near", "_at").agg(best)
    return rows.select(key, "_best._words", (-F.col("_best.s")).alias("_score"), "_best.license").distinct()
