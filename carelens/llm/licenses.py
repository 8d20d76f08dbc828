"""Licence notices in documents, found with Spark expressions only."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.storage import keep

#: Full licence texts, one file for each SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")


def _header(name: str, version: str) -> str:
    """The notice that the GNU licences ask for at the start of each source file."""
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
            f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.")


#: SPDX identifier and usual short notice of common public licences.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GPL-2.0-or-later", _header("General Public License", "2")),
    ("GPL-3.0-or-later", _header("General Public License", "3")),
    ("LGPL-2.1-or-later", _header("Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", _header("Lesser General Public License", "3")),
    ("AGPL-3.0-or-later", _header("Affero General Public License", "3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, "
                   "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
                   "See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
                "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; everything else separates them."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _bigrams(words: Column) -> Column:
    return F.when(F.size(words) > 1, F.zip_with(
        F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b)))


def _known(templates: DataFrame, threshold: float) -> DataFrame:
    """Each notice's bigrams, how often it has them, and whether they are among its marks.

    A match shares at least ``threshold / (2 - threshold)`` of the notice's
    bigrams, so it can't lack all of any larger rest. The marks are such a
    rest, made of the longest bigrams because those are rare in other text.
    """
    rows = (templates.where("license is not null and notice is not null").select("license", _bigrams(_words(F.col("notice"))).alias("bigrams"))
            .where("bigrams is not null").distinct().withColumn("notice", F.xxhash64("license", "bigrams"))
            .select("license", "notice", F.size("bigrams").alias("n_notice"), F.explode("bigrams").alias("bigram"))
            .groupBy("license", "notice", "n_notice", "bigram").agg(F.count("*").alias("most")))
    longest = Window.partitionBy("notice").orderBy(F.desc(F.length("bigram")), "bigram").rowsBetween(Window.unboundedPreceding, -1)
    least = F.ceil(F.col("n_notice") * threshold / (2 - threshold) - 1e-9)
    return rows.withColumn("least", least).withColumn("mark", F.coalesce(F.sum("most").over(longest), F.lit(0)) <= F.col("n_notice") - F.col("least"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _tokens(text: Column) -> Column:
    """Every word with its line, its place there and the line's number of words."""
    words = F.transform(_lines(text), lambda line: F.filter(_words(line), lambda w: w != ""))
    return F.flatten(F.transform(words, lambda ws, at: F.transform(ws, lambda w, i: F.struct(
        w.alias("word"), at.alias("line"), i.alias("place"), F.size(ws).alias("size")))))


def _passages(hits: DataFrame) -> DataFrame:
    """Shared bigrams of each notice with lines, whole texts and all windows of the notice's size.

    A bigram is shared as often as both sides have it. For the windows, an
    occurrence counts for every start from which it is in reach and not yet
    surplus; the starts where that begins and ends are summed up in order.
    """
    notice = ["row", "license", "notice", "n_notice", "n_text"]
    shared = lambda *unit: (hits.select(*notice, "bigram", "most", F.explode("found").alias("hit")).select("*", "hit.*")
                            .where(F.lit(not unit) | (F.col("place") < F.col("size") - 1)).groupBy(*notice, "bigram", "most", *unit)
                            .agg(F.count("*").alias("n"), F.min(F.col("at") - F.col("place")).alias("start"))
                            .groupBy(*notice, *unit).agg(F.sum(F.least("n", "most")).alias("n"), F.min("start").alias("start")))
    lines = shared("line", "size").select(*notice, "start", (F.col("size") - 1).alias("length"), "n")
    texts = shared().select(*notice, F.lit(0).alias("start"), F.col("n_text").alias("length"), "n")

    at = F.col("hit.at")
    surplus = F.when(F.col("k") >= F.col("most"), F.get(F.col("found.at"), (F.col("k") - F.col("most")).cast("int"))).otherwise(-1)
    steps = (hits.select(*notice, "most", "found", F.posexplode("found").alias("k", "hit"))
             .select(*notice, F.explode(F.array(
                 F.struct(F.greatest(surplus + 1, at - F.col("n_notice") + 1, F.lit(0)).cast("int").alias("start"), F.lit(1).alias("step")),
                 F.struct((at + 1).cast("int").alias("start"), F.lit(-1).alias("step")))).alias("s"))
             .groupBy(*notice, "s.start").agg(F.sum("s.step").alias("step")))
    order = Window.partitionBy("row", "notice").orderBy("start")
    windows = (steps.withColumn("n", F.sum("step").over(order)).withColumn("start", F.lead("start").over(order) - 1).where("n > 0")
               .select(*notice, "start", F.least("n_notice", F.col("n_text") - F.col("start")).alias("length"), "n"))
    return lines.unionByName(texts).unionByName(windows)


def _best(matches: Column) -> Column:
    """Matches, best first, without those of a passage that a better one covers."""
    def covered(m: Column, other: Column) -> Column:
        common = 2 * (F.least(m["end"], other["end"]) - F.greatest(m["start"], other["start"]))
        sizes = m["end"] - m["start"], other["end"] - other["start"]
        return (common >= F.greatest(*sizes)) | ((m["license"] == other["license"]) & (common >= F.least(*sizes)))
    return F.aggregate(matches, F.filter(matches, lambda m: F.lit(False)), lambda found, m: F.when(
        F.exists(found, lambda other: covered(m, other)), found).otherwise(F.concat(found, F.array(m))))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    templates: DataFrame | None = None, threshold: float = 0.8) -> DataFrame:
    """Passages that are a licence notice or text, by Dice coefficient over word bigrams.

    ``templates`` has the string columns ``license`` and ``notice`` (default:
    ``NOTICES`` and the full texts in ``TEXTS``); it is reference data of a few
    thousand rows at most. Each notice is compared with every line, with the
    whole text, and with every run of as many words as it has, across line
    breaks. They match if twice their shared bigrams are at least
    ``threshold`` times the sum of both counts. That bounds how many bigrams a
    match can lack, so only texts with one of a notice's marks are compared.

    Returns for each matching passage its best licence: the id column,
    ``line_no`` (from 1), ``license``, ``dice``, ``line`` (the lines that the
    passage touches) and ``last_line_no``. A shorter notice inside a longer one
    is a passage of its own only if its licence is another. NULL texts, and
    notices of fewer than two words, match nothing; equal passages at the same
    place of rows with one id count once.
    """
    spark = docs.sparkSession
    if templates is None:
        full = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
        templates = spark.createDataFrame(NOTICES + full, "license string, notice string")
    known = keep(_known(templates, threshold).coalesce(1), "notices")
    marks = known.where("mark").agg(F.collect_set("bigram").alias("marks"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    some = keep(texts.withColumn("bigrams", _bigrams(_words(F.col("text"))))
                .join(F.broadcast(marks), F.arrays_overlap("bigrams", "marks"), "left_semi")
                .select("id", "text", F.monotonically_increasing_id().alias("row")), "marked")

    words = some.select("row", _tokens(F.col("text")).alias("words"))
    pairs = words.select("row", (F.size("words") - 1).alias("n_text"), F.posexplode(F.zip_with(
        "words", F.slice("words", 2, F.size("words")), lambda a, b: F.struct(F.concat_ws(" ", a["word"], b["word"]).alias("bigram"), a["line"], a["place"], a["size"]))).alias("at", "w"))
    hits = (pairs.select("row", "n_text", "at", "w.*").where("at < n_text").join(F.broadcast(known), "bigram")
            .groupBy("row", "license", "notice", "n_notice", "n_text", "least", "bigram", "most")
            .agg(F.sort_array(F.collect_list(F.struct("at", "line", "place", "size"))).alias("found"))
            .withColumn("n", F.sum(F.least(F.size("found"), F.col("most"))).over(Window.partitionBy("row", "notice"))).where("n >= least"))
    dice = 2 * F.col("n") / (F.col("length") + F.col("n_notice"))
    match = F.struct((F.col("n_notice") + F.col("length") - 4 * F.col("n")).alias("rank"), (-F.col("dice")).alias("d"), "license", "start",
                     (F.col("start") + F.col("length") + 1).alias("end"))
    best = (_passages(keep(hits, "hits")).withColumn("dice", dice).where(F.col("dice") >= threshold)
            .groupBy("row", "notice", F.floor(2 * F.col("start") / F.col("n_notice"))).agg(F.min(match).alias("match"))
            .groupBy("row").agg(F.sort_array(F.collect_list("match")).alias("matches"))
            .select("row", _best(F.col("matches")).alias("matches")))
    line = lambda at: F.get(F.col("words.line"), at.cast("int")) + 1
    return (some.join(best, "row").withColumn("words", _tokens(F.col("text"))).withColumn("m", F.explode("matches"))
            .select("id", "text", line(F.col("m.start")).alias("line_no"), "m.license", (-F.col("m.d")).alias("dice"), line(F.col("m.end") - 1).alias("last_line_no"))
            .select(F.col("id").alias(id_col), "line_no", "license", "dice",
                    F.array_join(F.slice(_lines(F.col("text")), F.col("line_no"), F.col("last_line_no") - F.col("line_no") + 1), "\n").alias("line"), "last_line_no")
            .distinct())
