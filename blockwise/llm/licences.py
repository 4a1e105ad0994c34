"""Licence scan: texts that are a known licence or licence notice, whatever their typography.

Texts and known licences are brought to one canonical form, hashed whole, and joined on the digest.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as the same, as words or parts of words.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "non infringement": "noninfringement",
    "copyright holder ": "copyright owner ", "copyright holders ": "copyright owners ", "per cent": "percent", "favour": "favor",
    "fulfil ": "fulfill ", "organisation": "organization", "merchantibility": "merchantability", "wilful": "willful", "https": "http",
}
# Notices that stand for a licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License v3.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
}


# A line that states a copyright: a sign, a year or a holder's name follows the word.  Licences also
# have lines that start with "copyright notice" or the like, or with (c) as an item's letter.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:©[^\n]*|(?i:all rights reserved)[^\p{L}\p{N}\n]*"
    r"|(?:(?i:copyright)[^\p{L}\p{N}\n]*(?:©|\((?i:c)\)|YEAR|HOLDER)|\((?i:c)\)[^\p{L}\p{N}\n]*(?:(?i:copyright)|YEAR))[^\n]*)$"
).replace("YEAR", r"(?:\d{4}|(?i:yyyy|year)\b)").replace(
    "HOLDER", r"(?:(?i:by|the) )*(?!(?i:notice|holder|owner|law|licen[cs]e|act|treaty|statement|interest|protection|and|or|in|is|to|of|for)(?i:s?)\b)\p{Lu}")
# A title that may stand before the text of a short licence, in canonical form.  Its length is
# bounded, as Java's regular expressions use the stack for repeated groups.
TITLE = r"^ (?:the )?(?:NAME ){1,8}(?:license|bsd) (?:(?:NAME|license) ){0,8}".replace(
    "NAME", r"(?:mit|expat|x11|isc|bsd|new|or|revised|modified|simplified|\d|clause)")

# Names that each publisher fills in, and the postal addresses of the Free Software Foundation.
FILLED_IN = r" (neither the names? of|in no event shall|is provided by|as is and) .{1,200}? (may be used|be liable|as is|disclaim)s?(?= )"
ADDRESS = r" (?:51 franklin|59 temple|675 mass) .{1,60}? usa(?= )"
# Parts of the stored texts that are often left out: instructions after the terms, item numbers, a
# link to more information, and what Creative Commons puts around its licences.
LEFT_OUT = [
    r"(?<=END OF TERMS AND CONDITIONS)[\s\S]+", r"END OF TERMS AND CONDITIONS[\s\S]+",
    r"(?m)^[ \t]*\d\.[ \t]", r"For more information, please refer to.*\s*\Z",
    r"\A[\s\S]*={9,}\s+(?=Creative Commons \S+ 4\.0 International Public)|={9,}\s+Creative Commons is not a party[\s\S]*",
]


def canonical(text: Column) -> Column:
    """Lower case; without lines that state a copyright, a short licence's title and names that are
    filled in; words of letters and digits with one space between; one spelling for equal words."""
    out = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    out = F.concat(F.lit(" "), F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    out = F.regexp_replace(F.regexp_replace(out, FILLED_IN, " $1 $2"), ADDRESS, "")
    for variant, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(variant), F.lit(usual))
    return F.trim(F.regexp_replace(out, TITLE, " "))


def digest(text: Column) -> Column:
    """Never null, or a join on it would compute it a second time to filter out nulls."""
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text): the notices above and the licence texts that come with this package, whole
    and without the parts that are often left out."""
    rows = {(name, text) for name, texts in NOTICES.items() for text in texts}
    for file in resources.files(__package__).joinpath("licences").iterdir():
        if file.name.endswith(".txt"):
            text = file.read_text(encoding="utf-8")
            rows |= {(file.name[:-4], text)} | {(file.name[:-4], re.sub(part, "", text)) for part in LEFT_OUT}
    return spark.createDataFrame(sorted(rows), "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, part, licence): a row for each text that is a known licence as a whole (part 0), and for
    each of its lines that is one (part is the line's number from 1).

    ``known`` holds (licence, text) rows; a text listed under two licences gives both.  Null and
    empty texts, and lines without a letter or digit, match nothing.  Repeated rows are each
    reported.
    """
    listed = known_licences(docs.sparkSession) if known is None else known
    listed = listed.where(canonical(F.col("text")) != "").select("licence", digest(F.col("text")).alias("known")).distinct()
    lines = F.split(docs[text_col], "\n")
    parts = F.when(F.size(lines) > 1, F.concat(F.array(docs[text_col]), lines)).otherwise(F.array(docs[text_col]))
    units = docs.select(docs[id_col].alias(id_col), F.posexplode(parts).alias("part", "unit"))
    return units.withColumn("digest", digest(F.col("unit"))).join(listed, F.col("digest") == F.col("known")).select(id_col, "part", "licence")
