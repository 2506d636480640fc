"""Recognise documents that are, as a whole, the text of a known licence.

A text is brought into a canonical form in which copies of one licence agree whatever their copyright
lines, spelling, case, punctuation and line breaks; its digest is then joined with those of known licences.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KNOWN = Path(__file__).parent / "known_licences"
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Spellings that licence comparisons treat as equal: the first becomes the second.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analyse": "analyze", "authorisation": "authorization", "authorised": "authorized",
    "favour": "favor", "fulfil ": "fulfill ", "honour": "honor", "initialise": "initialize", "licence": "license",
    "merchantable": "merchantability", "modelled": "modeled", "non commercial": "noncommercial", "organisation": "organization",
    "per cent": "percent", "practise": "practice", "programme": "program", "recognise": "recognize", "sub license": "sublicense",
    "utilise": "utilize", "whilst": "while", "wilful": "willful", "https": "http",
}
# What follows the notice of a licence, and titles that may stand there.
FIRST_WORDS = [
    "permission is hereby granted", "permission to use", "permission is granted", "redistribution and use", "everyone is permitted",
    "licensed under the apache", "this program", "this library", "this is free",
]
TITLE = r"(?:the )?(?:mit|isc|bsd(?: [0-9]| zero)? clause|bsd) license(?: mit)? "
YEAR = r"(?:\b(?:19|20)[0-9]|[<\[{])"
NOTICE = (r"(?:\bcopyright\s*(?:\(c\)|©)|\bcopyright\b(?!\s+(?:treaty|notice|laws?|holders?|owner|license|interest|and|or|on|in|to)\b)"
          rf"(?:(?!copyright)[^\n]){{0,60}}?{YEAR}|(?:\(c\)|©)\s*(?:copyright\b|[0-9<\[{{]))")
# Words that terms are made of; the holders' names in a notice, and what else may follow it, have none of them.
OF_TERMS = (r"\b(?:must|shall|not|no|only|unless|except|you|your|is|are|be|use|uses|used|fees?|pay|payments?|commercial|prohibited|forbidden|restricted|"
            r"required|requires|provided|allowed)\b")
# From a notice to the first words of the licence; in the first or second paragraph with what stands before it in its line.
HEADING = (rf"(?s)(?:(\A[^\n]{{0,80}}\n\s*\n|\A)[^\n]{{0,80}}?)?{NOTICE}(?:(?!{OF_TERMS}).){{0,1000}}?(?=\b(?:" + "|".join(FIRST_WORDS).replace(" ", r"\s+")
           + r")\b)|\ball\s+rights\s+reserved\b")
# A notice in a line of its own anywhere else.
COPYRIGHT_LINE = rf"(?m)^(?=[^\n]*{YEAR})[^\n]{{0,80}}?{NOTICE}[^\n]{{0,200}}$"


def canonical(text: Column) -> Column:
    """Lower case, no copyright notices or short titles, words separated by one space, and one spelling; null counts as empty."""
    text = F.lower(F.coalesce(text, F.lit("")))
    notices = text.contains("copyright") | text.contains("(c)") | text.contains("©") | text.contains("all rights reserved")
    text = F.when(notices, F.regexp_replace(F.regexp_replace(text, HEADING, "$1\n"), COPYRIGHT_LINE, "")).otherwise(text)
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, common in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(common))
    return F.regexp_replace(text, "^" + TITLE, "")


def known_licences(spark: SparkSession, folder: Path = KNOWN) -> DataFrame:
    """The licences whose texts lie in ``folder``, one file each: ``licence`` (the file's name) and ``digest``.

    Instructions for use after the end of the terms may be left out, and all line breaks may have become spaces.
    """
    rows = []
    for file in sorted(folder.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        terms = "".join(text.partition(END_OF_TERMS)[:2])
        rows += [(file.stem, form) for whole in (text, terms) for form in (whole, " ".join(whole.split()))]
    texts = spark.createDataFrame(rows, "licence string, text string")
    return texts.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``digest`` of the canonical text, and ``licence``, null if the whole text is
    none of ``known(digest, licence)``. Texts without words match nothing. Further columns are ignored."""
    text = canonical(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.when(text != "", F.sha2(text, 256)).alias("digest"))
    return rows.join(known, "digest", "left").select("id", "digest", "licence")
