"""Find documents that are a known licence text, or carry a known licence notice."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.license_texts import LICENSES, NOTICES

#: A line that only says who holds the copyright, or reserves all rights.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n©]*(?:copyright[^\p{L}\p{N}\n]*(?:\(c\)|c\b|©|\d{4}|<year>|\[year\])|©|\(c\)|all rights reserved[^\p{L}\p{N}\n]*$).*$"

#: Spellings that licence comparison treats as equal, as beginnings of words.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorise": "authorize",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisation": "capitalization",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "copyright owner": "copyright holder",
    "emphasise": "emphasize",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "maximise": "maximize",
    "modelled": "modeled",
    "non commercial": "noncommercial",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}


SPELLED = "|".join(f" {old}" for old in SPELLINGS)


def with_canonical_lines(texts: DataFrame, text_col: str) -> DataFrame:
    """``texts`` with ``__canonical``: the text in lower case, a space before each word.

    Copyright lines and punctuation are gone, and equivalent spellings have become one.  Line
    ends stay, so that lines can be looked up too.
    """
    bare = F.regexp_replace(F.lower(text_col), COPYRIGHT_LINE, "")
    words = F.concat(F.lit(" "), F.regexp_replace(F.regexp_replace(bare, r"[^\p{L}\p{N}\n]+", " "), r"\n ?", "\n "))
    plain = reduce(lambda c, pair: F.replace(c, F.lit(f" {pair[0]}"), F.lit(f" {pair[1]}")), SPELLINGS.items(), F.col("__words"))
    # Most texts have no such word: one look for all of them spares a pass for each.
    spelled = F.when(F.col("__words").rlike(SPELLED), plain).otherwise(F.col("__words"))
    return texts.withColumn("__words", words).withColumn("__canonical", spelled).drop("__words")


def digest(canonical: Column) -> Column:
    """The digest of a canonical text, however it is broken into lines."""
    return F.sha2(F.trim(F.regexp_replace(canonical, r"[ \n]+", " ")), 256)


def known_digests(spark: SparkSession, texts: dict[str, tuple[str, ...]]) -> DataFrame:
    """The ``digest`` of each given text, its licence (the first id where texts are equal) and its first words."""
    ids, all_ = [k for k, of in texts.items() for _ in of], [t for of in texts.values() for t in of]
    rows = spark.createDataFrame(pa.table({"id": pa.array(ids, pa.string()), "text": pa.array(all_, pa.string())}))
    begin = F.regexp_extract("__canonical", r"^\s*(\S+(?: \S+)?)", 1)
    known = with_canonical_lines(rows, "text").groupBy(digest(F.col("__canonical")).alias("__digest"))
    return known.agg(F.min("id").alias("__id"), F.min(begin).alias("__begin"))


def scan_licenses(
    docs: DataFrame,
    *,
    text_col: str = "text",
    licenses: dict[str, tuple[str, ...]] = LICENSES,
    notices: dict[str, tuple[str, ...]] = NOTICES,
) -> DataFrame:
    """``docs`` with a struct ``license``: digest, license_id and notices.

    ``license_id`` names the licence whose text the whole document is, null if none; both
    are compared by the digest of their canonical form, in a hash join with the given texts.
    ``notices`` lists, in order and once each, the licences that a line of the document grants
    by a known notice.  Both lists are given by the caller and sent to every executor, so the
    rows stay put.  Of the lines only those that begin like a notice are looked up.

    A null text has a null digest and licence and no notices; an empty one matches nothing.
    Equal rows get equal results.  Other columns pass through; an empty table stays empty.
    """
    spark = docs.sparkSession
    whole = known_digests(spark, licenses).select("__digest", "__id")
    lines = known_digests(spark, notices).where("__begin != ''").collect()
    by_line = F.create_map(*[F.lit(x) for r in lines for x in (r["__digest"], r["__id"])]).cast("map<string, string>")
    begins = "|".join(sorted({r["__begin"] for r in lines})) or "(?!)"  # words of letters and digits only
    alike = F.filter(F.split("__canonical", "\n"), lambda line: line.rlike(f"^ *(?:{begins})(?: |$)"))
    found = F.transform(alike, lambda line: F.try_element_at(by_line, digest(line)))
    return (
        with_canonical_lines(docs, text_col)
        .withColumn("__digest", digest(F.col("__canonical")))
        .withColumn("__notices", F.coalesce(F.array_distinct(F.array_compact(found)), F.array().cast("array<string>")))
        .join(F.broadcast(whole), "__digest", "left")
        .withColumn("license", F.struct(*[F.col(f"__{c}").alias(n) for c, n in (("digest", "digest"), ("id", "license_id"), ("notices", "notices"))]))
        .select(*[f"`{c}`" for c in docs.columns if c != "license"], "license")
    )
