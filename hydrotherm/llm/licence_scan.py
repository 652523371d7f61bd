"""Licence texts found by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, copyright lines and
spelling. Once those are evened out, equal texts have equal digests, and a hash join
with the digests of known licences names them. Whole documents are looked up, and so is
every line that could be a known one-line notice. All steps are Spark SQL expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored
from .licences import LICENCE_DIGESTS, LICENCE_NOTICES, LICENCE_TEXTS

COPYRIGHT_LINE = r"(?m)^[ \t\x0B\f\r#*/;-]*+(?:copyright[ \t]*(?:\(c\)|©|[0-9<\[])|\(c\)|©)[^\n]*$"
# Spellings that count as the same, in canonical form.
SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("organisation", "organization"),
    ("acknowledgement", "acknowledgment"), ("https", "http"), ("copyright owner", "copyright holder"), ("non commercial", "noncommercial"),
]


def canonical_lines(text: Column) -> Column:
    """Non-empty lines of a text in canonical form: lower-case letters and digits with single spaces."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for other, usual in SPELLINGS:
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """(license, length, digest) of known texts; `texts` lists pairs of identifier and text."""
    rows = F.explode(F.from_json(F.lit(json.dumps([{"license": a, "text": b} for a, b in texts])), "array<struct<license:string,text:string>>"))
    canon = F.array_join(canonical_lines(F.col("t.text")), " ")
    named = spark.range(1).select(rows.alias("t")).select("t.license", canon.alias("c"))
    return named.select("license", F.length("c").alias("length"), F.sha2("c", 256).alias("digest")).dropDuplicates(["digest"])


def whole_licences(spark: SparkSession, texts: list[tuple[str, str]], digests: dict[str, list[str]]) -> DataFrame:
    """(digest, license) of licences known by their text or by the digests of its canonical form."""
    rows = json.dumps([{"digest": d, "license": name} for name, own in digests.items() for d in own])
    listed = spark.range(1).select(F.explode(F.from_json(F.lit(rows), "array<struct<digest:string,license:string>>")).alias("t")).select("t.*")
    return known_digests(spark, texts).select("digest", "license").union(listed).dropDuplicates(["digest"])


def find_licences(
    docs: DataFrame,
    texts: list[tuple[str, str]] = LICENCE_TEXTS,
    notices: list[tuple[str, str]] = LICENCE_NOTICES,
    digests: dict[str, list[str]] = LICENCE_DIGESTS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """For every row of `docs`: key, digest of its canonical text, license and notices.

    license names the known licence that the whole text is (null: none), and
    notices lists the licences that whole lines of it name, sorted. Null and
    empty texts, and texts of copyright lines alone, match nothing.
    """
    spark = docs.sparkSession
    lines = docs.select(F.col(key).alias("k"), canonical_lines(F.col(text)).alias("lines"))
    known = known_digests(spark, notices)
    # A line of another length cannot be a known notice, so only few lines are digested.
    lengths = [r["length"] for r in known.select("length").distinct().collect()]
    short = F.array_distinct(F.filter("lines", lambda line: F.length(line).isin(lengths)))
    rows = stored(lines.select("k", F.sha2(F.array_join("lines", " "), 256).alias("digest"), F.transform(short, lambda line: F.sha2(line, 256)).alias("short")), "canonical")
    named = rows.select("k", F.col("digest").alias("d"), F.explode("short").alias("digest")).join(known, "digest")
    named = named.groupBy("k", "d").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    whole = rows.select("k", "digest").join(whole_licences(spark, texts, digests), "digest", "left")
    same = whole["k"].eqNullSafe(named["k"]) & (whole["digest"] == named["d"])
    return whole.join(named, same, "left").select(
        whole["k"].alias(key), "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: the one that its whole text is, and those that its lines name."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
