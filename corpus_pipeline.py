"""From raw documents to a training mix, in stages that each keep a table of documents.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with
the columns they came with. `run` writes every stage's result before the next one
reads it, so a stage that loses executors repeats only its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotherm.llm import decontaminate, language_id, mixing, secret_scan, simhash
from hydrotherm.llm.common import stored


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def _free(docs: DataFrame, name: str) -> str:
    """`name`, with underscores put before it until no column of `docs` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a number for each row, stored so that every reader sees the same numbers, and that column's name."""
    row = _free(docs, "_row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a recognised language and fill in `lang` where it is missing.

    Documents without a text or a single letter go, labelled or not. The languages
    are learned from the labels of the documents themselves; without any label,
    `lang` stays empty. Repeated rows are treated alike, and no documents give none.
    """
    model = language_id.train(docs)
    if not model.languages:
        # Without a single label there is no language to tell apart.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = _free(docs, "_language")
    named = docs.select(*_columns(docs), language_id.language_of(spark, model, F.col("text")).alias(found))
    known = named.where(F.col(f"{found}.lang_pred") != language_id.UNDETERMINED)
    lang = F.coalesce("lang", F.col(f"{found}.lang_pred"))
    return known.select(*[lang.alias(c) if c == "lang" else F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id.

    Rows are told apart by number, so unrelated texts stay even if they share
    a doc_id or have none. A row without a doc_id stands for its group only
    if no other row does. Of repeated rows one stays; no documents give none.
    """
    rows, row = _numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")).alias("key")
    groups = simhash.near_duplicates(rows.select(key, "text"), key="key")
    first = groups.where("key.row = component_id.row").select(F.col("key.row").alias(row))
    # The list of documents that stay grows with the corpus, so it is never broadcast.
    return rows.join(first.hint("merge"), row, "left_semi").select(*_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents of which less than a twentieth of the words repeats benchmark passages.

    Documents without words stay, repeated rows are judged alike, and no documents give none.
    """
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    passages = _free(docs, "_passages")
    marked = decontaminate.mark_passages(docs, benchmark, into=passages)
    hit = decontaminate.contaminated(F.col(f"{passages}.n_hit"), F.col(f"{passages}.n_words"))
    return marked.where(~hit).select(*_columns(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep all documents, with a mark in place of each secret and n_chars counted anew where the text changed.

    Null texts stay null, repeated rows are redacted alike, and no documents give none.
    """
    table = secret_scan.train(secret_scan.labelled_strings(docs))
    secrets, clean = _free(docs, "_secrets"), _free(docs, "_clean")
    found = secret_scan.find_secrets(docs, table, into=secrets)
    found = found.select(*_columns(docs), secrets, secret_scan.redact(F.col("text"), F.col(secrets)).alias(clean))
    length = F.when(F.size(secrets) > 0, F.length(clean).cast("long"))
    new = {"text": lambda: F.col(clean), "n_chars": lambda: F.coalesce(length, "n_chars")}
    return found.select(*[new[c]().alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for, numbered by `copy` from 1.

    An input column named `copy` stays, and the number is then called `_copy`.
    Documents without words are never taken; no documents give none.
    """
    rows, row = _numbered(docs)
    copies, number = _free(rows, "_copies"), _free(docs, "copy")
    taken = mixing.mix(rows, row=row).where("taken > 0").select(row, F.expr("cast(taken / size as int)").alias(copies))
    # Like the documents themselves, the list of those taken is never broadcast.
    mixed = rows.join(taken.hint("merge"), row)
    return mixed.select(*_columns(docs), F.explode(F.sequence(F.lit(1), F.col(copies))).alias(number))


STAGES = [
    ("language ID", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
