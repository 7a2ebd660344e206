"""Clean a corpus of documents for training, in stages.

Every stage reads the documents that the one before kept.  ``STAGES`` lists them;
:func:`run` applies them to the table ``documents`` of a folder.  All stages but the
last return the columns of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import bpe, decontaminate, jobs, langid, neardup, secrets
from snapfold.llm.tables import read
from snapfold.session import new_run_dir, written


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Label every document with its language; one without any letter goes.

    The language learned from the text replaces ``lang``.
    """
    del spark, tables_dir
    model = langid.fit_languages(docs.where(~jobs.held_out()))
    labelled = langid.predict_language(docs, model, keep_text=True)
    return (labelled.where(F.col("lang_pred") != langid.UNKNOWN)
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    del spark, tables_dir
    kept = neardup.near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    leaks = decontaminate.find_test_items(docs, read(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passwords, keys and tokens out of the texts; every document stays."""
    del tables_dir
    found = secrets.scan_versions(docs.withColumn("body__", F.col("text")),
                                  new_run_dir(spark, "secret-ledger"), text_column="body__")
    text = secrets.redact(F.col("text"), F.col("secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")) \
        .select(*docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's tokens and whether they give the text back.

    ``ids`` are packed 32-bit integers, ``n_tokens`` is their number, and ``restored`` says
    whether the text decoded from them equals the input; a null text counts as empty.
    """
    del spark, tables_dir
    tokenizer = bpe.Tokenizer(bpe.read_vocabulary())
    coded = docs.withColumn("coded__", bpe.encode_and_decode(F.col("text"), tokenizer))
    return coded.withColumns({
        "ids": F.col("coded__.ids"), "restored": F.col("coded__.text") == F.coalesce("text", F.lit("")),
        "n_tokens": (F.octet_length("coded__.ids") / 4).cast("long")}).drop("coded__")


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("test items", without_test_items),
    ("secrets", without_secrets),
    ("tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each one's result."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
