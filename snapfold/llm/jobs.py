"""The operators applied to whole tables of a folder, with their working parameters.

Each function takes the session and the folder, and returns one row per document
or per finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import (bpe, chat, decontaminate, langid, licenses, neardup, passages, perplexity,
                          quality, rules, secrets, whitening)
from snapfold.llm.tables import read
from snapfold.session import new_run_dir


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark, to keep test data out of training."""
    return decontaminate.find_test_items(read(spark, tables_dir, "documents"),
                                         read(spark, tables_dir, "benchmark"))


def secret_spans(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Where every document holds passwords, keys and tokens, by kind and place.

    Given the same ``ledger`` folder, a later call scans only texts that are new.
    """
    versions = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.scan_versions(versions, ledger or new_run_dir(spark, "secret-ledger"))
    base = [rule.kind for rule in secrets.BASE_RULES]
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in base]
    base_spans = secrets.span_list(F.filter("secrets", lambda s: s["kind"].isin(base)))
    return found.select("doc_id", *counts, F.sha2(base_spans, 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal documents; the one with the smallest id of each is kept."""
    return neardup.near_duplicates(read(spark, tables_dir, "documents"), width=3, percent=85)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = bpe.Tokenizer(bpe.read_vocabulary())
    coded = read(spark, tables_dir, "documents").select(
        "doc_id", bpe.encode_and_decode(F.col("text"), tokenizer).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2("coded.text", 256).alias("decoded_sha256"))


def held_out(id_column: str = "doc_id"):
    """A third of all documents, from which no model learns."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(3)) == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled ones outside the held-out third."""
    docs = read(spark, tables_dir, "documents")
    model = langid.fit_languages(docs.where(~held_out()))
    return langid.predict_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by its text, source and language, and its toxicity by its text."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(~held_out())
    model = quality.fit_quality(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    toxic = quality.fit_quality(docs, labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")),
                                label_column="toxic")
    return quality.judge_quality(docs, model, host=F.col("source"), path=F.col("lang"),
                                 further={"toxicity": toxic})


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the measures they rest on."""
    return rules.apply_rules(read(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, and where."""
    found = licenses.find_licenses(read(spark, tables_dir, "documents"))
    for column in ("base_labels", "labels"):
        found = found.withColumn(column, F.array_join(column, ","))
    return found


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document repeats from earlier ones, and a digest of the rest."""
    cut = passages.remove_repeated_passages(read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings differ most, at variance one."""
    return whitening.whiten(read(spark, tables_dir, "embeddings"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is in a language model learned from six sevenths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return perplexity.score_texts(read(spark, tables_dir, "documents"), held_out)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations as training text, read back from that text."""
    formatted = chat.format_conversations(turns)
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned_texts", "")
    return (chat.read_turns(formatted)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                    F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                    "formatted_chars"))
