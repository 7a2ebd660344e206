"""The quality of documents, judged by their text and by the site they come from.

A linear machine, learned from labelled documents, gives each text a probability of
being good.  Sites differ, and many have few documents, so the site's say is an
empirical Bayes estimate on two levels: a host's share of good documents is drawn
towards that of the whole corpus as if ``strength`` further documents had been seen,
and a path's share is drawn towards its host's in the same way.  A document's own
text then counts as evidence against the prior of its path, from which the document
itself is left out.

Further machines can judge the same texts by other labels, such as toxicity, in the
same pass.  A fluent text may well be toxic, so their scores stand apart from quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm import words
from snapfold.llm.linear import draw, fit_machine, sample_vectors, text_vectors
from snapfold.session import written

_AS_IS = np.arange(256, dtype=np.uint8)
SLOPE = 3.0                   # log odds for each unit of the machine's margin


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 600, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "good") -> tuple[np.ndarray, float]:
    """Learn from about ``per_label`` good and as many bad documents.

    ``labels`` has the documents' ids and ``label_column`` (boolean).  Only the labels drawn are
    joined with texts; there are at most ``4 * per_label``, so they are broadcast.
    """
    drawn = draw(labels.select(id_column, F.col(label_column).cast("string").alias("label"),
                               F.col(id_column).alias("seed")), per_label)
    texts = docs.join(F.broadcast(drawn), id_column).select(F.col(text_column).alias("text"), "label")
    x, found = sample_vectors(texts, _AS_IS)
    return fit_machine(x, np.where(np.array(found) == "true", 1.0, -1.0))


def _log_odds(p: Column) -> Column:
    return F.ln(p / (1 - p))


def judge_quality(docs: DataFrame, model: tuple[np.ndarray, float], host: Column, path: Column,
                  strength: float = 20.0, id_column: str = "doc_id", text_column: str = "text",
                  further: dict[str, tuple[np.ndarray, float]] | None = None) -> DataFrame:
    """``quality`` (0 to 1) of every document, and ``kept``: whether it is 0.5 or more.

    Also returns the two parts: ``text_quality`` and ``site_quality``.  One row per row of
    ``docs``.  A null or empty text has no evidence and gets its site's share.  Null
    hosts form one site, and so do a host's null paths.  ``further`` names more models of
    :func:`fit_quality`; each adds a column with the probability (0 to 1) that its label
    holds for the text, null for a null or empty one.
    """
    further = further or {}
    models = [model, *further.values()]
    weights = np.column_stack([w for w, _ in models]).astype(np.float32)
    bias = np.array([b for _, b in models])
    scores = [f"score_{k}" for k in range(len(further))]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [np.zeros((0, len(models)))]
            for block in words.blocks(batch.column("text")):
                found = SLOPE * (text_vectors(block, _AS_IS) @ weights + bias)
                odds.append(np.where(np.diff(block.bounds)[:, None] > 0, np.clip(found, -8, 8), np.nan))
            evidence, *others = np.concatenate(odds).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "host", "path")), pa.array(np.nan_to_num(evidence)),
                 *(pa.array(1 / (1 + np.exp(-o)), from_pandas=True) for o in others)],
                names=["id", "host", "path", "evidence", *scores])

    rows = docs.select(F.col(id_column).alias("id"), host.cast("string").alias("host"),
                       path.cast("string").alias("path"), F.col(text_column).alias("text"))
    schema = rows.drop("text").schema
    for name in ("evidence", *scores):
        schema = schema.add(name, "double")
    judged = written(rows.mapInArrow(judge, schema), "quality") \
        .withColumn("good", 1 / (1 + F.exp(-F.col("evidence"))))

    paths = judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("s"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))
    whole = hosts.agg(F.sum("host_s") / F.sum("host_n")).first()[0]
    overall = min(max(whole if whole is not None else 0.5, 0.01), 0.99)
    hosts = hosts.withColumn("host_share", (F.col("host_s") + strength * overall) / (F.col("host_n") + strength))
    sites = paths.join(hosts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of"))) \
        .select(F.col("host").alias("site_host"), F.col("path").alias("site_path"), "n", "s", "host_share")
    site = (F.col("s") - F.col("good") + strength * F.col("host_share")) / (F.col("n") - 1 + strength)
    odds = F.col("evidence") + _log_odds(F.col("site_quality")) - F.lit(float(np.log(overall / (1 - overall))))
    return (judged.join(sites, F.col("host").eqNullSafe(F.col("site_host"))
                        & F.col("path").eqNullSafe(F.col("site_path")))
            .withColumn("site_quality", F.least(F.greatest(site, F.lit(0.01)), F.lit(0.99)))
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .select(F.col("id").alias(id_column), "quality", (F.col("quality") >= 0.5).alias("kept"),
                    F.col("good").alias("text_quality"), "site_quality",
                    *[F.col(score).alias(name) for score, name in zip(scores, further)]))
