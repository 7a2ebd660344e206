"""Documents that contain test items of a benchmark.

A short item inside a long document has a tiny Jaccard similarity with it, so the
search is for containment: the share of the item's word shingles that the document
holds.  It works on minimum hashes of the items only:

* An item of n shingles that must have k of them in
  a document is represented by the n - k + 1 shingles with the smallest hashes.
  A document that holds k shingles of the item holds one of these for certain, so
  no match is lost, and documents with fewer than k shingles are never looked up.
* Documents stream past these hashes.  Where one is met, the document's shingles
  are compared with the items' in full, as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.session import written

BROADCAST_ROWS = 500_000      # of two or three numbers and a short text: some 50 MB in memory

#: Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = (r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF"
            r"\x{20000}-\x{3FFFF}])")


def _words(text: Column) -> Column:
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, width: int, join) -> Column:
    """``join`` applied to each run of ``width`` words, or to all words if there are fewer."""
    runs = F.transform(words, lambda w, i: join(w, *[F.get(words, i + k) for k in range(1, width)]))
    return F.array_distinct(F.slice(runs, 1, F.greatest(F.size(words) - width + 1, F.lit(1))))


def _small(df: DataFrame) -> DataFrame:
    """Marks a table for broadcasting if its counted rows allow it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_test_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every document and test item of which it holds ``percent`` of the shingles or more.

    Words are runs of letters and digits, compared without case; in scripts without
    spaces between words, every letter is a word.  Returns the two
    ids, ``n_shared`` (distinct shingles in common) and ``containment`` (their share
    of the item's).

    * Texts that are null, empty or without words match nothing.
    * An item of fewer than ``width`` words has its word sequence as its only shingle.
      For such items, documents are also cut into shingles of the items' own lengths.
    * Rows without an id cannot be named and are left out.
    * Rows that share an id count as one document with the shingles of all of them.
    """
    items = (items.select(F.col(item_column).alias("item"), _words(F.col(item_text_column)).alias("words"))
             .where("item IS NOT NULL AND size(words) > 0")
             .select("item", F.least(F.size("words"), F.lit(width)).alias("length"), _shingles(F.col("words"), width, lambda *w: F.concat_ws(" ", *w)).alias("shingles"))
             .withColumn("n", F.size("shingles"))
             .withColumn("needed", F.ceil(F.col("n") * percent / 100).cast("int")))
    items = written(items, "test-items")
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect()) or [width]

    def probes(join) -> Column:
        return F.explode(F.concat(*[_shingles(F.col("words"), n, join) for n in lengths]))

    # The hash of a shingle here equals that of its words below: both see the joined text.
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    minima = items.select(F.explode(F.slice(hashes, 1, F.col("n") - F.col("needed") + 1)).alias("hash"),
                          "needed").groupBy("hash").agg(F.min("needed").alias("needed"))

    docs = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("body")) \
        .where("doc IS NOT NULL AND body IS NOT NULL")
    split = docs.select("doc", _words(F.col("body")).alias("words")).where("size(words) > 0")
    met = (split.select("doc", F.size("words").alias("size"),
                        probes(lambda *w: F.xxhash64(F.concat_ws(" ", *w))).alias("hash"))
        .join(_small(minima), "hash").where("size >= needed").select("doc").distinct())
    met = written(met, "documents-met")

    parts = items.select("item", "n", "needed", F.explode("shingles").alias("shingle"))
    # Texts are joined as they are: split into words they are twice as large.
    shared = (docs.join(_small(met), "doc", "left_semi")
              .select("doc", _words(F.col("body")).alias("words")).where("size(words) > 0")
              .select("doc", probes(lambda *w: F.concat_ws(" ", *w)).alias("shingle"))
              .join(_small(parts), "shingle").distinct()
              .groupBy("doc", "item", "n", "needed").agg(F.count("*").alias("n_shared")))
    return shared.where("n_shared >= needed").select(
        F.col("doc").alias(id_column), F.col("item").alias(item_column), "n_shared",
        (F.col("n_shared") / F.col("n")).alias("containment"))
