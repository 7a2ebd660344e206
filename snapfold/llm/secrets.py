"""Secrets in texts, scanning each distinct content once per rule.

Contents are addressed by their SHA-256.  A ledger, kept as Parquet, records which
rules have been applied to which content and what they found.  A scan of many
versions of many files therefore reads only contents, or rules, that the ledger
does not know, and joins the findings back to every version with that content.
A rule whose pattern changes is a new rule.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.session import path_exists

SPAN_TYPE = "array<struct<start:int,place:int,end:int,kind:string,rule:string>>"
LEDGER = f"blob binary, rules array<string>, secrets {SPAN_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has enough characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        """Identifies the rule and its present form."""
        text = f"{self.pattern}\n{self.group}\n{self.least}"
        return f"{self.kind}:{hashlib.sha256(text.encode()).hexdigest()[:16]}"


BASE_RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Headers of private keys, and personal tokens of code hosts.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
RULES = BASE_RULES + MORE_RULES


def _parts(text: Column, rule: Rule, place: int) -> Column:
    """The lengths of a rule's matches, of what is wanted in them, and of the text before each."""
    pattern = F.lit(rule.pattern)
    lengths = [F.transform(texts, F.length) for texts in (
        F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)))]
    parts = F.arrays_zip(*[a.alias(n) for a, n in zip(lengths, ("between", "match", "value"))])
    return F.when(F.array_contains("rules", rule.key) & F.regexp_like(text, pattern),
                  F.struct(F.lit(place).alias("place"), parts.alias("parts")))


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The spans of each blob that has any, from rows (blob, text, rules).

    Where a match starts is the sum of the lengths before it.
    """
    each = F.array_compact(F.array(*[_parts(F.col("text"), r, i) for i, r in enumerate(rules)]))
    parts = blobs.select("blob", F.explode(each).alias("of")).select(
        "blob", "of.place", F.posexplode("of.parts").alias("pos", "part")).select("blob", "place", "pos", "part.*")
    end = F.sum(F.col("between") + F.coalesce("match", F.lit(0))).over(
        Window.partitionBy("blob", "place").orderBy("pos")).cast("int")
    kinds, keys, least = (F.array(*[F.lit(v) for v in values]) for values in zip(*[(r.kind, r.key, r.least) for r in rules]))
    span = F.struct((F.col("end") - F.col("match")).alias("start"), "place", "end",
                    F.get(kinds, "place").alias("kind"), F.get(keys, "place").alias("rule"))
    return (parts.withColumn("end", end).where(F.col("value") >= F.get(least, "place"))
            .groupBy("blob").agg(F.collect_list(span).cast(SPAN_TYPE).alias("secrets")))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                  text_column: str = "text") -> DataFrame:
    """The secrets in every version, and a ledger that is complete for them.

    ``versions`` has a row for each version of each file, with any columns, and
    ``ledger`` is the folder of the ledger, which need not exist.  Returns the
    rows of ``versions`` without the text, plus ``blob`` (SHA-256 of the content)
    and ``secrets``: the spans as an array of structs by start, then rule, with
    ``start`` and ``end`` (exclusive) in code points.  Columns of ``versions`` with
    one of these names are replaced.

    A null text counts as empty.  Repeated rows stay.  An empty table gives an
    empty result.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text_column), F.lit(""))
    versions = versions.drop("blob", "secrets").withColumn("blob", F.unhex(F.sha2(content, 256)))
    blobs = versions.groupBy("blob").agg(F.any_value(content).alias("text"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    if path_exists(spark, ledger):
        seen = (spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
                .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
        blobs = (blobs.join(seen, "blob", "left")
                 .withColumn("rules", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
                 .where(F.size("rules") > 0))
    else:
        blobs = blobs.withColumn("rules", keys)
    (blobs.select("blob", "rules").join(_scan(blobs, rules), "blob", "left")
     .withColumn("secrets", F.coalesce("secrets", F.array().cast(SPAN_TYPE))).write.mode("append").parquet(ledger))

    known = spark.read.schema(LEDGER).parquet(ledger).where(F.size("secrets") > 0)
    hits = (known.select("blob", F.explode("secrets").alias("secret"))
            .where(F.col("secret.rule").isin([r.key for r in rules]))
            .groupBy("blob").agg(F.array_sort(F.collect_set("secret")).alias("secrets")))
    return (versions.drop(text_column).join(hits, "blob", "left")
            .withColumn("secrets", F.coalesce("secrets", F.array().cast(SPAN_TYPE))))


def span_list(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every span; overlapping spans become one mark.

    A null text stays null.
    """
    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        piece = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.array_append(state["parts"], piece)).otherwise(state["parts"])
                        .cast("array<string>").alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    cut = F.aggregate(secrets, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)
