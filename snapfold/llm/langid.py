"""The language of a text, in two steps: first its family, then the language within it.

Languages of one family share much of their spelling, so a single classifier over
all languages mostly learns to tell families apart.  Here, linear support vector
machines first separate each family from the others.  Within the family, a machine
for each pair of languages looks only at what tells those two apart, and the
language with the most wins is chosen.

Features are runs of three bytes of the lower-cased text, in which everything that
is not a letter counts as a blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm import words
from snapfold.llm.linear import draw, fit_machine, sample_vectors, text_vectors

UNKNOWN = "und"

#: Families of some languages, by ISO 639-1 code.  Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Lower-cases ASCII; letters and non-ASCII bytes stay, all else becomes a blank.
_FOLDED = np.where(words.ALNUM, words.lower_ascii(np.arange(256, dtype=np.uint8)), 0x20)
_FOLDED[0x30:0x3A] = 0x20


@dataclass
class LanguageModel:
    """Linear machines for families and for pairs of languages."""

    languages: list[str]
    family: np.ndarray        # the family number of each language
    pairs: list[tuple[int, int]]
    weights: np.ndarray       # one column for each family, then one for each pair
    bias: np.ndarray

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language number of each vector, and a confidence from 0 to 1."""
        margins = vectors @ self.weights + self.bias
        n_families = self.family.max() + 1
        families = margins[:, :n_families]
        chosen = families.argmax(axis=1)
        votes = np.zeros((len(vectors), len(self.languages)), np.float32)
        votes[self.family[None, :] == chosen[:, None]] = 1e-3
        lead = np.full(len(vectors), np.inf)
        if n_families > 1:
            top = np.sort(families, axis=1)
            lead = top[:, -1] - top[:, -2]
        for k, (a, b) in enumerate(self.pairs, n_families):
            inside = self.family[a] == chosen
            won = 1 / (1 + np.exp(-4 * margins[:, k]))
            votes[:, a] += inside * won
            votes[:, b] += inside * (1 - won)
        best = votes.argmax(axis=1)
        rivals = np.maximum(np.bincount(self.family)[chosen] - 1, 1)
        alone = np.bincount(self.family)[chosen] == 1
        share = np.where(alone, 1, votes[np.arange(len(votes)), best] / rivals)
        return best, np.clip(share / (1 + np.exp(-4 * np.minimum(lead, 100))), 0, 1)


def fit_languages(labelled: DataFrame, per_language: int = 300, text_column: str = "text",
                  language_column: str = "lang", seed_column: str = "doc_id") -> LanguageModel:
    """Learn from texts with a known language.

    At most about ``per_language`` texts of each language are used; they are chosen
    by a hash of ``seed_column``, so the same rows are chosen on every run.  Rows
    without a language or without text teach nothing.  Raises ValueError if no row is left.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("label"),
                           F.col(seed_column).alias("seed")).where("text != ''")
    x, codes = sample_vectors(draw(rows, per_language), _FOLDED)
    languages = sorted(set(codes))
    y = np.array([languages.index(code) for code in codes])

    names = [_FAMILY_OF.get(code, code) for code in languages]
    order = sorted(set(names))
    family = np.array([order.index(name) for name in names])
    machines = [fit_machine(x, np.where(family[y] == k, 1.0, -1.0)) for k in range(len(order))]
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family[a] == family[b]]
    for a, b in pairs:
        own = (y == a) | (y == b)
        machines.append(fit_machine(x[own], np.where(y[own] == a, 1.0, -1.0)))
    weights, bias = zip(*machines)
    return LanguageModel(languages, family, pairs, np.array(weights, np.float32).T, np.array(bias))


def predict_language(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                     keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of the text.

    Nothing but the text is looked at.  A text that is null or has no letter gets
    ``und`` and a score of 0.  Columns of ``docs`` with these names are replaced.
    Rows are neither added nor dropped.  With ``keep_text`` the text stays, too; a copy
    of its column would cross to the workers a second time.
    """
    docs = docs.drop("lang_pred", "score")
    place = docs.columns.index(text_column)
    rest = [c for c in docs.columns if keep_text or c != text_column]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(place)):
                best, score = model.predict(text_vectors(block, _FOLDED))
                own = batch.slice(block.first, block.last - block.first).columns
                yield pa.RecordBatch.from_arrays(
                    [*[c for i, c in enumerate(own) if keep_text or i != place],
                     pa.array([model.languages[i] for i in best], pa.string()), pa.array(score, pa.float64())],
                    names=[*rest, "lang_pred", "score"])

    known = F.coalesce(F.regexp_like(F.col(text_column), F.lit(r"\p{L}")), F.lit(False))
    marked = docs.withColumn("has_letter__", known)
    schema = marked.select(*rest, "has_letter__").schema.add("lang_pred", "string").add("score", "double")
    rest.append("has_letter__")
    return marked.mapInArrow(rows, schema).select(
        *rest[:-1], F.when(F.col("has_letter__"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter__"), F.col("score")).otherwise(0.0).alias("score"))
