"""Spelling variants: rare words that differ in one letter from much more frequent ones.

Near words are found with an index of grams, runs of letters of varying length:

1. The dictionary holds the grams that many words contain.  From each letter on, a word is
   read as the longest gram of the dictionary, so frequent letter runs give long grams and
   no gram's list of words grows long.
2. One edit only changes the grams that read the edited place.  The most that any place
   affects is a word's bound: near words share all grams but so many.
3. So a word need only be listed under its rarest grams, one more than its bound.  Each list
   is merged by comparing the gram sets of its words, and what remains is verified letter
   by letter.

A list that is long all the same is cut into blocks, and every pair of blocks is merged in a
task of its own.  A task returns a row for each word, not for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm import words
from snapfold.llm.tables import whole_runs
from snapfold.session import written

SHORTEST, LONGEST = 2, 5      # letters of a gram, a word's two end marks included
MOST_GRAMS = 1 << 20          # the dictionary and the list sizes hold fewer than this, for each gram length
LIST_WORDS = 4096             # words of a list that one task compares at a time
SHORT_WORD = 32               # letters of words that are verified together
ONE_BLOCK = -1                # side of a word that is compared within its own block
HELD_RUNS = 1 << 20           # different words that a task counts before it sends them on

_LETTERS = np.zeros(256, bool)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = True


# -- words of texts -----------------------------------------------------------------------

def count_words(texts: DataFrame, shortest: int, text_column: str = "text") -> DataFrame:
    """How often each run of letters (A-Z, a-z, U+00C0 to U+00FF) occurs, A-Z in lower case.

    Runs of fewer than ``shortest`` letters are left out.  Returns the columns word and n.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.binary()).cast(pa.string()), pa.array(list(held.values()), pa.int64())],
                names=["word", "n"])

        for batch in batches:
            for block in words.blocks(batch.column("text")):
                data = words.lower_ascii(block.data)
                latin = data == 0xC3                       # first byte of U+00C0 to U+00FF
                inside = _LETTERS[data] | latin
                inside[1:] |= latin[:-1]
                found = words.find_words(words.Block(block.first, block.last, inside.view(np.uint8), block.bounds),
                                         np.arange(256) > 0)
                seconds = np.concatenate([[0], np.cumsum((data & 0xC0) == 0x80)])
                letters = found.ends - found.starts - (seconds[found.ends] - seconds[found.starts])
                long = letters >= shortest
                found = words.Words(found.starts[long], found.ends[long], found.bounds)
                _, first, n = np.unique(words.hash_words(data, found), return_index=True, return_counts=True)
                text = data.tobytes()
                for start, end, more in zip(found.starts[first].tolist(), found.ends[first].tolist(), n.tolist()):
                    word = text[start:end]
                    held[word] = held.get(word, 0) + more
                if len(held) > HELD_RUNS:
                    yield counted()
                    held.clear()
        yield counted()

    return (texts.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


# -- grams --------------------------------------------------------------------------------

@dataclass
class Counts:
    """How often the more frequent of some hashed grams occur."""

    grams: np.ndarray
    n: np.ndarray

    def of(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.grams):
            return np.zeros(len(grams), np.int64)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[at] == grams, self.n[at], 0)


@dataclass
class Letters:
    """Some words' code points between end marks, one word after another."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Letters:
        text = "".join(f"\x02{word}\x03" for word in column.to_pylist())
        ends = np.cumsum(pc.utf8_length(column).to_numpy(zero_copy_only=False).astype(np.int64) + 2)
        return cls(np.frombuffer(text.encode("utf-32-le"), np.uint32), np.concatenate([[0], ends[:-1]]), ends)

    def grams(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the hash of the gram from every place on, and whether it fits in the word."""
        places = np.arange(len(self.codes))
        room = np.repeat(self.ends, self.ends - self.starts) - places
        h = np.zeros(len(places), np.uint64)
        for length in range(1, LONGEST + 1):
            following = np.zeros(len(places), np.uint64)
            following[:max(len(places) - length + 1, 0)] = self.codes[length - 1:]
            h = words.mix(h * np.uint64(31) + following + np.uint64(length))
            if length >= SHORTEST:
                yield length, h.view(np.int64), room >= length


def decompose(letters: Letters, dictionary: Counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest known gram from every place on, whether there is one, and each word's bound.

    The dictionary holds the beginning of each of its grams, too.  So what is chosen depends on
    the gram's letters and the next one only.
    """
    places = np.arange(len(letters.codes))
    ends = np.repeat(letters.ends, letters.ends - letters.starts)
    for length, h, fits in letters.grams():
        if length == SHORTEST:
            chosen, exists, sizes = h.copy(), fits, np.full(len(h), length)
            longer = dictionary.of(h) > 0
        else:
            longer = longer & fits & (dictionary.of(h) > 0)
            chosen[longer], sizes[longer] = h[longer], length
    reads = np.minimum(places + sizes + (sizes < LONGEST), ends)
    # How many grams read each place; an edit can't be before the first end mark.
    steps = np.bincount(places[exists], minlength=len(places) + 1) - np.bincount(reads[exists], minlength=len(places) + 1)
    reading = np.cumsum(steps)[:-1]
    reading[letters.starts] = 0
    return chosen, exists, np.maximum.reduceat(reading, letters.starts)


def _frequent(grams: DataFrame, total: int) -> Counts:
    """Counts of the grams that make up a share of over 1 / ``MOST_GRAMS`` of all."""
    table = (grams.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > max(1, total / MOST_GRAMS))
             .toArrow().sort_by("gram"))
    return Counts(table["gram"].to_numpy(), table["n"].to_numpy())


def _gram_rows(*arrays: np.ndarray) -> pa.RecordBatch:
    grams, n = np.unique(np.concatenate(arrays), return_counts=True)
    return pa.RecordBatch.from_pydict({"gram": grams, "n": n})


# -- near words ---------------------------------------------------------------------------

def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one inserted, deleted or replaced code point turns each a into its b.

    Takes two string arrays of the same width, and no pair of equal strings.
    """
    n, width = len(a), a.dtype.itemsize // 4
    a, b = (x.view(np.uint32).reshape(n, width) for x in (a, b))
    lengths = (a > 0).sum(1) - (b > 0).sum(1)
    more, less = np.where(lengths[:, None] < 0, b, a), np.where(lengths[:, None] < 0, a, b)
    same = more == less
    first = same.argmin(1)
    moved = (more[:, 1:] == less[:, :-1]) | (np.arange(width - 1) < first[:, None])
    return np.where(lengths == 0, same.sum(1) == width - 1, (np.abs(lengths) == 1) & moved.all(1))


@dataclass
class Lists:
    """Some lists of words, one after another."""

    gram: np.ndarray
    side: np.ndarray
    ends: np.ndarray          # where each row's list ends
    masks: np.ndarray         # the word's grams as bits
    bounds: np.ndarray
    listed: np.ndarray        # the grams that list the word, filled up with the row's own
    lengths: np.ndarray
    texts: np.ndarray         # words of up to SHORT_WORD letters
    rows: pa.Table

    @classmethod
    def of(cls, rows: pa.Table) -> Lists:
        task, gram, side, masks, bounds = (rows[c].to_numpy() for c in ("task", "gram", "side", "grams", "bound"))
        offered = rows["listed"].combine_chunks()
        listed = np.repeat(gram[:, None], LONGEST + 1, axis=1)
        sizes = offered.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(gram)), sizes)
        listed[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = offered.flatten().to_numpy()
        return cls(gram, side, np.searchsorted(task, task, side="right"), masks.view(np.uint64), bounds, listed,
                   pc.utf8_length(rows["word"]).to_numpy(), np.array(rows["word"].to_pylist(), f"U{SHORT_WORD}"), rows)

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of near words in one list; a pair comes only from the first list that both are in."""
        held, size = [], 0
        at = np.arange(len(self.gram))
        for away in range(1, len(at)):
            at = at[at + away < self.ends[at]]
            if not len(at):
                break
            a, b = at, at + away
            mine, theirs = self.masks[a], self.masks[b]
            fits = (np.bitwise_count(mine & ~theirs) <= self.bounds[a]) & (np.bitwise_count(theirs & ~mine) <= self.bounds[b])
            a, b = a[fits], b[fits]
            held.append((a, b))
            size += len(a)
            if size > 1 << 16:
                yield self._verified(held)
                held, size = [], 0
        if size:
            yield self._verified(held)

    def _verified(self, held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        a, b = (np.concatenate(x) for x in zip(*held))
        keep = (np.abs(self.lengths[a] - self.lengths[b]) <= 1) & ((self.side[a] == ONE_BLOCK) | (self.side[a] != self.side[b]))
        a, b = a[keep], b[keep]
        near = one_edit(self.texts[a], self.texts[b])
        for i in np.flatnonzero(np.maximum(self.lengths[a], self.lengths[b]) > SHORT_WORD).tolist():
            pair = np.array([self.rows["word"][int(x)].as_py() for x in (a[i], b[i])])
            near[i] = one_edit(pair[:1], pair[1:])[0]
        a, b = a[near], b[near]
        earlier = np.zeros(len(a), bool)
        for grams in self.listed[a].T:
            earlier |= (grams < self.gram[a]) & (grams[:, None] == self.listed[b]).any(1)
        return a[~earlier], b[~earlier]


def near_words(counted: DataFrame) -> DataFrame:
    """For each word with near words: their number, and the most frequent of them with its n.

    ``counted`` has the columns word (distinct, not null) and n.
    """
    def all_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _gram_rows(*(h[fits] for _, h, fits in Letters.of(batch.column("word")).grams()))

    def chosen_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chosen, exists, _ = decompose(Letters.of(batch.column("word")), dictionary)
                yield _gram_rows(chosen[exists])

    def listings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            letters = Letters.of(batch.column("word"))
            chosen, exists, bounds = decompose(letters, dictionary)
            word = np.repeat(np.arange(batch.num_rows), letters.ends - letters.starts)[exists]
            chosen = chosen[exists]
            masks = np.zeros(batch.num_rows, np.uint64)
            np.bitwise_or.at(masks, word, np.uint64(1) << (chosen.view(np.uint64) & np.uint64(63)))
            sizes = list_sizes.of(chosen)
            order = np.lexsort((chosen, sizes, word))                # each word's rarest grams first
            word, chosen, sizes = word[order], chosen[order], sizes[order]
            rank = np.arange(len(word)) - np.searchsorted(word, word)
            repeated = np.concatenate([[False], (word[1:] == word[:-1]) & (chosen[1:] == chosen[:-1])])
            keep = (rank <= bounds[word]) & ~repeated
            word, chosen, sizes = word[keep], chosen[keep], sizes[keep]
            offsets = np.searchsorted(word, np.arange(batch.num_rows + 1))
            listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(chosen))
            # One row for each block that the word's own block is compared with.
            blocks = sizes // LIST_WORDS + 1
            row = np.repeat(np.arange(len(word)), blocks)
            other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            own = word[row] % blocks[row]
            pair = np.minimum(own, other) * blocks[row] + np.maximum(own, other)
            task = words.mix(chosen[row].view(np.uint64) + pair.astype(np.uint64)).view(np.int64)
            side = np.where(own == other, ONE_BLOCK, own > other).astype(np.int32)
            at = pa.array(word[row])
            yield pa.RecordBatch.from_arrays(
                [pa.array(task), pa.array(chosen[row]), pa.array(side), batch.column("word").take(at),
                 batch.column("n").take(at), pa.array(masks.view(np.int64)[word[row]]),
                 pa.array(bounds[word[row]].astype(np.int32)), listed.take(at)],
                names=["task", "gram", "side", "word", "n", "grams", "bound", "listed"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "task"):
            pairs = [*Lists.of(rows).near_pairs()]
            if not pairs:
                continue
            one, other = (np.concatenate([side[k] for side in pairs for k in order]) for order in ((0, 1), (1, 0)))
            texts, n = rows["word"].combine_chunks(), rows["n"].to_numpy()
            rank = np.empty(len(n), np.int64)
            rank[pc.array_sort_indices(texts).to_numpy()] = np.arange(len(n))
            order = np.lexsort((rank[other], -n[other], one))
            one, other = one[order], other[order]
            one, first, number = np.unique(one, return_index=True, return_counts=True)
            best = other[first]
            yield pa.RecordBatch.from_pydict({"word": texts.take(pa.array(one)), "n_near": number,
                                              "least": -n[best], "near": texts.take(pa.array(best))})

    letters = counted.agg(F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()[0]
    dictionary = _frequent(counted.mapInArrow(all_grams, "gram long, n long"), letters)
    list_sizes = _frequent(counted.mapInArrow(chosen_grams, "gram long, n long"), letters)
    lists = counted.mapInArrow(listings, "task long, gram long, side int, word string, n long, grams long, "
                                         "bound int, listed array<long>")
    return (lists.repartition("task").sortWithinPartitions("task")
            .mapInArrow(merge, "word string, n_near long, least long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("least", "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.least")).alias("near_n")))


def spelling_variants(texts: DataFrame, text_column: str = "text", shortest: int = 7, least: int = 2,
                      ratio: int = 10) -> DataFrame:
    """The words of some texts, each with the more frequent word that it is a variant of.

    Words are runs of at least ``shortest`` letters (see :func:`count_words`) that occur
    ``least`` times or more.  Two are near if one inserted, deleted or replaced letter turns one
    into the other.  A word's ``form`` is the most frequent word near to it (ties: the smallest
    in code-point order), if that occurs ``ratio`` times as often as the word.  ``root`` is where
    forms of forms end, the word itself if it has none.

    Returns word, form, root, n, n_near and form_n.  Null and empty texts have no words; copies
    of a text count as often as they come; no texts give no rows.
    """
    counted = written(count_words(texts, shortest, text_column).where(F.col("n") >= least), "counted-words")
    near = near_words(counted)
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = written(counted.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")),
        "near-words")
    # Every step multiplies n, so chains are short; each round doubles the steps that are followed.
    most = found.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
