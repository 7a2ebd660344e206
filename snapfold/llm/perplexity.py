"""Scoring texts with a language model whose counts live in a Bloom filter.

The model knows how often single words and pairs of neighbours occur in the training
texts.  Counts are held on a logarithmic scale: a word or pair that occurred about 2 ** k
times stands in the filter k + 1 times, as item 1, item 2 and so on.  Asking for these
items one after another until one is missing gives the count back, a little too high in
rare cases and never too low.  That takes one to two bytes for an entry, however long the
words are.

Texts become arrays of 64-bit word hashes, with an end token after each text; this token
also is the neighbour of the next text's first word.  Tasks count hashes before anything is
shuffled, so a frequent word costs no more than a rare one.

The filter is cut into parts by hash.  All parts go to every worker while they are small
enough; beyond ``broadcast_bytes`` the words of many texts together travel to the parts
instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm import words
from snapfold.llm.tables import runs
from snapfold.session import written

END = np.uint64(0xE7D0F7E87)          # stands for the end of a text
COUNTED_TOKENS = 1 << 22              # tokens that a task counts at a time
ITEM_BITS = 12                        # filter size for each item
CHUNK_TOKENS = 1 << 20                # tokens that ask for their counts together
COMMON_WORDS = 1 << 22                # most words whose exact counts go to every worker
BROADCAST_BYTES = 128 << 20
PRIOR = 4.0                           # weight of a word's own frequency, in occurrences


# -- counts in a Bloom filter -------------------------------------------------------------

def levels_of_counts(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7 and so on."""
    return np.frexp(counts.astype(float))[1]


#: The middle of the counts of each level; level 0 is an absent entry.
COUNT_OF_LEVEL = np.array([0.0] + [(2.0 ** (k - 1) + 2.0 ** k - 1) / 2 for k in range(1, 65)])


def _items(keys: np.ndarray, level: int | np.ndarray, blocks: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block that each item belongs to, and its six bits there."""
    h = words.mix(keys + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    at = ((h >> np.uint64(36)) * np.asarray(blocks).astype(np.uint64)) >> np.uint64(28)
    bits = np.zeros(len(h), np.uint64)
    for k in range(6):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return at, bits


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The blocks of a filter that holds the counts of some keys."""
    levels = levels_of_counts(counts)
    blocks = np.zeros(max(1, int(levels.sum()) * ITEM_BITS // 64 + 1), np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at, bits = _items(keys[levels >= level], level, len(blocks))
        np.bitwise_or.at(blocks, at.astype(np.int64), bits)
    return blocks


def probe(blocks: np.ndarray, start: np.ndarray, size: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The level of every key in the filter part at ``start``: items are tried until one is missing."""
    found = np.zeros(len(keys), np.uint8)
    left = np.flatnonzero(size)
    for level in range(1, len(COUNT_OF_LEVEL)):
        at, bits = _items(keys[left], level, size[left])
        left = left[blocks[start[left] + at.astype(np.int64)] & bits == bits]
        if not len(left):
            break
        found[left] = level
    return found


@dataclass
class Filter:
    """All parts' blocks, one after another; a key's first bits name its part."""

    blocks: np.ndarray
    starts: np.ndarray
    shift: int

    def levels(self, keys: np.ndarray) -> np.ndarray:
        part = (keys >> np.uint64(self.shift)).astype(np.int64)
        return probe(self.blocks, self.starts[part], self.starts[part + 1] - self.starts[part], keys)


# -- texts as arrays of hashes ------------------------------------------------------------

def _tokens(block: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """An end token, then each text's words and its end; and where each text's tokens start."""
    lowered = words.Block(block.first, block.last, words.lower_ascii(block.data), block.bounds)
    found = words.find_words(lowered)
    bounds = found.bounds + np.arange(1, len(found.bounds) + 1)
    tokens = np.insert(words.hash_words(lowered.data, found), found.bounds, END)
    return tokens, bounds


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return words.hash_windows(tokens, 2)


def _split(keys: np.ndarray, shift: int) -> Iterator[tuple[int, slice]]:
    """Each part that sorted keys belong to, with their range."""
    parts = (keys >> np.uint64(shift)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(keys)]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield int(parts[first]), slice(first, last)


# What tasks count.  Words and pairs have parts of their own.
WORDS, HELD_OUT_WORDS, PAIRS = 0, 1, 2


@dataclass
class Model:
    """Counts of the training texts."""

    parts: DataFrame           # part, is_pair, blocks
    exact: DataFrame           # word, n (in training texts), n_all (in all texts)
    n_tokens: int              # in training texts
    n_words: int               # different ones in training texts
    n_all: int                 # in all texts
    shift: int
    n_bytes: int               # of all blocks


def fit_counts(docs: DataFrame) -> Model:
    """Count the words and pairs of the rows (text, learn) with ``learn``, and the words of all others."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shift = 64 - max(4, (4 * tasks - 1).bit_length())

    def counted(held: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for kind, arrays in held.items():
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *arrays]), return_counts=True)
            arrays.clear()
            for part, own in _split(keys, shift):
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([2 * part + (kind == PAIRS)], pa.int32()), "kind": pa.array([kind], pa.int32()),
                    "keys": [keys[own].tobytes()], "counts": [counts[own].astype(np.uint32).tobytes()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {WORDS: [], HELD_OUT_WORDS: [], PAIRS: []}
        size = 0
        for batch in batches:
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for block in words.blocks(batch.column("text")):
                tokens, bounds = _tokens(block)
                learned = np.repeat(learn[block.first:block.last], np.diff(bounds))
                held[WORDS].append(tokens[1:][learned])
                held[HELD_OUT_WORDS].append(tokens[1:][~learned])
                held[PAIRS].append(_pairs(tokens)[learned])
                size += len(learned)
                if size > COUNTED_TOKENS:
                    yield from counted(held)
                    size = 0
        yield from counted(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "part"):
            packed = rows["keys"].to_pylist()
            held_out = np.repeat(rows["kind"].to_numpy() == HELD_OUT_WORDS, [len(k) // 8 for k in packed])
            keys, place = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True)
            counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32)
            n_all = np.bincount(place, counts, len(keys)).astype(np.int64)
            n = np.bincount(place, counts * ~held_out, len(keys)).astype(np.int64)
            part = rows["part"][0].as_py()
            exact = [[], [], []] if part % 2 else [keys.view(np.int64), n, n_all]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part // 2], pa.int32()), pa.array([part % 2 == 1]),
                 pa.array([build_filter(keys[n > 0], n[n > 0]).tobytes()], pa.binary()),
                 *(pa.array([x], pa.list_(pa.int64())) for x in exact)],
                names=["part", "is_pair", "blocks", "word", "n", "n_all"])

    counts = docs.mapInArrow(count, "part int, kind int, keys binary, counts binary")
    parts = written(counts.repartition("part").sortWithinPartitions("part").mapInArrow(
        merge, "part int, is_pair boolean, blocks binary, word array<long>, n array<long>, n_all array<long>"),
        "word-counts")
    exact = parts.select(F.explode(F.arrays_zip("word", "n", "n_all")).alias("w")).select("w.*")
    n_tokens, n_words, n_all = exact.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("n_all")).first()
    n_bytes = parts.agg(F.sum(F.octet_length("blocks"))).first()[0]
    return Model(parts.select("part", "is_pair", "blocks"), exact, n_tokens or 0, n_words or 0, n_all or 0,
                 shift, n_bytes or 0)


# -- scores -------------------------------------------------------------------------------

Levels = Callable[[np.ndarray], np.ndarray]


def pair_scores(tokens: np.ndarray, word_levels: Levels, pair_levels: Levels, n_tokens: int, n_words: int) -> np.ndarray:
    """log10 of each token's probability after its neighbour; the first token is only a neighbour.

    A word's frequency after its neighbour is smoothed by its frequency anywhere, and that by
    one more occurrence of every word and of one unknown word.
    """
    different, place = np.unique(tokens, return_inverse=True)
    alone = COUNT_OF_LEVEL[word_levels(different)][place]
    different, place = np.unique(_pairs(tokens), return_inverse=True)
    together = COUNT_OF_LEVEL[pair_levels(different)][place]
    anywhere = (alone[1:] + 1) / (n_tokens + n_words + 1)
    return np.log10((together + PRIOR * anywhere) / (np.maximum(alone[:-1], together) + PRIOR))


def _filters(parts: DataFrame, shift: int) -> list[Filter]:
    """The filters of single words and of pairs, on the driver."""
    table = parts.toArrow().sort_by("part")
    filters = []
    for is_pair in (False, True):
        own = table.filter(pc.equal(table["is_pair"], is_pair))
        sizes = np.zeros(1 << (64 - shift), np.int64)
        sizes[own["part"].to_numpy()] = pc.binary_length(own["blocks"]).to_numpy() // 8
        blocks = [np.frombuffer(b.as_buffer(), np.uint64) for b in own["blocks"]]
        filters.append(Filter(np.concatenate([np.zeros(0, np.uint64), *blocks]),
                              np.concatenate([[0], np.cumsum(sizes)]), shift))
    return filters


def _tokenised(rows: DataFrame) -> DataFrame:
    """The rows in chunks of about ``CHUNK_TOKENS`` tokens, written once: chunk, rows, tokens, bounds.

    ``rows`` holds each document's id and whether it is held out.
    """
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, tokens, bounds, size = [], [], [], 0

        def chunk() -> pa.RecordBatch:
            own = pa.concat_arrays(docs)
            ends = np.concatenate([[1], 1 + np.cumsum(np.concatenate([np.diff(b) for b in bounds]))])
            # Each block starts with an end token of its own, which all but the first can do without.
            words_ = np.concatenate([tokens[0], *(t[1:] for t in tokens[1:])])
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                 pa.array([words_.tobytes()], pa.binary()), pa.array([ends.astype(np.int64).tobytes()], pa.binary())],
                names=["rows", "tokens", "bounds"])

        for batch in batches:
            ids = pa.StructArray.from_arrays([batch.column("doc_id"), batch.column("held_out")], ["doc_id", "held_out"])
            for block in words.blocks(batch.column("text")):
                own, ends = _tokens(block)
                docs.append(ids.slice(block.first, block.last - block.first))
                tokens.append(own)
                bounds.append(ends)
                size += len(own)
                if size >= CHUNK_TOKENS:
                    yield chunk()
                    docs, tokens, bounds, size = [], [], [], 0
        if docs:
            yield chunk()

    kind = rows.schema["doc_id"].dataType.simpleString()
    chunks = rows.mapInArrow(tokenise, f"rows array<struct<doc_id: {kind}, held_out: boolean>>, tokens binary, bounds binary")
    return written(chunks.withColumn("chunk", F.monotonically_increasing_id()), "tokens")


def _asked(chunks: DataFrame, model: Model) -> DataFrame:
    """The chunks with ``answers``: the levels of their different words and pairs, in order.

    Every chunk sends its sorted keys to the parts that hold them, and gets back their levels.
    """
    shift = model.shift

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, packed in zip(batch.column("chunk"), batch.column("tokens")):
                tokens = np.frombuffer(packed.as_buffer(), np.uint64)
                for is_pair, keys in enumerate((np.unique(tokens), np.unique(_pairs(tokens)))):
                    rows = [(2 * part + is_pair, keys[own].tobytes()) for part, own in _split(keys, shift)]
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([r[0] for r in rows], pa.int32()), "keys": pa.array([r[1] for r in rows], pa.binary()),
                        "chunk": pa.array([chunk.as_py()] * len(rows), pa.int64())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, blocks = -1, np.zeros(0, np.uint64)
        for batch in batches:
            out = []
            for part, own, keys in zip(*(batch.column(c) for c in ("part", "blocks", "keys"))):
                if own.is_valid:
                    held, blocks = part.as_py(), np.frombuffer(own.as_py(), np.uint64)
                    out.append(None)
                    continue
                asked = np.frombuffer(keys.as_buffer(), np.uint64)
                size = np.full(len(asked), len(blocks) if held == part.as_py() else 0)
                out.append(probe(blocks, np.zeros(len(asked), np.int64), size, asked).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("chunk"), batch.column("part"), pa.array(out, pa.binary())], names=["chunk", "part", "levels"])

    questions = chunks.select("chunk", "tokens").mapInArrow(ask, "part int, keys binary, chunk long")
    parts = model.parts.select((2 * F.col("part") + F.col("is_pair").cast("int")).alias("part"), "blocks")
    answers = (questions.unionByName(parts, allowMissingColumns=True)
               .repartition("part").sortWithinPartitions("part", F.isnull("blocks"))
               .mapInArrow(answer, "chunk long, part int, levels binary").where("levels IS NOT NULL")
               .groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("part", "levels"))).alias("answers")))
    return chunks.join(answers, "chunk")


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """How probable every text is, in a model learned from the texts that aren't held out.

    Returns a row for each document, with its tokens, how many of them occur in training, and two scores.  Words are split at ASCII
    white space, without regard to the case of A-Z; the end of a text counts as a token.
    ``base_score`` sums log10 of (c + 1) / (N + V + 1) over the tokens, c being a token's exact
    count, N all and V the different tokens in training; ``score`` comes from pairs of
    neighbours.  A null or empty text has its end as only token.  A document is learned from if
    ``held_out`` is null.  Repeated rows count, and are returned, as often as they come.
    Without training texts every token has probability 1 in both scores.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    model = fit_counts(rows.select("text", (~F.col("held_out")).alias("learn")))
    n_tokens, n_words = model.n_tokens, model.n_words
    base = n_tokens + n_words + 1
    often = F.col("n_all") > model.n_all / COMMON_WORDS          # true for at most so many words
    common = model.exact.where(often).select("word", "n").toArrow().sort_by("word")
    send = docs.sparkSession.sparkContext.broadcast
    exact = send((common["word"].to_numpy(), common["n"].to_numpy()))

    def scored_block(ids: pa.Array, held: pa.Array, tokens: np.ndarray, bounds: np.ndarray, word_levels: Levels,
                     pair_levels: Levels) -> pa.RecordBatch:
        known, counts = exact.value
        logs = np.log10((np.append(counts, 0) + 1) / base)
        scores = pair_scores(tokens, word_levels, pair_levels, n_tokens, n_words)
        different, place = np.unique(tokens[1:].view(np.int64), return_inverse=True)
        at = np.minimum(np.searchsorted(known, different), max(len(known) - 1, 0))
        rare = known[at] != different if len(known) else np.ones(len(different), bool)
        base_scores = np.where(rare, 0.0, logs[at])[place]
        is_known = (~rare & (np.append(counts, 0)[at] > 0))[place]
        starts = bounds[:-1] - 1
        is_rare = rare[place]
        offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(is_rare, starts, dtype=np.int32))])
        return pa.RecordBatch.from_arrays(
            [ids, held, pa.array(np.diff(bounds)), pa.array(np.add.reduceat(is_known, starts, dtype=np.int64)),
             pa.array(np.add.reduceat(base_scores, starts)), pa.array(np.add.reduceat(scores, starts)),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[1:].view(np.int64)[is_rare]))],
            names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                ids, held = (batch.column(c).slice(block.first, block.last - block.first) for c in ("doc_id", "held_out"))
                yield scored_block(ids, held, *_tokens(block), *(f.levels for f in filters.value))

    def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs_, packed, ends, answers in zip(*(batch.column(c) for c in ("rows", "tokens", "bounds", "answers"))):
                tokens, bounds = np.frombuffer(packed.as_buffer(), np.uint64), np.frombuffer(ends.as_buffer(), np.int64)
                is_pair = answers.values.field("part").to_numpy() % 2 == 1
                levels = answers.values.field("levels")
                # Parts follow each other as their keys do, so the levels are those of the sorted keys.
                of_words, of_pairs = (np.frombuffer(b"".join(levels.filter(pa.array(own)).to_pylist()), np.uint8)
                                      for own in (~is_pair, is_pair))
                yield scored_block(*docs_.values.flatten(), tokens, bounds, lambda keys: of_words, lambda keys: of_pairs)

    if model.n_bytes <= broadcast_bytes:
        filters = send(_filters(model.parts, model.shift))
        score_all = score
    else:
        filters = None
        rows, score_all = _asked(_tokenised(rows), model), score_chunks

    scored = rows.mapInArrow(score_all, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                                    "base_score double, score double, rare array<long>")
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    # Rare words' exact counts are looked up by a join; none of them is frequent enough to hold it up.
    found = (scored.select("row", F.explode("rare").alias("word")).join(model.exact.where(~often), "word")
             .groupBy("row").agg(F.sum(F.log10((F.col("n") + 1) / F.lit(base))).alias("rare_score"),
                                 F.count_if(F.col("n") > 0).alias("rare_known")))
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")
