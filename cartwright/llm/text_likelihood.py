"""Log-likelihood of texts under a probabilistic suffix tree learned from the corpus.

The tree predicts the next letter from the letters before it. Its states are contexts of
different lengths: a longer context becomes a state only if the letters that follow it
differ from what the next shorter state predicts by more than chance explains. A state's
distribution is smoothed by that of its parent, and each letter of a text is scored in
the state of the longest suffix before it.

The tree grows with the corpus, so it stays a table: each sequence of letters that occurs
in a text has a row with the likelihood of its last letter. Workers hold the frequent
sequences only, and rare ones are looked up by a join.

The plain likelihood by word frequencies is returned beside it, to compare texts with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.storage import land

#: Letters (bytes) in the longest context, and the absolute discount of its counts.
LONGEST, DISCOUNT = 5, 0.75
#: Letter sequences and words that make up a smaller share of the corpus are not held by the workers but looked
#: up by a join. So workers hold at most 1 / LEAST_LETTERS sequences and 1 / LEAST_WORDS words at any size.
LEAST_LETTERS, LEAST_WORDS = 2e-7, 1e-6
#: Added to each word's count in the likelihood by word frequencies.
ADDED = 0.1
#: Bytes of text worked on at once.
PIECE = 1 << 22

#: The word that ends each text; no word of a text can hold this character.
END = "\n"
_LETTERS = 256


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of each text; letters A-Z are lower-cased."""
    for text in texts.cast(pa.binary()):
        yield (text.as_py() or b"").lower().split()


def _letters(words: list[bytes]) -> bytes:
    """A text's words, with spaces between them. No letter is a zero byte."""
    return b" ".join(words).replace(b"\0", b"\1")


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each letter, the ``LONGEST`` letters before it and itself as a number, and where each text begins.

    Zero bytes stand for the letters before a text.
    """
    gap = bytes(LONGEST)
    letters = np.frombuffer(gap + gap.join(texts), np.uint8).astype(np.int64)
    codes = letters.copy()
    for k in range(1, LONGEST + 1):
        codes[k:] |= letters[:-k] << (8 * k)
    starts = np.r_[0, np.cumsum([len(t) for t in texts])[:-1]].astype(np.int64)
    return codes[letters > 0], starts


def _pieces(texts: pa.Array) -> Iterator[tuple[list[list[bytes]], int]]:
    """Words of consecutive texts, about ``PIECE`` bytes at a time, and the number of texts before them."""
    held, size, done = [], 0, 0
    for words in _words(texts):
        held.append([*words, END.encode()])
        size += sum(map(len, words)) + len(words)
        if size > PIECE:
            yield held, done
            held, size, done = [], 0, done + len(held)
    if held:
        yield held, done


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lesson = batch.column(1).to_numpy(zero_copy_only=False)
        for words, first in _pieces(batch.column(0)):
            texts = [_letters(w) for w in words]
            places, codes = pd.factorize(_windows(texts)[0])
            taught = np.repeat(lesson[first:first + len(texts)], [len(text) for text in texts])
            counts = np.bincount(places, taught, len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def totals(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts = Counter()
    for batch in batches:
        for words in _words(batch.column(0)):
            counts.update(words)
            counts[END.encode()] += 1
            if len(counts) > 500_000:
                yield totals(counts)
                counts.clear()
    yield totals(counts)


def _grow(windows: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """Likelihood of the last letter of each window of ``size`` letters.

    ``shorter`` has that of the windows without their first letter, which is what the next
    shorter state predicts. A context and the letters after it are at most 256 rows.
    """
    after = Window.partitionBy(F.shiftright("code", 8))
    seen = F.col("n") > 0
    total, kinds = F.greatest(F.sum("n").over(after), F.lit(1)), F.sum(seen.cast("int")).over(after)
    spare = DISCOUNT * F.col("kinds") / F.col("total")
    # Both sums are over the letters seen after the context; all others share what is left.
    gain = F.sum(F.when(seen, F.col("chance") * F.ln(F.col("chance") / F.col("lower")))).over(after)
    rest = spare * F.ln(spare) * (1 - F.sum(F.when(seen, F.col("lower"))).over(after))
    # The gain in likelihood must exceed the price of one parameter for each letter told apart. It is null if none was seen.
    state = F.col("total") * (gain + rest) > F.col("kinds") * F.ln("total") / 2
    return (windows.where(F.col("size") == size).select("code", "n", F.expr(f"code & {(1 << 8 * (size - 1)) - 1}L").alias("suffix"))
            .join(shorter.select(F.col("code").alias("suffix"), F.col("chance").alias("lower")), "suffix")
            .withColumns({"total": total, "kinds": kinds})
            .withColumn("chance", F.greatest(F.col("n") - DISCOUNT, F.lit(0)) / F.col("total") + spare * F.col("lower"))
            .withColumn("state", state)
            .select("code", "n", F.when(F.col("state"), F.col("chance")).otherwise(F.col("lower")).alias("chance")))


def letter_likelihoods(texts: DataFrame) -> DataFrame:
    """The suffix tree of a table of texts, each with a flag whether to learn from it.

    Returns each sequence of ``LONGEST`` + 1 letters in any text as ``code``, how often it occurs
    in the texts to learn from as ``n``, and the likelihood of its last letter as ``chance``.
    """
    windows = land(texts.mapInArrow(_count_windows, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), "windows")
    sizes = F.explode(F.sequence(F.lit(1), F.lit(LONGEST + 1))).alias("size")
    windows = land(windows.select("code", "n", sizes)
                   .withColumn("code", F.col("code").bitwiseAND(F.expr("shiftleft(1L, 8 * size) - 1")))
                   .groupBy("size", "code").agg(F.sum("n").alias("n")), "shorter_windows")
    tree = texts.sparkSession.range(1).select(F.col("id").alias("code"), F.lit(1 / _LETTERS).alias("chance"))
    for size in range(1, LONGEST + 2):
        tree = _grow(windows, tree, size)
    return land(tree, "suffix_tree")


def _score(model):
    """Both likelihoods of each text, but for words and letter sequences that the workers don't hold: these are listed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, letter_chances, words, word_chances = model.value
        held, letter_chances = pd.Index(codes), np.r_[letter_chances, 0]  # the last is for those not held, at -1
        known = dict(zip(words, word_chances.tolist(), strict=True))
        for batch in batches:
            rows, ids = batch.column("row"), batch.column("id")
            for texts, first in _pieces(batch.column("text")):
                frequent, n_frequent, rare = [], [], []
                for words in texts:
                    values = np.fromiter(map(known.get, words, repeat(np.nan)), np.float64, len(words))
                    missing = np.flatnonzero(np.isnan(values))
                    frequent.append(float(np.nansum(values)))
                    n_frequent.append(len(values) - len(missing))
                    rare.append([words[k] for k in missing])
                codes, starts = _windows([_letters(words) for words in texts])
                at = held.get_indexer(codes)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.add.reduceat(at < 0, starts, dtype=np.int64))], pa.int32()),
                                                 pa.array(codes[at < 0]))
                yield pa.RecordBatch.from_pydict({
                    "row": rows.slice(first, len(texts)), "id": ids.slice(first, len(texts)),
                    "score": np.add.reduceat(letter_chances[at], starts), "rare_letters": lists,
                    "base_score": pa.array(frequent, pa.float64()), "n_known": pa.array(n_frequent, pa.int64()),
                    "rare_words": pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))})
    return run


def score_likelihood(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text by what the rows where ``training`` holds teach; one row per input row.

    A text's tokens are its words, split at ASCII white space, with A-Z lower-cased, and one
    end. Returns the id, ``n_tokens``, ``n_known`` (tokens that occur in the training rows),
    ``train_tokens`` (their number there), ``base_score`` (log10 likelihood by word frequency,
    ``ADDED`` added to each count and one unseen word allowed for) and ``score`` (log10
    likelihood by the suffix tree, over all letters, word ends and the end of the text).

    Null and empty texts have one token, their end. Repeated rows count each time; a null id is
    kept. Where ``training`` is null or holds for no row, nothing is learned from the row, or all
    letters are equally likely. Other columns are ignored; texts are read whole.
    """
    text, lesson = F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("lesson")
    counts = land(docs.where(training).select(text).mapInArrow(_count_words, "word string, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least_word, share = max(total * LEAST_WORDS, 1), total + ADDED * (kinds + 1)
    word_chance = F.log10((F.coalesce("n", F.lit(0)) + ADDED) / share)
    tree = letter_likelihoods(docs.select(text, lesson)).select("code", "n", F.log10("chance").alias("chance"))
    least_letters = max((tree.agg(F.sum("n")).first()[0] or 0) * LEAST_LETTERS, 1)
    # At most 1 / LEAST_LETTERS and 1 / LEAST_WORDS rows.
    letters = tree.where(F.col("n") >= least_letters).select("code", "chance").toArrow()
    words = counts.where(F.col("n") >= least_word).select(F.col("word").cast("binary"), word_chance.alias("chance")).toArrow()
    model = docs.sparkSession.sparkContext.broadcast((letters["code"].to_numpy(), letters["chance"].to_numpy(),
                                                      words["word"].to_pylist(), words["chance"].to_numpy()))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), text)
    kind = docs.schema[id_column].dataType.simpleString()
    scored = land(rows.mapInArrow(_score(model), f"row long, id {kind}, score double, rare_letters array<long>, "
                                                 "base_score double, n_known long, rare_words array<string>"), "likelihoods")
    rare_words = (scored.select("row", F.explode("rare_words").alias("word"))
                  .join(counts.where(F.col("n") < least_word), "word", "left")
                  .select("row", word_chance.alias("word"), F.col("n").isNotNull().cast("long").alias("known"), F.lit(0.0).alias("letter")))
    rare_letters = (scored.select("row", F.explode("rare_letters").alias("code"))
                    .join(tree.where(F.col("n") < least_letters), "code")
                    .select("row", F.lit(0.0).alias("word"), F.lit(0).cast("long").alias("known"), F.col("chance").alias("letter")))
    rare = rare_words.unionByName(rare_letters).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("word", "known", "letter")))

    def plus(column: str, rest: str) -> Column:
        return (F.col(column) + F.coalesce(rest, F.lit(0))).alias(column)

    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column), (F.col("n_known") + F.size("rare_words")).alias("n_tokens"), plus("n_known", "known"),
        F.lit(total).cast("long").alias("train_tokens"), plus("base_score", "word"), plus("score", "letter"))
