"""Toxicity by class-conditional Kneser-Ney models of letters within words.

One model is estimated from toxic documents and one from ordinary ones. Both fall back
to the same distribution for what they have rarely seen: Kneser-Ney continuation counts
over all documents. A word that neither class knows is therefore equally likely under
both and says nothing, while an inflected or new form of a toxic word still shares most
of its letter sequences. Each word gets the difference of its two log-likelihoods by
length, and the document is judged by its most toxic words and by its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.labelled import fit_logistic, labelled_sample, logistic
from cartwright.llm.storage import land

#: Length of the longest letter sequence in bytes, and the absolute discount of its counts.
ORDER, DISCOUNT = 6, 0.75
#: Labelled documents that the class counts and the calibration use at most.
SAMPLE_ROWS = 30_000
#: A word is judged as if it had this many letters at least; so many words speak for a document.
SHORT_WORD, TOP_WORDS = 7, 3
#: Bytes of text worked on at once.
PIECE = 1 << 20

#: Letters A-Z become a-z, other ASCII characters end a word.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _pieces(text: str | None) -> Iterator[bytes]:
    """The text's letters in pieces that end between words."""
    letters = (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS)
    start = 0
    while start < len(letters):
        end = start + PIECE
        end = len(letters) if end >= len(letters) else max(letters.rfind(b" ", start, end), start) + 1
        end = end if end > start + 1 or len(letters) == start + 1 else min(start + PIECE, len(letters))
        yield letters[start:end] + b" "
        start = end


def letter_sequences(letters: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each letter and each end of a word: the sequence that ends there, as a number,
    and where its word begins among them.

    A sequence holds the last ``ORDER`` bytes but none from before the word, so that a
    leading zero byte stands for the word's beginning.
    """
    text = np.frombuffer(letters, np.uint8)
    place = np.arange(len(text), dtype=np.int32)
    ends = text == 32
    before = np.empty(len(text), np.int32)
    before[0] = -1
    np.maximum.accumulate(np.where(ends, place, -1)[:-1], out=before[1:])
    length = place - before
    codes = text.astype(np.int64)
    for k in range(1, ORDER):
        codes[k:] |= np.where(length[k:] > k, text[:-k].astype(np.int64) << (8 * k), 0)
    used = ~ends | (length > 1)
    return codes[used], np.flatnonzero(length[used] == 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each letter sequence in all, toxic and ordinary texts of a batch."""
    for batch in batches:
        seen: dict[int, list[np.ndarray]] = {-1: [], 0: [], 1: []}
        for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            for piece in _pieces(text.as_py()):
                seen[-1 if label is None else int(label)].append(letter_sequences(piece)[0])
            if sum(map(len, seen[-1])) > PIECE:
                yield from _totals(seen)
        yield from _totals(seen)


def _totals(seen: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for label, parts in seen.items():
        if parts:
            places, codes = pd.factorize(np.concatenate(parts))
            counts = np.bincount(places, minlength=len(codes))
            none = np.zeros(len(codes), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts if label == 1 else none),
                                              pa.array(counts if label == 0 else none)], ["code", "toxic", "ordinary"])
            parts.clear()


def _shared_backoff(sequences: DataFrame) -> DataFrame:
    """Kneser-Ney probability of the last byte of each sequence of ``ORDER - 1`` bytes.

    The count of a shorter sequence is the number of different longer ones that end with
    it. Each order falls back to the next shorter one, the last to all bytes alike.
    """
    orders = [sequences.select("code")]
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("code").bitwiseAND(F.lit(2 ** (8 * size) - 1))
        orders.append(land(orders[-1].groupBy(shorter.alias("code")).agg(F.count(F.lit(1)).alias("n")), "backoff_counts"))
    lower = None
    for size, counts in enumerate(reversed(orders[1:]), 1):
        before = F.shiftright("code", 8).alias("before")
        totals = counts.groupBy(before).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        here = counts.withColumn("before", before).join(totals, "before")
        if lower is None:
            here = here.withColumn("lower", F.lit(1 / 256))
        else:
            suffix = F.col("code").bitwiseAND(F.lit(2 ** (8 * (size - 1)) - 1))
            here = here.withColumn("suffix", suffix).join(lower, "suffix")
        chance = (F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("lower")) / F.col("total")
        lower = land(here.select(F.col("code").alias("suffix"), chance.alias("lower")), "backoff")
    return lower


def _class_model(counts: DataFrame, backoff: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Log-likelihood ratio of each sequence seen in a class, and of an unseen byte after each context."""
    seen = counts.where("toxic + ordinary > 0").withColumn("before", F.shiftright("code", 8))
    kinds = [F.sum(F.col(c)).alias(f"{c}_total") for c in ("toxic", "ordinary")]
    kinds += [F.sum((F.col(c) > 0).cast("int")).alias(f"{c}_kinds") for c in ("toxic", "ordinary")]
    contexts = land(seen.groupBy("before").agg(*kinds), "class_contexts")

    def fallback(c: str) -> Column:
        return F.coalesce(F.try_divide(DISCOUNT * F.col(f"{c}_kinds"), F.col(f"{c}_total")), F.lit(1.0))

    def chance(c: str) -> Column:
        own = F.try_divide(F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)), F.col(f"{c}_total"))
        return F.coalesce(own, F.lit(0.0)) + fallback(c) * F.col("lower")

    suffix = F.col("code").bitwiseAND(F.lit(2 ** (8 * (ORDER - 1)) - 1))
    known = (seen.withColumn("suffix", suffix).join(backoff, "suffix").join(contexts, "before")
             .select("code", F.log(chance("toxic") / chance("ordinary")).cast("float").alias("ratio")))
    unseen = contexts.select(F.col("before").alias("code"),
                             F.log(fallback("toxic") / fallback("ordinary")).cast("float").alias("ratio"))
    return known.toPandas(), unseen.toPandas()


def _evidence(model):
    """Per text: the ratio by length of its most toxic words, and of the whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, unseen = (pd.Index(codes) for codes, _ in model.value)
        ratios, unseen_ratios = (np.append(r, np.float32(0)) for _, r in model.value)  # the last for what isn't found
        for batch in batches:
            top, whole = [], []
            for text in batch.column(1):
                best, total, letters = np.zeros(TOP_WORDS), 0.0, 0
                for piece in _pieces(text.as_py()):
                    codes, starts = letter_sequences(piece)
                    if not len(starts):
                        continue
                    at = known.get_indexer(codes)
                    values = ratios[at]
                    missing = np.flatnonzero(at < 0)
                    values[missing] = unseen_ratios[unseen.get_indexer(codes[missing] >> 8)]
                    words = np.add.reduceat(values, starts) / np.maximum(np.diff(np.append(starts, len(codes))), SHORT_WORD)
                    best = np.sort(np.append(best, words))[-TOP_WORDS:]
                    total, letters = total + float(values.sum()), letters + len(codes)
                top.append(float(best.mean()))
                whole.append(total / max(letters, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(top, pa.float64()), pa.array(whole, pa.float64())],
                                             ["id", "top_words", "whole_text"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> DataFrame:
    """The id, ``score`` (0 to 1, higher: more likely toxic) and evidence, one row per input row.

    ``labels`` holds 1 for toxic and 0 for ordinary documents. A sample of at most
    ``SAMPLE_ROWS`` of them teaches the two classes; the backoff counts cover all texts.
    Every worker holds all letter sequences of the sample, at about 25 bytes each.

    Null and empty texts have no evidence and get the score of a text without any toxic
    word. Repeated rows are scored alike, a null id is kept. Without labels of both classes
    all scores are equal. Other columns are ignored; texts are read whole.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = labelled_sample(labels, id_column, label_column, SAMPLE_ROWS)
    teachers = F.broadcast(sample.where("part > 0").select("id", "label"))  # at most SAMPLE_ROWS small rows
    counts = land(texts.join(teachers, "id", "left").select("text", "label")
                  .mapInArrow(_count, "code long, toxic long, ordinary long")
                  .groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "letter_counts")
    tables = _class_model(counts, _shared_backoff(counts))
    model = docs.sparkSession.sparkContext.broadcast([(t["code"].to_numpy(), t["ratio"].to_numpy()) for t in tables])

    kind = docs.schema[id_column].dataType.simpleString()
    evidence = land(texts.mapInArrow(_evidence(model), f"id {kind}, top_words double, whole_text double"), "toxicity")
    features = ["top_words", "whole_text"]
    held_back = evidence.join(F.broadcast(sample.where("part = 0").select("id", "label")), "id")
    intercept, weights = fit_logistic(held_back, features)
    score = logistic(intercept, [F.col(f) * w for f, w in zip(features, weights, strict=True)])
    return evidence.select(F.col("id").alias(id_column), score.alias("score"), *features)
