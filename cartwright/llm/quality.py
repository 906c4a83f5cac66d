"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Every path in a tree is a rule:
a conjunction of comparisons. A logistic model with a lasso penalty keeps the few rules
that matter, and these become one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.labelled import fit_logistic, labelled_sample, logistic
from cartwright.llm.storage import land

#: Labelled documents that the rules are learned from, at most.
SAMPLE_ROWS = 20_000
TREES, DEPTH, LASSO = 12, 3, 0.002

STATISTICS = ["words", "word_length", "longest_word", "upper_share", "digit_share", "space_share", "symbol_share",
              "stop_share", "repeated_next", "distinct_words", "words_per_line", "repeated_lines", "bare_symbols"]

_UPPER, _DIGIT = slice(65, 91), slice(48, 58)
#: Characters that are rare in prose, and those that end or join its clauses.
_SYMBOLS = np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8)
_STOPS = np.frombuffer(b".,;:?", np.uint8)
_WHITE = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)


def text_statistics(text: str | None) -> list[float]:
    """The values of :data:`STATISTICS`; shares are of the text's bytes, words or lines. All 0 without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    n = len(words)
    return [float(n), sum(map(len, words)) / n, float(max(map(len, words))), float(counts[_UPPER].sum()),
            float(counts[_DIGIT].sum()), float(counts[_WHITE].sum()), float(counts[_SYMBOLS].sum()),
            float(counts[_STOPS].sum()), sum(map(bytes.__eq__, words, words[1:])) / n, len(set(words)) / n,
            n / len(lines), 1 - len(set(lines)) / len(lines), sum(not w.isalnum() for w in words if len(w) == 1) / n]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([text_statistics(t.as_py()) for t in batch.column(1)], np.float64).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(values[:, k]) for k in range(len(STATISTICS)))],
                                         ["id", *STATISTICS])


@dataclass(frozen=True, order=True)
class Condition:
    """One comparison of a rule."""

    statistic: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def rule_column(rule: Rule) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    return reduce(Column.__and__, (c.column() for c in rule)).cast("double")


def tree_rules(description: str) -> list[Rule]:
    """The rules in the text form of a tree ensemble: one for each node below a root."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [step for step in path if step[0] < len(m[1])]
            path.append((len(m[1]), Condition(STATISTICS[int(m[2])], m[3] == ">", float(m[4]))))
            rules.add(tuple(sorted({c for _, c in path})))
    return sorted(rules)


@dataclass(frozen=True)
class QualityRules:
    """A fitted ensemble: an intercept and the rules that have a weight."""

    intercept: float
    rules: list[tuple[float, Rule]]

    def score(self) -> Column:
        """The probability of good quality, as an expression over the statistics."""
        return logistic(self.intercept, [rule_column(rule) * weight for weight, rule in self.rules])


def fit_rules(rows: DataFrame) -> QualityRules:
    """Learn rules from ``label`` and the statistics; ``rows`` is a bounded sample."""
    rules: list[Rule] = []
    if len(rows.select("label").distinct().take(2)) == 2:
        vectors = VectorAssembler(inputCols=STATISTICS, outputCol="_statistics").transform(rows)
        forest = RandomForestClassifier(featuresCol="_statistics", labelCol="label", numTrees=TREES, maxDepth=DEPTH,
                                        featureSubsetStrategy="onethird", seed=11).fit(vectors)
        rules = tree_rules(forest.toDebugString)
    names = [f"_rule{k}" for k in range(len(rules))]
    held = rows.select("label", *[rule_column(rule).alias(name) for name, rule in zip(names, rules, strict=True)])
    intercept, weights = fit_logistic(held, names, LASSO)
    return QualityRules(intercept, [(w, rule) for w, rule in zip(weights, rules, strict=True) if w])


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> DataFrame:
    """The id, ``score`` (0 to 1, higher: more likely good) and statistics, one row per input row.

    ``labels`` holds 1 for good and 0 for bad documents, of which at most ``SAMPLE_ROWS``
    are used. Null and empty texts have statistics of 0 and are scored by these. Repeated
    rows are scored alike, a null id is kept. Without labels of both classes all scores
    are equal. Other columns are ignored; texts are read whole.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = ", ".join([f"id {kind}", *(f"{s} double" for s in STATISTICS)])
    measured = land(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                    .mapInArrow(_measure, schema), "text_statistics")
    sample = labelled_sample(labels, id_column, label_column, SAMPLE_ROWS)
    known = land(measured.join(F.broadcast(sample), "id"), "labelled_statistics")  # at most SAMPLE_ROWS small rows
    return measured.select(F.col("id").alias(id_column), fit_rules(known).score().alias("score"), *STATISTICS)
