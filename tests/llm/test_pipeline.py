"""Stages from documents to training data."""

from __future__ import annotations

import corpus_pipeline

from .texts import words


def test_copies_with_four_fifths_in_common_are_removed(spark, make_docs):
    text = words(3, 204)
    changed = [*text[:180], *words(4, 24)]  # 176 of 224 word sequences in common: too few
    near = [*text[:184], *words(5, 20)]  # 180 of 220: between 80 and 85 percent
    docs = make_docs([(1, " ".join(text)), (2, " ".join(near)), (3, " ".join(words(6, 204)))])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_duplicates(spark, docs, "").collect()) == [1, 3]
    docs = make_docs([(1, " ".join(text)), (2, " ".join(changed))])
    assert corpus_pipeline.keep_one_of_duplicates(spark, docs, "").count() == 2
