"""Quality classifier: logistic regression over hashed word n-grams, where punctuation and case count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finloom.llm import ftrl

GRAMS = ftrl.Grams(patterns=((0,), (0, 1)), lower=False, punctuation=True, present=False)
SETTINGS = ftrl.Settings(rounds=6, alpha=1.0, l1=3.0)


def quality_scores(docs: DataFrame, labels: DataFrame, settings: ftrl.Settings = SETTINGS) -> DataFrame:
    """Score every text of ``docs(doc_id, text)``; 1 is best. ``labels(doc_id, label)`` teaches, see ``ftrl.train``."""
    return ftrl.score(docs, ftrl.train(docs, labels, GRAMS, settings))
