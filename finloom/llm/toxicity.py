"""Toxicity classifier: logistic regression over the words, word pairs and skip-grams that a text contains.

What a text contains counts, not how often or how much else there is, so a few toxic words in a long text
weigh as much as in a short one. The L1 penalty leaves few weights to send to the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from finloom.llm import ftrl

GRAMS = ftrl.Grams(patterns=((0,), (0, 1), (0, 2)), lower=True, punctuation=False, present=True)
SETTINGS = ftrl.Settings(rounds=8, alpha=3.0, l1=20.0, l2=0.01, positive=6.0)


def toxicity_scores(docs: DataFrame, labels: DataFrame, settings: ftrl.Settings = SETTINGS) -> DataFrame:
    """Score every text of ``docs(doc_id, text)``; 1 is toxic. ``labels(doc_id, label)`` teaches, see ``ftrl.train``."""
    return ftrl.score(docs, ftrl.train(docs, labels, GRAMS, settings))
