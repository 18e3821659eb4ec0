"""Audience-sentiment analytics on Spark.

The library turns stored comment exports and landed API pages into per-creator
sentiment scores: it cleans and samples comments per creator, labels them with an
emoji lexicon, a blank rule and a batched language model, and combines the labels
into confidence-weighted scores per platform and across platforms.

Every step is a ``DataFrame -> DataFrame`` function so that steps compose with
``DataFrame.transform`` and Catalyst plans the whole chain at once.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
