"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as
``(spark, docs, root)``, and returns those it keeps with the same columns; the
last returns training sequences. ``run`` writes every stage's result as Parquet
below the checkpoint root and hands the next stage the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landreg.llm import language, mixture, near_text, packing, personal_data
from landreg.tables import load, written

#: Documents whose most likely language has a lower probability are rejected.
LEAST_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents written in one of the languages that their labels teach; texts without letters go.

    If no document has a label, all texts with letters stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = language.predict(docs.select("text", F.struct("*").alias("document")), model)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_text.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with placeholders for personal data."""
    return personal_data.redact_personal_data(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mixture of sources draws them."""
    return mixture.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences that hold every document of the mixture."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("personal data", without_personal_data),
    ("mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
