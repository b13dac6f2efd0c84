"""From raw documents to coded training tokens, in five stages.

Each stage takes ``(spark, docs, store_dir)`` and returns the next documents; ``run`` writes
every stage's result to the shared scratch folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkstash.llm import decontaminate, jobs, language_id, simhash
from linkstash.session import cut_lineage
from linkstash.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Documents in a language that some documents are labelled with; others go, as do texts
    without letters.

    If no document is labelled, no language is known, and every text with a letter stays.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return docs.filter(language_id.language_of(spark, docs["text"], model, reject=True)["lang"] != language_id.UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, store_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return jobs.tempered_mixture(docs, place_col="place")


def write_tokens(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """The index of the token files that hold the mixture in its random order."""
    return jobs.write_document_tokens(docs, order_cols=["place"])


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, store_dir: str) -> DataFrame:
    """Apply all stages to the documents of a store folder and return the last one's result."""
    docs = read_table(spark, store_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, store_dir), "stage")
    return docs
