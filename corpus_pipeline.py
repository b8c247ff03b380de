"""From raw documents to a mixed, tokenised training corpus.

Each stage takes all documents that the stage before it kept; its result is
written as Parquet and read again, so a lost executor never costs more than
the stage that is running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.language import identify_language, learn_languages
from daybook.llm.mixing import in_mixed_order
from daybook.llm.near_copies import without_near_copies
from daybook.llm.pieces import encode_pieces, read_model
from daybook.llm.pii import mask_pii
from daybook.session import through_parquet
from daybook.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are written in."""
    judged = identify_language(docs, learn_languages(docs))
    return judged.where("not lang_rejected").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data masked in their texts."""
    return mask_pii(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents, laid out so that every stretch has the target mix of sources."""
    return in_mixed_order(docs)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, source and token ids, in the order of the mix."""
    return encode_pieces(docs.select("doc_id", "source", "text"), read_model()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("near_copies", one_of_each),
    ("personal_data", without_personal_data),
    ("source_mix", mixed),
    ("pieces", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised corpus of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = through_parquet(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
