"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the input table directory
and ``docs`` is the previous stage's output. Null and empty texts pass every filter, very long
texts are evaluated without truncation, and empty input produces empty output.

Every stage except the last returns only the columns of ``documents``, drops rows with a null id,
and deduplicates by id, keeping the row with the greatest text. The last stage stores every row
because mixing can repeat documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.llm import queries
from curbline.llm.decontamination import detect_contamination
from curbline.llm.frames import deduplicate_by_id, read_table, working_space
from curbline.llm.mixing import apply_mix
from curbline.llm.near_dedup import find_near_duplicates
from curbline.llm.toxicity import score_toxicity
from curbline.operators.joins import look_up
from curbline.sources.scratch import IterationState

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the labels in ``sf_dir``."""
    docs = _deduplicate_documents(docs)
    scores = score_toxicity(docs, queries.train_lexicon(spark, sf_dir))
    return _exclude_documents(docs, scores.filter("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    docs = _deduplicate_documents(docs)
    return _exclude_documents(docs, find_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with an item in the ``benchmark`` table."""
    docs = _deduplicate_documents(docs)
    report = detect_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, report.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source matches its target weight."""
    docs = _deduplicate_documents(docs)
    return apply_mix(docs, queries.plan_weighted_mix(docs))


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to ORC, including duplicates, and read them back."""
    return queries.round_trip_token_store(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    A stage's output is deleted as soon as the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    columns = [name for name in COLUMNS if name in docs.columns]
    return deduplicate_by_id(docs.select(columns), "doc_id", "text").select(columns)


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    with working_space(docs.sparkSession) as materialize:
        rejected_ids = materialize(rejected.select("doc_id"))
    return look_up(docs, rejected_ids, ["doc_id"], "anti")
