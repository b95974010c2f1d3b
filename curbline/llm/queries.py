"""Run each corpus operator with its production settings on the tables in a folder.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding), ``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic), each as ``.parquet``.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from curbline.llm import mixing, token_counts, token_store, toxicity
from curbline.llm.alignment import score_alignments
from curbline.llm.chat import parse_windows
from curbline.llm.decontamination import detect_contamination
from curbline.llm.embedding_dedup import find_near_duplicate_vectors
from curbline.llm.frames import read_table, working_space
from curbline.llm.near_dedup import find_near_duplicates
from curbline.llm.passage_dedup import find_repeated_passages
from curbline.llm.piece_model import DEFAULT_MODEL
from curbline.llm.pieces import encode_pieces
from curbline.llm.repair import summarize_repairs
from curbline.llm.suffix_dedup import remove_repeats
from curbline.llm.tokenizing import get_tokenizer_path
from curbline.sources.scratch import new_scratch_path

# The end-of-document token id, and the mixing weights assigned to sources round-robin.
END_ID = 2
WEIGHT_CYCLE = (5, 2, 1)


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's matches (cosine similarity >= 0.9), cluster and keep flag."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of 50+ words that are exact or near duplicates from an earlier document."""
    return find_repeated_passages(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram word overlap with the benchmark, and the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    report = detect_contamination(docs, benchmark, near=1)
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed from each document by deduplicating 100-byte substrings."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles, and keep flag."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids as ORC, then read back each document's position, length and CRC-32."""
    return token_store.compute_checksums(
        round_trip_token_store(read_table(spark, folder, "documents"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document when sources are weighted 5, 2 and 1 round-robin."""
    return plan_weighted_mix(read_table(spark, folder, "documents"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document and in each of its lines."""
    return token_counts.count_tokens(
        read_table(spark, folder, "documents"), get_tokenizer_path()
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on labels that are not ``held_out``."""
    docs = read_table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, train_lexicon(spark, folder))
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), *scores.columns[1:]
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    docs = read_table(spark, folder, "documents")
    scores = score_alignments(
        docs, get_tokenizer_path(), get_tokenizer_path(DEFAULT_MODEL), hash_groups
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return scores.selectExpr(
        "doc_id", *count_cols, "groups AS groups_sha256", "n_private"
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    docs = read_table(spark, folder, "documents")
    model_path = get_tokenizer_path(DEFAULT_MODEL)
    digests = encode_pieces(docs, model_path, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )
    with working_space(spark) as persist_result:
        return persist_result(digests)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Return per-conversation counts and digests of the turns and loss text in ``windows``.

    A digest needs its whole input, so unlike the formatting step, this check collects each
    conversation into a single row.
    """
    parsed = parse_windows(windows)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    window_struct = struct(
        "window",
        array_join(lines, "").alias("turns"),
        array_join("targets", "").alias("loss"),
    )
    aggregated = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        array_sort(collect_list(window_struct)).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
    )
    loss_text = array_join("parts.loss", "")
    return aggregated.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def repair_digests(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return fault counts, cost, ``audit`` and a repair digest for each id in ``conversations``.

    A conversation without edits gets zeros, an empty audit and the digest of an empty string.
    A digest needs its whole input, so unlike the repair step, this check collects each
    conversation into a single row.
    """
    line = when(col("edit") != "D", concat_ws(":", "role", "text")).alias("line")
    steps = array_sort(collect_list(struct("step", "edit", line)))
    reports = summarize_repairs(
        edits,
        array_join(steps["edit"], "").alias("audit"),
        sha2(array_join(steps["line"], "\n"), 256).alias("repaired_sha256"),
    )
    all_reports = (
        conversations.select("conv_id").distinct().join(reports, "conv_id", "left")
    )
    return all_reports.fillna(
        {"audit": "", "repaired_sha256": sha256().hexdigest()}
    ).fillna(0, reports.columns[1:])


def round_trip_token_store(docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to scratch space and read them back."""
    path = new_scratch_path(docs.sparkSession)
    token_store.write_tokens(docs, path, get_tokenizer_path(), END_ID)
    return token_store.read_tokens(docs.sparkSession, path)


def plan_weighted_mix(docs: DataFrame) -> DataFrame:
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE))


def train_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return toxicity.learn_lexicon(read_table(spark, folder, "documents"), train_labels)


def _is_held_out() -> Column:
    """Flag a deterministic third of the documents, whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
