"""ORC storage for a tokenized corpus, supporting sequential reads and lookups by document.

Each row is one document. ORC stores a stripe's token ids as a single stream of run-length encoded
integers, so stripes can be read in parallel. The row index and Bloom filters on ``doc_id`` let
readers skip files, stripes and row groups that do not contain a requested document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from curbline.llm.arrays import Batches, flatten_lists, to_list_array, task
from curbline.llm.frames import sanitize_text, working_space
from curbline.llm.tokenizing import Encoder
from curbline.operators.joins import look_up
from curbline.sources.scratch import materialize

# ``shard`` is the file's sequence number; ``offset`` is the document's token offset in that file.
SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    file_docs: int = 25_000,
    stripe_bytes: int = 32 * 2**20,
    row_group_docs: int = 1000,
) -> None:
    """Encode every ``text``, append ``eos_id``, and write the ids in ascending ``doc_id`` order.

    ``path`` must not exist. Null or empty text is stored as just the EOS token, and long texts are
    never split across rows. Every row is written: rows with duplicate ids are adjacent and ordered
    deterministically, and null ids sort first. Other columns are ignored, and empty input produces
    an empty store. Sorting happens before encoding because texts are smaller than their token
    ids. Each file holds about ``file_docs`` documents, or fewer if cores would otherwise be idle.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    tiebreakers = {"content": xxhash64("text"), "reader": spark_partition_id()}
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_files = num_cores * max(math.ceil(texts.count() / file_docs / num_cores), 1)
    sorted_df = (
        texts.withColumns(tiebreakers)
        .repartitionByRange(num_files, "doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", "content")
        .select("doc_id", spark_partition_id().alias("shard"), "text")
    )
    encoded_df = sorted_df.mapInArrow(
        partial(_encode, Encoder(tokenizer_path), eos_id), SCHEMA
    )
    options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": "true",
        "orc.row.index.stride": row_group_docs,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with working_space(docs.sparkSession):
        encoded_df.write.options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    tokens_df = spark.read.schema(SCHEMA).orc(path)
    shard_totals = tokens_df.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    # The unpartitioned window is safe because it holds only one row per file.
    preceding_tokens = F.sum("total").over(Window.orderBy("shard")) - col("total")
    shard_offsets = materialize(
        shard_totals.select("shard", preceding_tokens.alias("base"))
    )
    joined_df = look_up(tokens_df, shard_offsets, ["shard"], "inner")
    return joined_df.select("doc_id", expr("base + offset AS start"), "n_tokens", "ids")


def find_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """Return the ``ids`` of a few documents, using predicate pushdown to skip row groups."""
    tokens_df = spark.read.schema(SCHEMA).orc(path)
    return tokens_df.filter(col("doc_id").isin(list(doc_ids))).select("doc_id", "ids")


def compute_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace ``ids`` in ``read_tokens`` output with a CRC-32 of their little-endian int32 bytes."""
    input_df = tokens_df.select("doc_id", "start", "n_tokens", "ids")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    with working_space(tokens_df.sparkSession) as persist_result:
        return persist_result(input_df.mapInArrow(_checksum_batches, schema))


@task
def _encode(encoder: Encoder, eos_id: int, batches: Batches) -> Batches:
    tokens_written = 0
    for batch, ids, offsets in encoder.ids(batches):
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
        )
        tokens_written += len(ids)


@task
def _checksum_batches(batches: Batches) -> Batches:
    for batch in batches:
        ids, offsets = flatten_lists(batch["ids"])
        ids = ids.to_numpy().astype("<i4", copy=False)
        checksums = pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)
