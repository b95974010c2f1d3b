import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

import corpus_pipeline
from curbline.llm.frames import read_table
from curbline.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, apply_random_edits, generate_words, table

COLUMN_TYPES = dict(
    doc_id=pa.int64(),
    text=pa.string(),
    lang=pa.string(),
    source=pa.string(),
    n_chars=pa.int64(),
)
TOXIC, COPY, NEAR_COPY, LEAK = range(100, 104)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with edge-case rows and one document for each filter to remove."""
    rng = random.Random(14)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts, benchmark_item = dict(
        enumerate(generate_words(rng, 100) for _ in range(30))
    ), generate_words(rng, 12)
    texts |= {
        TOXIC: ["you", "1d10t"],
        COPY: texts[1],
        NEAR_COPY: apply_random_edits(rng, texts[2], 1),
        LEAK: benchmark_item + generate_words(rng, 50),
    }
    rows = [(n, " ".join(words), "en", "ab"[n % 2], None) for n, words in texts.items()]
    rows += [
        (200 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tables = {
        "documents": table(
            spark, [*rows, rows[0], (None, "no id", None, "a", 5)], **COLUMN_TYPES
        ),
        "benchmark": table(
            spark, [(1, " ".join(benchmark_item))], item_id=pa.int64(), text=pa.string()
        ),
        "labels": table(
            spark, [(n, 0) for n in range(30)], doc_id=pa.int64(), toxic=pa.int32()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_takes_effect_and_run_matches_sequential_stages(spark, folder):
    docs, id_counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
        assert len(id_counts) == 5 or docs.columns == list(COLUMN_TYPES)
    clean_ids = Counter([*range(30), *range(200, 200 + len(EDGE_CASE_TEXTS))])
    assert id_counts[:3] == [
        clean_ids + Counter([COPY, NEAR_COPY, LEAK]),
        clean_ids + Counter([LEAK]),
        clean_ids,
    ]
    assert (
        set(id_counts[3]) < set(clean_ids)
        and max(id_counts[3].values()) == 2
        and id_counts[4] == id_counts[3]
    )
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        docs.collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_null_and_duplicate_ids_column_collisions_and_long_text(
    spark, folder, name, stage
):
    long_doc = generate_words(random.Random(28), 200_000)
    benchmark_item = read_table(spark, folder, "benchmark").first()
    texts = [
        (1, " ".join(long_doc)),
        (2, " ".join([*long_doc, benchmark_item.text])),
        (3, "a b"),
        (3, "a b"),
    ]
    texts += [(3, None), (None, "no id"), (4, None), (5, "1d10t")]
    docs = table(
        spark, [(n, text, None, "only", None) for n, text in texts], **COLUMN_TYPES
    )
    result_df = stage(spark, docs, folder)
    dropped_ids = {
        "toxicity": [5],
        "near_dedup": [2],
        "decontamination": [2],
        "mixing": [],
    }
    expected_ids = (
        {1, 2, 3, 4, 5} - set(dropped_ids[name])
        if name in dropped_ids
        else [n for n, _ in texts]
    )
    assert Counter(
        row.doc_id for row in result_df.select("doc_id").collect()
    ) == Counter(expected_ids)
    assert name not in dropped_ids or result_df.filter("doc_id = 1").first() == (
        *texts[0],
        None,
        "only",
        None,
    )


def test_run_deletes_intermediate_stage_outputs(spark, folder, monkeypatch):
    input_files = []

    def passthrough_stage(spark, docs, folder):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", passthrough_stage)] * 3)
    assert corpus_pipeline.run(spark, folder).count() > 0
    assert [file.exists() for file in input_files] == [True, False, False]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, table(spark, [], **COLUMN_TYPES), folder).count() == 0
