import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from curbline.llm import queries
from curbline.llm.mixing import DRAW_ROUNDS, apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.samples import collect_by_key, table


def make_corpus_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def compute_reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if weight * scale > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {name: weight * scale for name, weight in weights.items()}
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(13)
    sources = (
        ["big"] * 900
        + ["Z"] * 5
        + ["é"] * 200
        + [None] * 150
        + ["a"] * 100
        + ["b"] * 60
    )
    rows = [
        (n, "w\t" * int(rng.paretovariate(1.5) * 10), source)
        for n, source in enumerate(sources)
    ]
    rows += [(2000, None, "silent"), (2001, "", "big"), (2002, "w " * 5000, "big")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    docs = make_corpus_df(spark, [*rows, rows[0], (1, None, "a"), (None, "w w", "a")])
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    actual = collect_by_key(plan_mix(docs, weights))
    assert actual == collect_by_key(
        plan_mix(docs.repartition(5), weights, max_group_rows=100)
    )
    assert len(actual) == len(rows)
    for source, target in compute_reference_targets(sizes).items():
        source_rows = [row for row in actual.values() if row["source"] == source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in source_rows
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, abs=25, rel=0.01
        )
        full_copies = target // sizes[source] if sizes[source] else 0
        assert all(
            row["copies"] in (full_copies, min(full_copies + 1, 3))
            for row in source_rows
        )


def test_inclusion_probability_follows_preference_with_fixed_sample_size(spark):
    docs = make_corpus_df(spark, [(n, "w", "s") for n in range(4000)])
    preference = (
        when(col("doc_id") < 10, 10**6)
        .when(col("doc_id") % 2 == 0, 3000)
        .otherwise(1000)
    )
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, [1]), share=0.3, preference=preference
    )
    sampled_ids = [row.doc_id for row in apply_mix(docs, plan).collect()]
    assert len(sampled_ids) == len(set(sampled_ids)) == 1200 and set(range(10)) <= set(
        sampled_ids
    )
    assert sum(n % 2 == 0 for n in sampled_ids) / 1200 == pytest.approx(0.74, abs=0.05)


def pareto_sample(
    sizes: dict, preferences: dict, uniforms: dict, remainder: float
) -> set[int]:
    probs = dict.fromkeys(sizes, 0.0)
    while True:
        uncapped = [n for n in sizes if probs[n] < 1]
        budget = remainder - sum(sizes.values()) + sum(sizes[n] for n in uncapped)
        scale = budget / sum(sizes[n] * preferences[n] for n in uncapped)
        probs |= {n: min(scale * preferences[n], 1) for n in uncapped}
        if all(probs[n] < 1 for n in uncapped):
            break
    ranks = {
        n: uniforms[n] / (1 - uniforms[n]) * (1 - probs[n]) / probs[n] for n in sizes
    }
    order = sorted(sizes, key=lambda n: (ranks[n], n))
    prefixes = (order[:count] for count in range(len(order), -1, -1))
    return set(
        min(prefixes, key=lambda prefix: abs(sum(map(sizes.get, prefix)) - remainder))
    )


@pytest.mark.parametrize("tolerance", [1.0, 0.001])
def test_sample_matches_reference_pareto_sampler(spark, tolerance):
    rng = random.Random(22)
    sizes = {n: int(rng.paretovariate(1) * 20) for n in range(60)}
    preferences = {n: 2.0 ** (n % 9) for n in sizes}
    remainder = 0.6125 * sum(sizes.values())
    hash_rows = spark.sql(
        "SELECT draw, id, shiftrightunsigned(xxhash64(0, draw, id), 12) FROM range(60)"
        f" LATERAL VIEW explode(sequence(0, {DRAW_ROUNDS[-1][-1]})) AS draw"
    ).collect()
    uniforms = [{} for _ in range(DRAW_ROUNDS[-1].stop)]
    for draw, doc_id, hash_value in hash_rows:
        uniforms[draw][doc_id] = (hash_value + 0.5) / 2**52
    samples = [
        pareto_sample(sizes, preferences, draw_uniforms, remainder)
        for draw_uniforms in uniforms
    ]
    errors = [
        max(abs(sum(map(sizes.get, sample)) / remainder - 1), tolerance)
        for sample in samples
    ]

    docs = make_corpus_df(spark, [(n, "w " * size, "s") for n, size in sizes.items()])
    options = {
        "share": 0.6125,
        "preference": expr("pow(2, doc_id % 9)"),
        "tolerance": tolerance,
    }
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), **options)
    assert (
        set(collect_by_key(plan.filter("copies = 1")))
        == samples[errors.index(min(errors))]
    )


def test_samples_very_long_document_when_needed_to_meet_target(spark):
    docs = make_corpus_df(
        spark, [(n, "w " * (1000 if n else 300_000), "s") for n in range(100)]
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), share=0.8).collect()
    assert sum(row.taken for row in plan) == pytest.approx(plan[0].target, rel=0.005)


def test_small_sources_approach_targets_when_document_sizes_allow(spark, data_root):
    plan = queries.source_mix(spark, str(data_root / "sf0.001")).collect()
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        target, size = source_rows[0].target, source_rows[0].source_size
        reachable_totals = {target // size * size}
        for row in source_rows:
            reachable_totals |= {total + row.size for total in reachable_totals}
        min_error = min(abs(total - target) for total in reachable_totals)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            min_error, 0.02 * target
        )


def test_drops_unweighted_sources_and_emits_one_row_per_copy(spark):
    docs = make_corpus_df(spark, [(1, "a b", "kept"), (2, "c d", "other")])
    weights = table(spark, [("kept", 1.0)], source=pa.string(), weight=pa.float64())
    assert [
        row.doc_id for row in apply_mix(docs, plan_mix(docs, weights)).collect()
    ] == [1, 1]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_tables_without_words(spark, rows):
    docs = make_corpus_df(spark, rows)
    assert [
        row.taken for row in plan_mix(docs, assign_cyclic_weights(docs, [1])).collect()
    ] == [0] * len(rows)
