"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes every document twice, plus a sample for the
remainder. The sample has a fixed size in words, so a source meets its target far more closely than
with independent Bernoulli sampling. If a long document at the cutoff still puts the total outside
the tolerance, the source is resampled, as in rejective sampling (Fuller, 2009).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from curbline.llm.frames import deduplicate_by_id, text_or_empty, working_space
from curbline.operators.joins import null_safe_join, look_up, union_all
from curbline.operators.ordered import MAX_GROUP_ROWS, Ordering
from curbline.sources.scratch import materialize, materialize_with_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Draw indices evaluated together in each round, for the sources still outside the tolerance.
DRAW_ROUNDS = (range(1), range(1, 8), range(8, 128))
_MIN_SLICE_ROWS = 500


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, null last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sources = materialize(
        sources.withColumns({"all": lit(0), "last": isnull("source")})
    )
    ordering = Ordering(["all"], ["last", "source"])
    numbered = ordering.apply(
        sources, lambda part: ordering.with_running_sum(part, "n", lit(1))
    )
    weight = lit([float(weight) for weight in cycle])[(col("n") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    preference: Column | None = None,
    tolerance: float = 0.005,
    seed: int = 0,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return each document's ``size``, source size and ``target``, and words and copies selected.

    A budget of ``share`` times the total word count is allocated to the sources by ``weights``
    (source, weight). Each source is capped at ``max_repeats`` times its size, and the excess is
    redistributed by weight. Within a source, a document's probability of an extra copy is
    proportional to its positive ``preference``, which defaults to the logarithm of its size because
    longer documents give longer contexts. Sampling hashes ``doc_id`` and ``seed``, so it is
    deterministic, and rank ties are broken by id. Each source uses the first draw in
    ``DRAW_ROUNDS`` that is within ``tolerance`` of its target, or else the closest.

    A null text has size 0 and gets only the guaranteed copies; a very long one is never truncated.
    Null is a valid source, and a source without a weight contributes nothing. Rows with a null id
    are dropped, and rows that share an id are deduplicated, keeping the greatest text. Other
    columns are ignored, and empty input gives empty output.
    """
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    score = (
        (lit(None) if preference is None else preference).cast("double").alias("liking")
    )
    with working_space(docs.sparkSession) as persist_result:
        rows = docs.select(
            col("doc_id").cast("long"),
            col("source").cast("string"),
            text_or_empty(),
            score,
        )
        rows = deduplicate_by_id(rows, "doc_id", "text")
        doc_sizes, num_docs = materialize_with_count(
            rows.withColumn("size", size).drop("text")
        )
        valid_score = when(
            col("liking").between(1e-100, 1e100), col("liking")
        ).otherwise(1e-100)
        doc_sizes = doc_sizes.withColumn(
            "liking", log2(col("size") + 2) if preference is None else valid_score
        )

        sources = materialize(_targets(doc_sizes, weights, share, max_repeats))
        with_targets = look_up(doc_sizes, sources, ["source"], "inner")
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slice_rows = min(
            max(num_docs // num_partitions, _MIN_SLICE_ROWS), max_group_rows
        )
        sampled = _select_accepted_samples(
            _with_inclusion_probabilities(doc_sizes, sources),
            tolerance,
            seed,
            slice_rows,
        )
        copies = col("whole") + coalesce("drawn", lit(0))
        flagged = with_targets.join(
            sampled.select("doc_id", lit(1).alias("drawn")), "doc_id", "left"
        )
        selected_words = (copies * col("size")).alias("taken")
        return persist_result(
            flagged.select(
                "doc_id",
                "size",
                "source_size",
                "target",
                selected_words,
                "source",
                copies.alias("copies"),
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` according to its number of copies in ``plan``."""
    # A name longer than every existing column name cannot collide with any of them.
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    copies = plan.filter("copies > 0").select(
        "doc_id", col("copies").cast("int").alias(temp_col)
    )
    repeat = explode(array_repeat(lit(0), col(temp_col)))
    return (
        look_up(docs, copies, ["doc_id"], "inner")
        .withColumn(temp_col, repeat)
        .drop(temp_col)
    )


def _targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``target``, split into ``whole`` copies and a ``remainder`` in words."""
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), expr("sum(size * liking) AS liked_size")
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    sources = materialize(
        null_safe_join(source_sizes, weights, ["source"], "left").withColumn(
            "weight", weight
        )
    )
    cap = col("source_size") * float(max_repeats)
    target = least(cap, col("weight") * _solve_words_per_weight(sources, cap, share))
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = sources.withColumn("target", target).withColumn("whole", full_copies)
    return sources.withColumn("remainder", expr("target - whole * source_size")).drop(
        "weight"
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Find the words per unit weight by water-filling, redistributing the excess of capped sources."""
    level = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * level >= cap)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _with_inclusion_probabilities(
    doc_sizes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return documents eligible for an extra copy, with probabilities scaled to fill the remainder.

    The inclusion probability (``chance``) is the preference score (``liking``) times the source's
    ``level``. Documents that reach 1 are always selected and the level is raised for the others,
    until no more reach 1.
    """
    non_empty = doc_sizes.filter("size > 0")
    levels = sources.filter("remainder > 0").selectExpr(
        "source",
        "target",
        "remainder",
        "remainder / liked_size AS level",
        "0L AS certain",
    )
    is_certain = "liking * level >= 1"
    next_level = expr(
        "greatest(level, try_divide(remainder - now_certain, liked_size))"
    )
    while True:
        with_levels = look_up(non_empty, levels, ["source"], "inner")
        totals = materialize(
            with_levels.groupBy(levels.columns).agg(
                expr(f"sum(IF({is_certain}, size, 0)) AS now_certain"),
                expr(f"sum(IF({is_certain}, 0, size * liking)) AS liked_size"),
            )
        )
        if totals.filter("now_certain > certain").isEmpty():
            probability = "least(liking * level, 1) AS chance"
            return with_levels.selectExpr(
                "doc_id", "source", "size", "target", "remainder", probability
            )
        levels = totals.withColumns(
            {"level": next_level, "certain": col("now_certain")}
        )
        levels = levels.drop("now_certain", "liked_size")


def _select_accepted_samples(
    documents: DataFrame, tolerance: float, seed: int, slice_rows: int
) -> DataFrame:
    """Return the document ids in each source's accepted sample."""
    samples, errors = [], []
    for draws in DRAW_ROUNDS:
        samples.append(materialize(_draw_samples(documents, draws, seed, slice_rows)))
        relative_error = F.abs(
            F.min("remainder") - expr("sum(IF(is_taken, size, 0))")
        ) / F.min("target")
        by_draw = samples[-1].groupBy("source", "draw")
        errors.append(
            materialize(
                by_draw.agg(greatest(relative_error, lit(tolerance)).alias("miss"))
            )
        )
        min_errors = errors[-1].groupBy("source").agg(F.min("miss").alias("miss"))
        retry_sources, count = materialize_with_count(
            min_errors.filter(col("miss") > tolerance).drop("miss")
        )
        if not count:
            break
        documents = look_up(documents, retry_sources, ["source"], "semi", count)
    best_draw = F.min(struct("miss", "draw"))["draw"].alias("draw")
    accepted, count = materialize_with_count(
        union_all(errors).groupBy("source").agg(best_draw)
    )
    selected = union_all(samples).filter("is_taken")
    return look_up(selected, accepted, ["source", "draw"], "semi", count).select(
        "doc_id"
    )


def _draw_samples(
    documents: DataFrame, draws: range, seed: int, slice_rows: int
) -> DataFrame:
    """Return one row per document and ``draw``, with ``is_taken`` marking the sampled documents.

    Documents are ranked by their random odds divided by their inclusion odds, which puts those with
    probability 1 first. They are selected as long as they bring the total closer to the remainder.
    """
    draw_hash = xxhash64(lit(seed), "draw", "doc_id")
    uniform = (shiftrightunsigned(draw_hash, 12) + 0.5) / 2**52
    probability = col("chance")
    repeated = documents.withColumn("draw", explode(lit(list(draws))))
    ranked = repeated.withColumn(
        "rank", uniform / (1 - uniform) * (1 - probability) / probability
    )
    ordering = Ordering(["source", "draw"], ["rank", "doc_id"], slice_rows)
    size = col("size")
    cumulative = ordering.apply(
        ranked, lambda part: ordering.with_running_sum(part, "reach", size)
    )
    is_taken = expr("reach - size / 2 <= remainder")
    return cumulative.withColumn("is_taken", is_taken).drop("chance", "rank", "reach")
