"""Detect benchmark contamination in training documents with a positional inverted index.

The index records the positions of each term. A phrase can only occur where its rarest term does,
so that term's short posting list is shifted by its offset in the phrase and intersected with the
other terms' posting lists. Only built-in DataFrame functions are used, so no Python runs on the
executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_sort,
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from curbline.llm.frames import text_or_empty, select_unique_texts, working_space
from curbline.operators.joins import look_up
from curbline.sources.scratch import materialize

# Matches runs of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Appended to every document, so its position is the word count. It never equals a real word.
_END_SENTINEL = ""
_MATCH_KEYS = ["phrase", "doc_id", "start"]


def build_index(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Build the postings (term, doc_id, position) of ``docs``, sorted by term within partitions.

    A term is the 64-bit hash of a word. Materialize the result to reuse it across searches. To
    index for a single test set, pass its ``vocabulary`` to keep only those terms.
    """
    words = posexplode_outer(array_append(_split_words("text"), _END_SENTINEL)).alias(
        "position", "word"
    )
    postings = select_unique_texts(docs).select("doc_id", words)
    postings = postings.select(xxhash64("word").alias("term"), "doc_id", "position")
    if vocabulary is not None:
        sentinel_df = docs.sparkSession.range(1).select(
            xxhash64(lit(_END_SENTINEL)).alias("term")
        )
        terms = materialize(vocabulary.select("term").union(sentinel_df).distinct())
        postings = look_up(postings, terms, ["term"], "semi")
    return postings.sortWithinPartitions("term")


def extract_item_phrases(items: DataFrame, width: int) -> DataFrame:
    """Extract n-grams of ``width`` words as (item_id, phrase, terms). Shorter items stay whole."""
    terms = transform(_split_words("text"), lambda word: xxhash64(word)).alias("terms")
    items = (
        items.select("item_id", text_or_empty())
        .select("item_id", terms)
        .filter("size(terms) > 0")
    )
    ngram_start = explode(sequence(lit(1), greatest(size("terms") - width + 1, lit(1))))
    ngrams = items.select("*", ngram_start.alias("first")).select(
        "item_id", F.slice("terms", col("first"), width).alias("terms")
    )
    return ngrams.select(
        "item_id", xxhash64("terms").alias("phrase"), "terms"
    ).distinct()


def search_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all matches of ``phrases`` in a materialized ``index``.

    Returns (phrase, doc_id, start, length, displacement). ``start`` is derived from the position of
    the rarest term. Every other term must be within ``slop`` words of its expected position, and
    ``displacement`` is the largest such distance: 0 for an exact match, greater for a proximity
    match. Each document word matches at most one word of the phrase.
    """
    terms = (
        phrases.select("phrase", "terms")
        .distinct()
        .select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
    )
    # The join key is skewed: a common word appears in a large share of the phrases.
    term_counts = look_up(
        terms, materialize(index.groupBy("term").count()), ["term"], "left"
    )
    rarest_first = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked_terms = materialize(
        term_counts.withColumn("rank", row_number().over(rarest_first)).drop("count")
    )

    rarest_postings = look_up(
        index, ranked_terms.filter("rank = 1").drop("rank"), ["term"], "inner"
    )
    candidates = rarest_postings.selectExpr(
        "phrase", "doc_id", "position - offset AS start", "length", "0 AS displacement"
    )
    # The second-rarest term prunes nearly all candidates, and therefore most documents.
    candidates = materialize(
        _intersect_postings(candidates, index, ranked_terms.filter("rank = 2"), slop)
    )
    pruned_index = look_up(
        index, materialize(candidates.select("doc_id").distinct()), ["doc_id"], "semi"
    )
    candidates = _intersect_postings(
        candidates, pruned_index, ranked_terms.filter("rank > 2"), slop
    )
    if slop:
        candidates = _filter_distinct_positions(
            materialize(candidates), pruned_index, ranked_terms, slop
        )
    return candidates.select(*_MATCH_KEYS, "length", "displacement")


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    width: int = 10,
    slop: int = 0,
    near: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per document.

    A word is a hit if it is part of a match of ``width`` consecutive words from one of the
    ``items`` (item_id, text), or of a whole item that is shorter. Matching ignores case and
    punctuation, and words may be displaced by up to ``slop`` positions. If ``near`` is set to a
    larger slop, ``n_near`` counts the additional matches it would allow; these are not hits.

    In either table, null or empty text has no words and very long text is indexed in full. Items
    with a null id produce hits but are not listed, and items with duplicate ids are all searched.
    Documents with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest
    text. Other columns are ignored. Empty ``items`` produces no hits, and empty ``docs`` returns an
    empty result.
    """
    with working_space(docs.sparkSession) as save_result:
        phrases = materialize(extract_item_phrases(items, width))
        index = materialize(
            build_index(docs, phrases.select(explode("terms").alias("term")))
        )
        all_matches = materialize(search_phrases(index, phrases, max(slop, near or 0)))
        matches = all_matches.filter(col("displacement") <= slop)

        doc_lengths = index.filter(col("term") == xxhash64(lit(_END_SENTINEL)))
        doc_lengths = doc_lengths.select(
            "doc_id", col("position").cast("long").alias("n_words")
        )
        positions_sql = (
            "sequence(greatest(start, 0), least(start + length, n_words) - 1)"
        )
        hit_words = matches.join(doc_lengths, "doc_id").selectExpr(
            "doc_id", f"explode({positions_sql}) AS word"
        )
        hit_counts = hit_words.groupBy("doc_id").agg(
            count_distinct("word").alias("n_hit")
        )
        matched_phrases = materialize(matches.select("doc_id", "phrase").distinct())
        matched_items = look_up(
            matched_phrases, phrases.select("phrase", "item_id"), ["phrase"], "inner"
        )
        matched_items = matched_items.groupBy("doc_id").agg(
            array_sort(collect_set("item_id")).alias("item_ids")
        )

        report = doc_lengths.join(hit_counts, "doc_id", "left").join(
            matched_items, "doc_id", "left"
        )
        report = report.selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "n_hit IS NOT NULL AS contaminated",
        )
        if near is not None:
            near_matches = all_matches.filter(col("displacement") > slop).groupBy(
                "doc_id"
            )
            report = report.join(
                near_matches.agg(count("*").alias("n_near")), "doc_id", "left"
            )
            report = report.fillna(0, ["n_near"])
        return save_result(report)


def _split_words(column: str) -> Column:
    lowercased = translate(column, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _intersect_postings(
    candidates: DataFrame, index: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Keep the ``candidates`` for which the index contains all of the phrase's ``terms``.

    The join key includes document and position, so even a very frequent term is not a hot key.
    """
    required_count = count("*").over(Window.partitionBy("phrase")).alias("needed")
    terms = materialize(terms.select("phrase", "offset", "term", required_count))
    postings = look_up(
        index, materialize(terms.select("term").distinct()), ["term"], "semi"
    )
    shift = explode(sequence(lit(-slop), lit(slop)))
    probes = look_up(candidates, terms, ["phrase"], "inner").withColumn("shift", shift)
    probes = probes.withColumn("position", expr("start + offset + shift"))
    group_keys = [*_MATCH_KEYS, "length", "displacement", "needed"]
    confirmed = (
        probes.join(postings, ["doc_id", "position", "term"], "semi")
        .groupBy(*group_keys, "offset")
        .agg(F.min(F.abs("shift")).alias("shift"))
        .groupBy(*group_keys)
        .agg(count("*").alias("present"), F.max("shift").alias("shift"))
        .filter("present = needed")
        .selectExpr(
            *_MATCH_KEYS, "length", "greatest(displacement, shift) AS displacement"
        )
    )
    # Candidates whose phrase is too short to have any of these terms pass through unchanged.
    return confirmed.unionByName(
        look_up(candidates, terms.select("phrase"), ["phrase"], "anti")
    )


def _filter_distinct_positions(
    candidates: DataFrame, index: DataFrame, ranked_terms: DataFrame, slop: int
) -> DataFrame:
    """Keep the matches where each occurrence of a repeated term maps to a distinct position.

    Occurrences are assigned greedily, left to right, to the first unused position in range, which
    finds a valid assignment if one exists. The occurrence that anchors the match's start keeps its
    position.
    """
    repeated_terms = ranked_terms.groupBy("phrase", "term").agg(
        expr("array_sort(collect_list(IF(rank > 1, offset, NULL))) AS offsets"),
        expr("max(IF(rank = 1, offset, NULL)) AS fixed"),
    )
    repeated_terms = materialize(
        repeated_terms.filter("size(offsets) + int(fixed IS NOT NULL) > 1")
    )
    probe_range_sql = f"explode(sequence(offsets[0] - {slop}, element_at(offsets, -1) + {slop})) AS place"
    probes = look_up(candidates, repeated_terms, ["phrase"], "inner").selectExpr(
        "*", probe_range_sql
    )
    probes = probes.filter("NOT place <=> fixed").withColumn(
        "position", expr("start + place")
    )
    matched_probes = probes.join(index, ["doc_id", "position", "term"], "semi")
    positions = matched_probes.groupBy(*_MATCH_KEYS, "term").agg(
        collect_list("place").alias("places")
    )

    next_position_sql = "(taken, offset) -> array_min(filter(places, p -> p > taken AND abs(p - offset) <= d))"
    is_feasible_sql = (
        f"d -> aggregate(offsets, {-slop - 1}, {next_position_sql}) IS NOT NULL"
    )
    min_slop_sql = f"coalesce(array_min(filter(sequence(0, {slop}), {is_feasible_sql})), {slop + 1})"
    terms = look_up(candidates, repeated_terms, ["phrase"], "left").join(
        positions, [*_MATCH_KEYS, "term"], "left"
    )
    max_displacement = expr(
        f"max(greatest(displacement, IF(term IS NULL, 0, {min_slop_sql})))"
    )
    matches = terms.groupBy(*_MATCH_KEYS, "length").agg(
        max_displacement.alias("displacement")
    )
    return matches.filter(col("displacement") <= slop)
