"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalized text.

Normalization reverses common obfuscations, so "1d10t" and a spelling with Cyrillic homoglyphs both
match "idiot". A 1 may represent an i or an l, and plain numbers are not treated as obfuscated
words. A lexicon can be written by hand or learned from labelled documents. Matches must start at a
word boundary, so in scripts without spaces a term is only found after punctuation or a line break.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    least,
    lit,
    log,
    sqrt,
    translate,
    when,
    xxhash64,
)

from curbline.llm.arrays import Batches, task, rebatch_by_bytes
from curbline.llm.families import assign_duplicate_families
from curbline.llm.frames import sanitize_text, working_space
from curbline.operators.joins import look_up
from curbline.sources.scratch import materialize

THRESHOLD = 0.7

# Lowercase Cyrillic and Greek letters mapped to their Latin lookalikes.
HOMOGLYPHS = dict(
    zip("авеіјкмнорсѕтухԁ" "αβεικνορτυχ", "abeijkmhopcstyxd" "abeikvoptux")
)
# Leetspeak digits and symbols mapped to the letters they replace.
SUBSTITUTIONS = dict(zip("013457@$", "oieastas"))
# The soft hyphen and zero-width characters, which can appear invisibly inside words.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Non-ASCII punctuation such as quotation marks and dashes.
UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„‹›、。"

# Seed lexicon: a few unambiguous English insults, and benign phrases that contain them.
SEED_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.5,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "scumbag*": 1.0,
}
SEED_EXCEPTIONS = (
    "bastard sword",
    "bastard title",
    "idiot light",
    "idiot proof",
    "idiot savant",
)

_CHAR_REPLACEMENTS = (
    HOMOGLYPHS
    | dict.fromkeys(INVISIBLE_CHARS, "")
    | dict.fromkeys(UNICODE_PUNCTUATION, " ")
)
_REPLACEMENT_PATTERN = re.compile(f"[{''.join(_CHAR_REPLACEMENTS)}]")
_SEPARATOR_BYTES = bytes(
    ord(char) for char in string.punctuation if char not in SUBSTITUTIONS
)
_SEPARATOR_TABLE = bytes.maketrans(_SEPARATOR_BYTES, b" " * len(_SEPARATOR_BYTES))
_SUBSTITUTION_TABLE = bytes.maketrans(
    "".join(SUBSTITUTIONS).encode(), "".join(SUBSTITUTIONS.values()).encode()
)
# The automaton matches on skeletons, which also map l to i because a 1 can represent either.
_SKELETON_TABLE = _SUBSTITUTION_TABLE.replace(b"l", b"i")

# Minimum and maximum length of the word prefixes used as candidate stems.
_STEM_LENGTHS = (3, 8)
# Cap on how many occurrences in one document count as evidence for a term.
_MAX_COUNTED_OCCURRENCES = 3


def normalize_text(text: str) -> str:
    """Return lowercase, deobfuscated words separated by single spaces. Accents are preserved."""
    return _translate(_normalize_chars(text), _SUBSTITUTION_TABLE)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, where a trailing ``*`` denotes a prefix match.

    Matches that start inside one of the ``exceptions`` are ignored.
    """

    terms: Mapping[str, float] = field(default_factory=lambda: dict(SEED_TERMS))
    exceptions: Iterable[str] = SEED_EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        """Build an automaton of skeleton -> {pattern: (term, weight)}; exceptions have no weight."""
        automaton = ahocorasick.Automaton()
        patterns_by_skeleton = defaultdict(dict)
        for term, weight in [
            *self.terms.items(),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if _normalize_chars(term):
                pattern = f" {_normalize_chars(term)}" + (
                    "" if term.endswith("*") else " "
                )
                patterns_by_skeleton[_translate(pattern, _SKELETON_TABLE)][pattern] = (
                    term,
                    weight,
                )
        for skeleton, patterns in patterns_by_skeleton.items():
            automaton.add_word(skeleton, patterns)
        automaton.make_automaton()
        return automaton


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    *,
    threshold: float = THRESHOLD,
    half_score_weight: float = 0.35,
    short_words: int = 1000,
    allowance_words: int = 500,
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted``, ``n_words`` and ``n_matches`` per row.

    Match weights are summed, counting each word once, and divided by the square root of
    ``1 + n_words / short_words``, so one insult flags a comment but not a book. The score is 0.5
    when this density equals ``half_score_weight``. A term with weight w below 1 has benign uses,
    so 1 - w of its matches per ``allowance_words`` words are ignored. Only the text is considered.

    Rows are scored independently without a shuffle, so null and duplicate ids are preserved. Null
    or empty text scores 0, and long texts are not truncated. Other columns are ignored, and empty
    input produces empty output.
    """
    input_df = docs.select(col("doc_id").cast("long"), sanitize_text())
    match_stats = input_df.mapInArrow(
        partial(_score_batches, lexicon, allowance_words),
        "doc_id long, n_words long, n_matches long, weight double",
    )
    density = col("weight") / sqrt(1 + col("n_words") / short_words)
    score = density / (density + half_score_weight)
    predicted = (score >= threshold).cast("int").alias("predicted")
    return match_stats.select(
        "doc_id", score.alias("score"), predicted, "n_words", "n_matches"
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    *,
    min_precision: float = 0.6,
    max_examples: int = 10_000,
) -> Lexicon:
    """Extend ``base_lexicon`` with toxic words and stems learned from ``labels`` (doc_id, toxic).

    Terms are counted over all labelled documents, counting each family of duplicates once. Terms
    whose precision (share of occurrences in toxic families) is at least ``min_precision`` are
    evaluated on a deterministic sample of at most ``max_examples`` toxic families. Weights are
    based on squared precision, so a term that also appears in clean text must recur to flag a text.

    Null labels are ignored, and a document with conflicting labels is treated as toxic. Rows with
    the same id count as one family; rows with a null id and other columns are dropped. Texts are
    not truncated, and null text is treated as empty. Returns ``base_lexicon`` unchanged unless both
    classes are present.
    """
    doc_labels = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy(
        "doc_id"
    )
    with working_space(docs.sparkSession):
        doc_labels = materialize(
            doc_labels.agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        )
        input_df = docs.select(col("doc_id").cast("long"), sanitize_text())
        doc_families = assign_duplicate_families(
            look_up(input_df, doc_labels.drop("toxic"), ["doc_id"], "semi")
        )
        doc_families = materialize(doc_families.join(doc_labels, "doc_id"))
        texts = look_up(input_df, doc_families, ["doc_id"], "inner").drop("doc_id")
        families = materialize(doc_families.select("toxic", "family").distinct())
        toxic_count, total_count = families.agg(count_if("toxic"), F.count("*")).first()
        if toxic_count in (0, total_count):
            return base_lexicon
        term_stats = materialize(_compute_term_stats(texts))
        candidates = materialize(term_stats.filter(col("precision") >= min_precision))
        sample = families.filter("toxic").select("family").orderBy(xxhash64("family"))
        occurrences = _count_term_occurrences(
            texts.filter("toxic"), materialize(sample.limit(max_examples)), candidates
        )
        support = occurrences.groupBy("term", "precision").agg(
            collect_list("family").alias("users"), F.sum("uses").alias("uses")
        )
        evidence = col("uses") * _log_likelihood_ratio(
            col("precision"), toxic_count / total_count
        )
        support = materialize(
            support.filter("size(users) >= 3").withColumn("evidence", evidence)
        )
        ranked = support.orderBy(
            F.round("evidence", 6).desc(), F.length("term").desc(), "term"
        )
        # Bonferroni-style correction: about a 1% probability that any term reaches this by chance.
        evidence_threshold = math.log(100 * max(term_stats.count(), 1))
        learned_terms = _select_terms(
            ranked.toLocalIterator(prefetchPartitions=True), evidence_threshold
        )
    return Lexicon({**base_lexicon.terms, **learned_terms}, base_lexicon.exceptions)


def _compute_term_stats(labelled_df: DataFrame) -> DataFrame:
    """Return the words and stems found in at least three toxic families, with their precision."""
    words = labelled_df.mapInArrow(
        _extract_distinct_words, "toxic boolean, family long, words array<string>"
    )
    counts = (
        words.select("toxic", "family", explode("words").alias("word"))
        .filter(F.length("word") >= _STEM_LENGTHS[0])
        .distinct()
        .groupBy("word")
        .agg(count_if("toxic").alias("in_toxic"), F.count("*").alias("in_all"))
    )
    return (
        counts.withColumn("term", explode(_expand_with_stems(col("word"))))
        .groupBy("term")
        .agg(
            F.sum("in_toxic").alias("in_toxic"),
            expr("sum(in_toxic) / sum(in_all) AS precision"),
        )
        .filter("in_toxic >= 3")
    )


def _count_term_occurrences(
    texts: DataFrame, families: DataFrame, terms: DataFrame
) -> DataFrame:
    """Count occurrences (``uses``) per term and family, with the same matching rules as scoring."""
    words = texts.mapInArrow(_count_words, "family long, words map<string, int>")
    words = look_up(words, families, ["family"], "semi")
    words = words.select("family", explode("words").alias("word", "uses"))
    words = words.groupBy("family", "word").agg(F.max("uses").alias("uses"))
    surface_forms = words.withColumn(
        "written", explode(_expand_with_stems(col("word")))
    )
    surface_forms = materialize(
        surface_forms.withColumn("skeleton", _to_skeleton("written")).drop("word")
    )
    matches = look_up(
        surface_forms,
        terms.withColumn("skeleton", _to_skeleton("term")),
        ["skeleton"],
        "inner",
    )
    matches = matches.select("family", "written", "term", "precision", "uses")
    return (
        matches.mapInArrow(_verify_matches, matches.schema)
        .groupBy("term", "precision", "family")
        .agg(least(F.sum("uses"), lit(_MAX_COUNTED_OCCURRENCES)).alias("uses"))
    )


def _expand_with_stems(word: Column) -> Column:
    min_length, max_length = _STEM_LENGTHS
    stems = [
        when(F.length(word) >= length, concat(word.substr(1, length), lit("*")))
        for length in range(min_length, max_length + 1)
    ]
    return array_compact(array(word, *stems))


def _to_skeleton(column: str) -> Column:
    source_chars = "".join(SUBSTITUTIONS) + "l"
    return translate(column, source_chars, _translate(source_chars, _SKELETON_TABLE))


def _log_likelihood_ratio(precision: Column, toxic_share: float) -> Column:
    """Return the log-likelihood ratio per toxic occurrence, relative to a neutral term."""
    clean_log_ratio = when(
        precision < 1, log((1 - precision) / (1 - toxic_share))
    ).otherwise(0.0)
    ratio = log(precision / toxic_share) + (1 - precision) / precision * clean_log_ratio
    return when(precision > toxic_share, ratio).otherwise(0.0)


def _select_terms(
    ranked_terms: Iterable[Row], evidence_threshold: float
) -> dict[str, float]:
    """Greedily select from terms ranked by evidence, and return the weight of each selected term.

    Terms that reach ``evidence_threshold`` get full weight. Others may be spurious, so they are
    kept at half weight, and only if they cover three examples that no earlier term covers. Only
    selected terms are held in memory.
    """
    selected = {}
    selected_prefixes = set()
    covered_families = set()
    for row in ranked_terms:
        is_significant = row.evidence >= evidence_threshold
        if not is_significant and len(set(row.users) - covered_families) < 3:
            continue
        word = row.term.removesuffix("*")
        stems = [f"{word[:length]}*" for length in range(1, len(word) + 1)]
        if row.term not in selected_prefixes and not any(
            stem in selected for stem in stems
        ):
            selected[row.term] = (1.0 if is_significant else 0.5) * row.precision**2
            selected_prefixes.update(stems)
            covered_families.update(row.users)
    return selected


def _normalize_chars(text: str) -> str:
    """Like ``normalize_text``, but leave leetspeak digits and symbols unchanged."""
    if text.isascii():
        text = text.lower()
    else:
        text = unicodedata.normalize("NFKC", text).lower()
        text = _REPLACEMENT_PATTERN.sub(
            lambda match: _CHAR_REPLACEMENTS[match[0]], text
        )
    return b" ".join(text.encode().translate(_SEPARATOR_TABLE).split()).decode()


def _translate(text: str, table: bytes) -> str:
    return text.encode().translate(table).decode()


def _matches_pattern(candidate: str, pattern: str) -> bool:
    """Check whether a candidate with the skeleton of ``pattern`` is an exact or obfuscated match."""
    if candidate == pattern:
        return True
    is_number = not candidate.strip(f" ${string.digits}")
    return not is_number and all(
        {a, b} != {"i", "l"} for a, b in zip(candidate, pattern)
    )


def _find_matches(
    automaton: ahocorasick.Automaton, normalized: str
) -> list[tuple[int, str, float]]:
    """Return (position, term, weight) for each match outside an exception phrase."""
    matches = []
    excluded_positions = set()
    padded = f" {normalized} "
    for end, patterns in (
        automaton.iter(_translate(padded, _SKELETON_TABLE)) if len(automaton) else ()
    ):
        for pattern, (term, weight) in patterns.items():
            start = end - len(pattern) + 1
            if not _matches_pattern(padded[start : end + 1], pattern):
                continue
            if weight is None:
                excluded_positions.update(range(start, end))
            else:
                matches.append((start, term, weight))
    return [match for match in matches if match[0] not in excluded_positions]


@task
def _score_batches(lexicon: Lexicon, allowance_words: int, batches: Batches) -> Batches:
    automaton = lexicon.automaton()
    for batch in rebatch_by_bytes(batches, "text"):
        word_counts, match_counts, weights = [], [], []
        for normalized in map(_normalize_chars, batch["text"].to_pylist()):
            best_matches = {}
            for position, term, weight in _find_matches(automaton, normalized):
                best_matches[position] = max(
                    best_matches.get(position, (0.0, "")), (weight, term)
                )
            word_counts.append(normalized.count(" ") + bool(normalized))
            match_counts.append(len(best_matches))
            allowance = word_counts[-1] / allowance_words
            weights.append(
                math.fsum(
                    weight * max(count - max(1 - weight, 0) * allowance, 0)
                    for (weight, _), count in Counter(best_matches.values()).items()
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "n_matches": match_counts,
                "weight": weights,
            }
        )


@task
def _extract_distinct_words(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        words = [
            list(set(normalize_text(text).split(" ")))
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"toxic": batch["toxic"], "family": batch["family"], "words": words}
        )


@task
def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        counts = [
            Counter(_normalize_chars(text).split(" "))
            for text in batch["text"].to_pylist()
        ]
        words = pa.array(counts, pa.map_(pa.string(), pa.int32()))
        yield pa.record_batch({"family": batch["family"], "words": words})


@task
def _verify_matches(batches: Batches) -> Batches:
    for batch in batches:
        pairs = zip(batch["written"].to_pylist(), batch["term"].to_pylist())
        is_match = [
            _matches_pattern(candidate.rstrip("*"), term.rstrip("*"))
            for candidate, term in pairs
        ]
        yield batch.filter(pa.array(is_match, pa.bool_()))
