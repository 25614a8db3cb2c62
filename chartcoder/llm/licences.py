"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010), using only built-in Spark functions.

Each text is split into sentences. Those containing legal language are normalised and mapped to the identifiers of known
licence sentences, and the identifier sequence is matched against ordered rules. This takes one pass and no shuffle.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcoder.llm.licence_rules import (
    CATEGORIES,
    DENIAL_PATTERN,
    LEGAL_LANGUAGE_PATTERN,
    LEGAL_KEYWORDS,
    LICENCE_RULES,
    SENTENCE_PATTERNS,
    LICENCE_SHORT_NAMES,
    LicenceRule,
    SentencePattern,
)
from chartcoder.llm.tables import quoted_col
from chartcoder.session import ensure_parallelism

UNKNOWN, NONE = "unknown", "none"

# Licence headers are hard-wrapped, so a single line break does not end a sentence. Neither does the dot in "v. 2".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*\n"
_SEPARATOR_PATTERN = r"(?:[^\p{L}\p{N}.©]++|(?<!\d)\.|\.(?!\d))++"


def _is_legal(lowered: Column) -> Column:
    """Check whether a text contains a legal keyword. Matching the first letter before the alternation skips most positions."""
    first_letters = "".join(
        sorted({word[0] for word in LEGAL_KEYWORDS + LICENCE_SHORT_NAMES})
    )
    keyword_patterns = [f"{word[1:]}(?<={word})" for word in LEGAL_KEYWORDS]
    short_name_patterns = [
        f"{name[1:]}(?<=(?<![a-z]){name})v?(?![a-z])" for name in LICENCE_SHORT_NAMES
    ]
    suffix_pattern = "|".join(keyword_patterns + short_name_patterns)
    return lowered.rlike(f"[{first_letters}](?:{suffix_pattern})")


def _normalise(sentence: Column) -> Column:
    return F.trim(
        F.regexp_replace(
            F.replace(sentence, F.lit("licenc"), F.lit("licens")),
            _SEPARATOR_PATTERN,
            " ",
        )
    )


def _classify_sentence(
    normalised: Column, sentences: Sequence[SentencePattern]
) -> Column:
    """Return a sentence's space-separated identifiers: usually one, but a sentence may offer two licences."""

    def build_identifier(sentence_pattern: SentencePattern) -> Column:
        if not re.compile(sentence_pattern.pattern).groups:
            return F.lit(sentence_pattern.identifier)
        version = F.regexp_replace(
            F.regexp_extract(normalised, sentence_pattern.pattern, 1), r"^\d$", "$0.0"
        )
        return F.concat(
            F.lit(sentence_pattern.identifier), F.regexp_replace(version, r"^.", "-$0")
        )

    matches = F.concat_ws(
        " ",
        *(
            F.when(normalised.rlike(candidate.pattern), build_identifier(candidate))
            for candidate in sentences
        ),
    )
    matches_or_unknown = F.regexp_replace(
        matches,
        "^$",
        F.when(normalised.rlike(LEGAL_LANGUAGE_PATTERN), UNKNOWN).otherwise(""),
    )
    # Only legal sentences can be classified as denials: "not covered by insurance" gets no identifier.
    replacement = F.when(
        normalised.rlike(DENIAL_PATTERN.pattern), DENIAL_PATTERN.identifier
    ).otherwise("$0")
    return F.regexp_replace(matches_or_unknown, ".+", replacement)


def extract_licence_sentences(
    text: Column, sentences: Sequence[SentencePattern] = SENTENCE_PATTERNS
) -> Column:
    """Return the identifiers of a text's legal sentences in order, with ``unknown`` for each unrecognised one."""
    # The keywords cover only the built-in patterns, so skip the keyword prefilter when custom patterns are given.
    prefilter = _is_legal if set(sentences) <= set(SENTENCE_PATTERNS) else F.isnotnull
    candidate_sentences = F.filter(
        F.split(F.lower(text), _SENTENCE_END_PATTERN), prefilter
    )
    classified = F.transform(
        F.transform(candidate_sentences, _normalise),
        lambda sentence: _classify_sentence(sentence, sentences),
    )
    identifiers = F.array_remove(F.split(F.array_join(classified, " "), " "), "")
    return F.when(prefilter(F.lower(text)), identifiers).otherwise(
        F.array().cast("array<string>")
    )


def _apply_rule(sequence: Column, rule: LicenceRule) -> Column:
    """Replace the sentence identifiers that match a rule with a ``[licence|category index]`` marker."""
    # Open-source licences often start with "all rights reserved", so consume it as part of the match.
    pattern = "(?: all-rights-reserved)?"
    for term in rule.sentences.split():
        term_pattern = term.rstrip("?").replace("*", r"(-\d\.\d|)")
        pattern += f"(?: {term_pattern}(?= ))" + "?" * term.endswith("?")
    licence = rule.licence.replace("*", "$1")
    category_index = CATEGORIES.index(rule.category)
    return F.regexp_replace(sequence, pattern, f" [{licence}|{category_index}]")


def match_rules(
    identifiers: Column, rules: Sequence[LicenceRule] = LICENCE_RULES
) -> Column:
    """Return a struct of the distinct ``licences`` in order of appearance and their most restrictive ``category``."""
    sequence = F.concat(F.lit(" "), F.array_join(identifiers, " "), F.lit(" "))

    def parse_matches(matched: Column) -> Column:
        max_category_index = F.array_max(
            F.regexp_extract_all(matched, F.lit(r"\|(\d)]"))
        ).cast("int")
        fallback_category = F.when(F.trim(matched) == "", NONE).otherwise(UNKNOWN)
        return F.struct(
            F.array_distinct(
                F.regexp_extract_all(matched, F.lit(r"\[([^|]+)\|"))
            ).alias("licences"),
            F.coalesce(
                F.get(F.lit(list(CATEGORIES)), max_category_index), fallback_category
            ).alias("category"),
        )

    # Transforming a single-element array binds the result to a lambda variable, so the rules are evaluated only once.
    return F.transform(F.array(reduce(_apply_rule, rules, sequence)), parse_matches)[0]


def scan_licences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sentences: Sequence[SentencePattern] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = LICENCE_RULES,
) -> DataFrame:
    """Return each document's id, its ``licences``, their most restrictive ``category`` and its legal ``sentences``.

    The category is ``unknown`` if a text has legal language that matches no rule, and ``none`` if it has no legal
    language or is null or empty; ``licences`` is empty in both cases. Mentioning or denying a licence does not count
    as granting it. Returns one row per input row, without deduplication. Other columns are ignored.
    """
    identifiers = extract_licence_sentences(
        quoted_col(text_column).cast("string"), sentences
    )
    extracted = ensure_parallelism(docs).select(
        quoted_col(id_column).alias("id"), identifiers.alias("sentences")
    )
    matched = extracted.select(
        "id", F.inline(F.array(match_rules(F.col("sentences"), rules))), "sentences"
    )
    return matched.withColumnRenamed("id", id_column)
