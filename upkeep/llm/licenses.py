"""Sentence-based licence detection (German, Manabe and Inoue 2010), using built-in Spark functions and no shuffle.

A text is split into sentences. Each is normalised and mapped to the identifier of a known licence sentence, and
ordered rules are then matched against the sequence of identifiers.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.llm.documents import document_id, sanitized_text
from upkeep.llm.expressions import let
from upkeep.llm.license_rules import (
    BODY_PATTERN,
    CATEGORIES,
    CUES,
    GRANT_PATTERN,
    LATER_VERSIONS_PATTERN,
    LEGAL_STEMS,
    LICENSE_NAMES,
    RULES,
    SENTENCE_PATTERNS,
    VERSION_PATTERN,
    LicenseName,
    Rule,
)

# Licence texts are hard-wrapped, so a line break ends a sentence only at a blank line or around one of these lines.
_STANDALONE_LINE = r"(?m)^[^\w\n©]*+(?:copyright\W{1,4}(?:c\W{1,4})?[0-9]|©|spdx-license-identifier|licen[cs]e:).*"
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\bver\.)\s+|:(?<=conditions:)|\n[^\w\n]*+\n"


def _has_legal_stem(sentence: Column) -> Column:
    return reduce(or_, (sentence.contains(stem) for stem in LEGAL_STEMS))


def _contains_cue(lower_text: Column) -> Column:
    return reduce(
        or_, (reduce(and_, map(lower_text.contains, cue.split())) for cue in CUES)
    )


def _split_sentences(lower_text: Column) -> Column:
    """Split text into normalised sentences, dropping any without letters."""
    prepared = F.replace(
        F.regexp_replace(lower_text, _STANDALONE_LINE, "\n\n$0\n\n"),
        F.lit("licenc"),
        F.lit("licens"),
    )
    expanded = F.regexp_replace(
        F.replace(prepared, F.lit("©"), F.lit(" copyright ")),
        r"\+(?<=[0-9]\+)",
        " or later ",
    )
    sentences = F.transform(
        F.split(expanded, _SENTENCE_END),
        lambda raw: F.trim(F.regexp_replace(raw, r"[^\p{L}0-9]+", " ")),
    )
    return F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}"))


def _grant_identifier(sentence: Column, name: LicenseName) -> Column:
    """Return the GRANTS identifier for the given licence, or null if the sentence does not mention it."""
    parts = [F.lit(f"GRANTS:{name.identifier}")]
    versioned_pattern = rf"\b(?:{name.pattern}){VERSION_PATTERN}"
    if name.versioned:
        major, minor = (
            F.regexp_extract(sentence, versioned_pattern, group) for group in (1, 2)
        )
        suffix = (
            F.when(sentence.rlike(LATER_VERSIONS_PATTERN), "-or-later").otherwise(
                "-only"
            )
            if name.gnu
            else F.lit("")
        )
        parts.append(
            F.when(
                sentence.rlike(versioned_pattern),
                F.concat(major, F.lit("."), F.lpad(minor, 1, "0"), suffix),
            )
        )
    return F.when(
        sentence.rlike(rf"\b(?:{name.pattern})(?:\b|v[0-9])"), F.concat_ws("-", *parts)
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return a sentence's matching identifiers, falling back to UNKNOWN if it has a legal stem and OTHER if not."""
    matches = [
        F.when(sentence.rlike(pattern), identifier)
        for identifier, pattern in SENTENCE_PATTERNS.items()
    ]
    grants = let(
        F.concat_ws(
            " ", *(_grant_identifier(sentence, name) for name in LICENSE_NAMES)
        ),
        lambda ids: F.when(ids != "", ids),
    )
    fallback = F.when(_has_legal_stem(sentence), "UNKNOWN").otherwise("OTHER")
    return F.coalesce(*matches, F.when(sentence.rlike(GRANT_PATTERN), grants), fallback)


def sentence_identifiers(text: Column) -> Column:
    """Return a text's sentence identifiers, each surrounded by spaces, with consecutive OTHERs collapsed into one."""

    def classify_sentences(lower_text: Column) -> Column:
        joined = F.array_join(
            F.transform(_split_sentences(lower_text), _classify_sentence), " "
        )
        collapsed = F.regexp_replace(
            F.concat(F.lit(" "), joined, F.lit(" ")), "(?:OTHER )++", "OTHER "
        )
        return F.when(_contains_cue(lower_text), collapsed).otherwise(" ")

    return let(F.lower(text), classify_sentences)


def _rule_pattern(rule: Rule) -> str:
    steps = (
        re.fullmatch(r"(.*?)([?*]?)", step).groups() for step in rule.steps.split()
    )
    steps_pattern = "".join(
        f"(?:(?:{names}) ){'*+' if quantifier == '*' else quantifier}"
        for names, quantifier in steps
    )
    return f"(?<= ){steps_pattern}" + (
        f"(?:(?:(?:{BODY_PATTERN}) )*+{rule.closing} )?" if rule.closing else ""
    )


def _collapse_copyright_headers(identifiers: Column) -> Column:
    """Collapse each run of COPYRIGHT and RESERVED to at most two identifiers, so rules do not rescan long runs."""
    collapsed = F.regexp_replace(identifiers, "(?<= )(?:COPYRIGHT )++", "COPYRIGHT ")
    return F.regexp_replace(
        collapsed, "(?<= )(?:COPYRIGHT RESERVED |RESERVED )++", "RESERVED "
    )


def matched_licenses(identifiers: Column) -> Column:
    """Apply the rules to a sequence of sentence identifiers and return the sorted, distinct licence names."""
    tagged = F.regexp_replace(
        _collapse_copyright_headers(identifiers), r"(?<= )RESERVED (?=GRANTS:)", ""
    )
    for rule in RULES:
        tagged = F.regexp_replace(tagged, _rule_pattern(rule), f"={rule.identifier} ")
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(tagged, F.lit(r"(?:=|GRANTS:)(\S+)")))
    )


def strictest_category(licenses: Column) -> Column:
    def has_category(category: str) -> Column:
        names = "|".join(
            re.escape(entry.identifier)
            for entry in (*LICENSE_NAMES, *RULES)
            if entry.category == category
        )
        return F.exists(
            licenses, lambda name: name.rlike(rf"^(?:{names})(?:-[0-9]\.[0-9].*)?$")
        )

    return F.coalesce(
        *(F.when(has_category(category), category) for category in reversed(CATEGORIES))
    )


def scan_licenses(docs_df: DataFrame) -> DataFrame:
    """Detect licences and return one row per document, including duplicate rows and null ids:

    - `licenses`: the sorted licence names, using SPDX identifiers where available;
    - `category`: the strictest of their `CATEGORIES`. If no licence is detected, this is `unknown` when the text has
      legal sentences that match no rule, and `none` otherwise, including for null or empty text;
    - `sentence_ids`: the identifiers of the legal sentences in document order, as evidence.
    """
    classified_df = docs_df.select(
        document_id().alias("doc_id"),
        sentence_identifiers(sanitized_text()).alias("identifiers"),
    )
    matched_df = classified_df.select(
        "doc_id",
        matched_licenses(F.col("identifiers")).alias("licenses"),
        F.array_remove(
            F.regexp_extract_all("identifiers", F.lit(r"(\S+)")), "OTHER"
        ).alias("sentence_ids"),
    )
    fallback_category = F.when(F.size("sentence_ids") > 0, "unknown").otherwise("none")
    category = F.coalesce(strictest_category(F.col("licenses")), fallback_category)
    return matched_df.select(
        "doc_id", "licenses", category.alias("category"), "sentence_ids"
    )
