"""PII detection and masking using only built-in Spark functions, with no shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower their score.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.llm.documents import document_id, sanitized_text
from upkeep.llm.expressions import let, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string, score: double, required: boolean>>"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def passes_luhn(match: Column) -> Column:
    """Check that a match has 12 to 19 digits and a valid Luhn check digit."""

    def validate(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.ascii(F.substring(digits, -position, 1)) - ord("0")
            return acc + F.when(position % 2 == 1, digit).when(
                digit < 5, 2 * digit
            ).otherwise(2 * digit - 9)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(match), validate)


def passes_mod_97(match: Column) -> Column:
    """Check that a match has a valid IBAN length and mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = F.aggregate(
        F.regexp_extract_all(rotated, F.lit("."), 0), F.lit(0), update_remainder
    )
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    `hint` is a cheap prefilter: only texts that match it are searched for `pattern`. A validated match starts at
    `score`, which nearby `supporting` words raise and `opposing` words lower. A `required` kind is reported
    regardless of its score.
    """

    kind: str
    pattern: str
    hint: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str = "example|sample|order|invoice|isbn|serial|version"
    required: bool = False


_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

# The lookbehinds and possessive quantifiers in the first four patterns do not change what matches. They keep the
# search linear on long runs of letters or digits and avoid stack overflows.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        confirms=lambda match: F.lit(True),
        score=0.7,
        supporting="e-?mail|mail|contact|write|courriel|correo",
        required=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=r"\.[0-9]",
        confirms=_has_valid_octets,
        score=0.6,
        supporting="ip|ipv4|address|host|server|client",
        required=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        "[0-9]",
        passes_luhn,
        0.6,
        _CARD_WORDS,
        required=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+",
        confirms=lambda match: F.length(_extract_digits(match)).between(9, 15),
        score=0.6,
        supporting=_PHONE_WORDS,
        required=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?<![A-Z]{2}))\b",
        hint="[A-Z][0-9]{2}",
        confirms=passes_mod_97,
        score=0.8,
        supporting="iban|bank|account|transfer|konto|compte|cuenta",
    ),
    # Card and phone numbers in common formats, which also match next to other numbers or without a leading plus.
    Recognizer(
        "pan",
        r"(?<![0-9])[2-6](?:[0-9]{12,18}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        hint="[0-9]{4}",
        confirms=passes_luhn,
        score=0.6,
        supporting=_CARD_WORDS,
    ),
    Recognizer(
        "tel",
        r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        hint="[0-9]{4}",
        confirms=lambda match: _extract_digits(match).rlike("[2-9][0-9]{6}$"),
        score=0.5,
        supporting=_PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="-[0-9]{2}-",
        confirms=lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        score=0.3,
        supporting="ssn|social security",
    ),
    Recognizer(
        "secret",
        r"""(?<![\w+-])(?=[\w+-])(?<=[:=] ?["']?)[\w+/-]{20,}+""",
        hint=r"""[:=] ?["']?[\w+/-]{20}""",
        confirms=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        score=0.3,
        supporting="token|secret|key|apikey|password|passwd|credential",
    ),
)
REQUIRED_KINDS = tuple(
    recognizer.kind for recognizer in RECOGNIZERS if recognizer.required
)


def _utf32_substring(utf32: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes, which allow random access. UTF-8 would need a scan from the start."""
    with_bom = F.concat(
        F.lit(codecs.BOM_UTF32_BE), F.substring(utf32, 4 * start + 1, 4 * (end - start))
    )
    return F.decode(with_bom, "UTF-32")


def _score_match(
    recognizer: Recognizer, utf32: Column, start: Column, end: Column
) -> Column:
    left_context = _utf32_substring(
        utf32, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
    )
    context = F.lower(
        F.concat_ws(
            " ", left_context, _utf32_substring(utf32, end, end + CONTEXT_CHARS)
        )
    )
    has_supporting, has_opposing = (
        context.rlike(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}}|\.\p{{L}})").cast("int")
        for words in (recognizer.supporting, recognizer.opposing)
    )
    return F.round(
        F.least(
            recognizer.score + CONTEXT_WEIGHT * (has_supporting - has_opposing),
            F.lit(1.0),
        ),
        2,
    )


def _confirmed_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's validated spans. Offsets are cumulative sums of the match and gap lengths."""

    def build_spans(matches: Column, gaps: Column, utf32: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - F.length(matches[i])
            kind = F.lit(recognizer.kind)
            required = F.lit(recognizer.required)
            score = _score_match(recognizer, utf32, start, end)
            return F.when(
                recognizer.confirms(matches[i]),
                F.struct(start, F.lit(rank), end, kind, score, required),
            )

        ends = prefix_scan(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match)),
            lambda a, b: a + b,
        )
        return F.filter(F.transform(ends, build_span), lambda span: span.isNotNull())

    def matches_to_spans(matches: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            return let(
                F.encode(text, "UTF-32"),
                lambda utf32: build_spans(matches, gaps, utf32),
            )

        return F.when(
            F.size(matches) > 0, let(F.split(text, recognizer.pattern), with_gaps)
        )

    spans = F.when(
        text.rlike(recognizer.hint),
        let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans),
    )
    return F.coalesce(spans.cast(_SPANS_SCHEMA), F.array().cast(_SPANS_SCHEMA))


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each of the sorted spans, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of PII spans, sorted by start offset and then by recognizer order.

    Each span has `kind`, `start`, `end` (in code points, exclusive) and `score`. Each recognizer takes its leftmost
    non-overlapping matches, and a match that fails validation is not retried. A span whose kind is not required
    must score at least `min_score` and extend past all earlier spans.
    """

    def drop_covered_spans(spans: Column) -> Column:
        return let(
            _running_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span.required | (span.end > max_ends[i])
            ),
        )

    def run_recognizers(bound_text: Column) -> Column:
        return F.concat(
            *(
                _confirmed_spans(bound_text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            )
        )

    candidates = F.filter(
        let(text, run_recognizers),
        lambda span: span.required | (span.score >= min_score),
    )
    reported = let(F.sort_array(candidates), drop_covered_spans)
    return F.transform(
        reported,
        lambda span: F.struct(
            *(span[x].alias(x) for x in ("kind", "start", "end", "score"))
        ),
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each document's `doc_id` and its `spans` from `find_pii_spans`. Null or empty texts have no spans."""
    spans = find_pii_spans(sanitized_text(), recognizers, min_score)
    return docs.select(document_id().alias("doc_id"), spans.alias("spans"))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a tag like [EMAIL]. Overlapping spans are merged under the first one's tag."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(_utf32_substring(utf32, max_ends[i], span.start), tag),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            _utf32_substring(utf32, max_ends[F.size(spans)], F.length(text)),
        )

    masked_text = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_ends(spans),
            lambda max_ends: build_masked_text(utf32, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in the `text` column, preserving all rows and columns of `docs`.

    If present, `n_chars` is updated to the masked length. Rows without spans, including null texts, are unchanged.
    """
    spans = find_pii_spans(sanitized_text(), recognizers, min_score)
    with_spans = docs.select(
        F.struct("*").alias("document"),
        sanitized_text().alias("text"),
        spans.alias("spans"),
    )
    masked_text = F.when(F.size("spans") > 0, mask_spans(F.col("text"), F.col("spans")))
    masked_docs = with_spans.select("document", masked_text.alias("text"))
    document = F.col("document").withField("text", F.coalesce("text", "document.text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", F.coalesce(length, "document.n_chars"))
    return masked_docs.select(document.alias("document")).select("document.*")
