"""Detect spans of personal data (PII) using only DataFrame functions, without a shuffle.

A regex finds candidate spans, a validator confirms them, and context words raise or lower their
score. The patterns use possessive quantifiers and match only from the start of a character run,
so very long words or numbers cause neither quadratic backtracking nor deep recursion.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    exists,
    forall,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lotline.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod_97,
    passes_routing_check,
)
from lotline.llm.frames import PassthroughColumns, let, cumulative_sums, text_or_empty

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.2
# Context words that suggest a number is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "build|dummy|example|invoice|isbn|order|sample|serial|sku|tracking|version"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    Only texts containing a character from ``marks`` are searched. ``score`` is the base score of
    a validated span before context adjustment, and ``supporting_words`` is a lowercase regex.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str
    marks: str = "0123456789"


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    return let(
        extract_digits(match),
        lambda digits: length(digits).between(14, 19) & passes_luhn(digits),
    )


# These patterns are distinctive enough to meet the default threshold in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        0.9,
        "contact|e-?mail|mailto|reach|write",
        marks="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        0.75,
        "address|client|host|ip|login|server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
        0.8,
        "amex|card|credit|debit|mastercard|payment|visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(extract_digits(match)).between(10, 15),
        0.75,
        "call|cell|fax|mobile|phone|tel|telephone",
        marks="+",
    ),
)

# A valid checksum is enough to report an IBAN. The others need a supporting context word.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?)\b",
        lambda match: passes_mod_97(replace(match, lit(" "))),
        0.85,
        "account|bank|iban|transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        0.4,
        "social security|ssn|taxpayer",
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        passes_routing_check,
        0.25,
        "aba|routing|transit",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda match: extract_digits(match).rlike("^[2-9]..[2-9]"),
        0.3,
        "call|cell|fax|mobile|phone|tel|telephone",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: an array of ``(start, kind, end, score)`` scoring at least ``min_score``.

    Positions are zero-based code point offsets, with ``end`` exclusive. Within a kind, matches are
    leftmost and non-overlapping, and a match that fails validation is dropped without a retry.
    Different kinds may overlap. Spans are sorted by start, then by the order of ``recognizers``.
    Rows are searched independently, so ids and duplicates have no effect. Empty text has no spans.
    """
    passthrough = PassthroughColumns(docs, text=text_or_empty())
    candidates = concat(
        *(
            _spans(col("text"), recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    spans = transform(accepted, lambda span: span.dropFields("rank"))
    return passthrough.restore(passthrough.rows.withColumn("spans", spans), "spans")


def _spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span for each regex match, with a null score if it fails validation.

    Splitting on the pattern yields the segments between matches. Their lengths determine the
    match offsets, and the segments on either side of a match provide its context.
    """

    def locate_matches(matches: Column, segments: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            score = _score_with_context(
                recognizer, segments[index], segments[index + 1]
            )
            return struct(
                (end - length(matches[index])).alias("start"),
                lit(rank).alias("rank"),
                lit(recognizer.kind).alias("kind"),
                end.alias("end"),
                when(recognizer.confirm(matches[index]), score).alias("score"),
            )

        end_deltas = transform(
            matches, lambda match, i: length(segments[i]) + length(match)
        )
        return transform(cumulative_sums(end_deltas), build_span)

    def locate_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern),
            lambda segments: locate_matches(matches, segments),
        )
        return when(size(matches) > 0, spans)

    passes_prefilter = exists(
        lit(list(recognizer.marks)), lambda char: contains(text, char)
    )
    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return coalesce(when(passes_prefilter, let(matches, locate_if_matched)), array())


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    def adjust_score(context: Column) -> Column:
        def contains_word(pattern: str) -> Column:
            return context.rlike(f"(?<![a-z])(?:{pattern})(?![a-z])").cast("int")

        has_positive = contains_word(recognizer.supporting_words)
        has_negative = contains_word(_NEGATIVE_CONTEXT_WORDS)
        return F.round(
            recognizer.score + _SUPPORT * has_positive - _DOUBT * has_negative, 2
        )

    context_parts = right(before, lit(_CHARS_BEFORE)), left(after, lit(_CHARS_AFTER))
    return least(let(lower(concat_ws(" ", *context_parts)), adjust_score), lit(1.0))
