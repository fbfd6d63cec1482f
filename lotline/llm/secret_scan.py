"""Secret detection using known patterns and a compression-based novelty score.

An identifier such as ``default_session_key_2`` consists of substrings that are common in nearby
code or in programs generally; a credential does not. Each candidate near a sensitive keyword is
compressed with Zstandard, using a dictionary of common identifiers and the surrounding text. If
the dictionary barely reduces its size, the candidate is reported as novel. No shuffle is needed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lotline.llm.frames import PassthroughColumns, valid_utf8_text

# Patterns that are always reported, as (regex, minimum length of its ``value`` group).
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}
NOVEL = "novel"

# Keywords that may precede a credential.
SENSITIVE_WORDS = (
    "auth|bearer|cookie|credential|key|pass|private|pwd|secret|session|token"
)

# Words commonly used in identifiers in source code and configuration files.
IDENTIFIER_WORDS = """
    access account address admin algorithm application authentication authorization bucket buffer
    cache callback certificate change client config configuration connection content context
    controller create credentials current database default delete development encoded encryption
    endpoint environment error example expiration factory file format generate handler header here
    identifier index input instance length local manager message method name number object option
    output parameter password path placeholder private production project provider public refresh
    region replace request resource response result sample secret server service session settings
    signature source staging storage store string system test timeout token type update user
    validate value variable version your
""".split()

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "kind": pa.string(),
            "end": pa.int32(),
            "novelty": pa.float64(),
        }
    )
)
_KIND_PRIORITY = {
    kind: rank for rank, kind in enumerate((*KNOWN_SECRET_PATTERNS, NOVEL))
}
# Exclude plain words and numbers: require a letter next to a digit or a camelCase boundary.
_MIXED_CHARS_PATTERN = re.compile("[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")


@dataclass(frozen=True)
class NoveltyTest:
    """Settings for classifying a string as a novel secret.

    A candidate has at least ``min_chars`` characters and starts within ``reach`` characters after
    a sensitive keyword. Novelty is the ratio of its compressed size with the dictionary to its
    compressed size without. It is reported if its novelty is at least ``min_novelty``, unless it
    is repetitive enough to compress below ``min_bits_per_char``. The dictionary includes
    ``context_chars`` characters from each side of the candidate.
    """

    min_chars: int = 16
    reach: int = 48
    context_chars: int = 2048
    min_novelty: float = 0.95
    min_bits_per_char: float = 3.5
    identifiers: tuple[str, ...] = tuple(IDENTIFIER_WORDS)


def find_secrets(docs: DataFrame, test: NoveltyTest = NoveltyTest()) -> DataFrame:
    """Add ``spans``, an array of detected secrets as ``(start, kind, end, novelty)``.

    Offsets are zero-based, end-exclusive and measured in code points. Matches of a known pattern
    are leftmost and non-overlapping, have null novelty, and are dropped if too short. Spans of
    kind ``novel`` are added for secrets those matches do not cover. Spans are sorted by start,
    with ties in ``KNOWN_SECRET_PATTERNS`` order. Rows are scanned independently, so ids and
    duplicates have no effect. Empty text has no spans.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(test)
        for texts in batches:
            yield scanner.scan(texts)

    passthrough = PassthroughColumns(docs, spans=scan(valid_utf8_text()))
    return passthrough.restore(passthrough.rows, "spans")


class _SecretScanner:
    """Per-task scanner holding the compiled patterns and compressor settings."""

    def __init__(self, test: NoveltyTest):
        self._test = test
        self._candidate = re.compile(rf"[A-Za-z0-9+/_-]{{{test.min_chars},}}={{0,2}}")
        self._sensitive = re.compile(SENSITIVE_WORDS, re.ASCII | re.IGNORECASE)
        snake_case = "_".join(test.identifiers)
        camel_case = "".join(word.title() for word in test.identifiers)
        self._identifiers = f" {snake_case.upper()} {camel_case} {snake_case} "
        self._settings = zstandard.ZstdCompressionParameters.from_level(
            19,
            source_size=256,
            dict_size=2 * test.context_chars + len(self._identifiers),
        )
        self._unprimed = zstandard.ZstdCompressor(compression_params=self._settings)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's secret spans. A single-pass regex prefilter skips most texts."""
        patterns = [
            f"(?i:{SENSITIVE_WORDS})",
            *(pattern for pattern, _ in KNOWN_SECRET_PATTERNS.values()),
        ]
        match_mask = pc.match_substring_regex(texts, "|".join(patterns)).to_pylist()
        spans_per_text = [
            self._spans(text.as_py()) if has_match else []
            for text, has_match in zip(texts, match_mask, strict=True)
        ]
        return pa.array(spans_per_text, _SPANS_TYPE)

    def _spans(self, text: str) -> list[tuple]:
        spans = [
            (match.start(), kind, match.end(), None)
            for kind, (pattern, min_chars) in KNOWN_SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match["value"]) >= min_chars
        ]
        covered = bytearray(len(text))
        for start, _, end, _ in spans:
            covered[start:end] = b"\1" * (end - start)
        for match in self._candidate.finditer(text):
            start, end = match.span()
            is_eligible = 0 in covered[start:end] and _MIXED_CHARS_PATTERN.search(
                match[0]
            )
            if is_eligible and self._sensitive.search(
                text, max(start - self._test.reach, 0), start
            ):
                novelty = self._novelty(text, start, end)
                if novelty >= self._test.min_novelty:
                    spans.append((start, NOVEL, end, novelty))
        return sorted(spans, key=lambda span: (span[0], _KIND_PRIORITY[span[1]]))

    def _novelty(self, text: str, start: int, end: int) -> float:
        """Score a candidate, omitting its copies from the dictionary to catch repeated secrets."""
        candidate = text[start:end]
        context_chars = self._test.context_chars
        baseline_bytes = _marginal_bytes(self._unprimed, candidate)
        if 8 * baseline_bytes < self._test.min_bits_per_char * len(candidate):
            return 0.0
        context = f"{text[max(start - context_chars, 0) : start]} {text[end : end + context_chars]}"
        dictionary = zstandard.ZstdCompressionDict(
            (self._identifiers + context.replace(candidate, " ")).encode(),
            zstandard.DICT_TYPE_RAWCONTENT,
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=self._settings
        )
        return min(_marginal_bytes(compressor, candidate) / baseline_bytes, 1.0)


def _marginal_bytes(compressor: zstandard.ZstdCompressor, candidate: str) -> int:
    """Return the candidate's compressed size in bytes, minus the size of an empty frame."""
    return len(compressor.compress(candidate.encode())) - len(compressor.compress(b""))
