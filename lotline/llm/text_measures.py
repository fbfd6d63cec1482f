"""Text quality metrics, computed per row with built-in DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lotline.llm.frames import PassthroughColumns, let, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3
_POSITION_BITS = 31

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``TEXT_METRICS`` columns as longs. All metrics are 0 for empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Symbols are
    ``#*$%&|<>``. Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an
    earlier one. ``n_repeat_words`` counts words in any trigram that occurs at least twice in the
    text.
    """
    text = col("text")

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit("[#*$%&|<>]")),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
            regexp_count(text, lit(r"\p{Lu}")),
            regexp_count(text, lit("[0-9]")),
        )
        named_counts = zip(counts, TEXT_METRICS, strict=True)
        return struct(*(count.cast("long").alias(name) for count, name in named_counts))

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )
    passthrough = PassthroughColumns(docs, text=text_or_empty())
    return passthrough.restore(
        passthrough.rows.select("*", inline(array(metrics))), *TEXT_METRICS
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent. Longs sort much faster than strings, so n-grams are
    prefiltered by a hash packed into a long with their position. The few remaining candidates are
    compared as strings, which makes the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS) + start

    def decode_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def get_word_positions(entry: Column) -> Column:
        return sequence(entry["start"], entry["start"] + (_WINDOW_WORDS - 1))

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    candidates = _find_duplicate_entries(
        transform(starts, encode_ngram), lambda x: shiftright(x, _POSITION_BITS)
    )
    duplicates = _find_duplicate_entries(
        transform(candidates, decode_ngram), lambda entry: entry["words"]
    )
    positions = array_distinct(flatten(transform(duplicates, get_word_positions)))
    return when(size(words) > _WINDOW_WORDS, size(positions)).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key is not unique. Entries must sort by that key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return let(sort_array(entries), filter_adjacent_duplicates)
