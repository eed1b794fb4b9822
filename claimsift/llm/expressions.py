"""Column expressions for text processing. Each runs in time linear in the length of the text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(col_name, F.lit(""))


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Used directly in a lambda, it is re-evaluated per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(length: Column) -> Column:
    """Return an array of the integers 0 to ``length - 1``, which is empty unless ``length`` is positive."""
    return F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(
        F.array().cast("array<int>")
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``(start, end, value)`` for each leftmost, non-overlapping match, in code points with ``end`` exclusive.

    Spark's regex extraction does not return offsets. To recover them, each match is stored in an array with
    one slot per code point, at the slot of its last character, so that its index gives its end offset.
    """

    def pad_match(gap: Column, match: Column) -> Column:
        padding = F.array_repeat(
            F.lit(None).cast("string"),
            F.coalesce(F.length(gap) + F.length(match) - 1, F.lit(0)),
        )
        return F.concat(padding, F.array(match))

    def to_span(match: Column, index: Column) -> Column:
        span = F.struct(
            (index + 1 - F.length(match)).alias("start"),
            (index + 1).alias("end"),
            match.alias("value"),
        )
        return F.when(match.isNotNull(), span)

    padded_matches = F.flatten(
        F.zip_with(F.split(text, pattern), find_all(text, pattern), pad_match)
    )
    return F.array_compact(F.transform(padded_matches, to_span))


def covered_positions(spans: Column) -> Column:
    """Return the distinct positions covered by any of the ``(start, end)`` spans."""
    return F.array_distinct(
        F.flatten(
            F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
        )
    )


def replace_spans(
    tokens: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Concatenate an array of strings, substituting ``replacement(span)`` for each span. Spans may overlap."""

    def with_position(position: Column, token: Column) -> Column:
        return F.struct(position.alias("position"), token.alias("piece"))

    def apply_replacements(bound_tokens: Column) -> Column:
        uncovered = F.array_except(
            index_range(F.size(bound_tokens)), covered_positions(spans)
        )
        unchanged = F.transform(
            uncovered,
            lambda position: with_position(position, F.get(bound_tokens, position)),
        )
        replacements = F.transform(
            spans, lambda span: with_position(span["start"], replacement(span))
        )
        return F.array_join(
            F.sort_array(F.concat(unchanged, replacements))["piece"], ""
        )

    return let(tokens, apply_replacements)
