"""Column expressions for spans: structs with a zero-based ``start`` and an exclusive ``end``.

All run in time linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), body)[0]


def spans_to_positions(spans: Column) -> Column:
    """Expand spans into the positions they cover. Every span must be non-empty."""
    return F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )


def positions_to_spans(positions: Column) -> Column:
    """Merge positions into the fewest sorted spans that cover them exactly."""

    def build_spans(sorted_positions: Column) -> Column:
        next_positions = F.transform(sorted_positions, lambda position: position + 1)
        starts = F.array_except(sorted_positions, next_positions)
        ends = F.array_except(next_positions, sorted_positions)
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(F.sort_array(F.array_distinct(positions)), build_spans)


def remove_at_positions(elements: Column, positions: Column) -> Column:
    """Remove the elements at ``positions`` from a non-empty array."""
    return let(
        elements,
        lambda array: F.transform(
            _remaining_positions(array, positions), lambda i: array[i]
        ),
    )


def redact_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous run of code points covered by ``spans`` with ``replacement``."""

    def rebuild_text(chars: Column, retained: Column) -> Column:
        def render_char(position: Column, i: Column) -> Column:
            follows_span = position != F.coalesce(F.get(retained, i - 1), F.lit(-1)) + 1
            return F.concat(
                F.when(follows_span, replacement).otherwise(""), chars[position]
            )

        return F.array_join(F.transform(retained, render_char), "")

    redacted = let(
        F.array_append(F.split(text, ""), ""),
        lambda chars: let(
            _remaining_positions(chars, spans_to_positions(spans)),
            lambda retained: rebuild_text(chars, retained),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries. Requires a ``kind`` field."""
    entries = F.transform(
        spans,
        lambda span: F.format_string(
            "%s:%d:%d", span["kind"], span["start"], span["end"]
        ),
    )
    return F.array_join(entries, ",")


def _remaining_positions(elements: Column, positions: Column) -> Column:
    return F.array_except(F.sequence(F.lit(0), F.size(elements) - 1), positions)
