"""Merge and redact text spans, represented as ``(start, end)`` with an exclusive end."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import annotate, to_python_strings


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping ranges and return them in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def redact(text: str, ranges: Iterable[tuple[int, int]], placeholder: str) -> str:
    """Replace each merged range in the text with a single ``placeholder``."""
    bounds = [
        0,
        *(bound for merged in merge_ranges(ranges) for bound in merged),
        len(text),
    ]
    return placeholder.join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )


def mark_spans(
    docs: DataFrame, scan: Callable[[str], Sequence], fields: str, placeholder: str
) -> DataFrame:
    """Add the ``spans`` found by ``scan`` (named tuples of ``fields``), and ``redacted_text`` with them masked."""

    def scan_batch(texts: pa.Array) -> dict:
        result = {"spans": [], "redacted_text": []}
        for text in to_python_strings(texts):
            spans = scan(text)
            result["spans"].append(spans)
            ranges = [(span.start, span.end) for span in spans]
            # Unchanged texts aren't sent back to the JVM.
            result["redacted_text"].append(
                redact(text, ranges, placeholder) if spans else None
            )
        return result

    annotated = annotate(
        docs, f"spans array<struct<{fields}>>, redacted_text string", scan_batch
    )
    return annotated.withColumn("redacted_text", F.coalesce("redacted_text", "text"))
