"""Span columns: arrays of (kind, start, end, score) found in a text, and how they are reported.

Positions count code points; ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                  ("score", pa.float64())]))


def to_arrow(rows: list[list[tuple[str, int, int, float]]]) -> pa.Array:
    """One list of (kind, start, end, score) per row as an Arrow array of that type."""
    return pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in row] for row in rows], ARROW_SPANS)


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, in array order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)
