"""Credentials in text, also where they hide under layers of encoding.

Three patterns are scanned in the text itself (``BASE_KINDS``):

* ``assign`` -- a name such as ``password`` or ``api_key``, ``:`` or ``=`` and a value of 12 or more characters
* ``access`` -- an access key id: ``AKIA`` and at least 14 more capitals or digits
* ``hex``    -- 16 or more lower-case hexadecimal digits

Encoded parts are then unwrapped: percent escapes, ``\\u`` and ``\\x`` escapes, UTF-16,
base64 tokens, wrapped ones too, and gzip or zlib data inside them.  Every unwrapped layer is
scanned again, for private key blocks too, and goes back to the worklist until
no layer decodes any further.  A layer that stands in several places is scanned
once and its findings are reported for each place; one that holds itself is not
entered again, which ends cycles.  A finding in an inner layer is reported with
the span of the outer text that it was decoded from.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import math
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.spans import SPANS, as_text, digest, of_kinds, to_arrow

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Every text that ``ASSIGN`` matches holds one of these in some case; the others need no closer look.
NAMES = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}+")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----")

#: Each begins with a plain character, which the search finds fast.
PERCENT = re.compile(r"%[0-9A-Fa-f]{2}(?:%[0-9A-Fa-f]{2})*")
ESCAPES = re.compile(r"\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})(?:\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}))*")
#: Characters of two bytes, one of them NUL, as UTF-16 has them in either byte order.  The first one's own byte may stand before.
WIDE = re.compile(r"\0[^\0](?:\0[^\0]){2,}")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+={0,2}")
#: Base64 lines below each other; the last may end with padding, and only white space or closing marks may follow.
LINE = re.compile(r"[A-Za-z0-9+/_-]+")
WRAPPED = re.compile(r"""[A-Za-z0-9+/_-]{16,}+(?:[ \t]*(?:\r\n?|\n)[ \t]*[A-Za-z0-9+/_-]++(?==|[ \t]*(?:[\r\n"'`<,;)}\]]|\Z)))+={0,2}""")
#: How gzip and zlib data begins.
PACKED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")
#: What may stand between a base64 token and letters before it, and how packed data begins in base64 behind it.
JOINT = re.compile(r"[/+_-]")
PACKED_TOKEN = re.compile(r"(?<=[/+_-])(?:H4s|eAE|eF4|eJ|eN)")
#: Unpacked data is scanned in pieces of about this many bytes, each with the end of the one before and all of a token that goes on.
PIECE, OVERLAP = 1 << 24, 1 << 16
#: Marks the bytes that neither belong to a base64 token nor wrap it.
OUTSIDE = bytes(not (chr(b).isalnum() and b < 128 or b in b"+/_-= \t\r\n") for b in range(256))


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= 12:
                yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX), ("private_key", PRIVATE_KEY)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


@dataclass
class Layer:
    """A text, or packed data, and where each piece of it comes from in the layer around it.

    ``pieces`` holds (position here, start and end in the layer around it,
    whether the characters were taken over one by one) in order of position.
    """

    content: str | bytes
    pieces: list[tuple[int, int, int, bool]]

    def digest(self) -> tuple[bool, bytes]:
        packed = isinstance(self.content, bytes)
        return packed, hashlib.sha256(self.content if packed else self.content.encode("utf-8", "surrogatepass")).digest()

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the layer around it that characters ``start`` to ``end`` come from."""
        first = self.pieces[bisect_right(self.pieces, start, key=lambda p: p[0]) - 1]
        last = self.pieces[bisect_right(self.pieces, end - 1, key=lambda p: p[0]) - 1]
        return first[1] + (start - first[0] if first[3] else 0), last[1] + end - last[0] if last[3] else last[2]


def _unescaped(escapes: str) -> str:
    decoded = re.sub(r"\\[ux]([0-9A-Fa-f]+)", lambda m: chr(int(m[1], 16)), escapes)
    return decoded.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _rewritten(text: str, pattern: re.Pattern, decode) -> Iterator[Layer]:
    """The text with every match decoded in place, if there is a match."""
    parts, pieces, here, at = [], [], 0, 0
    for m in pattern.finditer(text):
        for part, start, end, same in ((text[at:m.start()], at, m.start(), True), (decode(m[0]), m.start(), m.end(), False)):
            if part:
                parts.append(part)
                pieces.append((here, start, end, same))
                here += len(part)
        at = m.end()
    if at and parts:
        if at < len(text):
            parts.append(text[at:])
            pieces.append((here, at, len(text), True))
        yield Layer("".join(parts), pieces)


def _data_layers(data: bytes, start: int, end: int, begins: bool = True) -> Iterator[Layer]:
    """Data decoded from ``start`` to ``end`` of the layer around it: as it is if it ``begins`` here and is packed, else as text."""
    pieces = [(0, start, end, False)]
    if begins and data.startswith(PACKED):
        yield Layer(data, pieces)
        return
    yield Layer(data.decode("utf-8", "replace"), pieces)


def _members(data: bytes) -> Iterator[bytes]:
    """What is in gzip or zlib data, member after member, up to its end or the first fault, in pieces of at most ``PIECE`` bytes."""
    stream, rest = zlib.decompressobj(47), data
    while True:
        try:
            piece = stream.decompress(rest, PIECE)
        except zlib.error:
            return
        yield piece
        rest = stream.unconsumed_tail
        if stream.eof and stream.unused_data.startswith(PACKED[0]):
            stream, rest = zlib.decompressobj(47), stream.unused_data
        elif stream.eof or not piece:
            return


def _unpacked(data: bytes) -> Iterator[Layer]:
    """The layers in gzip or zlib data.  Data packed once more stays whole; other data comes in pieces that cut no token."""
    held, parts, size, begins = b"", [], 0, True
    for piece in _members(data):
        parts.append(piece)
        size += len(piece)
        if size < PIECE or begins and parts[0].startswith(PACKED):
            continue
        held += b"".join(parts)
        yield from _data_layers(held, 0, 1, begins)
        held = held[max(0, min(len(held) - OVERLAP, held.translate(OUTSIDE).rfind(1) + 1)):]
        parts, size, begins = [], 0, False
    if size:
        yield from _data_layers(held + b"".join(parts), 0, 1, begins)


def _wrapped(text: str) -> Iterator[tuple[str, int, int]]:
    """(token, start, end) for runs of base64 lines that may be one token with line breaks.

    After its first line, which may have begun further right, a run has lines of
    one width and may end with a shorter one.  A new run is tried wherever the
    width changes, as a word may stand above the first line.
    """
    for block in WRAPPED.finditer(text):
        lines = [m.span() for m in LINE.finditer(text, block.start(), block.end())]
        widths = [end - start for start, end in lines]
        for first in range(len(lines) - 1):
            if first and widths[first] == widths[first - 1]:
                continue
            stop = first + 2
            while stop < len(lines) and widths[stop] == widths[first + 1]:
                stop += 1
            if stop < len(lines) and widths[stop] < widths[stop - 1]:
                stop += 1
            token = "".join(text[start:end] for start, end in lines[first:stop])
            yield token[:len(token) - (len(token) % 4 == 1)], lines[first][0], block.end() if stop == len(lines) else lines[stop - 1][1]


def _behind_joints(token: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """The token without what may be a path or a prefix before it.

    Four characters are three bytes, so all beginnings that lie a multiple of
    four apart decode alike, and one of each kind finds what the others do.
    Packed data has to be decoded from its very beginning.
    """
    begins = {}
    for m in JOINT.finditer(token):
        begins.setdefault(m.end() % 4, m.end())
        if len(begins) == 4:
            break
    begins.pop(0, None)
    for at in sorted({*begins.values(), *(m.start() for m in PACKED_TOKEN.finditer(token))}):
        rest = token[at:]
        yield rest[:len(rest) - (len(rest) % 4 == 1)], start + at, end


def _decoded_tokens(text: str) -> Iterator[Layer]:
    """A layer for the data of every base64 token, packed or not, text or binary.

    Each line of wrapped base64 is tried on its own too, as it may be a token by itself.
    """
    tokens = [(m[0].rstrip("="), *m.span()) for m in BASE64.finditer(text)]
    behind = (inner for token in tokens for inner in _behind_joints(*token))
    for token, start, end in chain(tokens, behind, _wrapped(text) if tokens else ()):
        token = token.replace("-", "+").replace("_", "/")
        try:
            data = base64.b64decode(token + "=" * (-len(token) % 4))
        except binascii.Error:
            continue
        yield from _data_layers(data, start, end)


def _inner(content: str | bytes) -> Iterator[Layer]:
    """The layers that one decoding step finds in a layer."""
    if isinstance(content, bytes):
        yield from _unpacked(content)
        return
    yield from _decoded_tokens(content)
    yield from _rewritten(content, WIDE, lambda s: s.replace("\0", ""))
    yield from _rewritten(content, ESCAPES, _unescaped)
    yield from _rewritten(content, PERCENT, lambda s: unquote(s, errors="replace"))


class Visit:
    """A layer whose inner layers are being looked through, and the findings in all of them so far."""

    def __init__(self, layer: Layer, mark: tuple[bool, bytes]):
        self.layer, self.mark, self.inner = layer, mark, _inner(layer.content)
        self.found = set() if mark[0] else set(_matches(layer.content))
        #: Depth of the outermost layer that was met again inside this one.
        self.back = math.inf


def secret_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of a text, by start and then in the order of ``KINDS``; none for None.

    The score is 1 for a finding in the text itself and 0.8 for one in a decoded layer.
    """
    outer = Layer(text or "", [])
    path = [Visit(outer, outer.digest())]
    plain = frozenset(path[0].found)
    depths = {path[0].mark: 0}
    known: dict[tuple[bool, bytes], set[tuple[str, int, int]]] = {}
    while True:
        visit = path[-1]
        layer = next(visit.inner, None)
        if layer is not None:
            mark = layer.digest()
            if mark in depths:
                visit.back = min(visit.back, depths[mark])
            elif mark in known:
                visit.found.update((kind, *layer.source(start, end)) for kind, start, end in known[mark])
            else:
                depths[mark] = len(path)
                path.append(Visit(layer, mark))
            continue
        path.pop()
        del depths[visit.mark]
        if not path:
            break
        if visit.back >= len(path):  # else a layer around this one was left out, which may be missing in other places
            known[visit.mark] = visit.found
        path[-1].back = min(path[-1].back, visit.back)
        path[-1].found.update((kind, *visit.layer.source(start, end)) for kind, start, end in visit.found)
    return sorted(((*span, 1.0 if span in plain else 0.8) for span in visit.found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def with_secret_spans(docs: DataFrame, text: str = "text", name: str = "secret_spans") -> DataFrame:
    """``docs`` with the spans of credentials of each whole text in column ``name``.

    A NULL or empty text has an empty array.  Repeated rows are judged each on
    its own.  A column that is already called ``name`` is replaced; all others
    are kept as they are.
    """
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return to_arrow([secret_spans(t.as_py()) for t in texts])

    return docs.withColumn(name, spans(F.col(text)))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: credentials found in its text, a digest of the base spans, and all spans with those in decoded layers."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_secret_spans(docs).select("doc_id", "secret_spans")
    spans = F.col("secret_spans")
    base = F.filter(of_kinds(spans, BASE_KINDS), lambda s: s["score"] == 1)
    return found.select(
        "doc_id",
        *[F.size(of_kinds(base, [kind])).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        digest(as_text(base)).alias("base_sha256"),
        as_text(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["score"] < 1)).cast("long").alias("n_decoded"))
