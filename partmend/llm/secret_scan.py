r"""Secrets in texts, also those wrapped in URL, Unicode, base64 or compressed layers.

Every text is a first layer.  A worklist scans each layer for credentials and
unwraps what is encoded in it: percent escapes and ``\uXXXX`` escapes turn the
whole layer into a new one, and each base64 run and each compressed stream
becomes a layer of its own.  Base64 may be wrapped over lines and may start
anywhere in a run, for example after a URL path, so a run is read from each of
its first four characters.  Decoded bytes become one character each, whatever
they are, so text between binary data is scanned too.  It ends when no layer yields a
new one.  A layer that several passages hold is opened only once, which also
ends cycles, but its findings count for each of these passages.  Spans of decoded
layers are mapped back to the characters of the text that encode them.

Plain findings (kinds assign, access, hex) are the same whether or not the
text holds encoded layers.  Findings in decoded layers have kinds that start
with "inner_" and cover the lines of the run that encode them.

A compressed stream of any size is scanned to its end.  Beyond ``PIECE``
characters it is unpacked and scanned piece by piece, each beginning with the
last ``OVERLAP`` characters of the one before, so memory stays bounded.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.llm.tables import with_texts

KINDS = ("assign", "access", "hex")
PIECE = 16 << 20
OVERLAP = 1 << 20
CHUNK = 4096

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})")
_WRAP = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*")
# A run goes on in the next line if that holds nothing else, apart from a closing quote or bracket.
_BASE64 = re.compile(
    rf"""[A-Za-z0-9+/_-]{{16,}}+(?:{_WRAP.pattern}[A-Za-z0-9+/_-]++(?=={{0,2}}[ \t]*(?:[\r\n\\"'`<)\]}}]|\Z)))*+={{0,2}}"""
)
_STREAM = re.compile("\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")
_SCHEMA = "struct<kind:string,start:int,end:int,value:string>"

Finding = tuple[str, int, int, str]
Origin = Callable[[int, int], tuple[int, int]]


def plain_secrets(text: str) -> Iterator[Finding]:
    """Credentials that stand in `text` as it is: (kind, start, end, value), end exclusive."""
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= 6:
            yield "assign", m.start(), m.end(), m[2]
    for m in _ACCESS.finditer(text):
        yield "access", m.start(), m.end(), m[0]
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end(), m[0]


class Layer:
    """Some text, the layers that hold it, each with a map from spans here to spans there, and what was found inside."""

    def __init__(self, text: str):
        self.text = text
        self.holders: list[tuple[Layer, Origin]] = []
        self.inner: dict[Finding, None] = {}


def _replaced(text: str, pattern: re.Pattern, decode: Callable[[re.Match], str | None]) -> Iterator[tuple[str, Origin]]:
    """`text` with all matches decoded in place, and where its spans come from; nothing if no match could be decoded."""
    parts, cuts, at, length = [], [], 0, 0
    for m in pattern.finditer(text):
        new = decode(m)
        if new is None:
            continue
        parts += [text[at : m.start()], new]
        length += m.start() - at
        cuts.append((length, length + len(new), m.start(), m.end()))
        length += len(new)
        at = m.end()
    if not cuts:
        return
    parts.append(text[at:])
    starts = [c[0] for c in cuts]

    def back(place: int, last: bool) -> int:
        k = bisect_right(starts, place) - 1
        if k < 0:
            return place + last
        _, end, old_start, old_end = cuts[k]
        if place < end:
            return old_end if last else old_start
        return old_end + place - end + last

    yield "".join(parts), lambda start, end: (back(start, False), back(end - 1, True))


def _utf8(raw: bytes) -> str | None:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return None


def _percent(m: re.Match) -> str | None:
    return _utf8(bytes.fromhex(m[0].replace("%", "")))


def _escape(m: re.Match) -> str | None:
    code = int(m[1], 16)
    return None if 0xD800 <= code < 0xE000 else chr(code)


def _unpacked(text: str, scan: Callable[[str], list[Finding]]) -> Iterator[tuple[str | None, list[Finding], int, int]]:
    """Content, findings, start and end of every zlib or gzip stream in a layer of decoded bytes.

    A stream that is too large for one layer has no content but what `scan`
    finds in its pieces, others the reverse.  A damaged stream gives what comes
    before the damage.
    """
    for m in _STREAM.finditer(text):
        stream, at, parts, size = zlib.decompressobj(zlib.MAX_WBITS | 32), m.start(), [], 0
        found: dict[Finding, None] | None = None
        try:
            while at < len(text) and not stream.eof:
                parts.append(stream.decompress(text[at : at + CHUNK].encode("latin-1", "replace")))
                size += len(parts[-1])
                at += CHUNK
                if size > PIECE:
                    piece = b"".join(parts)
                    found = (found or {}) | dict.fromkeys(scan(piece.decode("latin-1")))
                    parts = [piece[-OVERLAP:]]
                    size = len(parts[0])
        except zlib.error:
            pass
        if size:
            content = b"".join(parts).decode("latin-1")
            end = max(min(at, len(text)) - len(stream.unused_data), m.start() + 1)
            if found is None:
                yield content, [], m.start(), end
            else:
                yield None, [*(found | dict.fromkeys(scan(content)))], m.start(), end


def _decoded(run: re.Match) -> Iterator[tuple[str, Origin]]:
    """What a base64 run holds when read from each of its first four characters, and where its spans come from."""
    lines, at = [], run.start()
    for wrap in _WRAP.finditer(run[0]):
        lines.append((at, run.start() + wrap.start()))
        at = run.start() + wrap.end()
    lines.append((at, run.end()))
    starts = [0, *accumulate(end - start for start, end in lines[:-1])]
    body = "".join(run.string[start:end] for start, end in lines).rstrip("=").translate({45: 43, 95: 47})
    for skip in range(4):
        part = body[skip : len(body) - ((len(body) - skip) % 4 == 1)]

        def origin(start: int, end: int, skip: int = skip) -> tuple[int, int]:
            first = skip + start // 3 * 4
            line = bisect_right(starts, skip + start * 4 // 3) - 1
            last = bisect_right(starts, skip + (8 * end - 1) // 6) - 1
            # Out of step with the run, the encoded part begins after a separator, for example that of a URL path.
            while skip and first > starts[line]:
                place = lines[line][0] + first - starts[line]
                if run.string[place - 1] in "/-_":
                    return place, lines[last][1]
                first -= 4
            return lines[line][0], lines[last][1]

        yield base64.b64decode(part + "=" * (-len(part) % 4)).decode("latin-1"), origin


def find_secrets(text: str | None, pieces: dict[bytes, list[Finding]] | None = None) -> list[Finding]:
    """All findings of one text, plain ones first, each with its span in `text`.

    `pieces` holds the findings of pieces of large streams by digest, so that
    equal pieces are scanned once and streams that hold themselves come to an end.
    """
    text = text or ""
    holds_bytes = pieces is not None
    pieces = {} if pieces is None else pieces

    def scan(piece: str) -> list[Finding]:
        digest = hashlib.sha256(piece.encode("latin-1")).digest()
        if digest not in pieces:
            pieces[digest] = []
            pieces[digest] = [(kind.removeprefix("inner_"), 0, 0, value) for kind, _, _, value in find_secrets(piece, pieces)]
        return pieces[digest]

    found = list(plain_secrets(text))
    top = Layer(text)
    layers = {text: top}
    work = [top]
    news: list[tuple[Layer, Finding]] = []
    while work:
        layer = work.pop()
        if layer is not top:
            news += [(layer, ("inner_" + kind, start, end, value)) for kind, start, end, value in plain_secrets(layer.text)]
        held: list[tuple[str, Origin]] = []
        if "%" in layer.text:
            held += _replaced(layer.text, _PERCENT, _percent)
        if "\\u" in layer.text:
            held += _replaced(layer.text, _UNICODE, _escape)
        for m in _BASE64.finditer(layer.text):
            held += _decoded(m)
        for content, inside, start, end in _unpacked(layer.text, scan) if holds_bytes or layer is not top else ():
            news += [(layer, ("inner_" + kind, start, end, value)) for kind, _, _, value in inside]
            if content is not None:
                held.append((content, lambda a, b, span=(start, end): span))
        for content, origin in held:
            if content not in layers:
                layers[content] = Layer(content)
                work.append(layers[content])
            layers[content].holders.append((layer, origin))
    while news:
        layer, finding = news.pop()
        if finding not in layer.inner:
            layer.inner[finding] = None
            kind, start, end, value = finding
            news += [(holder, (kind, *origin(start, end), value)) for holder, origin in layer.holders]
    known = {(kind, start, end) for kind, start, end, _ in found}
    inner = [(kind, start, end, value or text[start:end]) for kind, start, end, value in top.inner]
    return found + [f for f in inner if (f[0].removeprefix("inner_"), f[1], f[2]) not in known]


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id and `secrets`, an array of (kind, start, end, value), for every row of `docs`.

    Null and empty texts have no findings.  Spans count code points.
    """

    def scan(batches):
        schema = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
        names = [field.name for field in schema]
        for batch in batches:
            found = [[dict(zip(names, f)) for f in find_secrets(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(schema))], names=["doc_id", "secrets"])

    return with_texts(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, secrets array<{_SCHEMA}>")


def redacted(text: str, mark: str = "[SECRET]") -> str:
    """`text` with every found secret replaced by `mark`; overlapping spans become one mark."""
    parts, at = [], 0
    for start, end in sorted((f[1], f[2]) for f in find_secrets(text)):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with the secrets in `text` masked and `n_chars`, where present, counted anew.

    Texts without secrets, and all other columns, stay as they are.
    """

    def mask(batches):
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = [None if t.as_py() is None else redacted(t.as_py()) for t in batch.column(place)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    clean = with_texts(docs).mapInArrow(mask, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of plain findings, a digest of their spans, and all spans as text, per row of `docs`."""
    spans = secret_spans(docs)
    ordered = F.expr(
        "array_sort(transform(secrets, s -> named_struct('start', s.start, "
        "'rank', coalesce(nullif(array_position(array('assign','access','hex'), s.kind), 0), 9), "
        "'kind', s.kind, 'end', s.end)))"
    )
    text = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "size(filter(secrets, s -> s.kind = '{0}'))"
    return spans.withColumn("ordered", ordered).select(
        "doc_id",
        *[F.expr(count.format(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.expr(text.format("filter(ordered, s -> s.rank < 9)")), 256).alias("base_sha256"),
        F.expr(text.format("ordered")).alias("spans"),
    )
