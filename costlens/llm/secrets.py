"""Find credentials in texts, also where they are hidden under layers of encoding.

A worklist starts with the text itself.  Every layer is scanned for credentials
and searched for encoded parts: URL escapes, Unicode escapes, and base64, whose
bytes may be compressed.  What decodes to text joins the worklist as a new
layer, until nothing new turns up; a text seen before is opened again only if it
was decoded from another place.
Findings in a decoded layer are reported at the place in the original text that
they were decoded from.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
#: Far faster than ignoring case; most texts have none of these and need no closer look.
KEYWORD = re.compile("password|passwd|secret|token|api_?key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: The letter of an escaped line break or tab is not part of it.
BASE64 = re.compile(r"(?!(?<=\\)[nrt])[A-Za-z0-9+/_-]{16,}={0,2}")
#: A further line of base64 that was broken into lines; line breaks may be written as escapes.
NEXT_LINE = re.compile(r"""[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t>]*([A-Za-z0-9+/_-]+={0,2})(?=[ \t"'<,;)]*(?:[\r\n\\<]|$))""")
URL_SAFE = str.maketrans("-_", "+/")

FINDINGS = "array<struct<kind: string, start: long, end: long, layers: string>>"


def credentials(text: str) -> Iterator[tuple[str, int, int]]:
    """Credentials written plainly in ``text``: kind, start, end."""
    for m in ASSIGN.finditer(text) if KEYWORD.search(text.lower()) else ():
        if m.end(2) - m.start(2) >= LEAST_ASSIGNED:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


@dataclass
class Layer:
    """A text and where its parts come from in the layer it was decoded from.

    Part ``i`` begins at ``begins[i]`` and comes from ``sources[i]``; a part that was
    copied unchanged maps character by character, a decoded one as a whole.
    """

    text: str
    parent: Layer | None = None
    path: str = ""
    begins: list[int] = field(default_factory=list)
    sources: list[tuple[int, int, bool]] = field(default_factory=list)

    def place(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that ``[start, end)`` of this layer comes from."""
        layer = self
        while layer.parent is not None:
            i, j = bisect_right(layer.begins, start) - 1, bisect_right(layer.begins, end - 1) - 1
            a, _, plain = layer.sources[i]
            c, d, plain_end = layer.sources[j]
            start, end = a + (start - layer.begins[i]) * plain, c + end - layer.begins[j] if plain_end else d
            layer = layer.parent
        return start, end


def _unescaped(layer: Layer, pattern: re.Pattern, decode, name: str) -> Layer | None:
    """The whole layer with each run of escapes replaced by what it stands for."""
    out, begins, sources, size, at = [], [], [], 0, 0

    def add(text: str, start: int, end: int, plain: bool) -> None:
        nonlocal size
        if text:
            out.append(text)
            begins.append(size)
            sources.append((start, end, plain))
            size += len(text)

    for m in pattern.finditer(layer.text):
        try:
            text = decode(m[0])
        except (UnicodeDecodeError, ValueError):
            continue
        add(layer.text[at : m.start()], at, m.start(), True)
        add(text, m.start(), m.end(), False)
        at = m.end()
    if not at:
        return None
    add(layer.text[at:], at, len(layer.text), True)
    return Layer("".join(out), layer, f"{layer.path}/{name}", begins, sources)


def _base64_lines(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of base64, each as the spans of its lines.

    Lines go together if they are equally long; the last may be shorter, and so may the first,
    which can begin behind other text.
    """
    at = 0
    while m := BASE64.search(text, at):
        lines, width = [m.span()], m.end() - m.start()
        while text[lines[-1][1] - 1] != "=" and (n := NEXT_LINE.match(text, lines[-1][1])):
            size = n.end(1) - n.start(1)
            if size > width and len(lines) > 1:
                break
            lines.append(n.span(1))
            if size < width:
                break
            width = size
        yield lines
        at = lines[-1][1]


def _decoded(text: str, lines: list[tuple[int, int]], most: int) -> tuple[str, str] | None:
    """What the base64 in ``lines`` stands for and the encodings it was under; None if it is no text."""
    coded = "".join(text[a:b] for a, b in lines).rstrip("=").translate(URL_SAFE)
    try:
        data, path = base64.b64decode(coded + "=" * (-len(coded) % 4)), "/base64"
        while (inner := _inflated(data, most)) is not None and inner != data:
            data, path = inner, f"{path}/compressed"
        return _text(data), path
    except (binascii.Error, UnicodeDecodeError):
        return None


def _text(data: bytes) -> str:
    """The text in ``data``: UTF-16 if a byte order mark or every other byte being zero says so, else UTF-8."""
    if data[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        return data.decode("utf-16")
    for zeros, encoding in ((data[1::2], "utf-16-le"), (data[::2], "utf-16-be")):
        if len(data) % 2 == 0 and 2 * zeros.count(0) > len(zeros):
            return data.decode(encoding)
    return data.decode()


def _inflated(data: bytes, most: int) -> bytes | None:
    """``data`` decompressed if it is a gzip or zlib stream; None if it is neither."""
    if data[:2] != b"\x1f\x8b" and (len(data) < 2 or data[0] != 0x78 or (data[0] << 8 | data[1]) % 31):
        return None
    parts, left = [], most
    while data:  # a gzip stream can have several members
        stream = zlib.decompressobj(wbits=47)
        try:
            parts.append(stream.decompress(data, max(1, left)))
        except zlib.error:
            break
        if stream.unconsumed_tail:
            raise OverflowError
        data, left = stream.unused_data, left - len(parts[-1])
    return b"".join(parts) if parts else None


def scan(text: str, most_inflated: int = 1 << 26) -> tuple[list[tuple[str, int, int, str]], int]:
    """All findings in ``text`` (kind, start, end, layers), and how many layers were too large.

    ``layers`` names the encodings around a finding, outermost first; it is empty for
    credentials written plainly.  A compressed part that would grow beyond
    ``most_inflated`` bytes is not opened but counted.
    """
    found: dict[tuple[str, int, int], str] = {}
    work, seen, oversize = [Layer(text)], {(text, 0, len(text))}, 0

    def push(layer: Layer | None) -> None:
        if layer is not None and (key := (layer.text, *layer.place(0, len(layer.text)))) not in seen:
            seen.add(key)
            work.append(layer)

    for layer in work:  # grows while it is read
        for kind, a, b in credentials(layer.text):
            found.setdefault((kind, *layer.place(a, b)), layer.path.lstrip("/"))
        if "%" in layer.text:
            push(_unescaped(layer, URL_ESCAPES, lambda x: bytes.fromhex(x.replace("%", "")).decode(errors="replace"), "url"))
        if "\\u" in layer.text:
            push(_unescaped(layer, UNICODE_ESCAPES, lambda x: bytes.fromhex(x.replace("\\u", "")).decode("utf-16-be", "replace"), "unicode"))
        for lines in _base64_lines(layer.text):
            # The first or last line may be a plain word; lines outside a run that is a text are tried by themselves.
            n = len(lines)
            runs = [(i, j) for i, j in ((0, n), (0, n - 1), (1, n), (1, n - 1)) if j - i > 1] + [(i, i + 1) for i in range(n)]
            opened = (0, 0)
            for i, j in runs:
                if i < opened[1] and j > opened[0]:
                    continue
                try:
                    decoded = _decoded(layer.text, lines[i:j], most_inflated)
                except OverflowError:
                    oversize += 1
                    decoded = "", ""
                if decoded is None:
                    continue
                if j - i > 1:
                    opened = i, j
                if decoded[0]:
                    push(Layer(decoded[0], layer, layer.path + decoded[1], [0], [(lines[i][0], lines[j - 1][1], False)]))
    order = sorted(found.items(), key=lambda x: (x[0][1], KINDS.index(x[0][0]), x[0][2]))
    return [(*k, path) for k, path in order], oversize


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``findings`` (kind, start, end, layers) and ``oversize_layers``.

    Spans count code points, ends exclusive.  A null text is read as an empty one and has
    no findings; repeated rows each get their row; other columns are left out.
    """

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [scan(x or "") for x in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"],
                "findings": [[dict(zip(("kind", "start", "end", "layers"), f, strict=True)) for f in r[0]] for r in results],
                "oversize_layers": [r[1] for r in results],
            })

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInPandas(scanned, f"id {kind}, findings {FINDINGS}, oversize_layers long")
    return out.withColumnRenamed("id", id_col)


def secret_digest(findings: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: counts of plain findings by kind, their digest, and all spans as text.

    A span reads ``kind:start:end``; ``base_sha256`` is the hash of the comma-joined spans of
    credentials written plainly, ``spans`` also lists those found in decoded layers.
    """
    plain = F.filter("findings", lambda x: x["layers"] == "")
    spans = lambda found: F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: (x["layers"] == "") & (x["kind"] == kind))).cast("long")
    return findings.select(
        id_col,
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(spans(plain), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"),
        "oversize_layers",
    )
