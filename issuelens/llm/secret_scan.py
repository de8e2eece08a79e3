"""Finding secrets in texts.

Plain patterns find passwords in assignments, access key ids and long hexadecimal strings. Key material
is easily mistaken for other encoded data, so further candidates are reported only if they decode
to the structure of a key: base64 or hexadecimal text that holds a DER sequence whose nested lengths
all fit, base64 text in the private-key format of secure shells, and signed tokens whose header names an algorithm.
Lines of base64 may be indented, and their breaks escaped. Where a key ends follows from the lengths in it.

Positions count code points; ends are exclusive. Null counts as empty text and has no spans. Repeated rows are
scanned each. Other columns are not read. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.session import prepare

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Begins with the first eyJ in a run of letters; runs are read once each.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(?:(?!eyJ)[A-Za-z0-9_-])*+(eyJ[A-Za-z0-9_-]++)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*"  # as it is or escaped, with the next line's indentation
# Base64 text of a DER sequence begins with M and one of A-P, that of a shell key with its format's name.
KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?=M[A-P]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{40}")
LINE = re.compile(rf"(?:{BREAK})?([A-Za-z0-9+/]+)")
PADDING = re.compile("={0,2}")
HEX_KEY = re.compile(r"[0-9A-Fa-f]{64,}")
# Each candidate above but the assignments holds such a run.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{20}")

# In this order where two spans start together.
KINDS = ("assign", "access", "hex", "signed_token", "der_key", "shell_key")
SHELL_KEY = b"openssh-key-v1\0"
SEQUENCE, INTEGER, BIT_STRING, OCTET_STRING, OBJECT_ID = 0x30, 0x02, 0x03, 0x04, 0x06


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at : at + width], "big")
            at += width
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence laid out as a private or public key."""
    whole = der_items(data) if data[:1] == bytes([SEQUENCE]) else None
    if not whole or len(whole) != 1:
        return False
    parts = der_items(whole[0][1])
    if not parts:
        return False
    tags = [tag for tag, _ in parts]
    if tags[0] == SEQUENCE and tags[1:] == [BIT_STRING]:  # a public key after its algorithm
        algorithm = der_items(parts[0][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    if tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING]:  # a wrapped private key
        algorithm = der_items(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    if tags[:2] == [INTEGER, OCTET_STRING]:  # a private key on a curve
        return len(parts[0][1]) == 1 and len(parts[1][1]) >= 16
    return len(tags) >= 9 and set(tags[:9]) == {INTEGER}  # version, modulus, exponents, primes


def from_base64(text: str) -> bytes:
    """What ``text`` encodes, in either alphabet, with or without padding; empty if it is no base64."""
    text = re.sub(r"\s", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def der_size(head: bytes) -> int:
    """Bytes of the DER sequence that begins with ``head``; 0 if no key begins like this."""
    width = head[1] & 0x7F if head[1] & 0x80 else 0
    if head[0] != SEQUENCE or width > 4 or head[1] == 0x80 or head[2 + width] not in (INTEGER, SEQUENCE):
        return 0
    return 2 + width + (int.from_bytes(head[2 : 2 + width], "big") if width else head[1])


def shell_key_size(data: bytes) -> int:
    """Bytes of the shell key that ``data`` begins with; all if it is cut off."""
    def after_strings(at: int, count: int) -> int:
        while count and at < len(data):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            count -= 1
        return at

    at = after_strings(len(SHELL_KEY), 3)  # cipher, key derivation and its options
    return min(len(data), after_strings(at + 4, int.from_bytes(data[at : at + 4], "big") + 1))


def base64_lines(text: str, at: int, letters: int) -> list[re.Match]:
    """The lines of base64 from ``at`` on that hold so many letters, or all there are; none if the text is too short."""
    lines = []
    while 0 < letters <= len(text) - at or lines and letters > 0:
        line = LINE.match(text, at)
        if not line:
            break
        lines.append(line)
        letters -= len(line[1])
        at = line.end()
    return lines


def encoded_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of keys in base64."""
    at = 0
    while start := KEY_START.search(text, at):
        at = start.start() + 1
        head = from_base64(start[0])
        shell = head.startswith(SHELL_KEY)
        size = 0 if shell else der_size(head)
        if not shell and not size:
            continue
        lines = base64_lines(text, start.start(), len(text) - start.start() if shell else -(-size * 4 // 3))
        letters = "".join(m[1] for m in lines)
        if shell:
            size = shell_key_size(from_base64(letters[: len(letters) - (len(letters) % 4 == 1)]))
        left = -(-size * 4 // 3)
        if left > len(letters) or not shell and not is_key(from_base64(letters[:left])):
            continue
        for line in lines:
            if left <= len(line[1]):
                break
            left -= len(line[1])
        at = PADDING.match(text, line.start(1) + left).end()
        yield "shell_key" if shell else "der_key", start.start(), at


def names_algorithm(header: str) -> bool:
    """Whether a signed token's first part decodes to an object with an algorithm."""
    try:
        found = json.loads(from_base64(header))
    except (ValueError, RecursionError):  # nested too deeply for any header
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end), by start, then in the order of :data:`KINDS`."""
    if not text:
        return []
    spans = []
    if ASSIGNED.search(text):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if LONG_RUN.search(text):
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
        spans += [("signed_token", m.start(1), m.end()) for m in SIGNED.finditer(text) if names_algorithm(m[1])]
        spans += encoded_keys(text)
        spans += [("der_key", *m.span()) for m in HEX_KEY.finditer(text)
                  if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0]))]
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(SPAN))], ["id", "spans"])


def scanned(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its ``doc_id`` and ``spans``, an array of (kind, start, end)."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]
    found = rows.mapInArrow(_scan, f"id {kind}, spans array<struct<kind: string, start: long, end: long>>")
    return found.withColumnRenamed("id", doc_id)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the plain kinds, a digest of their spans, and all spans as text."""
    prepare(spark)
    found = scanned(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plain = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def line(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(line(plain), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))
