"""Find credentials in text: known patterns, and keys and tokens confirmed by their structure.

Encoded strings are reported only when their decoded bytes hold together: the nested lengths
of a private key must fit exactly, and a signed token must start with a header naming its
algorithm.  Random identifiers and digests that merely look encoded stay unreported.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.batches import with_computed

Span = tuple[str, int, int]

#: Pattern kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "jwt")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
#: Line breaks may be written out, as in JSON; header lines such as ``DEK-Info`` may precede the key.
_BREAK = r"(?:\s|\\+[nrt])"
_ARMOUR = re.compile(rf"-----BEGIN ([A-Z0-9 ]*)PRIVATE KEY-----((?:{_BREAK}*[A-Za-z][A-Za-z0-9-]*:[^\r\n\\]*(?={_BREAK}))*)"
                     rf"((?:[A-Za-z0-9+/=]|{_BREAK})++)-----END \1PRIVATE KEY-----")
#: ``-----BEGIN `` in base64, and what may follow on more lines.
_ENCODED_ARMOUR = re.compile(rf"LS0tLS1CRUdJTi(?:[A-Za-z0-9+/]|{_BREAK})++")
_ENCRYPTED = re.compile(r"Proc-Type:\s*4,\s*ENCRYPTED")
#: Three dotted runs of token characters.  A match never starts inside a run, so long runs are read once.
_DOTTED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Object ids of encryption by password (PKCS#5 and PKCS#12); digests share the layout, not these.
_PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def decoded(text: str) -> bytes | None:
    """The bytes of a hex, base64 or URL-safe base64 string; None if it is neither."""
    try:
        if re.fullmatch(r"(?:[0-9A-Fa-f]{2})+", text):
            return bytes.fromhex(text)
        bare = text.rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(bare + "=" * (-len(bare) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of consecutive DER elements; None unless their lengths fill ``data``."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether the bytes encode a private key (PKCS#1, PKCS#8 also encrypted, SEC 1 or OpenSSH)."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at, blocks = len(magic), 0
        while at + 4 <= len(data):
            if blocks == 3:  # the number of keys stands between the options and the key blocks
                at += 4
            size = int.from_bytes(data[at:at + 4], "big")
            at, blocks = at + 4 + size, blocks + 1
        return at == len(data) and blocks >= 5
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = der_items(outer[0][1])
    if inner and [tag for tag, _ in inner] == [SEQUENCE, OCTETS]:  # encrypted: the method, then the key
        method = der_items(inner[0][1])
        return bool(method) and [tag for tag, _ in method] == [OBJECT_ID, SEQUENCE] and method[0][1].startswith(_PASSWORD_BASED)
    if not inner or len(inner) < 3 or inner[0][0] != INTEGER or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    if tags[1] == SEQUENCE:
        algorithm = der_items(inner[1][1])
        return tags[2] == OCTETS and bool(algorithm) and algorithm[0][0] == OBJECT_ID
    return tags[1] == OCTETS or (len(tags) >= 6 and set(tags) == {INTEGER})


def is_signed_token(text: str) -> bool:
    """Whether dot-separated text starts with the JSON header of a signed token."""
    try:
        header = json.loads(decoded(text.split(".")[0]) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def armoured_keys(text: str) -> list[tuple[int, int]]:
    """Start and end of every private key in PEM armour."""
    found = []
    for m in _ARMOUR.finditer(text) if "-----BEGIN" in text else ():
        data = decoded(re.sub(_BREAK, "", m[3]))
        # a body encrypted as a whole has no structure to confirm
        if data and (is_private_key(data) or _ENCRYPTED.search(m[2])):
            found.append(m.span())
    return found


def encoded_armoured_keys(text: str) -> list[tuple[int, int]]:
    """Start and end of every base64 string, on one line or more, of a text with armoured keys."""
    found = []
    for m in _ENCODED_ARMOUR.finditer(text) if "LS0tLS1CRUdJTi" in text else ():
        places = [c.start() for c in re.finditer(rf"{_BREAK}|(.)", m[0]) if c[1]]
        data = base64.b64decode("".join(m[0][i] for i in places) + "A" * (-len(places) % 4))
        if keys := armoured_keys(data.decode("latin-1")):
            last = m.start() + places[(4 * keys[-1][1] + 2) // 3 - 1]
            found.append((m.start(), re.compile("[A-Za-z0-9+/]*={0,2}").match(text, last).end()))
    return found


def find_secrets(text: str | None) -> list[Span]:
    """``kind, start, end`` (code points, end exclusive) of every secret, by start and kind."""
    text = text or ""
    found: list[Span] = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _ENCODED.finditer(text):
        data = decoded(m[0])
        if data and is_private_key(data):
            found.append(("key", *m.span()))
    found += [("key", *span) for span in armoured_keys(text) + encoded_armoured_keys(text)]
    if "eyJ" in text:
        for m in _DOTTED.finditer(text):
            at = m[0].find("eyJ", 0, m[0].index("."))  # a label may stand before the token
            if at >= 0 and is_signed_token(m[0][at:]):
                found.append(("jwt", m.start() + at, m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every secret replaced by ``[secret]``; overlapping spans become one."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``n_assign, n_access, n_hex, base_sha256, spans`` to every row of ``docs``.

    ``spans`` lists all secrets as ``kind:start:end``; ``base_sha256`` digests those of the
    first three kinds.  A null or empty text has none.  Columns of these names are replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        spans = [find_secrets(text.as_py()) for text in batch.column("text")]
        base = [[s for s in row if s[0] in KINDS[:3]] for row in spans]
        count = lambda kind: pa.array([sum(s[0] == kind for s in row) for row in base], pa.int64())
        return {"n_assign": count("assign"), "n_access": count("access"), "n_hex": count("hex"),
                "base_sha256": pa.array([hashlib.sha256(listed(row).encode()).hexdigest() for row in base], pa.string()),
                "spans": pa.array([listed(row) for row in spans], pa.string())}

    return with_computed(docs, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", compute)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; other columns and null texts stay."""

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column("text").to_pylist()
        return {"text": pa.array([t and redacted(t, find_secrets(t)) for t in texts], pa.string())}

    return with_computed(docs, "text string", compute)


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return scan_secrets(docs).drop("text")
