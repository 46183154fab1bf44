"""Secret scans on credentials made up for these tests."""

from __future__ import annotations

import base64
import json
import time

from shoplens.llm.secrets import find_secrets, is_private_key, redact_secrets, redacted, scan_secrets


def der(tag, *parts):
    body = b"".join(parts)
    size = len(body)
    head = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + head + body


# An invented key with the layout of a real one, and copies of it with faults.
RSA = der(0x30, der(2, b"\0"), *[der(2, bytes([7 + i]) * 64) for i in range(8)])
WRAPPED = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(4, RSA))


def test_keys_must_have_fitting_lengths():
    assert is_private_key(RSA) and is_private_key(WRAPPED)
    assert not is_private_key(RSA[:-1]) and not is_private_key(RSA + b"\0") and not is_private_key(b"\x30\x80")
    blob = base64.b64encode(WRAPPED).decode()
    assert [s[0] for s in find_secrets(f"é {blob} end")] == ["key"]
    assert find_secrets(base64.b64encode(b"just some long harmless text, over forty characters").decode()) == []
    lines = "\n".join(blob[i:i + 64] for i in range(0, len(blob), 64))
    armoured = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----"
    assert ("key", 3, 3 + len(armoured)) in find_secrets(f"is {armoured}")


def test_keys_in_other_wrappings():
    # invented keys again
    blob = base64.b64encode(WRAPPED).decode()
    rows = [blob[i:i + 64] for i in range(0, len(blob), 64)]
    pem = "\n".join(["-----BEGIN PRIVATE KEY-----", *rows, "-----END PRIVATE KEY-----", ""])
    quoted = json.dumps({"key_text": pem})
    assert redacted(quoted, find_secrets(quoted)) == '{"key_text": "[secret]\\n"}'
    stored = base64.b64encode(pem.encode()).decode()
    assert find_secrets(f"tls.key: {stored}") == [("key", 9, 9 + len(stored))]
    wrapped = "\n".join(stored[i:i + 76] for i in range(0, len(stored), 76))
    assert redacted(f"tls.key: {wrapped}\nend", find_secrets(f"tls.key: {wrapped}\nend")) == "tls.key: [secret]\nend"
    locked = der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")), der(0x30, der(5))), der(4, b"\x9a" * 600))
    assert is_private_key(locked)
    assert not is_private_key(der(0x30, der(0x30, der(6, bytes.fromhex("608648016503040201")), der(5)), der(4, b"\x9a" * 32)))
    headed = "\n".join(["-----BEGIN RSA PRIVATE KEY-----", "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "",
                        base64.b64encode(b"\x9a" * 48).decode(), "-----END RSA PRIVATE KEY-----"])
    for text in (headed, headed.replace("\n", "\\n"), headed.replace("\n", "\r\n")):
        assert ("key", 0, len(text)) in find_secrets(text)


def test_tokens_need_a_header_with_an_algorithm():
    part = lambda v: base64.urlsafe_b64encode(json.dumps(v, separators=(",", ":")).encode()).decode().rstrip("=")
    assert [s[0] for s in find_secrets(f"x {part({'alg': 'HS256'})}.{part({'a': 1})}.c2ln")] == ["jwt"]
    assert find_secrets(f"x {part({'a': 'HS256'})}.{part({'a': 1})}.c2ln") == []


def test_patterns():
    assert find_secrets('é Api_Key" : "abcd.1234" tokens=x') == [("assign", 2, 23)]
    assert find_secrets("token=short secret=token=abcdefgh") == [("assign", 12, 33)]
    assert find_secrets("AKIA123456789012 AKIA1 " + "0a" * 16 + " " + "0a" * 15) == [("access", 0, 16), ("hex", 23, 55)]
    assert find_secrets(None) == find_secrets("") == []


def test_long_runs_take_time_in_proportion():
    start = time.perf_counter()
    for text in ("eyJ" * 400_000, "eyJ-" * 300_000, "eyJ." * 300_000, "token " * 200_000, "-----BEGIN " * 100_000, "0a" * 500_000):
        find_secrets(text)
    assert time.perf_counter() - start < 30


def test_tables_with_odd_rows(spark):
    rows = [(1, "password=hunter2hunter2 rest", "a"), (2, None, "b"), (3, "", None), (3, "x " * 200000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = {(r.doc_id, r.text): r for r in scan_secrets(docs).collect()}
    assert out[1, rows[0][1]].spans == "assign:0:23" and out[1, rows[0][1]].n_assign == 1
    assert len(out) == 4 and out[2, None].spans == ""
    assert [r.text for r in redact_secrets(docs).orderBy("doc_id", "text").collect()][:2] == ["[secret] rest", None]
    assert scan_secrets(docs.limit(0)).count() == 0
