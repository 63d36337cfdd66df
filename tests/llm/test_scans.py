"""Personal data and secrets against plain readings of the rules.  All data here is made up for the tests."""

import base64
import gzip
import hashlib
import random
import re
import tracemalloc
import urllib.parse
import zlib

from partmend.llm import secret_scan
from partmend.llm.personal_data import personal_data_report
from partmend.llm.secret_scan import find_secrets, redact_secrets, redacted, secret_report


def luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def digest(found):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found)).encode()).hexdigest()


def personal(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return found


def secrets(text):
    found = []
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(pattern, text, re.I | re.A):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, "assign", m.end()))
    for m in re.finditer("AKIA[A-Z0-9]+", text):
        if len(m[0]) >= 20:
            found.append((m.start(), 1, "access", m.end()))
    for m in re.finditer("[0-9a-f]+", text):
        if len(m[0]) >= 24:
            found.append((m.start(), 2, "hex", m.end()))
    return found


def noisy_texts(parts, n=400):
    rng = random.Random(3)
    return [None, "", " "] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(n)]


def test_personal_data_matches_rules(spark):
    parts = ["é ", "😀", "a.b@c.de", "_x@", "mail5.example.com", "@", ".", " ", "-", "4247245194664609", "4242 4242 4242 4242",
             "1.2.3.4", "0255.1.256.3", ".5", "12", "+1 (216) 555-1361", "+", "(", "call ", "7", "x@y.z-", "\n", "55-0123"]
    texts = noisy_texts(parts) + ["9" * 50000, "a" * 50000, "1 " * 20000, "x@y.co " * 40000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, spans int")
    rows = {r.doc_id: r for r in personal_data_report(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        found = personal(text or "")
        assert rows[k].base_sha256 == digest(found), text
        assert [rows[k].n_email, rows[k].n_ip, rows[k].n_card, rows[k].n_phone] == [sum(f[1] == r for f in found) for r in range(4)]
        assert set(f"{a[2]}:{a[0]}:{a[3]}" for a in found) <= set(rows[k].spans.split(","))
    assert personal_data_report(docs.limit(0)).collect() == []


def test_trees_find_numbers_that_no_rule_covers(spark):
    # All numbers and names are made up for the test.
    rng = random.Random(6)

    def digits(n):
        return "".join(rng.choice("123456789") for _ in range(n))

    def card():
        number = digits(15)
        return next(number + c for c in "0123456789" if luhn(number + c))

    texts, planted = [], set()
    for k in range(600):
        phone = f"{digits(3)}-{digits(3)}-{digits(4)}"
        pay = card()
        if k % 30 == 0:
            dotted = ".".join(pay[i : i + 4] for i in range(0, 16, 4))
            text = f"Please call {phone} today, or use card {dotted} instead."
            planted |= {(k, text.index(phone)), (k, text.index(dotted))}
        else:
            text = f"Please call +1 {phone} today, or use card {pay} instead. "
        texts.append(text + f" Order {pay[:-1] + str((int(pay[-1]) + 1) % 10)} shipped on 2024-0{rng.randrange(1, 10)}-1{rng.randrange(10)}, lot {digits(3)}-{digits(3)}-{digits(4)}.")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data_report(docs).collect()
    found = {(r.doc_id, int(s.split(":")[1])) for r in rows for s in r.spans.split(",") if s.startswith("likely")}
    assert len(found & planted) >= 0.9 * len(planted)
    assert len(found & planted) >= 0.9 * len(found)


def test_secrets_match_rules(spark):
    parts = ["é ", "😀", "password", "=", ": ", "'", "abc123", "TOKEN", "api_key", " ", "AKIA", "ABCDEFGH12345678", "deadbeef0123", "%41", "\n",
             "secreT", "toKen", "0123456789abcdef", "\\u0041", "."]
    texts = noisy_texts(parts)
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, secrets int")
    rows = {r.doc_id: r for r in secret_report(docs).collect()}
    for k, text in enumerate(texts):
        found = secrets(text or "")
        assert rows[k].base_sha256 == digest(found), text
        assert [rows[k].n_assign, rows[k].n_access, rows[k].n_hex] == [sum(f[1] == r for f in found) for r in range(3)]


def test_nested_layers():
    secret = "password=hunter2hunter2 for the old system"
    packed = base64.b64encode(zlib.compress(secret.encode())).decode()
    twice = base64.b64encode(urllib.parse.quote(packed, safe="").encode()).decode()
    text = f"é see {twice} end"
    start = text.index(twice)
    assert ("inner_assign", start, start + len(twice), "hunter2hunter2") in find_secrets(text)
    escaped = "x token%3Dabcdef123 \\u0070assword: zzzzzz1"
    spans = {escaped[a:b] for kind, a, b, _ in find_secrets(escaped) if kind == "inner_assign"}
    assert spans == {"token%3Dabcdef123", "\\u0070assword: zzzzzz1"}


def test_every_copy_of_an_encoded_secret_is_found():
    # The credential is made up for the test.
    run = base64.b64encode(b"password=hunter2hunter2 for the old system").decode()
    outer = base64.b64encode(f"first {run} last".encode()).decode()
    text = f"{run} and {run} and {outer} and {outer}"
    spans = {(a, b) for kind, a, b, value in find_secrets(text) if (kind, value) == ("inner_assign", "hunter2hunter2")}
    assert spans == {m.span() for m in re.finditer(r"\S{16,}", text)}
    assert redacted(text) == "[SECRET] and [SECRET] and [SECRET] and [SECRET]"


def test_base64_in_lines_paths_and_binary_data():
    # The credentials and the binary data are made up for the test.
    secret = b"password=hunter2hunter2"
    noise = random.Random(5).randbytes(300)
    plain = base64.b64encode(b"x" * 45 + secret + b" and more words to fill the lines" * 3).decode()
    packed = base64.b64encode(gzip.compress(noise + secret + b"\0" + noise)).decode()
    for run in (plain, packed):
        for width, end in ((76, "\n"), (64, "\r\n  "), (70, "\\n")):
            text = "see\n" + end.join(run[k : k + width] for k in range(0, len(run), width)) + "\nas said"
            assert "hunter2hunter2" in {f[3] for f in find_secrets(text)}, text
            assert redacted(text).startswith("see\n[SECRET]") and redacted(text).endswith("\nas said")
    for path in ("example/reset/", "a/", "ab-", "abc_de/"):
        for token in (secret, zlib.compress(secret), b"\xff\x00" + secret + b"\x01"):
            text = f"https://{path}{base64.urlsafe_b64encode(token).decode()} end"
            assert "hunter2hunter2" in {f[3] for f in find_secrets(text)}, text
    assert redacted(f"go example/reset/{base64.b64encode(secret).decode()} end") == "go example/reset/[SECRET] end"


def test_streams_of_any_size_are_scanned_to_the_end(monkeypatch):
    """The credentials are made up for the test."""
    inner = base64.b64encode(gzip.compress(b"token = nested-123456"))
    content = b"\0" * (90 << 20) + b"AKIA" + b"Z9" * 9 + b" \n" + inner + b"\n" + b"\1" * 100
    run = base64.b64encode(gzip.compress(content)).decode()
    tracemalloc.start()
    found = find_secrets("see " + run + " end")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {(kind, value) for kind, _, _, value in found} >= {("inner_access", "AKIA" + "Z9" * 9), ("inner_assign", "nested-123456")}
    assert {(start, end) for kind, start, end, _ in found if kind.startswith("inner")} == {(4, 4 + len(run))}
    assert peak < 250 << 20

    monkeypatch.setattr(secret_scan, "PIECE", 3000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 300)
    rng = random.Random(6)
    keys = ["AKIA" + "".join(rng.choice("ABCDEFGH") for _ in range(16)) for _ in range(40)]
    noise = ["".join(rng.choice("xyz ") for _ in range(rng.randrange(900))) for _ in keys]
    packed = base64.b64encode(gzip.compress(" ".join(part for pair in zip(noise, keys) for part in pair).encode())).decode()
    assert set(keys) <= {value for _, _, _, value in find_secrets(packed)}


def test_redaction_keeps_everything_else(spark):
    rows = [(1, "a token=abcdef123 b", "en", 19), (2, None, None, 0), (3, "clean\ntext", "de", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    out = redact_secrets(docs)
    assert out.schema == docs.schema
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a [SECRET] b", "en", 12), (2, None, None, None), (3, "clean\ntext", "de", 10)]
