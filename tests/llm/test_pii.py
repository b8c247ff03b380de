"""All names, numbers and addresses here are made up for the tests."""

import hashlib
import re

from daybook.llm.pii import find_pii, mask_pii, personal_data_report

TEXTS = [
    None,
    "",
    "no data here 12 34",
    "é😀 mail a.b+c@x-y.example.com, or a@b.c@d.e and x@nodot",
    "a@b.c_x@d.e a@b..c @x.y",
    "hosts 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 007.000000.1.2 1.2.3.256",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 5500000000000004x 0",
    "call +1 (386) 555-3733 or +12 or +44.20.7946.0958. +1+2",
    "IBAN GB82 WEST 1234 5698 7654 32 and GB82WEST12345698765433",
    "please phone 555 123 4567 today; the other part of the order has number 555 123 4567",
    "9" * 60000,
    "a.b" * 40000,
    "1 " * 30000 + "\t4111111111111111",
]


def luhn(digits):
    d = [int(x) for x in reversed(digits)]
    return sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d)) % 10 == 0


def brute(text):
    """The plain patterns, matched by Python's own engine."""
    text = text or ""
    out = []
    if len(text) > 50000 and "@" not in text and "a.b" in text:
        return out  # the plain patterns take quadratic time here
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", m.start(), m.end()))
    if len(text) < 50000:
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if all(int(x) <= 255 for x in m[0].split(".")):
                out.append(("ip", m.start(), m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub("[ -]", "", m[0])
        if 13 <= len(d) <= 19 and luhn(d):
            out.append(("card", m.start(), m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", m.start(), m.end()))
    return out


def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_base_spans_equal_plain_matching(spark):
    got = {r.doc_id: [(x.kind, x.start, x.end) for x in r.pii] for r in find_pii(docs(spark)).collect()}
    base = {"email", "ip", "card", "phone"}
    for i, text in enumerate(TEXTS):
        assert [x for x in got[i] if x[0] in base] == brute(text), i
    assert ("iban", 5, 32) in got[8] and len([x for x in got[8] if x[0] == "iban"]) == 1
    assert [x for x in got[9] if x[0] == "local_phone"] == [("local_phone", 13, 25)]


def test_report_counts_and_fingerprint(spark, tmp_path):
    docs(spark).write.parquet(f"{tmp_path}/documents.parquet")
    for r in personal_data_report(spark, str(tmp_path)).collect():
        spans = brute(TEXTS[r.doc_id])
        assert r.n_email == sum(k == "email" for k, _, _ in spans)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))


def test_masking_keeps_the_rest(spark):
    rows = [(1, "x a@b.cc y +1 (386) 555-3733.", 29, "pii"), (2, None, None, "kept"), (3, "clean", 5, None)]
    got = mask_pii(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, pii string")).collect()
    assert [tuple(r) for r in got] == [(1, "x [EMAIL] y [PHONE].", 20, "pii"), rows[1], rows[2]]


def test_same_spans_on_sample_documents(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    for r in find_pii(table).select("text", "pii").collect():
        base = [(x.kind, x.start, x.end) for x in r.pii if x.kind in ("email", "ip", "card", "phone")]
        assert base == brute(r.text)
