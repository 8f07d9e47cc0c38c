"""Personal data: spans against plain regular expressions. All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from landreg.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if fits:
                yield kind, *m.span()


def test_base_kinds_equal_plain_patterns():
    draw = random.Random(3)
    pieces = ["a", "b.c", "@", "@x.org", "-", "_", ".", " ", "é", "1", "25", "255", "256", ".1.2.3", "+4", "+49 (0)30", "4111 1111 1111 1111", "4111111111111111", "  ", "(", ")", "0"]
    for _ in range(20000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 14)))
        got = [s[:3] for s in pd_.find_spans(text) if s[0] in PLAIN]
        assert got == list(plain_spans(text)), text


def test_long_runs_are_read_once():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "@" * 300_000, "a@" * 150_000, "+1" * 150_000, "A" * 300_000, "@a" + ".a" * 150_000):
        pd_.find_spans(text)


def test_checks_and_context():
    assert [s[0] for s in pd_.find_spans("IBAN GB82 WEST 1234 5698 7654 32 please")] == ["iban"]
    assert pd_.find_spans("IBAN GB83 WEST 1234 5698 7654 32 please") == []
    assert [s[0] for s in pd_.find_spans("my SSN is 123-45-6789")] == ["national_id"]
    assert pd_.find_spans("shelf 123-45-6789") == []


def test_account_numbers_end_where_their_country_says():
    spanish, belgian, norwegian = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "NO93 8601 1117 947"
    for account in (spanish, belgian, norwegian, belgian.replace(" ", "")):
        for after in ("", " BIC CAIXESBB", " BANK", " A", ", thanks"):
            assert [s[:3] for s in pd_.find_spans(f"to {account}{after}")] == [("iban", 3, 3 + len(account))], (account, after)
    row = f"REF AB12 {belgian} {spanish} {norwegian}"
    assert [row[s[1] : s[2]] for s in pd_.find_spans(row) if s[0] == "iban"] == [belgian, spanish, norwegian]


def test_columns(spark):
    docs = spark.createDataFrame([(1, "write to a.b@x.org now", 22, "x"), (2, None, None, "x"), (3, "", 0, "x")], "doc_id long, text string, n_chars long, spans string")
    got = {r.doc_id: r for r in pd_.redact_personal_data(pd_.with_personal_data(docs, "found")).collect()}
    assert got[1].text == "write to [EMAIL] now" and got[1].n_chars == 20 and got[1].found[0].end == 18
    assert got[2].text is None and got[2].found == [] and got[3].text == "" and got[3].spans == "x"
    assert pd_.redact_personal_data(docs.limit(0)).count() == 0
