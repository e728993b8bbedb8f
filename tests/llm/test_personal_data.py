"""Personal data against plain patterns. All addresses, numbers and secrets are made up for the test."""

from __future__ import annotations

import random
import re

from furrow.llm.personal_data import KINDS, find_personal_data, finder, luhn, mask_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in found.split("."))
            or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15)


def by_patterns(text: str) -> list[tuple]:
    return sorted(((k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m.group())),
                  key=lambda s: (s[1], KINDS.index(s[0])))


def test_finds_are_those_of_the_patterns():
    draw = random.Random(6)
    for _ in range(20_000):
        signs = draw.choice(["12. -", "1 -0", "a@.b-", "1+() .-2", "@a.1+ -", "a@1.2é"])
        text = "".join(draw.choices(signs, k=draw.randrange(50)))
        assert [s for s in finder().spans(text) if s[0] in PATTERNS] == by_patterns(text), text


def test_cues_lead_to_accounts_logins_and_secrets():
    text = ("IBAN: DE89 3704 0044 0532 0130 00, account no. 1234567, https://bob:pw1@host, token = \"49c25cfcc734f1\", "
            "Password: hunter2hunter2. Tokenizers and accounts 12 are not secret: nothing here.")
    assert [(k, text[a:b]) for k, a, b in finder().spans(text)] == [
        ("account", "DE89 3704 0044 0532 0130 00"), ("account", "1234567"), ("login", "bob:pw1"),
        ("secret", "49c25cfcc734f1"), ("secret", "hunter2hunter2")]


def test_long_texts_take_time_in_proportion():
    for piece in ("1", "@", "1.", "+1", "a@", "1 ", "token=", "token:a1234567.", "account ", "://a:", "IBAN DE12 "):
        finder().spans(piece * 200_000)  # minutes if a sign were read again for every other one


def test_rows_and_masks(spark):
    rows = [(1, "mail a@b.org now", "k"), (1, "mail a@b.org now", "k"), (2, None, "k"), (3, "", None), (None, "é +1 202 555 0100", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted(((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in find_personal_data(docs).collect()))
    assert got == [(0, [("phone", 2, 17)]), (1, [("email", 5, 12)]), (1, [("email", 5, 12)]), (2, []), (3, [])]
    assert [r.text for r in mask_personal_data(docs).collect()] == [
        "mail [EMAIL] now", "mail [EMAIL] now", None, "", "é [PHONE]"]
    assert find_personal_data(docs.limit(0)).count() == 0
