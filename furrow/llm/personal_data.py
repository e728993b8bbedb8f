"""Find personal data and credentials in whole texts by expanding anchors.

One Aho-Corasick pass over a text finds the few signs that such data cannot
do without: at-signs, plus signs, digits, URL schemes and words such as
"token" or "IBAN". Only around them, small parsers extend the find to its
boundaries and validate it. Each sign of a text is read a bounded number of
times, also in texts that hold nothing but digits or at-signs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of finds; spans that start together are in this order.
KINDS = ("email", "ip", "card", "phone", "account", "login", "secret")
#: Words behind which an account number or a secret stands.
ACCOUNT_CUES = ("account", "acct", "iban")
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++").match
_ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)").match
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+").match
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])*+").match
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").match
_USERINFO = re.compile(r"://([^\s/?#@:]++:[^\s/?#@]++)@").match
_IBAN = re.compile(r"[\s:#=]*+([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])").match
_NUMBER = re.compile(r"(?: ?(?:no|nr|number)\b\.?)?[ :#=]++([0-9](?:[ -]?[0-9]){5,17})(?![ -]?[0-9])", re.IGNORECASE).match
_VALUE = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_+/.~-]{7,}[A-Za-z0-9_+/]={0,2})").match

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban(number: str) -> bool:
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


class Finder:
    """The anchors of all kinds, and what to do at each."""

    def __init__(self) -> None:
        self.anchors = ahocorasick.Automaton()
        for digit in "0123456789":
            self.anchors.add_word(digit, (1, self.number))
        self.anchors.add_word("@", (1, self.email))
        self.anchors.add_word("+", (1, self.phone))
        self.anchors.add_word("://", (3, self.login))
        for cues, parser in ((ACCOUNT_CUES, self.account), (SECRET_CUES, self.secret)):
            for cue in cues:
                for word in {cue, cue.capitalize(), cue.upper()}:
                    self.anchors.add_word(word, (len(word), parser))
        self.anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """All finds as (kind, start, end), by start; positions count code points."""
        self.text, self.found = text, []
        self.done = dict.fromkeys(("email", "ip", "card"), 0)  # where the next find of a kind may start
        for last, (length, parser) in self.anchors.iter(text):
            parser(last - length + 1, last + 1)
        return sorted(self.found, key=lambda s: (s[1], KINDS.index(s[0])))

    def add(self, kind: str, start: int, end: int) -> None:
        self.found.append((kind, start, end))

    def email(self, at: int, end: int) -> None:
        start, text = at, self.text
        while start > self.done["email"] and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN(text, end)):
            self.add("email", start, domain.end())
            self.done["email"] = domain.end()

    def number(self, at: int, end: int) -> None:
        if at >= self.done["ip"]:
            # Without four parts from its first digit on, a run of digits and dots holds no address.
            parts = _ADDRESS(self.text, at)
            self.done["ip"] = (parts or _DOTTED(self.text, at)).end()
            if parts and all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in parts.groups())):
                self.add("ip", at, parts.end())
        if at >= self.done["card"]:
            run = _CARD(self.text, at)
            self.done["card"] = run.end()
            digits = run.group().replace(" ", "").replace("-", "") if run.end() - at < 40 else ""
            if 14 <= len(digits) <= 19 and luhn(digits):
                self.add("card", at, run.end())

    def phone(self, at: int, end: int) -> None:
        run = _PHONE(self.text, at)
        if run and 10 <= sum(map(str.isdigit, run.group())) <= 15:
            self.add("phone", at, run.end())

    def login(self, at: int, end: int) -> None:
        """User name and password before the host of a URL."""
        if user := _USERINFO(self.text, at):
            self.add("login", *user.span(1))

    def _inside_word(self, at: int) -> bool:
        return at > 0 and self.text[at - 1].isalnum()

    def account(self, at: int, end: int) -> None:
        """An IBAN with right check digits, or the number that follows a word for an account."""
        if self._inside_word(at):
            return
        if (iban := _IBAN(self.text, end)) and _iban(iban.group(1).replace(" ", "")):
            self.add("account", *iban.span(1))
        elif number := _NUMBER(self.text, end):
            self.add("account", *number.span(1))

    def secret(self, at: int, end: int) -> None:
        """A value with digits that is assigned to a word for a secret."""
        value = None if self._inside_word(at) else _VALUE(self.text, end)
        if value and any(map(str.isdigit, value.group(1))):
            self.add("secret", *value.span(1))


@lru_cache(maxsize=1)
def finder() -> Finder:
    """The worker's finder; it outlives single tasks."""
    return Finder()


def masked(text: str, spans: list[Span]) -> str:
    """The text with ``[KIND]`` in place of every find; finds that overlap become one."""
    out, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``spans``) for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` lists (``kind``, ``start``, ``end``) by start, in code points with
    the end excluded. Emails, IP addresses, cards and phone numbers are the
    leftmost matches of their patterns that don't overlap within a kind. A NULL
    or empty text has no spans. Repeated rows and rows without doc_id are rows
    like any other; other columns are ignored.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in finder().spans(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(found, "doc_id long, spans array<struct<kind:string,start:int,end:int>>"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every find in ``text`` replaced by its kind in brackets; NULL texts and other columns stay."""
    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(lambda t: masked(t, finder().spans(t)), na_action="ignore")

    return docs.withColumn("text", mask("text"))
