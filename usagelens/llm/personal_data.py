"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Email addresses, IP addresses, payment cards and international phone numbers
are recognised by their form (and, for cards, the Luhn checksum) wherever they
stand.  Bank accounts need a valid mod-97 checksum.  Phone numbers without a
country code look like many other numbers, so they count only when a word such
as "phone" or "call" stands shortly before them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.session import in_small_batches

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
#: Kinds recognised by form and checksum alone, whatever their score.
CERTAIN = KINDS[:4]
#: Least score of the other kinds.
THRESHOLD = 0.6
#: Characters before a span in which context words count.
CONTEXT_CHARS = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number in the middle of a run of digits can't start a match that the run's start doesn't, so only starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,4}\)|[0-9]{2,4})[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
#: Lengths of bank account numbers by country, as registered.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24,
    "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
    "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
_CONTEXT = {
    "email": re.compile(r"e-?mail|mail|contact|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|master|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|tel\b|tel[.:eé]|call|mobile|fax|m[oó]vil|handy", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
}
_CONTEXT["local_phone"] = _CONTEXT["phone"]


class Span(NamedTuple):
    """A find: its kind, its first code point, the one after its last, and its score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def iban_valid(account: str) -> bool:
    """Whether an account number without spaces has its country's length and leaves 1 modulo 97."""
    if IBAN_LENGTHS.get(account[:2]) != len(account):
        return False
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that a pattern finds and a validator confirms."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn_valid(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        length, end = IBAN_LENGTHS.get(m[0][:2], 0), m.start()
        while length and end < m.end():
            length -= text[end] != " "
            end += 1
        if iban_valid(text[m.start():end].replace(" ", "")) and not text[end:end + 1].isalnum():
            yield "iban", m.start(), end
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


_FORM_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "iban": 0.9, "local_phone": 0.4}


def find_spans(text: str | None) -> list[Span]:
    """All personal data of a text, by kind in the order of ``KINDS``, then by start; a null text has none.

    A kind that isn't certain gives way to a certain one on the same characters.
    """
    spans: list[Span] = []
    for kind, start, end in _proposed(text or ""):
        near = _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start) is not None
        score = round(min(1.0, _FORM_SCORE[kind] + 0.3 * near), 2)
        if kind not in CERTAIN and (score < THRESHOLD or any(s.start < end and start < s.end for s in spans)):
            continue
        spans.append(Span(kind, start, end, score))
    return spans


def redacted(text: str | None, spans: list[Span]) -> str | None:
    """The text with each find replaced by its kind in angle brackets; overlapping finds count as the first of them."""
    if not spans:
        return text
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done:span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join(out) + text[done:]


_SPANS = T.ArrayType(
    T.StructType()
    .add("kind", T.StringType())
    .add("start", T.LongType())
    .add("end", T.LongType())
    .add("score", T.DoubleType())
)


@F.pandas_udf(_SPANS)
def personal_data_spans(text: pd.Series) -> pd.Series:
    """Column of all finds of a text column."""
    return text.map(lambda t: [s._asdict() for s in find_spans(t)], na_action=None)


@F.pandas_udf(T.StringType())
def redact_personal_data(text: pd.Series) -> pd.Series:
    """Column of a text column's texts without their personal data; null stays null."""
    return text.map(lambda t: redacted(t, find_spans(t)), na_action=None)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and the finds of each document's whole text, one row per row of ``docs``."""
    return in_small_batches(docs).select("doc_id", personal_data_spans("text").alias("found"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; a column ``n_chars`` follows the new text."""
    out = in_small_batches(docs).withColumn("text", redact_personal_data("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return out
