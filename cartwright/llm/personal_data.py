"""Personal data in texts: patterns propose spans, checksums confirm, context decides the rest.

E-mail addresses, IP addresses, payment cards and international phone numbers are found
by their form alone (cards also pass the Luhn check). Bank accounts (IBAN) pass the
mod-97 check. Weaker forms, which are local phone and identity numbers and secrets such as
access tokens, only count if a word near them says what they are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds found by form alone, in the order in which spans that start together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need a checksum or a context word.
OTHER_KINDS = ("iban", "local_phone", "identity_number", "secret")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]+")
# Patterns begin with a plain character set, which is searched for fastest; the look-behind for
# what must not stand before it follows. Possessive repeats read a long run of digits only once.
_IP = re.compile(r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}")
_LOCAL_PHONE = re.compile(r"[(0](?<![\w+.-].)(?:(?<=\()[0-9]{2,5}\) ?)?[0-9](?:[ /.-]?[0-9]){5,11}(?![\w-])")
_IDENTITY = re.compile(r"[0-9](?<![\w.-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])")
_SECRET = re.compile(r"[A-Za-z0-9_+/=-](?<![A-Za-z0-9_+/=-].)[A-Za-z0-9_+/=-]{19,}+")

#: Length of bank account numbers by country; other countries may have any.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

#: Words that make a span of weak form personal, and the distance in characters at which they count.
CONTEXT = {
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|mobile|cell|call|fax|telefon|mobil|téléphone|teléfono|móvil)\b", re.I),
    "identity_number": re.compile(r"\b(?:ssn|social security|identity|id number|passport|tax id)\b", re.I),
    "secret": re.compile(r"(?<![a-z])(?:token|secret|password|credentials?|(?:api|access|private)[ _-]?key|bearer)(?![a-z])", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
}
CONTEXT_DISTANCE = 40
#: Score of a span from its form and checksum; a context word adds CONTEXT_SCORE.
FORM_SCORE = {"iban": 0.7, "local_phone": 0.3, "identity_number": 0.4, "secret": 0.3}
CONTEXT_SCORE = 0.3


def luhn_valid(digits: str) -> bool:
    """The Luhn check of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_valid(account: str) -> bool:
    """The mod-97 check of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Valid bank accounts; words or numbers that follow one after a space don't belong to it."""
    position = 0
    while m := _IBAN.search(text, position):
        position = m.start() + 1
        for end in range(m.end(), m.start() + 14, -1):
            if text[end - 1] == " " or (text[end:end + 1].isascii() and text[end:end + 1].isalnum()):
                continue
            account = text[m.start():end].replace(" ", "")
            if len(account) >= 15 and IBAN_LENGTHS.get(account[:2], len(account)) == len(account) and iban_valid(account):
                yield m.start(), end
                position = end
                break


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address begins where the run of allowed characters before its @ begins."""
    free, at = 0, text.find("@")
    while at >= 0:
        after = at + 1
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > free and _BEFORE_AT.fullmatch(text[start - 1]):
                start -= 1
            if start < at:
                yield start, domain.end()
                free = after = domain.end()
        else:
            free = after
        at = text.find("@", after)


def _secrets(text: str) -> Iterator[tuple[int, int]]:
    """Long runs of letters and digits mixed."""
    for m in _SECRET.finditer(text):
        if any(map(str.isdigit, m[0])) and any(map(str.isalpha, m[0])):
            yield m.span()


def _base_spans(text: str) -> Iterator[tuple[int, int, str]]:
    for start, end in _emails(text):
        yield start, end, "email"
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield m.start(), m.end(), "ip"
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn_valid(digits):
            yield m.start(), m.end(), "card"
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.start(), m.end(), "phone"


def personal_spans(text: str | None, least_score: float = 0.6) -> list[tuple[int, int, str, float]]:
    """Spans ``(start, end, kind, score)`` in code points, by start and then kind.

    Spans of the base kinds score 1 and don't overlap within a kind. Others are kept from
    ``least_score`` on, unless they overlap a base span.
    """
    text = text or ""
    found = [(*span, 1.0) for span in _base_spans(text)]
    taken = sorted((start, end) for start, end, *_ in found)
    reach = [0, *accumulate((end for _, end in taken), max)]  # how far the first spans go
    for kind, spans in (("iban", _accounts(text)), ("local_phone", map(re.Match.span, _LOCAL_PHONE.finditer(text))),
                        ("identity_number", map(re.Match.span, _IDENTITY.finditer(text))),
                        ("secret", _secrets(text))):
        for start, end in spans:
            near = text[max(0, start - CONTEXT_DISTANCE):end + CONTEXT_DISTANCE]
            score = FORM_SCORE[kind] + CONTEXT_SCORE * bool(CONTEXT[kind].search(near))
            if score >= least_score and reach[bisect_left(taken, (end,))] <= start:
                found.append((start, end, kind, score))
    kinds = BASE_KINDS + OTHER_KINDS
    return sorted(found, key=lambda s: (s[0], kinds.index(s[2])))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())])
    for batch in batches:
        spans = [[dict(zip(("start", "end", "kind", "score"), s, strict=True)) for s in personal_spans(text.as_py())]
                 for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["id", "spans"])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All personal data of every text: the id and ``spans``, one row per input row.

    A span is ``start``, ``end`` (exclusive, in code points), ``kind`` and ``score``. A
    null or empty text has no spans; repeated rows and null ids are kept; other columns
    are ignored. Texts are read whole, and the work follows their length.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_find, f"id {kind}, spans array<struct<start:long,end:long,kind:string,score:double>>")
            .withColumnRenamed("id", id_column))
