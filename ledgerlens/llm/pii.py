"""Personal data in texts, found by expanding anchors.

An Aho-Corasick automaton finds at-signs, plus signs, digits, schemes and cue words in
one pass over the text. Around each anchor a small parser finds where the e-mail
address, number, account or street address begins and ends, and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "tel", "account", "address")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELEPHONE = re.compile(r"[0-9(][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[^A-Za-z0-9]{1,5}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
#: Not a date.
ACCOUNT = re.compile(r"(?: (?:no\.?|number))?[ :#=]{1,3}(?![0-9]{4}-[0-9]{2}-[0-9]{2}\b)([0-9](?:[ -]?[0-9]){5,})")
HOUSE = re.compile(r"(?<![0-9])[0-9]{1,5}[A-Za-z]?$")

#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FK FO FI GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

ACCOUNT_CUES = ("IBAN", "Iban", "iban", "Account", "account", "ACCOUNT", "Acct", "acct")
STREET_CUES = ("Street", "Avenue", "Road", "Lane", "Boulevard")
#: Capitalised words before the cue that may belong to a street's name.
STREET_WORDS = 3


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_iban(text: str) -> bool:
    """The check-digit rule of international bank account numbers."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def iban_length(text: str) -> int:
    """How many characters of a run of capitals, digits and spaces make a valid IBAN; 0 if none do.

    The run may go on with other words, so the country tells where the number ends.
    """
    ends = [i for i, c in enumerate(text, 1) if c != " "]
    count = IBAN_LENGTHS.get(text[:2], len(ends))
    return ends[count - 1] if count <= len(ends) and passes_iban(text[:ends[count - 1]]) else 0


def address_start(text: str, cue: int) -> int:
    """Where the house number and street name that lead up to ``cue`` begin; -1 if there are none."""
    end = cue - 1
    for _ in range(STREET_WORDS):
        start = end
        while start > 0 and "a" <= text[start - 1] <= "z":
            start -= 1
        if start == end or start < 2 or not "A" <= text[start - 1] <= "Z" or text[start - 2] != " " or text[end] != " ":
            return -1
        end = start - 2
        # A house number has six characters at most; one more tells whether it is part of a longer number.
        if house := HOUSE.search(text[max(0, end - 7):end]):
            return end - len(house[0])
    return -1


def _digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for word in ("@", "+", "tel:", *"0123456789"):
        anchors.add_word(word, (word[0] if word in "@+" else "tel" if word == "tel:" else "digit", len(word)))
    for word in ACCOUNT_CUES:
        anchors.add_word(word, ("account", len(word)))
    for word in STREET_CUES:
        anchors.add_word(word, ("street", len(word)))
    anchors.make_automaton()
    return anchors


def finder() -> Callable[[str], list[tuple[int, int, int]]]:
    """A function that lists the personal data in a text as (start, kind's number, end)."""
    anchors = _automaton()

    def find(text: str) -> list[tuple[int, int, int]]:
        found = []
        # Where the last match of each kind ended, kept or not: matches of a kind do not overlap.
        email_end = ip_end = card_end = phone_end = account_end = digits_end = 0
        for last, (anchor, length) in anchors.iter(text):
            if anchor == "digit":
                if last < digits_end:
                    continue
                digits_end = DIGITS.match(text, last).end()
                if last >= ip_end and text[digits_end:digits_end + 1] == "." and (m := IP.match(text, last)):
                    ip_end = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split(".")):
                        found.append((last, 1, ip_end))
                if last >= card_end and (m := CARD.match(text, last)):
                    card_end = m.end()
                    if 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                        found.append((last, 2, card_end))
            elif anchor == "@":
                start = last
                while start > email_end and LOCAL_PART.match(text, start - 1):
                    start -= 1
                if start < last and (m := DOMAIN.match(text, last + 1)):
                    email_end = m.end()
                    found.append((start, 0, email_end))
            elif anchor == "+" or anchor == "tel":
                start = last if anchor == "+" else last + 1 + text.startswith(" ", last + 1)
                if start >= phone_end and (m := (PHONE if anchor == "+" else TELEPHONE).match(text, start)):
                    if anchor == "+":
                        phone_end = m.end()
                    if 9 <= len(_digits(m[0])) <= 15:
                        found.append((start, 3 if anchor == "+" else 4, m.end()))
            elif anchor == "account" and last >= account_end:
                if (m := IBAN.match(text, last + 1)) and (length := iban_length(m[1])):
                    account_end = m.start(1) + length
                elif m := ACCOUNT.match(text, last + 1):
                    account_end = m.end()
                if m:
                    found.append((m.start(1), 5, account_end))
            elif anchor == "street":
                if (start := address_start(text, last + 1 - length)) >= 0:
                    found.append((start, 6, last + 1))
        return sorted(found)

    return find


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its id and ``spans``: kind, start and end of each find.

    Positions count code points from 0, the end is exclusive. Spans come by start
    and then in the order of ``KINDS``; those of one kind do not overlap. A null text has none.

    * email: local part, at-sign and a domain of two labels or more
    * ip: four numbers up to 255 between dots
    * card: 12 to 19 digits that pass the Luhn check, with single spaces or hyphens
    * phone: a plus sign and 9 to 15 digits, with spaces, brackets, dots or hyphens
    * tel: 9 to 15 digits after ``tel:``
    * account: after a cue, an account number of 6 digits or more, or a valid IBAN
    * address: a house number and street name before a word such as Street
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find(text.as_py() or "")]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    id_kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(search, f"id {id_kind}, spans array<struct<kind: string, start: int, end: int>>")
            .withColumnRenamed("id", id_column))
