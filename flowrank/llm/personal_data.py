"""Finding personal data by anchors and local parsers.

An Aho-Corasick automaton finds the places where personal data can be: at-signs,
plus signs, digits, address schemes and words that announce an account. From
each such anchor a small parser expands to both sides, finds the boundaries and
validates what it holds (address parts, digit counts, check digits).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowrank.llm.arrow import id_and_text, read_table, slices

KINDS = ("email", "ip", "card", "phone", "url", "iban", "account")
BASE_KINDS = KINDS[:4]
SCHEMES = ("http://", "https://", "ftp://", "mailto:", "tel:")
ACCOUNT_CUES = ("iban", "ssn", "account", "acct", "passport", "konto", "compte", "cuenta")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]+")
_URL_REST = re.compile(r"[^\s\"'<>|]+")
_IBAN = re.compile(r"(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_IBAN_END = re.compile(r"[A-Z0-9](?![A-Za-z0-9])")
#: Letters and digits of an international account number, by country.
_IBAN_SIZES = {country: int(size) for size, countries in (row.split(":") for row in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
    "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST",
    "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA",
    "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}
_ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?|id))?[ :=#]{1,3}([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})(?![A-Za-z0-9])", re.I)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ("@", "+", *"0123456789"):
        found.add_word(anchor, anchor)
    for anchor in (*SCHEMES, *ACCOUNT_CUES):
        for form in {anchor, anchor.upper(), anchor.capitalize()}:
            found.add_word(form, anchor)
    found.make_automaton()
    return found


ANCHORS = _automaton()


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether the check digits of an international account number are right."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _find_iban(text: str, first: int, last: int) -> tuple[int, int] | None:
    """The first valid international account number that starts from ``first`` to before ``last``.

    Words in capitals and digits may follow it, so every end of a word is tried,
    the one that gives the country's length before the others.
    """
    for start in _IBAN.finditer(text, first, last + 64):  # a number with spaces is no longer than that
        if start.start() >= last:
            break
        usual = _IBAN_SIZES.get(start[1][:2])
        ends = [m.end() for m in _IBAN_END.finditer(text, *start.span(1)) if m.end() == len(text) or not text[m.end()].isalnum()]
        ends.sort(key=lambda end: (len(text[start.start():end].replace(" ", "")) != usual, -end))
        for end in ends:
            if iban_valid(text[start.start():end]):
                return start.start(), end
    return None


def _digits(text: str) -> str:
    return "".join(_NUMBER.findall(text))


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in a text, by kind in the order of ``KINDS``, then start.

    Email, IP, card and phone spans of one kind never overlap: each search goes
    on where the last candidate ended, also when it failed validation.
    """
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)
    for last, anchor in ANCHORS.iter(text):
        if anchor == "@":
            start = last
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            domain = _DOMAIN.match(text, last + 1)
            if start < last and domain:
                found["email"].append((start, domain.end()))
                done["email"] = domain.end()
        elif anchor == "+":
            if last >= done["phone"] and (m := _PHONE.match(text, last)):
                done["phone"] = m.end()
                if 8 <= len(_digits(m[0])) <= 15:
                    found["phone"].append(m.span())
        elif len(anchor) == 1:
            if last >= done["ip"]:
                if m := _ADDRESS.match(text, last):
                    done["ip"] = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.groups()):
                        found["ip"].append(m.span())
                else:  # no address starts at a later digit of this number either
                    done["ip"] = _NUMBER.match(text, last).end()
            if last >= done["card"]:
                if m := _DIGIT_RUN.match(text, last):
                    done["card"] = m.end()
                    digits = _digits(m[0])
                    if 16 <= len(digits) <= 19 and luhn(digits):
                        found["card"].append(m.span())
        elif anchor in SCHEMES:
            start = last + 1 - len(anchor)
            if start >= done["url"] and (m := _URL_REST.match(text, last + 1)):
                end = last + 1 + len(m[0].rstrip(".,;:!?)"))
                if end > last + 1:
                    found["url"].append((start, end))
                    done["url"] = end
        else:
            if where := _find_iban(text, max(last + 1, done["iban"]), last + 48):
                found["iban"].append(where)
                done["iban"] = where[1]
            m = _ACCOUNT.match(text, last + 1)
            if m and m.start(1) >= done["account"] and not any(a < m.end(1) and m.start(1) < b for a, b in found["iban"][-1:]):
                found["account"].append(m.span(1))
                done["account"] = m.end(1)
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, spans), one per document.

    ``spans`` is an array of (kind, start, end) in code points, the end exclusive.
    Besides emails, IP addresses, card and phone numbers it holds web addresses
    after a scheme, and account numbers announced by a word such as "account".
    A null or empty text has no spans; null ids and repeated rows stay; other
    columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in personal_spans(t)]
                    for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    return id_and_text(docs).mapInArrow(search, "doc_id bigint, spans array<struct<kind:string,start:int,end:int>>")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of each basic kind, a checksum of their spans, and all spans as text."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = f"filter(spans, s -> s.kind in {BASE_KINDS})"
    return found.selectExpr(
        "doc_id", *[f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint) as n_{k}" for k in BASE_KINDS],
        f"sha2({joined.format(base)}, 256) as base_sha256", f"{joined.format('spans')} as spans")
