"""Personal data in text: patterns propose spans, checksums confirm them, context words adjust the score.

Kinds that are always reported when their pattern and check hold (``BASE_KINDS``):

* ``email``  -- local part, ``@`` and a dotted domain
* ``ip``     -- four dotted numbers of at most 255
* ``card``   -- 12 to 19 digits, single spaces or hyphens between them, with a valid Luhn checksum
* ``phone``  -- ``+`` and 9 to 15 digits with spaces, dots, brackets or hyphens between them

Kinds that need a checksum or context words to reach ``min_score``:

* ``iban``        -- an account number whose mod-97 checksum holds
* ``local_phone`` -- a number without country code next to words such as "phone" or "call"
* ``national_id`` -- a 3-2-4 digit number next to words such as "ssn" or "social security"

A span's score says how sure the finding is.  Words around it raise the score
("card", "mobile") or lower it ("order", "version").
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.spans import SPANS, as_text, digest, of_kinds, to_arrow

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "national_id")

#: Score of a span whose pattern and checks hold, before its context is read.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3, "national_id": 0.3}
#: Words within ``REACH`` characters of a span that make a kind more likely.
CONTEXT = {
    "email": ("mail", "contact"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "mastercard", "credit", "debit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "whatsapp"),
    "iban": ("iban", "account", "bank", "transfer"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax", "whatsapp"),
    "national_id": ("ssn", "social security", "national id"),
}
#: Words that name other numbers and make every kind less likely.
OTHER_NUMBERS = ("order", "invoice", "version", "isbn", "sku", "serial")
REACH = 40

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits begins, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account number by country.
IBAN_LENGTHS = {country: int(length) for length, countries in (line.split(":") for line in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV", "22:BG BH CR DE GB GE IE ME RS VA",
    "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM",
    "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number's two check digits hold (remainder 1 by 97)."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str):
    """Leftmost non-overlapping addresses, found from each ``@`` so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def _accounts(text: str):
    """Account numbers without the upper-case words that follow them: of the ends at a space, the country's own length is tried first."""
    m = IBAN.search(text)
    while m:
        at = m.start() + 4
        ends = [m.end(), *(m.start() + i for i in range(len(m[0]) - 1, 0, -1) if m[0][i] == " ")]
        accounts = [(text[m.start():end].replace(" ", ""), end) for end in ends]
        for account, end in sorted(accounts, key=lambda a: len(a[0]) != IBAN_LENGTHS.get(a[0][:2])):
            if 15 <= len(account) <= 34 and mod97(account):
                yield "iban", m.start(), end
                at = end
                break
        m = IBAN.search(text, at)


def _proposed(text: str):
    """Spans whose pattern and checksum hold."""
    yield from _emails(text)
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", m.start(), m.end()
    yield from _accounts(text)
    for kind, pattern in (("local_phone", LOCAL_PHONE), ("national_id", NATIONAL_ID)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def personal_spans(text: str | None, min_score: float = 0.5) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of a text, by start and then in the order of ``KINDS``; none for None."""
    found = []
    taken: set[int] = set()
    for kind, start, end in _proposed(text or ""):
        if kind == "phone":
            taken.add(end)
        elif kind == "local_phone" and end in taken:
            continue
        around = (text[max(0, start - REACH):start] + " " + text[end:end + REACH]).lower()
        score = SCORES[kind] + 0.3 * any(w in around for w in CONTEXT[kind]) - 0.3 * any(w in around for w in OTHER_NUMBERS)
        if kind in BASE_KINDS or score >= min_score:
            found.append((kind, start, end, round(min(1.0, max(0.0, score)), 2)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def with_personal_spans(docs: DataFrame, text: str = "text", name: str = "pii_spans", min_score: float = 0.5) -> DataFrame:
    """``docs`` with the spans of personal data of each whole text in column ``name``.

    A NULL or empty text has an empty array.  Repeated rows are judged each on
    its own.  A column that is already called ``name`` is replaced; all others
    are kept as they are.
    """
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return to_arrow([personal_spans(t.as_py(), min_score) for t in texts])

    return docs.withColumn(name, spans(F.col(text)))


def mask(text: str | None, min_score: float = 0.5) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    if text is None:
        return None
    parts, at = [], 0
    for kind, start, end, _ in personal_spans(text, min_score):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def mask_personal_data(docs: DataFrame, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with personal data masked in the text column; every row and column is kept, NULL stays NULL."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py(), min_score) for t in texts], pa.string())

    return docs.withColumn(text, masked(F.col(text)))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data its text holds, a digest of the base spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_personal_spans(docs).select("doc_id", "pii_spans")
    spans = F.col("pii_spans")
    return found.select(
        "doc_id",
        *[F.size(of_kinds(spans, [kind])).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        digest(as_text(of_kinds(spans, BASE_KINDS))).alias("base_sha256"),
        as_text(spans).alias("spans"),
        F.coalesce(F.array_min(F.transform(spans, lambda s: s["score"])), F.lit(1.0)).alias("lowest_score"))
