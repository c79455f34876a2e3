"""Personal data in documents: patterns, checksums and context words, in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.spans import CLOSE, OPEN, mark, spans_if, unmarked

# Each pattern starts where a run of its first characters starts or the last match
# ended, which finds the same leftmost matches without trying every character.  The parts
# of a domain are never given back, as doing so takes stack space for each of them.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Borders of digit runs with single blanks or hyphens inside.
DIGITS_START = r"(?<![0-9])(?<![0-9][\x20-])(?=[0-9])"
DIGITS_END = r"(?<=[0-9])(?![\x20-]?[0-9])"
# Characters of an account number by the country code that it starts with.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
LISTED = f"(?:{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[0-9]{{2}}"


def _account_number() -> str:
    """A pattern that ends where the country's length does; other codes end before the next listed one."""
    listed = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}"
              + f"(?:\\x20?[A-Z0-9]{{{n % 4}}})" * (n % 4 > 0) for n, codes in IBAN_LENGTHS.items()]
    part = rf"(?!\x20{LISTED})\x20?[A-Z0-9]"
    other = rf"(?!{LISTED})[A-Z]{{2}}[0-9]{{2}}(?:{part}{{4}}){{2,7}}(?:{part}{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*listed, other])})(?![A-Za-z0-9])"


IBAN = _account_number()
IP_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}$"
TAX_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
# Words that make a kind more likely when they stand shortly before a match.
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|transfer",
    "tax_id": r"\bssn\b|social security|tax id|taxpayer",
}
# Score of a match without context words, by what confirms it: nothing, or a checksum.
SCORE = {"email": 0.8, "ip": 0.6, "card": 0.9, "phone": 0.6, "iban": 0.9, "tax_id": 0.3}
CONTEXT_BONUS = 0.3
REPORTED_SCORE = 0.5
BASE = ("email", "ip", "card", "phone")
FINDING = "array<struct<kind: string, start: int, end: int, value: string, score: double>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn check."""
    def add(total: Column, digit: Column) -> Column:
        doubled = digit.cast("int") * F.when(total["odd"], 1).otherwise(2)
        return F.struct((total["sum"] + doubled - F.when(doubled > 9, 9).otherwise(0)).alias("sum"),
                        (~total["odd"]).alias("odd"))

    return F.aggregate(F.split(F.reverse(digits(value)), "(?!^)(?!$)"),
                       F.struct(F.lit(0).alias("sum"), F.lit(True).alias("odd")), add,
                       lambda total: total["sum"] % 10 == 0)


def mod_97(value: Column) -> Column:
    """Whether an account number passes the mod-97 check: letters count from 10, the first four go last."""
    code = F.translate(value, " ", "")
    turned = F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4)))
    return F.aggregate(
        F.split(turned, "(?!^)(?!$)"), F.lit(0),
        lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97), lambda rest: rest == 1)


def _with_findings(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``text`` and the findings in it."""
    body, has_digit = F.col("text"), F.col("text").rlike("[0-9]")
    runs = F.regexp_replace(F.regexp_replace(body, DIGITS_START, OPEN), DIGITS_END, CLOSE)
    long_runs = F.regexp_replace(runs, f"{OPEN}([^{CLOSE}]{{1,15}}){CLOSE}", "$1")
    raw = docs.select(F.struct("*").alias("row"), unmarked(F.col("text")).alias("text")).select(
        "row", "text",
        spans_if(body.contains("@"), mark(body, EMAIL)).alias("email"),
        spans_if(has_digit, mark(body, IP)).alias("ip"),
        spans_if(has_digit, long_runs).alias("card"),
        spans_if(body.contains("+"), mark(body, PHONE)).alias("phone"),
        spans_if(has_digit, mark(body, IBAN)).alias("iban"),
        spans_if(has_digit, mark(body, TAX_ID)).alias("tax_id"))
    checks = {"ip": lambda s: s["value"].rlike(IP_PARTS),
              "card": lambda s: F.char_length(digits(s["value"])).between(16, 19) & luhn(s["value"]),
              "phone": lambda s: F.char_length(digits(s["value"])).between(8, 15),
              "iban": lambda s: mod_97(s["value"])}

    def finding(kind: str) -> Column:
        valid = F.filter(kind, checks[kind]) if kind in checks else F.col(kind)
        scored = F.transform(valid, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            F.least(F.lit(1.0), F.when(F.lower(s["before"]).rlike(CONTEXT[kind]), SCORE[kind] + CONTEXT_BONUS)
                    .otherwise(SCORE[kind])).alias("score")))
        return F.filter(scored, lambda s: s["score"] >= REPORTED_SCORE)

    return raw.select("row", "text", F.concat(*map(finding, SCORE)).cast(FINDING).alias("found"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``found``, the personal data with kind, place, value and score.

    Kinds come in the order email, ip, card, phone, iban, tax_id, each by start; end
    is exclusive and both count code points.  Patterns propose matches, leftmost first
    and without overlaps per kind.  Cards must have 16 to 19 digits and pass the Luhn
    check, account numbers their country's length and the mod-97 check, addresses parts of at most 255, phone
    numbers 8 to 15 digits.  Context words before a match raise its score; a tax id,
    which nothing else confirms, is reported only with such a word.

    Null and empty texts have nothing.  Repeated rows are searched each.
    """
    return _with_findings(docs.select("doc_id", "text")).select("row.doc_id", "found")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind in brackets, such as ``[EMAIL]``.

    All other columns stay as they are.  Of overlapping findings the first is
    replaced, and what the others hold beyond it is left out.  Texts without
    findings, nulls too, do not change.
    """
    ordered = F.array_sort(F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(done: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        label = F.when(s["start"] >= done["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], gap, label).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(ordered, start, replace,
                        lambda done: F.concat(done["text"], F.substr("text", done["at"] + 1)))
    text = F.when(F.size("found") > 0, clean).otherwise(F.col("row.text"))
    return _with_findings(docs).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def listing(found: Column) -> Column:
    """Findings as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
