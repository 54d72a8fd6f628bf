"""Find and mask personal data with patterns, checksums and nearby words.

Patterns propose spans. Checksums confirm them: Luhn for cards, mod 97 for
bank accounts. Kinds without a checksum that ordinary text may imitate, such
as national insurance numbers, count only if a telling word stands shortly
before them. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In each pattern, possessive repeats and a look at the character before keep
# the search linear in the length of the text.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Characters of an account number by country, so that a number ends where the next word starts.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
        + "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())
        + r")(?![A-Za-z0-9])")
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# Words that make a span of a kind likelier when they stand in the characters before it.
CONTEXT_CHARS = 40
CONTEXT = {
    "email": r"(?i)\b(e-?mail|contact|write|mail)\b",
    "ip": r"(?i)\b(ip|host|server|address)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|payment)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax)\b",
    "iban": r"(?i)\b(iban|account|bank|transfer)\b",
    "social": r"(?i)\b(ssn|social security)\b",
}
# What a span of each kind is worth by its form and checksum; a context word adds CONTEXT_SCORE.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.9, "phone": 0.7, "iban": 0.9, "social": 0.3}
CONTEXT_SCORE = 0.3
MIN_SCORE = 0.5

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled, and the rest sum to a multiple of ten."""
    digits = F.split(F.reverse(_digits(value)), "")
    points = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.try_cast("int"))
                         .otherwise(d.try_cast("int") * 2 - F.when(d.try_cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(points, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _mod_97(value: Column) -> Column:
    """Whether the account number, first four characters last and letters as 10 to 35, leaves 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    characters = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    return F.aggregate(
        characters, F.lit(0),
        lambda a, c: F.when(c == "", a).when(c.rlike("[0-9]"), (a * 10 + c.try_cast("int")) % 97)
        .otherwise((a * 100 + F.ascii(c) - 55) % 97)) == 1


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod_97(value)
    return F.lit(True)


def _found(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """Spans of one kind in `text`, in code points; `hint` is a cheap test that texts without any fail."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    # A match starts after all text before it: walk the matches and what lies between them.
    walked = F.aggregate(
        F.arrays_zip(matches.alias("m"), F.slice(between, F.lit(1), F.size(matches)).alias("b")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found")),
        lambda a, x: F.struct(
            (a["at"] + F.length(x["b"]) + F.length(x["m"])).alias("at"),
            F.when(_valid(kind, x["m"]), F.array_append(a["found"], F.struct(
                (a["at"] + F.length(x["b"])).alias("start"),
                (a["at"] + F.length(x["b"]) + F.length(x["m"])).alias("end"),
                x["m"].alias("value")))).otherwise(a["found"]).alias("found")),
        lambda a: a["found"])

    def scored(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.substring(text, first + 1, s["start"] - first)
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
                        (SCORES[kind] + F.when(near.rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)).alias("score"))

    spans = F.filter(F.transform(walked, scored), lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.rlike(hint), spans).otherwise(F.array().cast(SPANS_TYPE))


KINDS = [("email", EMAIL, "@"), ("ip", IP, r"[0-9]\.[0-9]"), ("card", CARD, "[0-9]"), ("phone", PHONE, r"\+[0-9]"),
         ("iban", IBAN, "[A-Z]{2}[0-9]{2}"), ("social", SOCIAL, "[0-9]-[0-9]")]


def personal_spans(text: Column) -> Column:
    """All spans of `text`, by kind in the order of KINDS, then by start; none for null."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_found(text, kind, pattern, hint) for kind, pattern, hint in KINDS])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with each span replaced by its kind in brackets; `n_chars` follows the new text.

    Overlapping spans are masked as one, named after the first. Null texts
    stay null. Columns and row count stay as they are.
    """
    found = F.array_sort(F.transform(personal_spans(F.col("text")), lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def masked(text: Column, spans: Column) -> Column:
        walked = F.aggregate(
            spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
            lambda a, s: F.struct(
                F.greatest(a["at"], s["end"]).alias("at"),
                F.when(s["start"] >= a["at"], F.concat(a["parts"], F.array(
                    F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.concat(F.lit("["), s["kind"], F.lit("]")))))
                .otherwise(a["parts"]).alias("parts")))
        return F.concat(F.array_join(walked["parts"], ""), F.substring(text, walked["at"] + 1, F.length(text)))

    spans = "__spans"
    while spans in docs.columns:
        spans += "_"
    new_text = F.when(F.size(spans) > 0, masked(F.col("text"), F.col(spans))).otherwise(F.col("text"))
    out = docs.withColumn(spans, found).withColumn("text", new_text).drop(spans)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
