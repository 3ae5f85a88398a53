"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Everything is a built-in SQL expression. Patterns use possessive repeats, which match
without recursion or backtracking, so very long texts are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Characters of an account number by the country code it begins with.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
#: The length of its country ends a number, so that words after it are not taken for a part; otherwise it ends with its run.
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
        + "".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}+(?![A-Za-z0-9])|" for length, codes in IBAN_LENGTHS.items())
        + r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9]))")
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

#: Words that, shortly before a span, speak for its kind.
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": "address|host|server|ip",
    "card": "card|visa|payment|credit",
    "phone": "phone|call|tel|mobile",
    "iban": "iban|account|bank",
    "social": "social security|ssn",
}
#: Score of a span by its form alone; a checksum that holds adds 0.3, context 0.2.
FORM_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.5, "phone": 0.6, "iban": 0.5, "social": 0.4}
CHECKED = ("card", "iban")
#: Characters before a span that are searched for context words.
CONTEXT_CHARS = 40
#: Matches that are placed in one go.
STRETCH = 128
#: Kinds reported whatever their score; the others need MIN_SCORE.
ALWAYS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.6

SPAN = "array<struct<start:long,end:long,value:string,before:string>>"


def _located(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their places, in code points.

    Splitting at the pattern gives the stretches between its matches; their lengths and
    those of the matches add up to the places. An array is copied when something is added to
    it, so matches are placed in short stretches, each from where the one before ends.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit")), lambda p: p["hit"].isNotNull())
    none = F.array().cast(SPAN)

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("value"),
                        F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS))).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def placed(some: Column, at: Column) -> Column:
        return F.aggregate(some, F.struct(at.alias("at"), none.alias("spans")), step, lambda done: done["spans"])

    def length(some: Column) -> Column:
        return F.aggregate(some, F.lit(0).cast("long"), lambda n, p: n + F.length(p["gap"]) + F.length(p["hit"]))

    def places(pairs: Column) -> Column:
        stretches = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(STRETCH)), lambda k: F.slice(pairs, k, F.lit(STRETCH)))
        starts = F.aggregate(stretches, F.array(F.lit(0).cast("long")), lambda all_, some: F.concat(all_, F.array(F.element_at(all_, -1) + length(some))))
        return F.flatten(F.zip_with(stretches, starts, lambda some, at: F.when(some.isNull(), none).otherwise(placed(some, at))))

    # As a lambda's argument the pairs are found once, not again for each stretch.
    return F.when(text.rlike(pattern), F.transform(F.array(pairs), places)[0]).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """The remainder of an account number: first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c)))


#: Kinds in reporting order: pattern, what a text must contain, and what confirms a match.
KINDS = {
    "email": (EMAIL, lambda t: F.contains(t, F.lit("@")), lambda v: F.lit(True)),
    "ip": (IP, lambda t: F.contains(t, F.lit(".")),
           lambda v: ~F.exists(F.split(v, r"\."), lambda p: ~p.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?$"))),
    "card": (CARD, lambda t: F.lit(True),
             lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v))),
    "phone": (PHONE, lambda t: F.contains(t, F.lit("+")), lambda v: F.length(_digits(v)).between(9, 15)),
    "iban": (IBAN, lambda t: F.lit(True), lambda v: _mod97(v) == 1),
    "social": (SOCIAL, lambda t: F.contains(t, F.lit("-")), lambda v: F.lit(True)),
}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, payment cards, phone, bank account and social
    security numbers in every whole text.

    Returns doc_id and findings, an array of (kind, start, end, value, score) ordered by
    kind, as in KINDS, then start; places are code points, end exclusive. Matches of one
    kind never overlap: each is the leftmost after the one before, and one that fails its
    check is dropped as a whole. Card numbers must pass Luhn, account numbers mod 97.
    Account and social security numbers are reported from MIN_SCORE on, so the latter
    need a context word shortly before them.

    A null or empty text has no findings. Repeated rows each give their own row. Other
    columns are ignored.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    located = source.select("doc_id", *[
        F.when(needs(F.col("body")), _located(F.col("body"), pattern)).otherwise(F.array().cast(SPAN)).alias(kind)
        for kind, (pattern, needs, _) in KINDS.items()])

    def findings(kind: str) -> Column:
        confirmed = F.filter(kind, lambda s: KINDS[kind][2](s["value"]))
        base = FORM_SCORE[kind] + (0.3 if kind in CHECKED else 0.0)
        scored = F.transform(confirmed, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            F.least(F.lit(1.0), F.lit(base) + F.when(s["before"].rlike(rf"\b(?:{CONTEXT[kind]})"), 0.2).otherwise(0.0))
            .alias("score")))
        return scored if kind in ALWAYS else F.filter(scored, lambda s: s["score"] >= MIN_SCORE)

    return located.select("doc_id", F.concat(*[findings(k) for k in KINDS]).alias("findings"))


def span_list(findings: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("findings", lambda s: s["kind"].isin(*kinds))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of the main kinds per document, the digest of their places, and all places."""
    found = find_personal_data(docs)
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in ALWAYS],
        F.sha2(span_list(_of_kinds(*ALWAYS)), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
        F.col("findings.score").alias("scores"),
    )
