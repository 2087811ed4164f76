"""Personal data in texts: patterns propose, checksums confirm, context decides.

Mail addresses, IP addresses, payment cards and international phone numbers are
certain once their form and check digits hold.  Bank account numbers, national
phone numbers, social security numbers, short card numbers and card numbers with
more digits behind them are reported only
if their score, raised by a valid checksum and by words that name such data just
before them, reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.spans import Rule, apart, bind, chunks, find_spans, piece, running


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(match: Column) -> Column:
    return F.call_function("luhn_check", _digits(match))


def mod97_valid(match: Column) -> Column:
    """Check digits of a bank account number: moved to the end, letters as 10 to
    35, the whole number leaves 1 when divided by 97."""
    compact = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(
        c.between("0", "9"), r * 10 + F.ascii(c) - 48).otherwise(r * 100 + F.ascii(c) - 55) % 97)
    return rest % 97 == 1


def card_of(*lengths: int) -> Callable[[Column], Column]:
    """The first of these numbers of digits that ends a group and has a valid check
    digit; what follows, such as an expiry date, is no part of the card."""

    def part(match: Column) -> Column:
        starts = [F.regexp_extract(match, rf"^[0-9](?:[ -]?[0-9]){{{n - 1}}}(?![0-9])", 0) for n in lengths]
        return F.coalesce(*[F.when((s != "") & luhn_valid(s), s) for s in starts], match)

    return part


# Characters of a bank account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())

# Possessive repeats and look-behinds keep every search linear in the text: a
# match can only begin where a run of its characters does, or where the last ended.
# Repeats that may step back are short.  Look-behinds stand after the first characters
# or a look-ahead for them, so that most places of a text fail without looking behind.
CERTAIN = (
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", hint="@"),
    Rule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}+",
         lambda m: m.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"), "."),
    Rule("card", r"[0-9](?:[ -]?[0-9]){15,}+",
         lambda m: F.length(_digits(m)).between(16, 19) & luhn_valid(m)),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), "+"),
)


@dataclass(frozen=True)
class Hint:
    """Score of a match of this kind, and what words just before it add."""

    score: float
    words: str


POSSIBLE = (
    Rule("iban", rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", mod97_valid),
    Rule("card", r"[0-9](?<![0-9-][0-9])(?:[ -]?[0-9]){15,18}(?![0-9])", luhn_valid, part=card_of(19, 18, 17, 16)),
    Rule("short_card", r"[0-9](?<![0-9-][0-9])(?:[ -]?[0-9]){12,14}(?![0-9])", luhn_valid, part=card_of(15, 14, 13)),
    Rule("local_phone", r"(?=[(0-9])(?<![0-9+.-])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    Rule("ssn", r"[0-9]{3}(?<![0-9-][0-9]{3})(?<!000|666|9[0-9]{2})-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
)
HINTS = {
    "iban": Hint(0.8, "iban|account|konto|cuenta|compte"),
    "card": Hint(0.3, "card|visa|amex|credit|karte|tarjeta|carte"),
    "short_card": Hint(0.3, "card|visa|amex|credit|karte|tarjeta|carte"),
    "local_phone": Hint(0.3, "phone|tel|call|mobile|cell|fax"),
    "ssn": Hint(0.4, "ssn|social security"),
}


def personal_data(docs: DataFrame, text_col: str = "text", threshold: float = 0.5,
                  context: int = 40) -> DataFrame:
    """Add ``certain`` and ``possible``, arrays of spans with kind, start, end
    (code points, end exclusive) and match; the possible ones also have a score.

    Spans of different kinds may overlap, but a possible span that overlaps a
    certain one is left out.  Null and empty texts have no spans.  Columns named
    like the new ones are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keep = [c for c in docs.columns if c not in ("certain", "possible")]
    rows = docs.select(F.struct(*keep).alias("row"), text.alias("text"))
    found = find_spans(rows, "text", CERTAIN)
    found = found.select("row", "text", F.concat(*[r.kind for r in CERTAIN]).alias("certain"))
    found = find_spans(found, "text", POSSIBLE)
    some = F.greatest(*[F.size(r.kind) for r in POSSIBLE]) > 0
    found = found.withColumn("chunks", F.when(some, chunks(F.col("text"))))

    def scored(rule: Rule) -> Column:
        hint = HINTS[rule.kind]

        def add(s: Column) -> Column:
            before = piece(F.col("chunks"), F.greatest(s["start"] - context, F.lit(0)), s["start"])
            named = F.lower(before).rlike(rf"\b({hint.words})")
            return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                            s["match"].alias("match"), (F.lit(hint.score) + F.when(named, 0.4).otherwise(0.0)).alias("score"))

        return F.transform(rule.kind, add)

    likely = F.filter(F.concat(*[scored(r) for r in POSSIBLE]), lambda s: s["score"] >= threshold)
    return (found.select("row", "certain", likely.alias("likely"))
            .select("row.*", "certain", apart(F.col("likely"), F.col("certain")).alias("possible")))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets.

    Where spans overlap, the first one's kind stands for all.  Texts without
    spans, nulls included, stay as they are.
    """
    found = personal_data(docs.select(F.struct(*docs.columns).alias("_doc"), F.col(text_col).alias("_text")), "_text")
    spans = F.array_sort(F.transform(F.concat("certain", F.transform("possible", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match")))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def mask(text: Column, spans: Column, ends: Column) -> Column:
        """What lies between spans, each with the kind of the span behind it."""
        def part(s: Column, i: Column) -> Column:
            at = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            return F.when(s["start"] >= at, F.concat(piece(text, at, s["start"]), F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

        return F.concat(F.array_join(F.transform(spans, part), ""), piece(text, F.element_at(ends, -1), F.length("_text")))

    masked = found.select("_doc", "_text", spans.alias("spans"))
    ends = running(F.transform("spans", lambda s: s["end"]), F.greatest)
    whole = bind(chunks(F.col("_text")), lambda text: bind(ends, lambda ends: mask(text, F.col("spans"), ends)))
    masked = masked.select("_doc", F.when(F.size("spans") > 0, whole).otherwise(F.col("_text")).alias("_masked"))
    return masked.select(*[F.col("_masked").alias(c) if c == text_col else F.col(f"_doc.`{c}`") for c in docs.columns])
