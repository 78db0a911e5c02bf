"""Format-preserving pseudonyms for personal data in running text.

Card numbers, phone numbers, IP addresses, dates, e-mail addresses and access tokens
are found by pattern and checked (card check digit, octet range, calendar).  Each valid
value is sent through a keyed Feistel permutation of the values of its own format, so it
stays the same kind of value, and equal values get equal pseudonyms in every document.
Whoever has the key can undo it.  All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.common import set_apart

ROUNDS = 8  # even, so that the halves end where they began
# Digits after the country code, where all numbers of a country have as many.
NATIONAL_DIGITS = {"1": 10, "7": 10, "31": 9, "33": 9, "34": 9, "41": 9, "44": 10, "48": 9, "61": 9, "91": 10}
PATTERNS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]+(?:\.[\p{L}\d-]+)*\.\p{L}{2,}",
    "secret": r"(?<![\p{L}\d])[0-9a-fA-F]{32,64}(?![\p{L}\d])",
    "phone": "|".join([*[rf"\+{code}(?: ?\(0\))?(?:[ .()-]{{0,2}}\d){{{n}}}(?!\d)" for code, n in NATIONAL_DIGITS.items()],
                       r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)"]),
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-])",
    # Unbroken, or in the groups printed on cards, so that a number beside it stays outside.
    "card": r"(?<!\d)(?<!\d[.-])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{4,5}|\d{4}-\d{6}-\d{4,5})(?!\d)",
    # (706) 555-3138, 706-555-3138; 01 23 45 67 89; 020 7946 0958, 030/1234567
    "national phone": r"(?<!\d)(?<!\d[./-])(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}"
                      r"|0\d(?:[ .-]\d{2}){4}|\(?0\d{2,4}\)?[ /-]\d{3,4}[ -]?\d{3,4})(?![./-]?\d)",
}
# What a phone number keeps: the country code (one, two or three digits long) or the leading zero, and the next digit.
PHONE_START = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?: ?\(0\))?|\(?0)?\D*\d"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
DATE_FORMATS = ["yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy"]
FIRST_DAY, DAY_SIDE = "1900-01-01", 272  # dates are permuted within 272 * 272 days from here, until 2102


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def _feistel(left: Column, right: Column, turn) -> Column:
    """Rounds of ``turn(half to change, other half, round)``; returns both halves."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("l"), right.alias("r")),
                       lambda s, i: F.struct(s["r"].alias("l"), turn(s["l"], s["r"], i).alias("r")))


def _digest(key: Column, other: Column, i: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, i.cast("string"), other.cast("string")), 256)


def _permute_number(left: Column, right: Column, side: int, key: Column) -> Column:
    def turn(changed, other, i):
        return F.pmod(changed + F.conv(F.substring(_digest(key, other, i), 1, 12), 16, 10).cast("long"), F.lit(side).cast("long"))

    return _feistel(left.cast("long"), right.cast("long"), turn)


def _permute_text(value: Column, key: Column, letters: int = 26) -> Column:
    """Replaces digits by digits and the first ``letters`` letters by such of the same case; the rest stays."""
    def turn(changed, other, i):
        def shifted(stream):
            def one(at):
                c = F.ascii(F.substr(changed, at, F.lit(1)))
                by = F.conv(F.substr(stream, F.pmod(at, F.lit(16)) * 4 + 1, F.lit(4)), 16, 10).cast("int")
                wheel = lambda first, size: F.char(F.lit(first) + F.pmod(c - first + by, F.lit(size)))
                return (F.when(c.between(48, 57), wheel(48, 10)).when(c.between(97, 96 + letters), wheel(97, letters))
                        .when(c.between(65, 64 + letters), wheel(65, letters)).otherwise(F.substr(changed, at, F.lit(1))))

            places = F.when(F.length(changed) > 0, F.sequence(F.lit(1), F.length(changed)))
            return F.coalesce(F.array_join(F.transform(places, one), ""), F.lit(""))

        return _let(_digest(key, other, i), shifted)

    half = F.floor(F.length(value) / 2).cast("int")
    done = _feistel(F.substr(value, F.lit(1), half), F.substr(value, half + 1, F.length(value)), turn)
    return _let(done, lambda s: F.concat(s["l"], s["r"]))


def _luhn(digits: Column, doubled_first: bool) -> Column:
    """Check sum of digits read from the right; 0 modulo 10 for a valid number."""
    def add(total, i):
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(F.pmod(i, F.lit(2)) == int(not doubled_first), twice).otherwise(d)

    return F.pmod(F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add), F.lit(10))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _written_like(value: Column, digits: Column) -> Column:
    """``digits`` with the blanks and signs that stand between those of ``value``."""
    return F.array_join(F.zip_with(F.split(value, r"\d", -1), F.split(digits, ""),
                                   lambda sign, digit: F.concat(sign, F.coalesce(digit, F.lit("")))), "")


def _card(value: Column, key: Column) -> Column:
    def renewed(digits):
        body = _permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
        full = _let(body, lambda b: F.concat(b, F.pmod(10 - _luhn(b, True), F.lit(10)).cast("string")))
        return F.when(_luhn(digits, False) == 0, _written_like(value, full))

    return _let(_digits(value), renewed)


def _phone(value: Column, key: Column) -> Column:
    """Permutes the same digits however the number is written, with or without its country code."""
    start = F.regexp_extract(value, PHONE_START, 0)
    return _let(F.substr(value, F.length(start) + 1, F.length(value)),
                lambda rest: F.concat(start, _written_like(rest, _permute_text(_digits(rest), key))))


def _ip(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    join = lambda s: F.concat_ws(".", *[F.floor(s[h] / d).cast("int") % 256 for h in ("l", "r") for d in (256, 1)])
    return _let(octets, lambda o: F.when(F.array_max(o) < 256, _let(
        _permute_number(o[0] * 256 + o[1], o[2] * 256 + o[3], 1 << 16, key), join)))


def _date(value: Column, key: Column) -> Column:
    def moved(form):
        def write(s):
            return F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (s["l"] * DAY_SIDE + s["r"]).cast("int")), form)

        day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(form))), F.lit(FIRST_DAY).cast("date"))
        return _let(day, lambda d: F.when(d.between(0, DAY_SIDE ** 2 - 1), _let(
            _permute_number(F.floor(d / DAY_SIDE), d % DAY_SIDE, DAY_SIDE, key), write)))

    return F.coalesce(*[F.when(F.length(F.regexp_replace(value, r"\d", "")) == 2, moved(f)) for f in DATE_FORMATS])


def _tail_kept(value: Column, kept: str, key: Column) -> Column:
    """Permutes a value but for the part that ``kept`` matches at its end."""
    part = F.regexp_extract(value, kept, 0)
    return F.concat(_permute_text(F.substr(value, F.lit(1), F.length(value) - F.length(part)), key), part)


def pseudonym(value: Column, key: Column) -> Column:
    """Pseudonym of one found value; null if it is not valid."""
    whole = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (F.when(value.contains("@"), _tail_kept(value, r"\.\p{L}+$", key))
            .when(value.startswith("+"), _phone(value, key))
            .when(whole("ip"), _ip(value, key))
            .when(whole("date"), _date(value, key))
            .when(whole("card"), _card(value, key))
            .when(whole("national phone"), _phone(value, key))
            .when(whole("secret"), _permute_text(value, key, letters=6)))


def pseudonymise(df: DataFrame, key: str, text: str = "text", count: str = "n_pseudonyms") -> DataFrame:
    """``df`` with personal data in ``text`` replaced, and the number of values replaced in ``count``.

    Values that fail their check stay as they are, as do dates outside 1900 to 2102.
    Null texts stay null with a count of 0.  All other columns and repeated rows are
    kept; ``count`` must be a new name.
    """
    if count in df.columns:
        raise ValueError(f"column {count} exists already; name another one")
    secret = F.lit(key)
    rows, inner = set_apart(df, text)
    value = F.col(inner)

    def replaced(found):
        new = F.transform(found, lambda v: pseudonym(v, secret))
        return _let(new, lambda n: F.struct(
            F.array_join(F.zip_with(F.split(value, ANY, -1), F.zip_with(n, found, lambda a, b: F.coalesce(a, b)),
                                    lambda part, v: F.concat(part, F.coalesce(v, F.lit("")))), "").alias("t"),
            F.size(F.filter(n, lambda v: v.isNotNull())).alias("n")))

    # Every kind of value has a digit or an @, and most texts have neither.
    found = F.when(value.rlike("[0-9@]"), F.regexp_extract_all(value, F.lit(ANY), F.lit(0)))
    done = F.when(F.size(found) > 0, _let(found, replaced))
    staged = rows.withColumn("done", done)
    return staged.select(*[F.coalesce("done.t", value) if c == inner else F.col(c) for c in rows.columns],
                         F.coalesce("done.n", F.lit(0))).toDF(*df.columns, count)
