"""Format-preserving pseudonyms for personal data in texts.

Numbers, addresses and dates that pass validation are replaced by others of
the same format. Each replacement is a Feistel network keyed with a secret: a
permutation of all values of that format. So equal values get equal pseudonyms
in all documents, different values stay different, and nothing needs to be
stored or looked up. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapescope.llm.joins import unused

ROUNDS = 8

#: An address starts where its run of characters does, but for a few marks, and
#: a mailbox has up to 64, so a long run is read once.
EMAIL = r"(?<=(?:^|[^\p{L}\p{N}._%+-])[._%+-]{0,8})[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[A-Za-z0-9][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d/-]|\.\d)"
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"
#: Thirteen digits that start with 1 are a time in milliseconds, unless they pass the Luhn test.
NUMBER = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])"
SECRET = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])"
IBAN = r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"

#: Country codes are one, two or three digits long; the first digits tell.
COUNTRY = r"^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: The Gregorian calendar repeats after this many days, a product of 189 and 773.
CYCLE, CYCLE_HIGH, CYCLE_LOW = 146_097, 189, 773
#: Four days in ten lie before the 13th, so this many steps always leave them.
WALK = 60
_EPOCH = "1600-01-01"


def _let(value: Column, body) -> Column:
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _draw(key: str, kind: str, step: Column, seen: Column, modulus: Column | int) -> Column:
    """A keyed number below ``modulus`` that depends on all arguments."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), seen.cast("string")), 256)
    value = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    return F.pmod(value, F.lit(modulus) if isinstance(modulus, int) else modulus)


def permute_number(value: Column, high: int, low: int, key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers below ``high`` x ``low``."""
    halves = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, F.lit(low)).cast("long").alias("b"))

    def turn(x: Column, step: Column) -> Column:
        return F.struct(
            F.when(step % 2 == 0, F.pmod(x["a"] + _draw(key, kind, step, x["b"], high), F.lit(high)))
            .otherwise(x["a"]).alias("a"),
            F.when(step % 2 == 1, F.pmod(x["b"] + _draw(key, kind, step, x["a"], low), F.lit(low)))
            .otherwise(x["b"]).alias("b"))

    steps = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(steps, halves, turn, lambda x: x["a"] * low + x["b"])


def permute_text(value: Column, key: str, kind: str, letters: int = 26) -> Column:
    """A keyed permutation of the strings with the same pattern.

    Digits become digits, letters letters of the same case (the first
    ``letters`` of the alphabet); other characters stay.
    """
    def shift(part: Column, seen: Column, step: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = lambda n: _draw(key, kind, step * 1000 + i, seen, n)
            base = F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65)
            size = F.when(c.rlike("[0-9]"), 10).otherwise(letters)
            return F.when(base.isNull(), c).otherwise(
                F.char(base + F.pmod(F.ascii(c) - base + by(size.cast("long")), size)))

        return F.array_join(F.transform(F.filter(F.split(part, ""), lambda c: c != ""), one), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("a"),
                      F.substring(value, middle + 1, F.length(value)).alias("b"))

    def turn(x: Column, step: Column) -> Column:
        return F.struct(F.when(step % 2 == 0, shift(x["a"], x["b"], step)).otherwise(x["a"]).alias("a"),
                        F.when(step % 2 == 1, shift(x["b"], x["a"], step)).otherwise(x["b"]).alias("b"))

    steps = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(steps, halves, turn, lambda x: F.concat(x["a"], x["b"]))


def _luhn(payload: Column) -> Column:
    """The digit that makes ``payload`` followed by it pass the Luhn test."""
    def worth(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * 2
        return F.when(i % 2 == 0, F.floor(doubled / 10).cast("int") + doubled % 10).otherwise(c.cast("int"))

    digits = F.filter(F.split(F.reverse(payload), ""), lambda c: c != "")
    total = F.aggregate(F.transform(digits, worth), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _relaid(pattern: Column, digits: Column, filled: str = "[0-9]") -> Column:
    """``pattern`` with its digits (or what else ``filled`` matches) replaced, in order, by ``digits``."""
    chars = F.filter(F.split(pattern, ""), lambda c: c != "")
    return F.array_join(F.transform(chars, lambda c, i: F.when(c.rlike(filled), F.substring(
        digits, F.regexp_count(F.substring(pattern, F.lit(1), i + 1), F.lit(filled)), F.lit(1))).otherwise(c)), "")


def _is_time(value: Column) -> Column:
    """Whether a number reads as a time in milliseconds and is no valid card number."""
    return value.rlike(r"^1\d{12}$") & (_luhn(F.substring(value, 1, 12)) != F.substring(value, 13, 1).try_cast("int"))


def _number(value: Column, key: str) -> Column:
    """Valid card numbers stay valid; the others keep their distance from the right check digit."""
    def build(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        off = F.substring(digits, -1, 1).cast("int") - _luhn(payload)
        return _let(permute_text(payload, key, "number"), lambda p: F.concat(
            p, F.pmod(_luhn(p) + off, F.lit(10)).cast("string")))

    return F.when(_is_time(value), value).otherwise(_let(_let(_digits(value), build), lambda d: _relaid(value, d)))


def _phone(value: Column, key: str) -> Column:
    """The country code stays; how the digits are spaced does not matter."""
    def build(digits: Column) -> Column:
        code = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise("")
        rest = F.substring(digits, F.length(code) + 1, F.length(digits))
        return F.concat(code, permute_text(rest, key, "phone"))

    return _let(_let(_digits(value), build), lambda d: _relaid(value, d))


def _iban_check(country: Column, account: Column) -> Column:
    """The two check digits, 2 to 98, that make an IBAN valid: letters count 10 to 35, all of it modulo 97."""
    chars = F.filter(F.split(F.concat(account, country), ""), lambda c: c != "")
    rest = F.aggregate(chars, F.lit(0), lambda sum_, c: F.when(
        c.rlike("[0-9]"), (sum_ * 10 + F.ascii(c) - 48) % 97).otherwise((sum_ * 100 + F.ascii(c) - 55) % 97))
    return F.lit(98) - (rest * 100) % 97


def _iban(value: Column, key: str) -> Column:
    """Country and spacing stay. Valid numbers stay valid; the others keep their distance from the right check digits."""
    def build(text: Column) -> Column:
        country, account = F.substring(text, 1, 2), F.substring(text, F.lit(5), F.length(text))
        off = F.substring(text, 3, 2).cast("int") - _iban_check(country, account)
        return _let(permute_text(account, key, "iban"), lambda new: F.concat(
            country, F.lpad(F.pmod(_iban_check(country, new) + off, F.lit(100)).cast("string"), 2, "0"), new))

    return _let(_let(F.replace(value, F.lit(" "), F.lit("")), build), lambda t: _relaid(value, t, "[0-9A-Z]"))


def _ip(value: Column, key: str) -> Column:
    part = lambda k: F.get(F.split(value, r"\."), F.lit(k)).cast("long")
    number = ((part(0) * 256 + part(1)) * 256 + part(2)) * 256 + part(3)
    return _let(permute_number(number, 1 << 16, 1 << 16, key, "ip"), lambda n: F.concat_ws(".", *(
        F.pmod(F.floor(n / (1 << shift)), F.lit(256)).cast("string") for shift in (24, 16, 8, 0))))


def _date(value: Column, key: str) -> Column:
    """A day becomes another day of the same 400-year cycle; what is no date stays.

    With the month in front, only days after the 12th can be told from the
    usual order. Such a date moves on until it is one of those again, so no
    two dates share a pseudonym.
    """
    mark = F.substring(value, 3, 1)
    start = F.lit(_EPOCH).cast("date")
    out = value
    for form, fits in (("MM/dd/yyyy", mark == "/"), ("dd/MM/yyyy", mark == "/"), ("MM.dd.yyyy", mark == "."),
                       ("dd.MM.yyyy", mark == "."), ("yyyy-MM-dd", ~mark.isin("/", "."))):
        since = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), start).cast("long")
        day = lambda number: F.date_add(start, number.cast("int"))

        def moved(since: Column) -> Column:
            return permute_number(F.pmod(since, F.lit(CYCLE)), CYCLE_HIGH, CYCLE_LOW, key, "date") + F.floor(
                since / CYCLE).cast("long") * CYCLE

        new = _let(since, moved)
        if form.startswith("MM"):
            new = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), new, lambda at, _: F.when(
                F.dayofmonth(day(at)) > 12, at).otherwise(moved(at)))
        out = F.when(fits & since.isNotNull(), F.date_format(day(new), form)).otherwise(out)
    return out


def _email(value: Column, key: str) -> Column:
    """The mailbox changes; the domain stays."""
    at = F.instr(value, "@")
    return F.concat(permute_text(F.substring(value, F.lit(1), at - 1), key, "email"),
                    F.substring(value, at, F.length(value)))


_KINDS = {
    EMAIL: _email,
    SECRET: lambda v, key: permute_text(v, key, "secret", letters=6),
    IBAN: _iban,
    IPV4: _ip,
    DATE: _date,
    SSN: lambda v, key: _relaid(v, permute_text(_digits(v), key, "ssn")),
    PHONE: _phone,
    NUMBER: _number,
}
PERSONAL = "|".join(_KINDS)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that PERSONAL matches."""
    out = value
    for pattern, change in reversed(_KINDS.items()):
        out = F.when(value.rlike(f"^(?:{pattern})$"), change(value, key)).otherwise(out)
    return out


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; adds ``n_replaced``.

    Found are e-mail addresses, IPv4 addresses, phone numbers, dates,
    numbers of 13 to 19 digits (cards, accounts; not times in milliseconds), IBANs, numbers like
    123-45-6789, and secrets of 32 or more hexadecimal digits. All other text stays
    as it is, character by character; null stays null with ``n_replaced`` 0.
    Whoever knows ``key`` can undo the pseudonyms: keep it apart from the texts.
    """
    text, found = F.col(text_col), unused(docs, "_found")
    # Most texts have no digit or @; they skip the search.
    some = text.rlike("[0-9@]")
    matches = F.when(some, F.regexp_extract_all(text, F.lit(f"({PERSONAL})"), F.lit(1)))
    joined = F.array_join(F.zip_with(F.split(text, PERSONAL), F.transform(found, lambda v: pseudonym(v, key)), lambda a, b: F.concat(
        F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))), "")
    changed = F.filter(found, lambda v: ~_is_time(v))
    return docs.withColumn(found, matches).withColumns({
        text_col: F.when(F.size(found) > 0, joined).otherwise(text),
        "n_replaced": F.coalesce(F.greatest(F.size(changed), F.lit(0)), F.lit(0)),
    }).drop(found)
