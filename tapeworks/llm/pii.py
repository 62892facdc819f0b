"""Personal data replaced by keyed pseudonyms, in DataFrame functions only.

Numbers and dates keep their format: a Feistel network, keyed by a secret, permutes the
values of one format among themselves. Equal values get equal pseudonyms in every
document, so records stay linked, and different values stay different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_APART = r"(?<![\p{L}\p{N}_.+-])"
_END = r"(?![\p{L}\p{N}_])"
#: What may be personal, by kind. The first kind that matches at a place counts; the checks in
#: ``_pseudonym`` decide whether a number or date is valid.
KINDS = {
    "email": r"[\p{L}\p{N}_.+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "ip": r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}" + _END + r"(?!\.\d)",
    "date": r"(?:\d{4}-\d\d-\d\d|\d\d([/.])\d\d\1\d{4})" + _END,
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})" + _END,
    "ssn": r"\d{3}-\d\d-\d{4}" + _END,
    "card": r"\d(?:[ -]?\d){12,18}" + _END,
    "key": r"(?:AKIA|ASIA)[0-9A-Z]{16}" + _END,
    "secret": r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{6,}+[\"']?",
}
#: The Feistel network's rounds.
ROUNDS = 6
#: Dates from 1900-01-01 on that are permuted: a square number of days, up to August 2099.
DATE_SIDE = 270


def _pattern() -> str:
    # in the joined pattern, the date's separator is group 1 still, as no other kind has a group
    return _APART + "(?:" + "|".join(KINDS.values()) + ")"


def _hash(key: str, *values: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[v.cast("string") for v in values]), 256)


def _turned(left: Column, right: Column, side: Column, key: str, kind: str) -> Column:
    """A keyed permutation of all pairs of two numbers from 0 to ``side - 1``."""

    def turn(state: Column, i: Column) -> Column:
        mixed = F.conv(F.substring(_hash(key, F.lit(kind), side, i, state["right"]), 1, 15), 16, 10).cast("long")
        return F.struct(state["right"].alias("left"), F.pmod(state["left"] + mixed % side, side).alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")), turn)


def permute(number: Column, side: Column, key: str, kind: str) -> Column:
    """A keyed permutation of 0 to ``side * side - 1``."""
    side = side.cast("long")
    turned = _turned(F.call_function("div", number, side), F.pmod(number, side), side, key, kind)
    return turned["left"] * side + turned["right"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Digits with the first one or two kept and the rest, an even number, permuted.

    The two halves of the rest are numbers of their own, so more digits than one number can
    hold are no trouble.
    """
    half = F.call_function("div", F.length(digits) - 1, F.lit(2)).cast("int")
    head = F.length(digits) - half * 2
    side = F.concat(F.lit("1"), F.repeat(F.lit("0"), half)).cast("long")
    # NULL for an empty half, which one digit alone has
    part = lambda start: F.substr(digits, start, half).try_cast("long")
    tail = _turned(part(head + 1), part(head + half + 1), side, key, kind)
    text = lambda c: F.lpad(c.cast("string"), half, F.lit("0"))
    return F.concat(F.substr(digits, F.lit(1), head), text(tail["left"]), text(tail["right"]))


def _luhn(digits: Column, double_last: int) -> Column:
    """The Luhn sum; every second digit counts double, the last one if ``double_last`` is 1."""
    ones = F.transform(F.split(F.reverse(digits), "(?!$)"), lambda d: d.cast("int"))
    counted = F.transform(ones, lambda d, i: F.when((i + double_last) % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(counted, F.lit(0), lambda a, d: a + d)


def _fill(form: Column, digits: Column) -> Column:
    """``digits`` in the places that the digits of ``form`` have."""
    at = lambda i: F.length(_digits(F.substr(form, F.lit(1), i)))
    filled = F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.when(
        F.substr(form, i, F.lit(1)).rlike("[0-9]"), F.substr(digits, at(i), F.lit(1))).otherwise(F.substr(form, i, F.lit(1))))
    return F.array_join(filled, "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = _permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return F.when(_luhn(digits, 0) % 10 == 0, _fill(value, F.concat(body, F.pmod(-_luhn(body, 1), F.lit(10)).cast("string"))))


def _ip(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    new = permute(number, F.lit(65536), key, "ip")
    back = F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.pmod(F.floor(new / F.pow(F.lit(2), s)), F.lit(256)).cast("string"))
    return F.when(F.forall(parts, lambda p: p < 256), F.array_join(back, "."))


def _date(value: Column, key: str) -> Column:
    first = F.to_date(F.lit("1900-01-01"))
    out = F.lit(None).cast("string")
    for form, seen in (("yyyy-MM-dd", "-"), ("dd/MM/yyyy", "/"), ("dd.MM.yyyy", ".")):
        day = F.datediff(F.try_to_date(value, form), first).cast("long")
        moved = F.date_add(first, permute(day, F.lit(DATE_SIDE), key, "date").cast("int"))
        out = F.when(value.contains(seen), F.when(day.between(0, DATE_SIDE**2 - 1), F.date_format(moved, form))).otherwise(out)
    return out


def _pseudonym(value: Column, key: str) -> Column:
    """What stands for a match; a number or date that isn't valid stays as it is."""
    is_kind = lambda kind: value.rlike("^(?:" + KINDS[kind] + ")$")
    tag = lambda kind: F.substring(_hash(key, F.lit(kind), value), 1, 12)
    named = F.regexp_extract(value, r"^([A-Za-z_-]+\s*[=:]\s*)", 1)
    return F.coalesce(
        F.when(is_kind("email"), F.concat(F.lit("user-"), F.substring(_hash(key, F.lit("email"), F.lower(value)), 1, 12), F.lit("@mail.invalid")))
        .when(is_kind("ip"), _ip(value, key)).when(is_kind("date"), _date(value, key))
        .when(is_kind("card") & (_luhn(_digits(value), 0) % 10 == 0), _card(value, key))
        .when(is_kind("phone") | is_kind("ssn"), _fill(value, _permute_digits(_digits(value), key, "number")))
        .when(is_kind("key"), F.concat(F.lit("<key-"), tag("key"), F.lit(">")))
        .when(is_kind("secret"), F.concat(named, F.lit("<secret-"), tag("secret"), F.lit(">"))), value)


def pseudonymize(docs: DataFrame, key: str, column: str = "text", changes: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced; all other text stays.

    Replaced are e-mail addresses, valid IPv4 addresses, valid dates from 1900 to 2099,
    telephone and social-security numbers, card numbers with a right check digit (the new
    ones have one too), cloud access keys, and values named as a password, token, secret or
    API key. Whoever lacks ``key`` can't undo it. ``changes`` may name a column that gets the
    number of replaced values. A null text stays null (0 changes); rows, order of columns and
    other columns stay.
    """
    text, pattern = F.col(f"`{column}`"), _pattern()
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    new = F.transform(found, lambda v: _pseudonym(v, key))
    between = F.split(text, pattern, -1)
    done = docs.withColumn("_pii", F.when(text.rlike(pattern), F.struct(found.alias("found"), new.alias("new"), between.alias("between"))))
    joined = F.array_join(F.flatten(F.zip_with("_pii.between", "_pii.new", lambda b, n: F.array(b, F.coalesce(n, F.lit(""))))), "")
    out = done.withColumn(column, F.when(F.col("_pii").isNull(), text).otherwise(joined))
    if changes:
        changed = F.filter(F.arrays_zip("_pii.found", "_pii.new"), lambda p: p["found"] != p["new"])
        out = out.withColumn(changes, F.coalesce(F.when(F.col("_pii").isNotNull(), F.size(changed)), F.lit(0)))
    return out.drop("_pii")
