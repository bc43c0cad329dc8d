"""Format-preserving pseudonyms for personal data in text.

Card, bank account, phone and social security numbers, network addresses, dates, e-mail
names and long hexadecimal secrets are found by pattern and validated; each is
replaced by another value of its format, through a Feistel network under a
secret key. The same value gets the same pseudonym in every document, so
documents stay linked, and different values never share one.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Days from the first of January 1900 to the end of 2099; 229 times 319 are two more.
FIRST_DAY, DAYS, DAY_RADICES = "1900-01-01", 73_049, (229, 319)
MONTH_FIRST, DAY_FIRST = ("MM/dd/yyyy", "M/d/yyyy"), ("dd/MM/yyyy", "d/M/yyyy")
# Two of five days are below 13; so many in a row do not occur.
MOST_STEPS = 64

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
SECRET = r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
# Eight groups, or fewer around a double colon.
GROUP = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = (rf"(?<!:)(?=[A-Fa-f:]*\d)(?:{GROUP}(?::{GROUP}){{7}}|"
                rf"(?=(?::?:?[0-9A-Fa-f]+){{2,7}}(?![0-9A-Fa-f:])){GROUP}(?::{GROUP})*::{GROUP}(?::{GROUP})*)(?!:)")
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
DOT_DATE = r"\d{2}\.\d{2}\.\d{4}"
SLASH_DATE, SHORT_DATE = r"\d{2}/\d{2}/\d{4}", r"\d{1,2}/\d{1,2}/\d{4}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
# Without a country code or brackets, an area code begins with 0 or both it and the exchange
# with 2 to 9; other rows of numbers are no phones.
PHONE = (r"(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|\(\d{2,4}\)|0\d{1,3}|[2-9]\d{2}(?=[ .-][2-9]\d{2}[ .-]?\d{4}))"
         r"[ .-]\d{3,4}[ .-]?\d{4}")
# A first digit and four pairs, behind a country code or a 0.
PAIRS = r"(?:\+\d{2,3}[ .-]?(?:\(0\))?|0)[1-9](?:[ .-]?\d{2}){4}"
CARD = r"\d(?:[ -]?\d){12,18}"
BEFORE, AFTER = r"(?<![A-Za-z0-9_.+@-])", r"(?![A-Za-z0-9_@])"
# A number behind this is part of a bank account number.
NO_ACCOUNT = r"(?<!(?<![A-Za-z0-9])[A-Z]{2}\d{2}[A-Z0-9 ]{0,30})"
UNBROKEN, FOURS, SIXES = r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
# How cards are written, the likeliest first. Groups may have other numbers beside them, so
# they must not begin as years do; digits grouped in another way must stand alone.
NO_YEAR = r"(?!19|2[01])"
CARD_FORMS = (
    UNBROKEN, NO_YEAR + FOURS, NO_YEAR + SIXES, rf"{NO_YEAR}{FOURS}[ -]\d{{3}}",
    rf"(?<!\d[ -])(?!(?:{ISO_DATE}|{SOCIAL}|[\d -]*(?<!\d)(?:{UNBROKEN}|{FOURS}|{SIXES}))(?!\d))"
    rf"{CARD}(?![ -]?\d|[./]\d)",
)
# Put around valid cards before anything else is looked for, so that nothing takes their digits.
OPEN, CLOSE = "\ue000", "\ue001"
FOUND = (
    # A time may follow a date, as in 2001-02-03T04:05.
    f"{OPEN}{CARD}{CLOSE}|{BEFORE}(?:{ISO_DATE}|{DOT_DATE}|{SLASH_DATE})(?=[Tt]\\d\\d)|{BEFORE}(?:"
    + "|".join((EMAIL, SECRET, LONG_ADDRESS, ACCOUNT, ADDRESS, ISO_DATE, DOT_DATE, SHORT_DATE, SOCIAL, UNBROKEN, FOURS,
                SIXES, PAIRS, PHONE, r"\+\d{10,15}"))
    + f"){AFTER}"
)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permuted(values: Column, radices: Column, key: str, kind: str) -> Column:
    """``values`` (an array of numbers below ``radices``) under a keyed permutation.

    An unbalanced Feistel network: in turn, one half of the numbers is shifted
    by amounts that a keyed hash derives from the other half.
    """

    def one_round(state: Column, number: Column) -> Column:
        moves = lambda at: (at < F.size(state) / 2) == (number % 2 == 0)
        still = F.array_join(F.filter(state, lambda _, at: ~moves(at)).cast("array<string>"), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.size(state), number, still), 256)
        shifted = lambda drawn: F.transform(state, lambda value, at: F.when(
            moves(at), F.pmod(value + F.pmod(F.xxhash64(drawn, at), F.get(radices, at)), F.get(radices, at))
        ).otherwise(value))
        return _bound(digest, shifted)

    start = F.transform(values, lambda v: v.cast("bigint"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round)


def _shuffled(text: Column, alphabets: tuple[str, ...], key: str, kind: str) -> Column:
    """``text`` with each character of an alphabet replaced by one of the same alphabet."""

    def alphabet(char: Column) -> Column:
        found = [F.when(F.instr(F.lit(a), char) > 0, F.lit(a)) for a in alphabets]
        return F.coalesce(*found, char)

    chars = F.split(text, "")
    rows = F.transform(chars, lambda c: F.struct(alphabet(c).alias("of"), c.alias("c")))

    def built(rows: Column) -> Column:
        radices = F.transform(rows, lambda r: F.length(r["of"]).cast("bigint"))
        values = F.transform(rows, lambda r: F.position(r["c"], r["of"]) - 1)
        new = permuted(values, radices, key, kind)
        return F.array_join(F.zip_with(rows, new, lambda r, v: F.substr(r["of"], (v + 1).cast("int"), F.lit(1))), "")

    return _bound(rows, built)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def _with_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order, by ``digits``."""
    nth = lambda at: F.length(_digits(F.substr(text, F.lit(1), at + 1)))
    put = lambda char, at: F.when(char.rlike("[0-9]"), F.substr(digits, nth(at), F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.split(text, ""), put), "")


def _card(text: Column, key: str) -> Column:
    """Another number of the same length with a right check digit."""

    def checked(body: Column) -> Column:
        ends = F.filter(F.array(*(F.lit(str(i)) for i in range(10))), lambda e: F.call_function("luhn_check", F.concat(body, e)))
        return _with_digits(text, F.concat(body, F.get(ends, F.lit(0))))

    digits = _digits(text)
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    return _bound(_shuffled(body, (string.digits,), key, "card"), checked)


def _cards_marked(text: Column) -> Column:
    """``text`` with ``OPEN`` and ``CLOSE`` around each card number that has a right check digit."""
    # Looked for from every digit on, as a number before a card may seem to be its first group.
    seen = F.concat(*(F.regexp_extract_all(text, F.lit(f"{BEFORE}(?=({form}){AFTER}){NO_ACCOUNT}"), F.lit(1)) for form in CARD_FORMS))
    valid = F.array_distinct(F.filter(seen, lambda card: F.call_function("luhn_check", _digits(card))))
    marked = lambda cards: F.when(F.size(cards) > 0, F.regexp_replace(
        text, F.concat(F.lit(f"{BEFORE}{NO_ACCOUNT}("), F.array_join(cards, "|"), F.lit(f"){AFTER}")), F.lit(f"{OPEN}$1{CLOSE}")
    )).otherwise(text)
    return F.when(text.rlike(CARD), _bound(valid, marked)).otherwise(text)


def _remainder(account: Column) -> Column:
    """What is left of a bank account number, its letters read as 10 to 35, when divided by 97."""
    moved = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def add(left: Column, char: Column) -> Column:
        value = F.instr(F.lit(string.digits + string.ascii_uppercase), char) - 1
        return ((left * F.when(value > 9, 100).otherwise(10) + value) % 97).cast("int")

    return F.aggregate(F.split(moved, ""), F.lit(0), add)


def _account(text: Column, key: str) -> Column:
    """Another account of the same country and form, with right check digits."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    country = F.left(plain, F.lit(2))

    def checked(body: Column) -> Column:
        digits = F.lpad((98 - _remainder(F.concat(country, F.lit("00"), body))).cast("string"), 2, "0")
        return _bound(F.concat(country, digits, body), lambda new: F.array_join(F.transform(
            F.split(text, ""), lambda char, at: F.when(char == " ", char).otherwise(F.substr(
                new, F.length(F.replace(F.substr(text, F.lit(1), at + 1), F.lit(" "), F.lit(""))), F.lit(1)))), ""))

    return _bound(_shuffled(F.substr(plain, F.lit(5)), (string.digits, string.ascii_uppercase), key, "account"), checked)


def _number(text: Column, key: str, kind: str, keep: int = 10) -> Column:
    """``text`` with its last ``keep`` digits permuted; a country code before them stays."""
    digits = _digits(text)
    ahead = F.greatest(F.length(digits) - keep, F.lit(0))
    rest = F.substr(digits, ahead + 1, F.length(digits))
    return _bound(
        F.concat(F.substr(digits, F.lit(1), ahead), _shuffled(rest, (string.digits,), key, kind)),
        lambda new: _with_digits(text, new),
    )


def _address(text: Column, key: str) -> Column:
    octets = F.split(text, r"\.").cast("array<bigint>")
    radices = F.array(*[F.lit(256).cast("bigint")] * 4)
    return F.array_join(permuted(octets, radices, key, "address").cast("array<string>"), ".")


def _date(text: Column, key: str, pattern: str) -> Column:
    """Another day of the same two centuries, written alike.

    A day-first date with slashes stays one that cannot be read month first.
    """
    day = F.datediff(F.try_to_timestamp(text, F.lit(pattern)), F.lit(FIRST_DAY).cast("date"))
    high, low = DAY_RADICES
    radices = F.array(F.lit(high).cast("bigint"), F.lit(low).cast("bigint"))
    number = lambda parts: (F.get(parts, F.lit(0)) * low + F.get(parts, F.lit(1))).cast("int")
    date = lambda parts: F.date_add(F.lit(FIRST_DAY).cast("date"), number(parts))
    fits, steps = lambda parts: number(parts) < DAYS, high * low - DAYS
    if pattern in DAY_FIRST:
        fits, steps = lambda parts: (number(parts) < DAYS) & (F.dayofmonth(date(parts)) > 12), MOST_STEPS
    # Permuted on until the day fits, which keeps different dates different.
    again = lambda parts, _: F.when(fits(parts), parts).otherwise(permuted(parts, radices, key, "date"))
    new = permuted(F.array(F.floor(day / low), day % low), radices, key, "date")
    new = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), new, again)
    return _bound(new, lambda parts: F.date_format(date(parts), pattern))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found ``value``; null where it fails its format's validation."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = _digits(value)
    slashed = ((form, order[i]) for i, form in enumerate((SLASH_DATE, SHORT_DATE)) for order in (MONTH_FIRST, DAY_FIRST))
    dates = ((ISO_DATE, "yyyy-MM-dd"), (DOT_DATE, "dd.MM.yyyy"), *slashed)
    out = F.when(whole(EMAIL), F.concat(
        _shuffled(F.substring_index(value, "@", 1), (string.digits, string.ascii_lowercase,
                                                     string.ascii_uppercase), key, "mail"),
        F.lit("@"), F.substring_index(value, "@", -1)))
    for digits_of in ("0123456789abcdef", "0123456789ABCDEF"):
        out = out.when(value.rlike(f"^[{digits_of}]{{32,128}}$"), _shuffled(value, (digits_of,), key, "secret"))
    out = out.when(whole(ADDRESS) & (F.array_max(F.split(value, r"\.").cast("array<int>")) < 256),
                   _address(value, key))
    out = out.when(whole(LONG_ADDRESS), _shuffled(value, (string.digits + "abcdef", "ABCDEF"), key, "long address"))
    # Behind four characters like the beginning of an account, a card may stand.
    rest = F.ltrim(F.substr(value, F.lit(5)))
    out = out.when(whole(ACCOUNT) & (_remainder(F.replace(value, F.lit(" "), F.lit(""))) == 1), _account(value, key))
    out = out.when(whole(ACCOUNT) & rest.rlike(f"^{CARD}$") & F.call_function("luhn_check", _digits(rest)), F.concat(
        F.substr(value, F.lit(1), F.length(value) - F.length(rest)), _card(rest, key)))
    for pattern, written in dates:
        real = F.try_to_timestamp(value, F.lit(written)).between("1900-01-01", "2099-12-31")
        out = out.when(whole(pattern) & real, _date(value, key, written))
    out = out.when(whole(SOCIAL) & ~value.rlike("^(?:000|666|9)|-00-|-0000$"), _number(value, key, "social"))
    out = out.when(whole(CARD) & F.call_function("luhn_check", digits), _card(value, key))
    out = out.when(whole(PAIRS), _number(value, key, "phone", 9))
    phone = value.rlike(r"^[+(]") | ~whole(CARD)
    return out.when(phone & whole(PHONE + r"|\+\d{10,15}") & F.length(digits).between(9, 15),
                    _number(value, key, "phone"))


def pseudonymise(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``df`` with personal data in ``text_col`` replaced, and their number in ``replaced``.

    Values that look like a format but fail its validation (a wrong check
    digit, no such day) stay. Null and empty texts stay as they are with
    ``replaced`` 0. An earlier column ``replaced`` is overwritten.
    """
    text, marked = F.col(text_col), F.col("_marked")
    # Cut only where something is found; most texts are passed on as they are.
    values = F.when(marked.rlike(FOUND), F.regexp_extract_all(marked, F.lit(FOUND), F.lit(0)))
    found = df.withColumn("_marked", _cards_marked(text)).withColumn("_values", F.transform(values, lambda v: F.struct(
        v.alias("old"), pseudonym(F.translate(v, OPEN + CLOSE, ""), key).alias("new"))))
    between = F.split(marked, FOUND, -1)
    filled = F.concat(F.transform("_values", lambda v: F.coalesce(v["new"], v["old"])), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(between, filled, lambda a, b: F.concat(a, b)), "")
    count = F.size(F.filter("_values", lambda v: v["new"].isNotNull()))
    return found.withColumns({
        text_col: F.when(F.col("_values").isNotNull(), joined).otherwise(text),
        "replaced": F.when(F.col("_values").isNotNull(), count).otherwise(0),
    }).drop("_values", "_marked")
