"""Personal data replaced by keyed pseudonyms of the same format.

Numbers, addresses and dates that pass a check of their kind are permuted
within their format by a Feistel network: the symbols at even and at odd places
take turns being shifted by a keyed hash of the others.  A card number keeps a
valid check digit, a date stays a date, an address keeps its separators.  The
permutation depends on the key, the kind and the value alone, so equal values
stay equal in all documents, and different ones stay different.

Only built-in expressions are used.  The key decides who can link or undo
pseudonyms; keep it as you keep a password.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import free_name

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: A day or a month; the calendar tells which.
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_HEX = "[0-9A-Fa-f]{1,4}"

#: Names of the months in English, German, French and Spanish.
MONTHS = [names.split() for names in (
    "January February March April May June July August September October November December",
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
)]
_MONTH = "(?i:" + "|".join(sorted({m for names in MONTHS for m in names}, key=lambda m: (-len(m), m))) + ")"
#: 31 December 1999, 31. Dezember 1999, 31 de diciembre de 1999 and December 31, 1999.
_WRITTEN_DATE = rf"(?<!\d)(?<!\d[./]){_DAY}\.? (?:de )?{_MONTH}(?: de)? (?:19|20)\d\d(?!\d)|(?<!\w){_MONTH} {_DAY},? (?:19|20)\d\d(?!\d)"
#: Phone numbers after + or 00: countries whose numbers have ten or nine digits, so that a number
#: beside them stays apart, and others with an area code and one to four groups.
_ABROAD = (r"(?:1|7|44|52|57|90|91)(?: ?\(0\))?(?:[ .()/-]{0,2}\d){10}|(?:31|33|34|41|48|51|56|351|420)(?: ?\(0\))?(?:[ .()/-]{0,2}\d){9}"
           r"|(?=(?:[ .()/-]{0,3}\d){8})[1-9]\d{0,2}(?: ?\(0\))?[ .-]?\(?\d{1,5}\)?(?:[ ./-]?\d{4,9}|(?:[ .-]\d{2,4}){2,4})")
#: Phone numbers within a country that dials 0 first: an area code and a number, or five pairs.
_TRUNK = r"0[1-9](?:\d{0,3}[ /-]\d{5,8}|(?:[ .-]\d\d){4})"

#: What each kind looks like, in the order in which they are tried at a place of the text.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}",
    "credential": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
                  r"|(?<=[=: \"'])(?<=(?i:password|passwd|secret|token|api_key) {0,2}[=:] {0,2}[\"']?)[A-Za-z0-9+/_-]{8,200}+",
    "date": r"(?<![\d.-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
            rf"|(?<!\d)(?<!\d[./]){_DAY}(?:\.{_DAY}\.|/{_DAY}/)(?:19|20)\d\d(?!\d|[./]\d)"
            rf"|(?<![\d-]){_DAY}-{_DAY}-(?:19|20)\d\d(?![\d-])|(?<![\d/]){_DAY}/{_DAY}/\d\d(?![\d/])",
    "written_date": _WRITTEN_DATE,
    "ipv6": rf"(?<![\w:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f:]*\d)(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             rf"|(?<![\w+.])(?:\+|00)(?:{_ABROAD})(?!\d)|(?<![\d.+/-]){_TRUNK}(?!\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Digits that may hold a card number, and the ways to write one, the most common first.
_DIGIT_RUN = r"(?<!\d)\d(?:[ -]?\d){12,}+"
CARDS = [
    r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}",
    r"\d{13,19}|\d{6}[ -]\d{13}|\d{4}([ -])(?:\d{4}\2\d{4}\2(?:\d{4}\2)?\d{1,3}|\d{4}\2\d{5}|\d{6}\2\d{4,5}|\d{3}\2\d{3}\2\d{3})",
]

#: The numbers that card issuers use, by their first digits and lengths; other numbers are no cards, whatever their check digit.
ISSUED = (r"^(?:4\d{12}(?:\d{3}){0,2}|5[1-5]\d{14}|2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720)\d{12}|3[47]\d{13}"
          r"|3(?:0[0-5]|[689]\d)\d{11}|(?:6011|62\d\d|64[4-9]\d|65\d\d|35(?:2[89]|[3-8]\d))\d{12,15})$")

#: Countries by the length of their international bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC",
}
_ACCOUNT = r"(?<!\w)(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items()) + r")(?!\w)"

#: 1900-01-01 and the 73,050 days from it, which are 150 times 487.
_FIRST_DAY, _DAY_FACTORS = "1900-01-01", (150, 487)
#: Years of two digits lie between 1930 and 2029: 75 times 487 days.
_FIRST_SHORT_DAY, _SHORT_FACTOR = "1930-01-01", 75


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def permuted(symbols: Column, sizes: Column, key: str, kind: str) -> Column:
    """An array of integers from 0 to ``sizes`` - 1, permuted; a size of 0 marks a fixed symbol."""

    def one_round(state: Column, number: Column) -> Column:
        others = F.filter(state, lambda _, i: (i + number) % 2 == 1)
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number.cast("string"), F.array_join(sizes, ","), F.array_join(others, ",")), 256)

        def shifted(bits: Column) -> Column:
            def shift(symbol: Column, i: Column) -> Column:
                size = F.element_at(sizes, i + 1)
                amount = F.conv(F.substring(bits, 1 + (i * 2) % 60, F.lit(4)), 16, 10).cast("int")
                return F.when(((i + number) % 2 == 0) & (size > 0), (symbol + amount) % F.greatest(size, F.lit(1))).otherwise(symbol)

            return F.transform(state, shift)

        return _let(digest, shifted)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols, one_round)


def _permuted_text(text: Column, key: str, kind: str) -> Column:
    """Digits and ASCII letters permuted, each within its class; other characters stay."""
    codes = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), F.ascii)

    def base(code: Column) -> Column:
        return F.when(code.between(48, 57), 48).when(code.between(65, 90), 65).when(code.between(97, 122), 97).otherwise(code)

    sizes = F.transform(codes, lambda c: F.when(c.between(48, 57), 10).when(c.between(65, 90) | c.between(97, 122), 26).otherwise(0))
    moved = permuted(F.transform(codes, lambda c: c - base(c)), sizes, key, kind)
    return F.array_join(F.zip_with(moved, codes, lambda m, c: F.char(m + base(c))), "")


def _luhn(digits: Column, first_doubled: int) -> Column:
    """The Luhn sum modulo 10 of a string's digits; every other one from the right is doubled."""
    numbers = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c.rlike("[0-9]")), lambda d: d.cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == first_doubled, (d * 2) % 10 + F.floor(d / 5).cast("int")).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10


def _is_card(value: Column) -> Column:
    return F.regexp_replace(value, "[ -]", "").rlike(ISSUED) & (_luhn(value, 1) == 0)


def _account_rest(value: Column) -> Column:
    """An account number modulo 97, which is 1 if its check digits are right."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    codes = F.transform(F.filter(F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), ""), lambda c: c != ""), F.ascii)
    return F.aggregate(codes, F.lit(0), lambda a, c: F.when(c < 65, a * 10 + c - 48).otherwise(a * 100 + c - 55) % 97)


def _grouped_like(plain: Column, written: Column) -> Column:
    """``plain`` with the spaces and hyphens of ``written``."""
    def symbol(i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(written, F.lit(1), i), "[ -]", ""))
        old = F.substring(written, i, F.lit(1))
        return F.when(old.isin(" ", "-"), old).otherwise(F.substring(plain, before, F.lit(1)))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(written)), symbol), "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a card or account number or a match of ``PATTERNS``; a date that no calendar has comes back as it is."""

    def is_a(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    def outside(head: str, tail: str, kind: str) -> Column:
        """What ``head`` and ``tail`` match stays; the middle is permuted."""
        start, end = F.regexp_extract(value, f"^{head}", 0), F.regexp_extract(value, f"{tail}$", 0)
        middle = F.substring(value, F.length(start) + 1, F.length(value) - F.length(start) - F.length(end))
        return F.concat(start, _permuted_text(middle, key, kind), end)

    def card() -> Column:
        plain = F.regexp_replace(value, "[ -]", "")
        body = _permuted_text(F.substring(plain, F.lit(1), F.length(plain) - 1), key, "card")
        return _let(_let(body, lambda b: F.concat(b, ((10 - _luhn(b, 0)) % 10).cast("string"))), lambda new: _grouped_like(new, value))

    def account() -> Column:
        """The country stays, and the check digits are made right again."""
        country, plain = F.substring(value, 1, 2), F.replace(value, F.lit(" "), F.lit(""))
        body = _permuted_text(F.substring(plain, 5, 40), key, "account")

        def checked(b: Column) -> Column:
            return F.concat(country, F.lpad((98 - _account_rest(F.concat(country, F.lit("00"), b))).cast("string"), 2, "0"), b)

        return _let(_let(body, checked), lambda new: _grouped_like(new, value))

    def ipv6() -> Column:
        codes = F.transform(F.filter(F.split(F.lower(value), ""), lambda c: c != ""), F.ascii)
        digits = F.transform(codes, lambda c: F.when(c == 58, 16).when(c < 58, c - 48).otherwise(c - 87))
        moved = permuted(digits, F.transform(codes, lambda c: F.when(c == 58, 0).otherwise(16)), key, "ipv6")
        new = F.array_join(F.transform(moved, lambda d: F.substring(F.lit("0123456789abcdef:"), d + 1, F.lit(1))), "")
        return F.when(value.rlike("[A-F]"), F.upper(new)).otherwise(new)

    def ip() -> Column:
        octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
        return F.array_join(permuted(octets, F.array(*[F.lit(256)] * 4), key, "ip"), ".")

    def date() -> Column:
        """Dates are moved within their format: year first, day first, or month first if the second number can't be a month."""
        numbers, short_year = F.split(value, "[./-]"), value.rlike(r"/\d\d$")
        year_first, month_first = F.length(numbers[0]) == 4, (F.length(numbers[0]) < 4) & (numbers[1].cast("int") > 12)
        order = F.when(year_first, F.array(*map(F.lit, (0, 1, 2)))).when(month_first, F.array(*map(F.lit, (2, 0, 1)))).otherwise(F.array(*map(F.lit, (2, 1, 0))))
        first = F.when(short_year, F.lit(_FIRST_SHORT_DAY)).otherwise(F.lit(_FIRST_DAY)).cast("date")
        padded = F.array_join(F.transform(order, lambda i: F.regexp_replace(F.get(numbers, i), r"^(\d)$", "0$1")), "-")
        century = F.when(~short_year, "").when(padded < "30", "20").otherwise("19")
        day = F.date_diff(F.concat(century, padded).try_cast("date"), first)
        high, low = F.when(short_year, _SHORT_FACTOR).otherwise(_DAY_FACTORS[0]), _DAY_FACTORS[1]

        def moved(number: Column, turn: Column) -> Column:
            # A date with the month first moves on until its day can't be taken for a month, so that it never meets one with the day first.
            parts = permuted(F.array(F.floor(number / low).cast("int"), (number % low).cast("int")), F.array(high, F.lit(low)), key, "date")
            return F.when((turn == 1) | (F.dayofmonth(F.date_add(first, number)) <= 12), _let(parts, lambda p: p[0] * low + p[1])).otherwise(number)

        new = F.date_add(first, F.aggregate(F.sequence(F.lit(1), F.when(month_first, 60).otherwise(1)), day, moved))
        short = value.rlike(r"\b\d\b")
        d, m = F.when(short, "d").otherwise("dd"), F.when(short, "M").otherwise("MM")
        y = F.when(short_year, "yy").otherwise("yyyy")
        form = F.when(year_first, F.array(y, m, d)).when(month_first, F.array(m, d, y)).otherwise(F.array(d, m, y))
        return F.call_function("date_format", new, F.call_function("array_join", form, F.regexp_extract(value, "[./-]", 0)))

    def written_date() -> Column:
        """Moved as the same date in figures is, and written with a month of the same language."""
        name = F.lower(F.regexp_extract(value, _MONTH, 0))
        english, german, *others = [F.array(*map(F.lit, names)) for names in MONTHS]
        # August may be English or German; only German puts a point after the day.
        languages = F.when(value.rlike(r"^\d+\."), F.array(german, english, *others)).otherwise(F.array(english, german, *others))
        months = F.filter(languages, lambda names: F.exists(names, lambda m: F.lower(m) == name))[0]
        month = F.array_position(F.transform(months, F.lower), name)
        day = F.regexp_extract(value, r"\d+", 0)
        known = F.concat_ws("-", F.substring(value, -4, 4), F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0")).try_cast("date")
        first, (high, low) = F.lit(_FIRST_DAY).cast("date"), _DAY_FACTORS
        number = F.date_diff(known, first)
        parts = permuted(F.array(F.floor(number / low).cast("int"), (number % low).cast("int")), F.array(F.lit(high), F.lit(low)), key, "date")
        moved = _let(parts, lambda p: F.date_add(first, p[0] * low + p[1]))

        def filled(new: Column) -> Column:
            around = F.split(value, rf"\d+|{_MONTH}")
            day_month = F.array(F.dayofmonth(new).cast("string"), F.get(months, F.month(new) - 1))
            words = F.when(value.rlike(r"^\d"), day_month).otherwise(F.reverse(day_month))
            return F.concat(around[0], words[0], around[1], words[1], around[2], F.year(new).cast("string"))

        return _let(moved, filled)

    return (F.when(value.contains("@"), outside("", "@.*", "email"))
            .when(is_a("date"), F.coalesce(date(), value))
            .when(is_a("written_date"), F.coalesce(written_date(), value))
            .when(is_a("ip"), ip())
            .when(is_a("ipv6"), ipv6())
            .when(_is_card(value), card())
            .when(value.rlike(f"^{_ACCOUNT}$") & (_account_rest(value) == 1), account())
            .when(is_a("national_id"), outside("", "", "national_id"))
            .when(is_a("phone"), outside(rf"(?:(?:\+|00)\d{{1,3}}[ .-]?|(?={_TRUNK}$)0[1-9])?", "", "phone"))
            .otherwise(outside("(?:AKIA)?", "", "credential")))


def _card_numbers(text: Column) -> Column:
    """The card numbers in a text with a right check digit.

    Every digit group may start one, so that neither a number beside a card nor
    one that only looks like a card hides what follows.
    """
    def valid(run: Column) -> Column:
        written = [F.regexp_extract_all(run, F.lit(rf"(?<!\d)(?=({p})(?!\d))"), 1) for p in CARDS]
        return F.filter(F.concat(*written), _is_card)

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_DIGIT_RUN), 0), valid))


def _account_numbers(text: Column) -> Column:
    """The international bank account numbers in a text with right check digits."""
    return F.filter(F.regexp_extract_all(text, F.lit(_ACCOUNT), 0), lambda a: _account_rest(a) == 1)


def pseudonymised(docs: DataFrame, key: str, text_column: str = "text", *, count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_column`` replaced.

    Everything around it stays as it is; null stays null.  ``count`` names an
    added column with the number of values replaced.  Without a key there is
    nothing secret about a pseudonym, so an empty one is refused.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    found, wanted, text = free_name(docs, "personal"), free_name(docs, "wanted"), F.col(text_column)
    # Every kind holds a digit, an @ or a credential's = or :, so most texts need no search.
    suspect = text.rlike("[0-9@=:]")
    # Card and account numbers are known by their check digits, not their look: each text is searched for those it has.
    cards = F.when(suspect, F.concat(_card_numbers(text), _account_numbers(text)))
    pattern = _let(cards, lambda c: F.when(F.size(c) > 0, F.concat(F.lit(rf"{ANY}|(?<!\d)(?:"), F.array_join(c, "|"), F.lit(r")(?!\d)"))).otherwise(ANY))
    values = F.when(suspect, F.regexp_extract_all(text, F.col(wanted), 0))
    values = F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    marked = docs.withColumn(wanted, pattern).withColumn(found, values)
    some = F.size(found) > 0
    between = F.split(text, F.col(wanted), -1)
    pieces = F.zip_with(between, F.col(found), lambda b, v: F.concat(b, F.coalesce(v.new, F.lit(""))))
    out = marked.withColumn(text_column, F.when(some, F.array_join(pieces, "")).otherwise(text))
    if count is not None:
        if free_name(docs, count) != count:
            raise ValueError(f"the table already has a column {count}")
        out = out.withColumn(count, F.size(F.filter(found, lambda v: v.old != v.new)).cast("bigint"))
    return out.drop(found, wanted)
