"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Every value is replaced by another of the same format through a keyed Feistel
permutation: digits stay digits, letters stay letters, separators stay where
they are, valid card numbers stay valid and dates stay dates.  A value always
maps to the same pseudonym, so records stay linked across documents, two values
never share one, and the key's owner can map them back.

Everything runs as built-in SQL functions on the text column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of international bank account numbers, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: What may be a personal value, tried in this order at each place.  Card and account numbers also need valid check digits.
FORMATS = {
    "e-mail address": r"[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,30}[A-Za-z]{2,}",
    "date, year first": r"(?:19|20)\d\d(?:-\d\d-\d\d|/\d\d?/\d\d?|\.\d\d?\.\d\d?)(?!\d)",
    "date, year last": r"(?:\d\d?/\d\d?/|\d\d?\.\d\d?\.|\d\d?-\d\d?-)(?:19|20)\d\d(?!\d)",
    "IPv4 address": r"\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "hexadecimal key": r"(?=[a-f]*\d)[0-9a-f]{32,}+(?![A-Za-z0-9])",
    "bank account number": "(?:" + "|".join(
        rf"(?:{of.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{size - 4}}}" for size, of in IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])",
    "card number": r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13})(?!\d)",
    "international phone number": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)",
    "phone number": r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "social security number": r"\d{3}-\d\d-\d{4}(?!\d)",
}
PATTERN = "(?<![A-Za-z0-9])(?:" + "|".join(FORMATS.values()) + ")"
#: Days from 1900-01-01 to 2099-12-31: 17 * 4297.
DAY_SIDES = (17, 4297)
#: Most steps to a date of the same form.  At least a fifth of all dates has it, so 300 steps miss it once in 10 ** 29 dates.
WALK = 300
ROUNDS = 8


def _steps(back: bool) -> str:
    return f"sequence({ROUNDS}, 1)" if back else f"sequence(1, {ROUNDS})"


def _shifted(part: str, other: str, sign: str) -> str:
    """SQL: ``part`` with each letter and digit moved within its alphabet by a keyed digest of ``other``."""
    move = "conv(substring(sha2(concat_ws('|', {key}, r, " + other + "), 512), 2 * (i % 64) + 1, 2), 16, 10)"
    cases = " ".join(
        f"when c between '{first}' and '{last}' then char(ascii('{first}') + "
        f"pmod(ascii(c) - ascii('{first}') {sign} cast({move} as int), {size}))"
        for first, last, size in (("0", "9", 10), ("a", "z", 26), ("A", "Z", 26)))
    return f"array_join(transform(split({part}, ''), (c, i) -> case {cases} else c end), '')"


def _characters(value: str, back: bool) -> str:
    """SQL: Feistel permutation of a string, each half moved in turn by a digest of the other."""
    sign, half = ("-" if back else "+"), f"cast(length({value}) div 2 as int)"
    return (f"aggregate({_steps(back)}, named_struct('a', left({value}, {half}), 'b', substring({value}, {half} + 1)), "
            f"(s, r) -> if(r % 2 = 1, named_struct('a', {_shifted('s.a', 's.b', sign)}, 'b', s.b), "
            f"named_struct('a', s.a, 'b', {_shifted('s.b', 's.a', sign)})), s -> concat(s.a, s.b))")


def _number(value: str, left: int, right: int, back: bool) -> str:
    """SQL: Feistel permutation of the whole numbers below ``left * right``."""
    sign = "-" if back else "+"

    def moved(part: str, other: str, size: int) -> str:
        digest = "cast(conv(left(sha2(concat_ws('|', {key}, r, " + other + "), 256), 12), 16, 10) as bigint)"
        return f"pmod({part} {sign} {digest} % {size}, {size})"

    return (f"aggregate({_steps(back)}, named_struct('a', cast({value} as bigint) div {right}, 'b', cast({value} as bigint) % {right}), "
            f"(s, r) -> if(r % 2 = 1, named_struct('a', {moved('s.a', 's.b', left)}, 'b', s.b), "
            f"named_struct('a', s.a, 'b', {moved('s.b', 's.a', right)})), s -> s.a * {right} + s.b)")


def _hexadecimal(value: str, back: bool) -> str:
    """SQL: the same for hexadecimal digits, written as letters meanwhile and back by 16 values each."""
    sign, half = ("-" if back else "+"), f"cast(length({value}) div 2 as int)"

    def moved(part: str, other: str) -> str:
        digest = "conv(substring(sha2(concat_ws('|', {key}, r, " + other + "), 512), i % 128 + 1, 1), 16, 10)"
        return (f"array_join(transform(split({part}, ''), (c, i) -> "
                f"lower(hex(pmod(cast(conv(c, 16, 10) as int) {sign} cast({digest} as int), 16)))), '')")

    return (f"aggregate({_steps(back)}, named_struct('a', left({value}, {half}), 'b', substring({value}, {half} + 1)), "
            f"(s, r) -> if(r % 2 = 1, named_struct('a', {moved('s.a', 's.b')}, 'b', s.b), "
            f"named_struct('a', s.a, 'b', {moved('s.b', 's.a')})), s -> concat(s.a, s.b))")


def _luhn(digits: str) -> str:
    """SQL: the check digit that makes ``digits`` a valid card number."""
    return (f"pmod(-aggregate(split(reverse({digits}), ''), named_struct('sum', 0L, 'twice', true), (s, c) -> named_struct("
            "'sum', s.sum + if(s.twice, cast(c as bigint) * 2 div 10 + cast(c as bigint) * 2 % 10, cast(c as bigint)), "
            "'twice', not s.twice), s -> s.sum), 10)")


def _date(back: bool) -> str:
    """SQL: another date written like ``v``; null if ``v`` is none.

    With the year last, the day comes first unless only month first makes a date.
    The permutation is repeated until its date can be written, and read again,
    in the same way: one digit stays one digit, month first stays month first.
    """
    def days(year: str, month: str, day: str) -> str:
        return (f"datediff(cast(try_to_timestamp(concat_ws('-', {year}, lpad({month}, 2, '0'), lpad({day}, 2, '0')), 'yyyy-MM-dd') as date), "
                "date'1900-01-01')")

    def form(year: int, month: int, day: int) -> str:
        return (f"named_struct('n', {days(f'p[{year}]', f'p[{month}]', f'p[{day}]')}, 'month', length(p[{month}]), 'day', length(p[{day}]), "
                f"'order', '{year}{month}{day}')")

    new = "date_add(date'1900-01-01', cast(x as int))"
    fits = (f"(f.month = 2 or month({new}) < 10) and (f.day = 2 or day({new}) < 10) and (f.order <> '201' or day({new}) > 12)")
    walked = (f"aggregate(sequence(1, {WALK}), cast(f.n as bigint), (x, i) -> if(i > 1 and {fits}, x, {_number('x', *DAY_SIDES, back)}))")
    year, month, day = f"date_format({new}, 'yyyy')", f"lpad(month({new}), greatest(f.month, length(month({new}))), '0')", \
        f"lpad(day({new}), greatest(f.day, length(day({new}))), '0')"
    mark = "regexp_extract(v, '[-/.]', 0)"
    written = (f"case f.order when '012' then concat_ws({mark}, {year}, {month}, {day}) "
               f"when '210' then concat_ws({mark}, {day}, {month}, {year}) else concat_ws({mark}, {month}, {day}, {year}) end")
    forms = f"if(length(p[0]) = 4, array({form(0, 1, 2)}), array({form(2, 1, 0)}, {form(2, 0, 1)}))"
    found = f"flatten(transform(array(split(v, '[-/.]')), p -> filter({forms}, f -> f.n is not null)))"
    return f"get(transform(slice({found}, 1, 1), f -> transform(array({walked}), x -> {written})[0]), 0)"


def _iban_check(country: str, account: str) -> str:
    """SQL: the two check digits of a bank account number."""
    return (f"lpad(98 - aggregate(split(concat({account}, {country}, '00'), ''), 0, (s, c) -> "
            "if(c between '0' and '9', s * 10 + cast(c as int), s * 100 + ascii(c) - 55) % 97), 2, '0')")


def _value(back: bool) -> str:
    """SQL: the pseudonym of one value ``v`` (or the value of a pseudonym); null if ``v`` is not valid."""
    ending = "regexp_extract(v, '[.][A-Za-z]+$', 0)"
    address = f"concat({_characters(f'left(v, length(v) - length({ending}))', back)}, {ending})"

    octets = "cast(split(v, '[.]') as array<int>)"
    host = _number(f"aggregate({octets}, 0L, (s, o) -> s * 256 + o)", 65536, 65536, back)
    dotted = f"array_join(transform(array(3, 2, 1, 0), k -> shiftright({host}, 8 * k) & 255), '.')"
    card = (f"transform(filter(array({_digits('v')}), w -> right(w, 1) = {_luhn('left(w, length(w) - 1)')}), w -> "
            f"transform(array({_characters('left(w, length(w) - 1)', back)}), n -> concat(n, {_luhn('n')}))[0])")
    iban = (f"transform(filter(array(replace(v, ' ', '')), w -> substring(w, 3, 2) = {_iban_check('left(w, 2)', 'substring(w, 5)')}), w -> "
            f"transform(array({_characters('substring(w, 5)', back)}), n -> concat(left(w, 2), {_iban_check('left(w, 2)', 'n')}, n))[0])")
    country = "regexp_extract(v, '^([+][0-9]{1,3}(?=[^0-9]))?', 0)"
    phone = f"concat({_digits(country)}, {_characters(_digits(f'substring(v, length({country}) + 1)'), back)})"
    return f"""case
        when contains(v, '@') then {address}
        when v rlike '^([0-9]{{4}}([-/.][0-9]{{1,2}}){{2}}|([0-9]{{1,2}}[-/.]){{2}}[0-9]{{4}})$' then {_date(back)}
        when v rlike '^[0-9]+([.][0-9]+){{3}}$' and not v rlike '[0-9]{{3}}[.][0-9]{{3}}[.][0-9]{{4}}'
            then if(array_max({octets}) < 256, {dotted}, null)
        when v rlike '^[0-9a-f]{{32,}}$' then {_hexadecimal('v', back)}
        when v rlike '^[A-Z]' then {_filled(iban, '[A-Z0-9]')}
        when v rlike '^[0-9]([ -]?[0-9]){{12,18}}$' then {_filled(card)}
        else {_filled(f'array({phone})')} end"""


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _filled(found: str, kind: str = "[0-9]") -> str:
    """SQL: ``v`` with its digits replaced in order, so a number's pseudonym doesn't depend on how it is spaced.

    ``found`` is an array of the new digits, empty if there are none.
    """
    return (f"get(transform({found}, d -> aggregate(split(v, ''), named_struct('out', '', 'k', 1), (s, c) -> if(c rlike '{kind}', "
            "named_struct('out', concat(s.out, substring(d, s.k, 1)), 'k', s.k + 1), "
            "named_struct('out', concat(s.out, c), 'k', s.k)), s -> s.out)), 0)")


def pseudonymise(rows: DataFrame, key: str, text: str = "text", count: str = "n_values", restore: bool = False) -> DataFrame:
    """Replace the personal values in a text column and add how many there were as ``count``.

    A missing text stays missing and counts 0; invalid numbers, dates and
    addresses stay as they are and don't count.  All other columns pass through; one named like ``count`` is
    replaced.  ``restore`` maps pseudonyms back to the values, with the same key.
    """
    values, new = (next(name for name in map(f"_{kind}{{}}".format, range(len(rows.columns) + 1)) if name not in rows.columns)
                   for kind in ("values", "new"))
    quoted = "'" + key.replace("\\", "\\\\").replace("'", "\\'") + "'"
    column = f"`{text.replace('`', '``')}`"
    replaced = f"transform({values}, v -> {_value(restore)})".replace("{key}", quoted)
    return (
        rows.withColumn(values, F.expr(f"if({column} rlike '[0-9@]', regexp_extract_all({column}, r'{PATTERN}', 0), null)"))
        .withColumn(new, F.expr(replaced))
        .withColumn(text, F.expr(
            f"if(size({values}) > 0, array_join(zip_with(split({column}, r'{PATTERN}'), zip_with({values}, {new}, (v, n) -> coalesce(n, v)), "
            f"(gap, new) -> concat(gap, coalesce(new, ''))), ''), {column})"))
        .withColumn(count, F.greatest(F.size(F.array_compact(new)), F.lit(0)))
        .drop(values, new)
    )
