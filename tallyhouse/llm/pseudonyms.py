"""Replace PII in text with keyed, format-preserving pseudonyms.

Each value is matched by a regex, validated, and mapped by a Feistel permutation to another valid
value of the same length and format. For a given key, the mapping is deterministic across documents
and collision-free, and needs no lookup table. It runs as a single JVM expression with no shuffle.

Anyone with the key can reverse the mapping, and a format with N possible values maps about one in
N values to itself. The key appears in the query plan, so treat Spark's logs as equally sensitive.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    format_string,
    get,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.feistel import let, permute

# A match must not start or end inside a word or a longer dotted or dashed number.
_NUMBER_PATTERN_TEMPLATE = r"(?=[0-9+(])(?<![0-9A-Za-z_])(?<![0-9][./-])(?:{})(?![0-9A-SU-Za-z_]|T(?!\d)|[./-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# The number of days from 1900 through 2099 factors as 17 * 4297.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# European country codes, keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}


@dataclass(frozen=True)
class _PiiType:
    """A PII type. ``rewrite(match, key)`` returns the pseudonym, or null for an invalid match."""

    name: str
    pattern: str
    rewrite: Callable[[Column, Column], Column]


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Apply :func:`pseudonymize_text` to each row, returning ``doc_id``, ``text`` and ``kinds``.

    The result depends only on the text, so null or duplicate ids have no effect. Other columns are
    ignored, and empty input returns no rows.
    """
    return documents.select(
        "doc_id", inline(array(pseudonymize_text(col("text"), key)))
    )


def pseudonymize_text(text: Column, key: str) -> Column:
    """Return a struct of the pseudonymized ``text`` and the PII ``kinds`` replaced, in order.

    - ``card``: must pass the Luhn check. Preserves the first digit and recomputes the check digit.
    - ``iban``: a European IBAN that passes the mod-97 check. Preserves letters and recomputes the
      check digits. Country-specific checksums within the account number are not preserved.
    - ``ssn``: a US Social Security number in an issuable range.
    - ``phone``: a North American number, or any ``+`` number, whose first digit is preserved. An
      undialable number (e.g. a typo) still matches if ``+1`` or parentheses mark it as a phone.
    - ``ip``: an IPv4 address. Preserves the length of each octet.
    - ``date``: a valid date from 1900 to 2099, formatted as 2024-12-31, 31.12.2024 or 12/31/2024.
    - ``email``: preserves punctuation, letter case and the top-level domain.

    A value gets the same pseudonym regardless of formatting. All other text, including values that
    fail validation, is unchanged, as is the total length. Null text stays null.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    numeric_pattern = _NUMBER_PATTERN_TEMPLATE.format(
        "|".join(pii_type.pattern for pii_type in _NUMERIC_PII_TYPES)
    )
    pattern = f"{_EMAIL.pattern}|{_IBAN.pattern}|{numeric_pattern}"

    def build_replacement(match: Column) -> Column:
        branches = []
        for pii_type in (_EMAIL, _IBAN, *_NUMERIC_PII_TYPES):
            subkey = lit(hashlib.sha256(f"{pii_type.name}:{key}".encode()).hexdigest())
            pseudonym = pii_type.rewrite(match, subkey)
            replacement = struct(
                lit(pii_type.name).alias("kind"), pseudonym.alias("new")
            )
            branches.append(when(match.rlike(f"^(?:{pii_type.pattern})$"), replacement))
        return coalesce(*branches).withField("old", match)

    def apply_replacements(replacements: Column) -> Column:
        values = transform(replacements, lambda x: coalesce(x.new, x.old))
        new_text = when(
            size(replacements) > 0, _replace_matches(text, pattern, values)
        ).otherwise(text)
        kinds = F.filter(replacements, lambda x: x.new.isNotNull())["kind"]
        return struct(new_text.alias("text"), kinds.alias("kinds"))

    matches = when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0))
    return let(
        transform(coalesce(matches, array()), build_replacement), apply_replacements
    )


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``values``."""
    segments = split(text, pattern)
    replacements = values.cast("array<string>")
    return concat_ws(
        "",
        zip_with(
            segments, replacements, lambda segment, value: concat_ws("", segment, value)
        ),
    )


def _extract_numbers(match: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(match, lit(pattern), 0).cast("array<int>")


def _permute_within_bounds(
    values: Column, lower_bounds: Column, upper_bounds: Column, key: Column
) -> Column:
    """Apply the keyed permutation to ``values``, keeping each within its inclusive bounds."""
    digits = zip_with(values, lower_bounds, lambda value, low: value - low)
    radices = zip_with(upper_bounds, lower_bounds, lambda high, low: high - low + 1)
    return zip_with(
        permute(digits, radices, key), lower_bounds, lambda digit, low: digit + low
    )


def _permute_all_but_first(digits: Column, key: Column) -> Column:
    first = get(digits, 0)
    rest = F.slice(digits, 2, size(digits))
    radices = array_repeat(lit(10), size(digits) - 1)
    return array_prepend(
        permute(rest, radices, concat(key, first.cast("string"))), first
    )


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for an array of digits."""
    terms = transform(reverse(payload), lambda digit, i: digit * (2 - i % 2))
    digit_sums = transform(terms, lambda term: when(term > 9, term - 9).otherwise(term))
    return pmod(-aggregate(digit_sums, lit(0), lambda acc, term: acc + term), lit(10))


def _pseudonymize_card(match: Column, key: Column) -> Column:
    digits = _extract_numbers(match)
    payload = F.slice(digits, 1, size(digits) - 1)
    permuted = _permute_all_but_first(payload, key)
    new_digits = let(
        permuted,
        lambda new_payload: array_append(new_payload, _luhn_check_digit(new_payload)),
    )
    return when(
        _luhn_check_digit(payload) == element_at(digits, -1),
        _replace_matches(match, r"\d", new_digits),
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two mod-97 IBAN check digits. Letters map to the values 10 to 35."""

    def mod97_step(remainder: Column, value: Column) -> Column:
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    chars = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    values = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
    return format_string("%02d", 98 - aggregate(values, lit(0), mod97_step))


def _pseudonymize_iban(match: Column, key: Column) -> Column:
    country = substring(match, 1, 2)
    check_digits = substring(match, 3, 2)
    account = substr(match, lit(5))
    digits = _extract_numbers(account)
    letters = regexp_replace(match, "[^A-Z]", "")
    permuted = permute(
        digits, array_repeat(lit(10), size(digits)), concat(key, letters)
    )
    pseudonym = let(
        _replace_matches(account, r"\d", permuted),
        lambda new_account: concat(
            country, _iban_check_digits(country, new_account), new_account
        ),
    )
    return when(_iban_check_digits(country, account) == check_digits, pseudonym)


def _pseudonymize_ssn(match: Column, key: Column) -> Column:
    """Pseudonymize an SSN. Valid areas are 1-899 except 666, so 899 is permuted in 666's place."""
    groups = _extract_numbers(regexp_replace(match, "^899", "666"), r"\d+")
    permuted = _permute_within_bounds(groups, lit([1, 1, 1]), lit([898, 99, 9999]), key)
    formatted = let(
        permuted,
        lambda parts: format_string("%03d-%02d-%04d", parts[0], parts[1], parts[2]),
    )
    return when(
        ~match.rlike("^(000|666|9)|-00-|0000$"),
        regexp_replace(formatted, "^666", "899"),
    )


def _pseudonymize_north_american_phone(match: Column, key: Column) -> Column:
    """Pseudonymize a North American phone number, preserving any country code.

    The area code and exchange each start with 2-9 if and only if the original did.
    """

    def permute_national_number(national_number: Column) -> Column:
        def build_bounds(
            reserved_bound: int, assigned_bound: int, default_bound: int
        ) -> Column:
            def get_bound(digit: Column, i: Column) -> Column:
                leading_bound = when(digit < 2, reserved_bound).otherwise(
                    assigned_bound
                )
                return when(i.isin(0, 3), leading_bound).otherwise(default_bound)

            return transform(national_number, get_bound)

        return _permute_within_bounds(
            national_number, build_bounds(0, 2, 0), build_bounds(1, 9, 9), key
        )

    digits = _extract_numbers(match)
    country_code = F.slice(digits, 1, size(digits) - 10)
    national_number = F.slice(digits, -10, 10)
    return _replace_matches(
        match,
        r"\d",
        concat(country_code, let(national_number, permute_national_number)),
    )


def _pseudonymize_international_phone(match: Column, key: Column) -> Column:
    return _replace_matches(
        match, r"\d", _permute_all_but_first(_extract_numbers(match), key)
    )


def _pseudonymize_ip_address(match: Column, key: Column) -> Column:
    def build_octet_bounds(*bounds: int) -> Column:
        octets = split(match, r"\.")
        return transform(
            octets, lambda octet: element_at(lit(list(bounds)), F.length(octet))
        )

    lower_bounds = build_octet_bounds(0, 10, 100)
    upper_bounds = build_octet_bounds(9, 99, 255)
    permuted = _permute_within_bounds(
        _extract_numbers(match, r"\d+"), lower_bounds, upper_bounds, key
    )
    return concat_ws(".", permuted.cast("array<string>"))


def _pseudonymize_date(match: Column, key: Column) -> Column:
    """Pseudonymize a date, parsing and formatting via ISO strings to avoid time zone effects."""

    def permute_day(day_offset: Column) -> Column:
        high_radix, low_radix = _DAY_RADICES
        digits = array(floor(day_offset / low_radix), day_offset % low_radix)
        new_offset = let(
            permute(digits, lit([high_radix, low_radix]), key),
            lambda x: x[0] * low_radix + x[1],
        )
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            date_add(lit(_FIRST_DAY), new_offset),
        )

    iso_date = regexp_replace(match, r"(..)\.(..)\.(....)", "$3-$2-$1")
    iso_date = regexp_replace(iso_date, "(..)/(..)/(....)", "$3-$1-$2")
    new_date = let(datediff(iso_date.try_cast("date"), lit(_FIRST_DAY)), permute_day)
    output_format = when(match.contains("."), "$3.$2.$1").when(
        match.contains("/"), "$2/$3/$1"
    )
    return regexp_replace(
        new_date.cast("string"), "(....)-(..)-(..)", output_format.otherwise("$0")
    )


def _pseudonymize_email(match: Column, key: Column) -> Column:
    """Pseudonymize an email, mapping letters to letters of the same case and digits to digits."""
    char_pattern = r"[0-9A-Za-z](?=.*\.)"
    ascii_codes = transform(
        regexp_extract_all(match, lit(char_pattern), 0), lambda char: F.ascii(char)
    )

    def build_char_bounds(bounds: str) -> Column:
        """Look up bounds by class: digits, upper and lower case are in successive 32-code blocks."""
        class_bounds = lit(list(bounds.encode()))
        return transform(
            ascii_codes, lambda code: element_at(class_bounds, shiftright(code, 5))
        )

    format_mask = lower(regexp_replace(match, char_pattern, "x"))
    permuted = _permute_within_bounds(
        ascii_codes,
        build_char_bounds("0Aa"),
        build_char_bounds("9Zz"),
        concat(key, format_mask),
    )
    return _replace_matches(
        match, char_pattern, transform(permuted, lambda code: F.char(code))
    )


_EMAIL = _PiiType(
    "email",
    r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    _pseudonymize_email,
)
_IBAN = _PiiType(
    "iban",
    r"(?=[A-Z][A-Z]\d\d)(?<!\w)(?:{})(?!\w)".format(
        "|".join(
            rf"(?:{countries})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
            for length, countries in _IBAN_COUNTRIES.items()
        )
    ),
    _pseudonymize_iban,
)
_NUMERIC_PII_TYPES = (
    _PiiType(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    _PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _PiiType(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?\(\d{3}\) ?\d{3}[ .-]\d{4}"
        r"|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:1[.-])?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}",
        _pseudonymize_north_american_phone,
    ),
    _PiiType("phone", r"\+[2-9](?:[ -]?\d){7,14}", _pseudonymize_international_phone),
    _PiiType("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymize_ip_address),
    _PiiType(
        "date", r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _pseudonymize_date
    ),
)
