"""Replace PII with keyed, format-preserving pseudonyms using only built-in Spark functions.

For a given key the mapping is deterministic and one-to-one, so documents that mention the same person stay linked.
No lookup table or shuffle is needed.

| kind | matches | preserves |
| --- | --- | --- |
| email | addresses | case, letter and digit positions, all other characters, top-level domain |
| password | the value in password=..., token = "..." and similar | label, punctuation, hex alphabet |
| access_key | cloud key ids and repository tokens, by prefix | prefix, length, alphabet |
| secret | 32 to 128 hexadecimal digits | length, letter and digit positions |
| iban | account numbers with valid check digits | country, format, checksum validity |
| date | valid dates from 1900 to 2099, as 2024-03-31, 31.03.2024 or 03/31/2024 | format, validity |
| ip | IPv4 addresses | validity |
| ssn | issuable social security numbers, as 123-45-6789 | format, validity |
| phone | international and North American numbers | format, country code if delimited |
| card | 16 digits, or 13 to 19 that pass the Luhn check | format, Luhn checksum (and therefore validity) |

Hashes of the key appear in query plans and are enough to reverse the pseudonyms. Treat event logs as secrets too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    flatten,
    floor,
    format_string,
    left,
    length,
    lit,
    pmod,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillstone.functions.text import quote_name
from tillstone.llm.expressions import let, unique_column_name
from tillstone.llm.feistel import FeistelCipher

# A match must not be part of a longer word or number, but a date may be followed by the ISO 8601 time separator T.
_START = r"(?<![A-Za-z\d])"
_END = r"(?:(?![A-Za-z\d])|(?=T\d\d:))"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR = r"(?:19|20)\d\d"
_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}

# Credentials are detected by an assignment to a known name or by an issuer prefix. After a colon or an equals sign
# with spaces, only quoted values match, to avoid false positives in source code and prose.
_CREDENTIAL_ASSIGNMENT = r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)(?:["']? ?[=:] ?["']|=)"""
_CLOUD_PREFIX = "A[KS]IA"
_REPOSITORY_PREFIX = "gh[oprsu]_"
_ACCESS_KEY = rf"{_CLOUD_PREFIX}[A-Z\d]{{16}}|{_REPOSITORY_PREFIX}[A-Za-z\d]{{36}}"
_HEX_SECRET = "[0-9a-fA-F]{32,128}+"

# Each character is permuted within its own alphabet, so hex and base32 credentials keep their encoding.
_CREDENTIAL_ALPHABETS = (
    "234567",
    "0189",
    "abcdef",
    ascii_lowercase[6:],
    "ABCDEF",
    ascii_uppercase[6:],
)

# The 73,049 days from 1900 to 2099 are encoded as two mixed-radix digits.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADIXES = (17, 4297)


def pseudonymize(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    kinds_column: str | None = "pii_kinds",
) -> DataFrame:
    """Replace PII in `text_column` with pseudonyms, and list the kind of each replaced value in `kinds_column` if set.

    All rows and other columns are preserved; an existing `kinds_column` is overwritten. A null text stays null and
    gets an empty list of kinds. Matches that fail validation are left unchanged.
    """
    return _replace_pii(docs, FeistelCipher(key), text_column, kinds_column)


def restore(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Reverse `pseudonymize` using the same key."""
    return _replace_pii(docs, FeistelCipher(key, inverse=True), text_column, None)


def _permute_characters(
    cipher: FeistelCipher,
    value: Column,
    domain: str,
    alphabets: Sequence[str] = (digits,),
) -> Column:
    """Permute each character within its own alphabet, leaving characters outside `alphabets` unchanged."""
    charset = "".join(alphabets)
    alphabet_offsets = lit(
        [charset.index(alphabet) for alphabet in alphabets for _ in alphabet]
    )
    radixes = lit([len(alphabet) for alphabet in alphabets for _ in alphabet])

    def permute_codes(codes: Column) -> Column:
        indices = transform(codes, lambda code: code - alphabet_offsets[code])
        indices = cipher.permute(
            indices, transform(codes, lambda code: radixes[code]), domain
        )
        return zip_with(
            codes,
            indices,
            lambda code, idx: substring(
                lit(charset), alphabet_offsets[code] + idx + 1, 1
            ),
        )

    matches = regexp_extract_all(value, lit(f"[{charset}]"), 0)
    codes = transform(matches, lambda character: position(character, lit(charset)) - 1)
    return _interleave(split(value, f"[{charset}]"), let(codes, permute_codes))


def _interleave(gaps: Column, values: Column) -> Column:
    return array_join(
        zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value)), ""
    )


def _pseudonymize_email(cipher: FeistelCipher, value: Column) -> Column:
    without_tld = regexp_replace(value, r"\.[A-Za-z]+$", "")
    permuted = _permute_characters(
        cipher, without_tld, "email", (digits, ascii_lowercase, ascii_uppercase)
    )
    return concat_ws(".", permuted, substring_index(value, ".", -1))


def _pseudonymize_credential(cipher: FeistelCipher, value: Column) -> Column:
    prefix_pattern = (
        f"^(?:{_CREDENTIAL_ASSIGNMENT}|{_CLOUD_PREFIX}|{_REPOSITORY_PREFIX})"
    )
    permuted = _permute_characters(
        cipher,
        regexp_replace(value, prefix_pattern, ""),
        "credential",
        _CREDENTIAL_ALPHABETS,
    )
    return concat(regexp_extract(value, prefix_pattern, 0), permuted)


def _pseudonymize_secret(cipher: FeistelCipher, value: Column) -> Column:
    return _permute_characters(cipher, value, "secret", (digits, "abcdef", "ABCDEF"))


def _pseudonymize_iban(cipher: FeistelCipher, value: Column) -> Column:
    country = substring(value, 1, 2)
    account = substr(value, lit(5))

    def build_iban(account: Column) -> Column:
        def mod97_step(remainder: Column, character: Column) -> Column:
            return (
                concat(remainder.cast("string"), conv(character, 36, 10)).cast("int")
                % 97
            )

        characters = regexp_extract_all(
            concat(account, country, lit("00")), lit(r"\w"), 0
        )
        return format_string(
            "%s%02d%s", country, 98 - aggregate(characters, lit(0), mod97_step), account
        )

    permuted = _permute_characters(cipher, account, "iban", (digits, ascii_uppercase))
    return when(build_iban(account) == value, let(permuted, build_iban))


def _pseudonymize_date(cipher: FeistelCipher, value: Column) -> Column:
    def dispatch_on_format(convert: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(value.contains(separator), convert(fmt))
                for separator, fmt in _DATE_FORMATS.items()
            )
        )

    def permute_day(day_offset: Column) -> Column:
        _, low_radix = _DAY_RADIXES
        permuted = cipher.permute(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit(list(_DAY_RADIXES)),
            "date",
        )
        return when(
            day_offset.isNotNull(),
            date_add(
                lit(_FIRST_DAY),
                let(permuted, lambda parts: parts[0] * low_radix + parts[1]),
            ),
        )

    day_offset = datediff(
        dispatch_on_format(lambda fmt: _parse_date(value, fmt)), lit(_FIRST_DAY)
    )
    return let(
        let(day_offset, permute_day),
        lambda new_date: dispatch_on_format(lambda fmt: date_format(new_date, fmt)),
    )


def _parse_date(value: Column, fmt: str) -> Column:
    """Parse a date, returning null if it is invalid. Unlike `to_date`, this does not depend on session settings."""
    parts = (
        substring(value, fmt.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    )
    return concat_ws("-", *parts).try_cast("date")


def _pseudonymize_ip(cipher: FeistelCipher, value: Column) -> Column:
    octets = cipher.permute(split(value, r"\."), lit([256] * 4), "ip")
    return array_join(octets.cast("array<string>"), ".")


def _pseudonymize_ssn(cipher: FeistelCipher, value: Column) -> Column:
    """Permute an SSN within the issuable ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""

    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + when(permuted[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    indices = array(area - when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    return let(cipher.permute(indices, lit([898, 99, 9999]), "ssn"), format_ssn)


def _pseudonymize_phone(cipher: FeistelCipher, value: Column) -> Column:
    country_code_pattern = r"^\+\d{1,3}(?!\d)"
    national_number = _permute_characters(
        cipher, regexp_replace(value, country_code_pattern, ""), "phone"
    )
    return concat(regexp_extract(value, country_code_pattern, 0), national_number)


def _pseudonymize_card(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a card number, preserving its Luhn checksum.

    A 16-digit number that fails the check may be a mistyped card, so it is also replaced and remains invalid.
    """

    def luhn_sum(number: Column) -> Column:
        reversed_digits = reverse(regexp_extract_all(number, lit(r"\d"), 0)).cast(
            "array<int>"
        )
        terms = transform(reversed_digits, lambda digit, idx: digit * (idx % 2 + 1))
        return aggregate(
            terms,
            lit(0),
            lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
        )

    def append_check_digit(payload: Column) -> Column:
        return concat_ws(
            "",
            payload,
            pmod(luhn_sum(value) - luhn_sum(concat(payload, lit("0"))), lit(10)),
        )

    is_card = (luhn_sum(value) % 10 == 0) | (regexp_count(value, lit(r"\d")) == 16)
    payload = _permute_characters(cipher, left(value, length(value) - 1), "card")
    return when(is_card, let(payload, append_check_digit))


class _PiiRule(NamedTuple):
    """A regex and a function that returns the pseudonym for a match, or null if the match fails validation."""

    pattern: str
    pseudonym: Callable[[FeistelCipher, Column], Column]


# When two patterns match at the same position, the first takes precedence. Quantifiers are bounded, so scans run in
# linear time. `password` excludes access keys and hex secrets so they get the same pseudonym with or without a label.
_PII_RULES = {
    "email": _PiiRule(
        r"[\p{L}\d_.%+-]{1,128}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "password": _PiiRule(
        rf"""{_CREDENTIAL_ASSIGNMENT}(?!(?:{_ACCESS_KEY}|{_HEX_SECRET}){_END})[!#-&(-~]{{6,256}}+""",
        _pseudonymize_credential,
    ),
    "access_key": _PiiRule(_ACCESS_KEY, _pseudonymize_credential),
    "secret": _PiiRule(_HEX_SECRET, _pseudonymize_secret),
    "iban": _PiiRule(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "date": _PiiRule(
        rf"{_YEAR}-\d\d-\d\d|\d\d\.\d\d\.{_YEAR}|\d\d/\d\d/{_YEAR}", _pseudonymize_date
    ),
    "ip": _PiiRule(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _pseudonymize_ip),
    "ssn": _PiiRule(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn),
    "phone": _PiiRule(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,12}",
        _pseudonymize_phone,
    ),
    "card": _PiiRule(
        r"(?<!\d\.)\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
}

_PII_PATTERN = (
    f"{_START}(?:{'|'.join(rule.pattern for rule in _PII_RULES.values())}){_END}"
)

# Every PII match contains one of these and never spans lines, so most lines can skip the full regex.
_PII_PREFILTER_PATTERN = rf"[\d@=:_]|{_CLOUD_PREFIX}"


def _replace_pii(
    docs: DataFrame, cipher: FeistelCipher, text_column: str, kinds_column: str | None
) -> DataFrame:
    def build_replacement(value: Column) -> Column:
        cases = (
            when(
                value.rlike(f"^(?:{pattern})$"),
                _result_struct(pseudonym_fn(cipher, value), array(lit(kind))),
            )
            for kind, (pattern, pseudonym_fn) in _PII_RULES.items()
        )
        return coalesce(*cases)

    def rewrite_line(line: Column) -> Column:
        def replace_matches(matches: Column) -> Column:
            def apply_replacements(replacements: Column) -> Column:
                output_values = zip_with(
                    replacements["text"], matches, lambda new, old: coalesce(new, old)
                )
                kinds = flatten(
                    F.filter(
                        replacements,
                        lambda replacement: replacement["text"].isNotNull(),
                    )["kinds"]
                )
                return _result_struct(
                    _interleave(split(line, _PII_PATTERN), output_values), kinds
                )

            return let(transform(matches, build_replacement), apply_replacements)

        matches = regexp_extract_all(line, lit(_PII_PATTERN), 0)
        return when(
            line.rlike(_PII_PREFILTER_PATTERN), let(matches, replace_matches)
        ).otherwise(_result_struct(line, array()))

    line_results = transform(split(col(quote_name(text_column)), "\n"), rewrite_line)
    result = let(
        line_results,
        lambda lines: _result_struct(
            array_join(lines["text"], "\n"), flatten(lines["kinds"])
        ),
    )
    temp_column = unique_column_name(docs)
    extra_columns = (
        {kinds_column: coalesce(col(temp_column)["kinds"], array())}
        if kinds_column
        else {}
    )
    return (
        docs.withColumn(temp_column, result)
        .withColumns({text_column: col(temp_column)["text"], **extra_columns})
        .drop(temp_column)
    )


def _result_struct(text: Column, kinds: Column) -> Column:
    return struct(text.alias("text"), kinds.alias("kinds"))
