"""Keyed, format-preserving pseudonymisation of PII, using only SQL expressions and no shuffle.

Each valid value is encoded as a mixed-radix number, permuted by a Feistel network and formatted with its original
separators. Pseudonyms therefore preserve length and validity. Equal values get the same pseudonym across documents,
and distinct values never collide.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketflow.llm.corpus import let, with_struct_fields
from marketflow.llm.feistel import permute


class PiiFormat(NamedTuple):
    """Rules for detecting, validating and rewriting one kind of PII.

    The regex `pattern` matches a `value`, and the regex `part` extracts its `parts`; text between parts is preserved.
    The remaining fields are SQL expressions over `value` and `parts`. `new_parts` can also reference `mixed`, the
    permuted `symbols`.
    """

    kind: str
    pattern: str
    part: str
    valid: str
    symbols: str
    radices: str
    new_parts: str


def _interleave(separators: str, values: str) -> str:
    return f"array_join(zip_with({separators}, {values}, (gap, filling) -> concat(gap, coalesce(filling, ''))), '')"


def _build_digit_format(
    kind: str,
    pattern: str,
    valid: str,
    prefix_len: str,
    suffix_len: int,
    new_parts: str,
) -> PiiFormat:
    """Build a format that permutes all digits except the first `prefix_len` and the last `suffix_len`.

    `new_parts` can reference `digits`: the prefix followed by the permuted digits.
    """
    count = f"size(parts) - {prefix_len} - {suffix_len}"
    digits = f"concat(slice(parts, 1, {prefix_len}), CAST(mixed AS ARRAY<STRING>))"
    symbols = f"slice(parts, {prefix_len} + 1, {count})"
    radices = f"array_repeat(10, {count})"
    return PiiFormat(
        kind, pattern, r"\d", valid, symbols, radices, let("digits", digits, new_parts)
    )


def _build_card_format() -> PiiFormat:
    """Build the format for Luhn-valid card numbers. Preserves the first digit and recomputes the check digit."""

    def luhn_sum(digits: str) -> str:
        terms = f"transform(reverse({digits}), (digit, i) -> INT(digit) * (1 + i % 2))"
        return f"aggregate({terms}, 0, (total, term) -> total + IF(term > 9, term - 9, term))"

    pattern = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    payload_sum = luhn_sum("array_append(digits, '0')")
    new_parts = f"array_append(digits, STRING(pmod(-{payload_sum}, 10)))"
    return _build_digit_format(
        "card", pattern, f"{luhn_sum('parts')} % 10 = 0", "1", 1, new_parts
    )


def _build_iban_format() -> PiiFormat:
    """Build the format for IBANs that pass the mod-97 check. Preserves letters and recomputes the check digits."""

    def mod97(account: str) -> str:
        rearranged = let(
            "account", account, "concat(substr(account, 5), left(account, 4))"
        )
        numbers = rf"transform(regexp_extract_all({rearranged}, r'\S', 0), one -> INT(conv(one, 36, 10)))"
        return f"aggregate({numbers}, 0, (rest, number) -> (rest * IF(number > 9, 100, 10) + number) % 97)"

    pattern = r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
    zero_check_iban = _interleave(
        r"split(value, r'\d')",
        "concat(array('0', '0'), slice(digits, 3, size(digits)))",
    )
    check_digits = f"split(lpad(STRING(98 - {mod97(zero_check_iban)}), 2, '0'), '')"
    valid = f"size(parts) >= 6 AND {mod97('value')} = 1 AND substr(value, 3, 2) BETWEEN '02' AND '98'"
    return _build_digit_format(
        "iban",
        pattern,
        valid,
        "2",
        0,
        f"concat({check_digits}, slice(digits, 3, size(digits)))",
    )


def _build_phone_format() -> PiiFormat:
    """Build the format for 8-15 digit North American and international numbers. Preserves possible country codes."""
    north_american = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    international = (
        r"\+[1-9]\d{7,14}|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
    )
    prefix_len = (
        "CASE WHEN value LIKE '+1%' THEN 1 WHEN value LIKE '+%' THEN 3 ELSE 0 END"
    )
    return _build_digit_format(
        "phone",
        f"{north_american}|{international}",
        "size(parts) BETWEEN 8 AND 15",
        prefix_len,
        0,
        "digits",
    )


def _build_ssn_format() -> PiiFormat:
    """Build the format for US social security numbers: area 001-899 except 666, with non-zero group and serial."""
    area, group, serial = (f"INT(parts[{i}])" for i in range(3))
    new_area = "mixed[0] + IF(mixed[0] < 665, 1, 2)"
    return PiiFormat(
        kind="ssn",
        pattern=r"\d{3}-\d{2}-\d{4}",
        part=r"\d+",
        valid=f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        symbols=f"array({area} - IF({area} < 666, 1, 2), {group} - 1, {serial} - 1)",
        radices="array(898, 99, 9999)",
        new_parts=f"split(format_string('%03d-%02d-%04d', {new_area}, mixed[1] + 1, mixed[2] + 1), '-')",
    )


def _build_ipv4_format() -> PiiFormat:
    """Build the format for IPv4 addresses. Each octet keeps its digit count: 0-9, 10-99 or 100-255."""
    octet_min = "array(0, 10, 100)[length(octet) - 1]"
    return PiiFormat(
        kind="ip",
        pattern=r"\d{1,3}(?:\.\d{1,3}){3}",
        part=r"\d+",
        valid=f"forall(parts, octet -> INT(octet) BETWEEN {octet_min} AND 255)",
        symbols=f"transform(parts, octet -> INT(octet) - {octet_min})",
        radices="transform(parts, octet -> array(10, 90, 156)[length(octet) - 1])",
        new_parts=f"zip_with(parts, mixed, (octet, symbol) -> STRING({octet_min} + symbol))",
    )


def _build_date_format(pattern: str, *fields: str) -> PiiFormat:
    """Build a format for dates in 1900-2099 (17 x 4,297 days). A date gets the same pseudonym in every notation."""
    ymd_parts = ", ".join(
        f"parts[{fields.index(field)}]" for field in ("year", "month", "day")
    )
    day_offset = (
        f"datediff(try_cast(concat_ws('-', {ymd_parts}) AS DATE), DATE '1900-01-01')"
    )
    formatted_parts = ", ".join(
        f"format_string('%02d', {field}(new_day))" for field in fields
    )
    return PiiFormat(
        kind="date",
        pattern=pattern,
        part=r"\d+",
        valid=f"{day_offset} BETWEEN 0 AND 17 * 4297 - 1",
        symbols=f"array({day_offset} DIV 4297, {day_offset} % 4297)",
        radices="array(17, 4297)",
        new_parts=let(
            "new_day",
            "date_add(DATE '1900-01-01', mixed[0] * 4297 + mixed[1])",
            f"array({formatted_parts})",
        ),
    )


def _build_email_format() -> PiiFormat:
    """Build the email format. Permutes digits and Latin letters within their alphabets and preserves the TLD."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    accented = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
    alphabets = ("0123456789", letters, letters.upper(), accented, accented.upper())
    alphabet = f"filter(array{alphabets}, alphabet -> contains(alphabet, letter))[0]"
    return PiiFormat(
        kind="email",
        pattern=r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        part=rf"[{''.join(alphabets)}](?=.*\.)",
        valid="size(parts) >= 2",
        symbols=f"transform(parts, letter -> instr({alphabet}, letter) - 1)",
        radices=f"transform(parts, letter -> length({alphabet}))",
        new_parts=f"zip_with(parts, mixed, (letter, symbol) -> substr({alphabet}, symbol + 1, 1))",
    )


PII_FORMATS = (
    _build_email_format(),
    _build_iban_format(),
    _build_card_format(),
    _build_ipv4_format(),
    _build_phone_format(),
    _build_ssn_format(),
    _build_date_format(r"\d{4}[-/]\d{2}[-/]\d{2}", "year", "month", "day"),
    _build_date_format(r"\d{2}/\d{2}/\d{4}", "month", "day", "year"),
    _build_date_format(r"\d{2}\.\d{2}\.\d{4}", "day", "month", "year"),
)


def pseudonymise(
    docs: DataFrame,
    secret: str,
    formats: tuple[PiiFormat, ...] = PII_FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymise valid PII values in `text`, and add `replaced`, the kind of each value in order of appearance.

    Invalid matches, such as a card number with a wrong check digit or 30 February, are left unchanged, as are null
    and empty texts. Text length is always preserved. With `inverse`, the same secret restores the original values. As
    in any random permutation, about one value per format maps to itself.

    Keys derived from the secret appear in the query plan, so protect Spark's event logs like the secret itself.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    # A match must not be part of a longer word or dotted number, but may be followed by a time of day.
    pii_regex = rf"r'(?<![A-Za-z\d])(?<!\d\.)(?:{'|'.join(f.pattern for f in formats)})(?!(?!T\d\d:)[A-Za-z\d]|\.\d)'"
    matches = (
        f"IF(text RLIKE '[0-9@]', regexp_extract_all(text, {pii_regex}, 0), array())"
    )
    cases = " ".join(
        f"WHEN value RLIKE r'^(?:{f.pattern})$' THEN {_pseudonymise_value(f, secret, inverse)}"
        for f in formats
    )
    unchanged = "named_struct('kind', STRING(NULL), 'written', value)"
    replacements = (
        f"transform({matches}, value -> coalesce(CASE {cases} END, {unchanged}))"
    )
    new_text = f"IF(size(found) = 0, text, {_interleave(f'split(text, {pii_regex})', 'found.written')})"
    result = f"named_struct('text', {new_text}, 'replaced', filter(found.kind, kind -> kind IS NOT NULL))"
    return with_struct_fields(docs, expr(let("found", replacements, result)))


def _pseudonymise_value(fmt: PiiFormat, secret: str, inverse: bool) -> str:
    """Build SQL that returns the kind and pseudonym of a `value` matching the format, or null if it is invalid."""
    new_parts = let(
        "mixed",
        permute(fmt.symbols, fmt.radices, secret, fmt.kind, inverse),
        fmt.new_parts,
    )
    pseudonym = _interleave(f"split(value, r'{fmt.part}')", new_parts)
    result = f"IF({fmt.valid}, named_struct('kind', '{fmt.kind}', 'written', {pseudonym}), NULL)"
    return let("parts", f"regexp_extract_all(value, r'{fmt.part}', 0)", result)
