"""Format-preserving pseudonymization of PII using only built-in DataFrame functions.

A value that passes its format's validation is encoded as an array of integers, each with its own range:
digits, letters, the octets of an address, the day of a date. A keyed Feistel network permutes that array
within those ranges (FFX with position-wise addition: Bellare, Rogaway and Spies, 2010), and the result
is written back between the original separators, with recomputed check digits. A pseudonym is therefore
itself valid, distinct values get distinct pseudonyms, and equal values get the same pseudonym in every
document, regardless of punctuation. No shuffle or lookup table is required.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.corpus import let, repartition_if_small, with_struct_fields

FEISTEL_ROUNDS = 10
PERMUTATION_BLOCK_SIZE = 128

# The number of days from 1900 through 2099, factored into two ranges.
FIRST_DAY = date(1900, 1, 1)
DAY_RANGES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII.

    ``token`` is a regex that extracts the parts of a match that hold the value. ``read`` encodes those tokens
    as the integers to permute, and ``write`` builds new tokens from the permuted integers and the original tokens.
    """

    kind: str
    pattern: str
    token: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda tokens: F.lit(True)

    def tokens(self, value: Column) -> Column:
        return F.regexp_extract_all(value, F.lit(self.token), 0)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, adding their count ``n_replaced`` and their ``kinds`` in text order.

    See ``PII_FORMATS`` for the supported formats. Values that fail validation are left unchanged, and null text
    stays null. Anyone with access to ``key`` or the job's query plan can reverse the pseudonyms.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = hashlib.sha256(key.encode()).hexdigest()
    pii_pattern = f"(?<!{_ALPHANUMERIC})(?={_VALUE_START_PATTERN})(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})"

    def apply_replacements(replacements: Column) -> Column:
        kinds = F.coalesce(F.array_compact(replacements["kind"]), F.array())
        text = F.when(
            F.size(kinds) > 0,
            _interleave(F.split("text", pii_pattern), replacements["value"]),
        )
        return F.struct(
            text.otherwise(F.col("text")).alias("text"),
            F.size(kinds).cast("long").alias("n_replaced"),
            kinds.alias("kinds"),
        )

    matches = F.regexp_extract_all(
        _candidate_lines(F.col("text")), F.lit(pii_pattern), 0
    )
    return with_struct_fields(
        repartition_if_small(docs),
        let(
            F.transform(matches, lambda value: _pseudonymize_match(value, secret)),
            apply_replacements,
        ),
    )


def _candidate_lines(text: Column) -> Column:
    """Return the lines that may contain PII, or null if there are none.

    Every supported value fits on one line and contains a digit, an @ or the AWS key prefix.
    """

    def may_contain_pii(segment: Column) -> Column:
        return segment.rlike("[0123456789@]") | segment.contains(_AWS_KEY_PREFIX)

    return F.when(
        may_contain_pii(text),
        F.array_join(F.filter(F.split(text, "\n"), may_contain_pii), "\n"),
    )


def _pseudonymize_match(value: Column, secret: str) -> Column:
    """Return a match's ``kind`` and new ``value``, or a null kind and the original value if no format accepts it."""
    format_matches = [
        value.rlike(f"^(?:{fmt.pattern})$") & fmt.is_valid(fmt.tokens(value))
        for fmt in PII_FORMATS
    ]

    def apply_format(format_position: Column) -> Column:
        def select_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return reduce(
                lambda acc, i: acc.when(
                    format_position == i + 1, build_expr(PII_FORMATS[i])
                ),
                range(len(PII_FORMATS)),
                F,
            )

        kind = select_by_format(lambda fmt: F.lit(fmt.kind))
        token_pattern = select_by_format(lambda fmt: F.lit(fmt.token))

        def replace_tokens(tokens: Column) -> Column:
            numbers = _permute_in_blocks(
                select_by_format(lambda fmt: fmt.read(tokens)),
                F.concat(F.lit(secret), kind),
            )
            return let(
                numbers,
                lambda permuted: select_by_format(
                    lambda fmt: fmt.write(permuted, tokens)
                ),
            )

        new_value = _interleave(
            F.split(value, token_pattern),
            let(F.regexp_extract_all(value, token_pattern, 0), replace_tokens),
        )
        return F.struct(
            kind.alias("kind"),
            F.when(format_position > 0, new_value).otherwise(value).alias("value"),
        )

    return let(F.array_position(F.array(*format_matches), True), apply_format)


def _permute_in_blocks(numbers: Column, key: Column) -> Column:
    """Permute an array in blocks, because the Feistel network's cost is quadratic in the input length.

    The key for each block after the first also depends on the block's index and the previous block.
    """

    def permute_array(values: Column) -> Column:
        def get_block(index: Column) -> Column:
            return F.slice(
                values, index * PERMUTATION_BLOCK_SIZE + 1, PERMUTATION_BLOCK_SIZE
            )

        def permute_block(index: Column) -> Column:
            chained_key = F.sha2(
                F.concat_ws("|", key, index, get_block(index - 1).cast("string")), 256
            )
            return let(
                F.when(index == 0, key).otherwise(chained_key),
                lambda block_key: _feistel_permute(get_block(index), block_key),
            )

        last_index = ((F.size(values) - 1) / PERMUTATION_BLOCK_SIZE).cast("int")
        return F.flatten(F.transform(F.sequence(F.lit(0), last_index), permute_block))

    return let(numbers, permute_array)


def _feistel_permute(numbers: Column, key: Column) -> Column:
    """Apply the Feistel network, alternately shifting the odd and even positions by a keyed hash of the other half."""

    def apply_round(state: Column, round_number: Column) -> Column:
        fixed_offsets = F.filter(
            state, lambda _, position: (position + round_number) % 2 == 1
        )["offset"]

        def shift_number(
            number: Column, position: Column, round_input: Column
        ) -> Column:
            message = F.concat_ws("|", key, round_number, position, round_input)
            shift = F.conv(F.substring(F.sha2(message, 256), 1, 15), 16, 10).cast(
                "long"
            )
            shifted = number.withField(
                "offset", (number["offset"] + shift) % number["size"]
            )
            return F.when((position + round_number) % 2 == 0, shifted).otherwise(number)

        serialized = F.concat_ws(
            "|", fixed_offsets.cast("string"), state["size"].cast("string")
        )
        return let(
            serialized,
            lambda round_input: F.transform(
                state,
                lambda number, position: shift_number(number, position, round_input),
            ),
        )

    permuted = F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), numbers, apply_round
    )
    return F.transform(permuted, lambda number: number["low"] + number["offset"])


def _interleave(separators: Column, parts: Column) -> Column:
    return F.array_join(
        F.zip_with(
            separators, parts, lambda separator, part: F.concat_ws("", separator, part)
        ),
        "",
    )


def _value_with_range(value: Column, *ranges: tuple[int, int]) -> Column:
    """Encode ``value`` as an offset into the first range that contains it, so that permuting keeps it in that range.

    ``ranges`` are inclusive and must be in ascending order.
    """

    def encode_in_range(low: int, high: int) -> Column:
        fields = {
            "offset": value - low,
            "low": F.lit(low),
            "size": F.lit(high - low + 1),
        }
        return F.struct(
            *(field.cast("long").alias(name) for name, field in fields.items())
        )

    return reduce(
        lambda acc, bounds: acc.when(value <= bounds[1], encode_in_range(*bounds)),
        ranges,
        F,
    )


def _encode_characters(characters: Column) -> Column:
    """Encode characters with their ASCII ranges, so digits map to digits and letters to letters of the same case."""
    ranges = [(ord(low), ord(high)) for low, high in ("09", "AZ", "az")]
    return F.transform(
        characters, lambda character: _value_with_range(F.ascii(character), *ranges)
    )


def _decode_characters(codes: Column) -> Column:
    return F.transform(codes, lambda code: F.char(code))


def _skip_tokens(tokens: Column, count: int | Column) -> Column:
    return F.slice(tokens, count + 1, F.size(tokens))


def _character_format(
    kind: str,
    pattern: str,
    token_pattern: str,
    kept: Callable[[Column], Column] = lambda _: F.lit(0),
) -> PiiFormat:
    """Build a format with single-character tokens. ``kept`` returns the number of leading tokens to preserve."""
    return PiiFormat(
        kind,
        pattern,
        token_pattern,
        read=lambda tokens: _encode_characters(_skip_tokens(tokens, kept(tokens))),
        write=lambda codes, tokens: F.concat(
            F.slice(tokens, 1, kept(tokens)), _decode_characters(codes)
        ),
    )


def _card_format() -> PiiFormat:
    """Build the payment card format, preserving the first digit (the network) and recomputing the Luhn check digit."""

    def compute_check_digit(digits: Column) -> Column:
        weighted_digits = F.transform(
            F.reverse(digits),
            lambda digit, position: digit.cast("int") * (2 - position % 2),
        )
        total = F.aggregate(
            weighted_digits,
            F.lit(0),
            lambda acc, term: acc + term - F.when(term > 9, 9).otherwise(0),
        )
        return F.pmod(-total, 10).cast("string")

    def write(codes: Column, digits: Column) -> Column:
        payload = F.concat(F.slice(digits, 1, 1), _decode_characters(codes))
        return F.concat(payload, F.array(compute_check_digit(payload)))

    return PiiFormat(
        "card",
        r"(?<!\d\.)(?:\d{16}|[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5}))(?![0-9A-Za-z])",
        r"\d",
        read=lambda digits: _encode_characters(F.slice(digits, 2, F.size(digits) - 2)),
        write=write,
        is_valid=lambda digits: compute_check_digit(
            F.slice(digits, 1, F.size(digits) - 1)
        )
        == F.element_at(digits, -1),
    )


def _iban_format() -> PiiFormat:
    """Build the IBAN format, preserving the country code and recomputing the two mod-97 check digits."""

    def compute_check_digits(tokens: Column, account: Column) -> Column:
        symbols = F.concat(
            account, F.slice(tokens, 1, 2), F.array(F.lit("0"), F.lit("0"))
        )
        values = F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int"))
        remainder = F.aggregate(
            values,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return F.split(F.format_string("%02d", 98 - remainder), "")

    return PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)(?![0-9A-Za-z])",
        "[0-9A-Z]",
        read=lambda tokens: _encode_characters(_skip_tokens(tokens, 4)),
        write=lambda codes, tokens: F.concat(
            F.slice(tokens, 1, 2),
            compute_check_digits(tokens, _decode_characters(codes)),
            _decode_characters(codes),
        ),
        is_valid=lambda tokens: compute_check_digits(tokens, _skip_tokens(tokens, 4))
        == F.slice(tokens, 3, 2),
    )


def _numeric_groups_format(
    kind: str, pattern: str, *ranges_by_group: list[tuple[int, int]]
) -> PiiFormat:
    """Build a format made of integer groups, preserving each group's range and width."""
    return PiiFormat(
        kind,
        pattern,
        r"\d+",
        read=lambda tokens: F.array(
            *(
                _value_with_range(tokens[i].cast("int"), *ranges)
                for i, ranges in enumerate(ranges_by_group)
            )
        ),
        write=lambda numbers, tokens: F.zip_with(
            numbers,
            tokens,
            lambda n, token: F.lpad(n.cast("string"), F.length(token), "0"),
        ),
    )


def _date_format(pattern: str, datetime_format: str) -> PiiFormat:
    num_periods, days_per_period = DAY_RANGES

    def parse_day_offset(tokens: Column) -> Column:
        return F.datediff(F.try_to_date(tokens[0], datetime_format), F.lit(FIRST_DAY))

    def read(tokens: Column) -> Column:
        period = _value_with_range(
            F.floor(parse_day_offset(tokens) / days_per_period), (0, num_periods - 1)
        )
        return F.array(
            period,
            _value_with_range(
                parse_day_offset(tokens) % days_per_period, (0, days_per_period - 1)
            ),
        )

    def write(numbers: Column, _: Column) -> Column:
        day_offset = (numbers[0] * days_per_period + numbers[1]).cast("int")
        return F.array(
            F.date_format(F.date_add(F.lit(FIRST_DAY), day_offset), datetime_format)
        )

    return PiiFormat(
        "date",
        pattern,
        ".+",
        read,
        write,
        lambda tokens: parse_day_offset(tokens).between(
            0, num_periods * days_per_period - 1
        ),
    )


def _named_secret_format(other_formats: tuple[PiiFormat, ...]) -> PiiFormat:
    """Build the format for a value assigned to one of ``_SECRET_NAMES``.

    The value must have at least eight alphanumeric characters, including a digit. It ends at its closing quote
    on the same line, or otherwise at whitespace or the next secret name. A match of ``other_formats`` that starts
    inside the value is consumed in full, since its remainder would no longer be recognized.
    """
    name_pattern = rf"(?i:{'|'.join(_SECRET_NAMES)}) ?[=:] ?"
    other_pii_pattern = (
        rf"(?<!{_ALPHANUMERIC})(?:{'|'.join(fmt.pattern for fmt in other_formats)})"
    )

    def build_secret_lookahead(char_pattern: str) -> str:
        return rf"(?=(?:(?!\d){char_pattern})*+\d)(?=(?:(?:(?!{_ALPHANUMERIC}){char_pattern})*+(?={char_pattern}){_ALPHANUMERIC}){{8}})"

    def build_quoted_pattern(quote: str) -> str:
        char_pattern = rf"(?:\\[\\{quote}]|[^{quote}\r\n])"
        return f"{quote}{build_secret_lookahead(char_pattern)}{char_pattern}++{quote}"

    def get_name_length(tokens: Column) -> Column:
        prefix = F.lower(
            F.array_join(F.slice(tokens, 1, max(map(len, _SECRET_NAMES))), "")
        )
        return F.length(
            F.regexp_extract(prefix, "|".join(_SECRET_NAMES).replace("_", ""), 0)
        )

    unquoted_char = rf"(?:(?!(?<!{_ALPHANUMERIC}){name_pattern})(?:[^\s\"']|[\"'](?={_ALPHANUMERIC})))"
    value_patterns = [
        *map(build_quoted_pattern, "\"'"),
        f"[\"']?{build_secret_lookahead(unquoted_char)}(?:{other_pii_pattern}|{unquoted_char})++",
    ]
    return _character_format(
        "secret",
        f"{name_pattern}(?:{'|'.join(value_patterns)})",
        _ALPHANUMERIC,
        kept=get_name_length,
    )


_SECRET_NAMES = ("password", "token", "secret", "api_key")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_ALPHANUMERIC = "[0-9A-Za-z]"
_AWS_KEY_PREFIX = "AKIA"
# Matches the start of a value in any format below, so ordinary words fail one check instead of one per format.
_VALUE_START_PATTERN = rf"[A-Za-z]*+(?: ?[0-9=:]|[_.%+@(-]\S)|{_AWS_KEY_PREFIX}"

# The first format that accepts a match takes precedence, so 03/04/2020 is in March and 13/04/2020 in April.
# Values of any new format must match ``_VALUE_START_PATTERN`` and pass the ``_candidate_lines`` filter.
_STRUCTURED_FORMATS = (
    _character_format(
        "email",
        r"[\w.%+-]{1,64}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        rf"{_ALPHANUMERIC}(?=.*\.)",
    ),
    _card_format(),
    _iban_format(),
    _numeric_groups_format(
        "social_security",
        r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}(?!-?\d)",
        [(1, 665), (667, 899)],
        [(1, 99)],
        [(1, 9999)],
    ),
    _numeric_groups_format(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
        *[[(0, 9), (10, 99), (100, 255)]] * 4,
    ),
    _character_format(
        "phone",
        r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])|\+1 ?\d{3} ?\d{3}[ -]?)\d{4}(?!\d)",
        r"\d",
        kept=lambda digits: F.size(digits) - 10,
    ),
    _character_format(
        "phone",
        r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}(?!\d)",
        r"\d",
        kept=lambda _: F.lit(2),
    ),
    _date_format(r"\d{4}-\d\d-\d\d(?!\d)", "yyyy-MM-dd"),
    _date_format(r"\d\d\.\d\d\.\d{4}(?!\d)", "dd.MM.yyyy"),
    _date_format(r"\d\d/\d\d/\d{4}(?!\d)", "MM/dd/yyyy"),
    _date_format(r"\d\d/\d\d/\d{4}(?!\d)", "dd/MM/yyyy"),
    _date_format(r"\d\d?/\d\d?/\d{4}(?!\d)", "M/d/yyyy"),
    _date_format(rf"{_MONTH} \d\d?, \d{{4}}(?!\d)", "MMMM d, yyyy"),
    _date_format(rf"\d\d? {_MONTH} \d{{4}}(?!\d)", "d MMMM yyyy"),
    _character_format(
        "secret",
        rf"{_AWS_KEY_PREFIX}[0-9A-Z]{{16}}(?!{_ALPHANUMERIC})",
        _ALPHANUMERIC,
        kept=lambda _: F.lit(4),
    ),
)
PII_FORMATS = (*_STRUCTURED_FORMATS, _named_secret_format(_STRUCTURED_FORMATS))
