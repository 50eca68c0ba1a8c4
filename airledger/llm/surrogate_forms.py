"""Column expressions that generate a surrogate with the same kind, format, script and gender as the original value.

All randomness is derived from SHA-256 of a secret key and the original value, so results are deterministic per key.
Retries produce different and eventually longer values, so an unused value is found even when a format is exhausted.
"""

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.llm.entities import GIVEN_NAMES, extract_country_code, is_numeric_kind

# Per script: consonants, vowels, and masculine and feminine surname suffixes. Other scripts fall back to Latin.
_SCRIPTS = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу", "нов", "нова"),
    "Greek": ("βγδζκλμνπρστ", "αεηιο", "κος", "κου"),
    "Latin": ("bdfghklmnprstvz", "aeiou", "n", "n"),
}
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of the given names within each script and gender. No name maps to itself."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        mapping |= zip(shuffled, shuffled[1:] + shuffled[:1])
    return mapping


def generate_candidate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """Generate an entity's candidate surrogate for the given attempt."""
    name_mapping = build_given_name_mapping(key)
    secret = F.lit(hashlib.sha256(f"{attempt}:{key}".encode()).hexdigest())
    seed = F.concat_ws(":", secret, kind, entity)
    padding_length = max(0, attempt + 2 - _MAX_FORMAT_PRESERVING_ATTEMPTS) // 2
    padding = F.lit("0" * padding_length)
    return (
        F.when(kind == "email", _generate_email(entity, padding, seed, key))
        .when(kind == "ip", _generate_ip_address(entity, seed, attempt))
        .when(kind == "card", _generate_card_number(entity, padding, seed))
        .when(
            kind == "given_name",
            F.str_to_map(F.lit(",".join(map(":".join, name_mapping.items()))))[entity],
        )
        .when(
            kind == "surname",
            _generate_surname(entity, seed, syllables=3 + attempt // 2),
        )
        .otherwise(_generate_number(entity, padding, seed))
    )


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate like its mention: letter case for emails, separators and country code for numbers."""
    digits = F.concat(extract_country_code(mention), surrogate)
    separators = F.split(mention, r"\d")
    formatted = F.zip_with(
        separators,
        F.split(digits, ""),
        lambda separator, digit: F.concat_ws("", separator, digit),
    )

    def match_case(letter: Column, index: Column) -> Column:
        return F.when(
            F.substr(mention, index + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(letter)
        ).otherwise(letter)

    return (
        F.when(is_numeric_kind(kind), F.array_join(formatted, ""))
        .when(
            kind == "email",
            F.array_join(F.transform(F.split(surrogate, ""), match_case), ""),
        )
        .otherwise(surrogate)
    )


def _seeded_randint(seed: Column, salt: Column, upper_bound: Column | int) -> Column:
    """Return a deterministic pseudorandom integer in ``[0, upper_bound)``."""
    return (
        F.conv(F.sha2(F.concat_ws(":", seed, salt), 256).substr(1, 12), 16, 10).cast(
            "long"
        )
        % upper_bound
    )


def _pick_character(alphabet: Column, seed: Column, salt: Column) -> Column:
    return F.substr(
        alphabet,
        _seeded_randint(seed, salt, F.length(alphabet)).cast("int") + 1,
        F.lit(1),
    )


def _scramble_characters(value: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with one of the same class and script, preserving punctuation."""

    def get_alphabet(character: Column) -> Column:
        expr = F.when(character.rlike("[0-9]"), "0123456789")
        for script, (consonants, vowels, *_) in _SCRIPTS.items():
            pattern = r"\p{L}" if script == "Latin" else rf"\p{{Is{script}}}"
            expr = expr.when(F.lit(vowels).contains(character), vowels).when(
                character.rlike(pattern), consonants
            )
        return expr.otherwise(character)

    alphabets = F.transform(F.split(value, ""), get_alphabet)
    return F.array_join(
        F.transform(
            alphabets, lambda alphabet, index: _pick_character(alphabet, seed, index)
        ),
        "",
    )


def _generate_email(address: Column, padding: Column, seed: Column, key: str) -> Column:
    """Generate an email address with the same top-level domain. Each host always maps to the same surrogate host."""
    local_part, host, tld = (
        F.regexp_extract(address, r"(.*)(@.*)(\..*)", group) for group in (1, 2, 3)
    )
    host_seed = F.concat(
        F.lit(hashlib.sha256(f"host:{key}".encode()).hexdigest()), host
    )
    return F.concat(
        _scramble_characters(F.concat(local_part, padding), seed),
        _scramble_characters(host, host_seed),
        tld,
    )


def _generate_ip_address(address: Column, seed: Column, attempt: int) -> Column:
    """Generate an address with the same digit count per octet. Later attempts fall back to any IPv4, then IPv6."""
    if attempt >= 4 * _MAX_FORMAT_PRESERVING_ATTEMPTS:
        return F.concat(
            F.lit("2001:db8::"), _scramble_characters(F.lit("0000:0000:0000"), seed)
        )

    def generate_octet(octet: Column, index: Column) -> Column:
        low, range_size = (
            F.element_at(F.lit(by_length), F.length(octet))
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (
            low + _seeded_randint(seed, index, range_size)
            if attempt < _MAX_FORMAT_PRESERVING_ATTEMPTS
            else 1 + _seeded_randint(seed, index, 254)
        )

    return F.array_join(
        F.transform(F.split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_number(digits: Column, padding: Column, seed: Column) -> Column:
    """Generate a number that keeps a leading zero (trunk prefix) or else starts with 2-8, as area numbers require."""
    first_digit = F.when(digits.startswith("0"), "0").otherwise(
        _pick_character(F.lit("2345678"), seed, F.lit("first"))
    )
    return F.concat(
        first_digit,
        _scramble_characters(F.concat(F.substr(digits, F.lit(2)), padding), seed),
    )


def _generate_card_number(digits: Column, padding: Column, seed: Column) -> Column:
    """Generate a card number with the same first digit (card network) and Luhn validity as the original."""
    middle = _scramble_characters(F.concat(F.substr(digits, F.lit(3)), padding), seed)
    payload = F.concat(digits.substr(1, 1), middle)
    return F.concat(
        payload,
        F.pmod(_luhn_sum(digits) - _luhn_sum(F.concat(payload, F.lit("0"))), 10).cast(
            "string"
        ),
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _generate_surname(surname: Column, seed: Column, syllables: int) -> Column:
    """Generate a surname from random syllables in the same script. Cyrillic and Greek suffixes preserve gender."""
    is_feminine = surname.rlike(r"[ая]$|[\p{IsGreek}&&[^ς]]$")
    templates = {
        script: F.struct(
            F.lit((consonants[0] + vowels[0]) * syllables).alias("shape"),
            F.when(is_feminine, feminine).otherwise(masculine).alias("ending"),
        )
        for script, (consonants, vowels, masculine, feminine) in _SCRIPTS.items()
    }
    script_matches = (
        F.when(surname.rlike(rf"^\p{{Is{script}}}"), candidate)
        for script, candidate in templates.items()
    )
    template = F.coalesce(*script_matches, templates["Latin"])
    return F.concat(
        F.initcap(_scramble_characters(template.shape, seed)), template.ending
    )
