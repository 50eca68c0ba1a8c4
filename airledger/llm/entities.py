"""Detect mentions of personally identifiable information (PII) in text using Spark-native regular expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Isabel Jane
        Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia Sabine Sarah Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """Andreas Antonio Carlos Charles Daniel David François Hans James Javier John Joseph José Juan
        Klaus Louis Matthew Michael Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()

_EMAIL_LETTER = r"\p{Ll}\p{Lu}"
_EMAIL_LOCAL_CHAR = rf"[{_EMAIL_LETTER}0-9._%+-]"
_EMAIL_PATTERN = rf"{_EMAIL_LOCAL_CHAR}{{1,256}}+@(?:[{_EMAIL_LETTER}0-9-]{{1,63}}+\.){{1,8}}[{_EMAIL_LETTER}]{{2,24}}"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Matched in this order. Card check digits aren't validated, since a mistyped number is just as sensitive.
_NUMBER_PATTERNS = {
    "ip": rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d)(?:[ -]?\d){6,11}"
    ),
}

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_NAME_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]{0,40}+"
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,20}}+\.? \p{{Lu}})(?<!\p{{L}})"
    rf"(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+|(?={_GIVEN_NAME_PATTERN} {_NAME_WORD_PATTERN}))"
    rf"((?:{_GIVEN_NAME_PATTERN} ){{0,3}}{_NAME_WORD_PATTERN}(?:-{_NAME_WORD_PATTERN})?)"
)


def mention_pattern(text: Column) -> Column:
    """Build a regex with no capture groups that matches every PII mention in the text.

    A person is detected by a title or a listed given name followed by a surname. Each word of that name is then matched
    separately anywhere in the text, which covers later references by given name or surname alone.
    """
    number_pattern = rf"(?=[\d+(])(?<![A-Za-z0-9])(?<!\d\.)(?:{'|'.join(_NUMBER_PATTERNS.values())})(?![A-Za-z0-9]|\.\d)"
    full_names = F.array_join(
        F.regexp_extract_all(text, F.lit(_PERSON_PATTERN), 1), " "
    )
    name_words = F.array_remove(
        F.array(F.array_join(F.array_distinct(F.split(full_names, "[ -]")), "|")), ""
    )
    name_pattern = F.concat(
        F.lit(r"(?=\p{Lu})(?<!\p{L})(?:"),
        F.get(name_words, 0),
        F.lit(r")(?![\p{L}\p{M}])"),
    )
    # The regex engine tries every alternative at every position, so omit those that can't match this text.
    return F.concat_ws(
        "|",
        F.when(text.contains("@"), f"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_PATTERN}"),
        F.lit(number_pattern),
        name_pattern,
    )


def classify_mention(mention: Column) -> Column:
    """Classify a mention as ``email``, ``ip``, ``card``, ``ssn``, ``phone``, ``given_name`` or ``surname``."""
    kind = F.when(mention.contains("@"), "email")
    for name, pattern in _NUMBER_PATTERNS.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.when(mention.isin(_ALL_GIVEN_NAMES), "given_name").otherwise("surname")


def is_numeric_kind(kind: Column) -> Column:
    """Return whether mentions of this kind are identified by their digits alone."""
    return kind.isin("card", "ssn", "phone")


def extract_country_code(mention: Column) -> Column:
    """Extract the digits of a phone number's country code, or an empty string if it has none."""
    return F.regexp_extract(mention, r"^\+(\d{1,3}(?=\D)|[17]|\d\d)", 1)


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical form: lowercase emails, and strip formatting and country codes from numbers."""
    digits = F.substr(
        F.regexp_replace(mention, r"\D", ""),
        F.length(extract_country_code(mention)) + 1,
    )
    return (
        F.when(is_numeric_kind(kind), digits)
        .when(kind == "email", F.lower(mention))
        .otherwise(mention)
    )
