"""Test that PII surrogates preserve entity type, format, coreference and uniqueness. All names and numbers are synthetic."""

import re
from random import Random

import pytest

from airledger.llm.entities import GIVEN_NAMES
from airledger.llm.surrogates import replace_personal_data, run_surrogate_texts
from airledger.llm.tables import read_corpus_table
from tests.comparing import get_test_data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    physical_plan,
    random_text,
    make_df,
    with_conflicting_columns,
)

CLEAN_TEXT = "Version 1.2.3.4.5 of 2024-01-02: pi is 3.1415926535897932, 999.1.1.1, ab1234567890123456, Anna and New York."
PII_TEXTS = {
    "email": "Mail jo.ann7@corp.example.org, JO.ANN7@CORP.EXAMPLE.ORG, bob@corp.example.org, иван@почта.рф",
    "phone": "+1 (212) 555-0147; 212-555-0147; +12125550147; +44 20 7946 0958",
    "card": "4111 1111 1111 1111; 4111111111111111; 5500000000000001",
    "other": "10.200.3.45; 078-05-1120",
    "latin": "Anna Miller met Dr. John Miller-Stone. Miller and Anna left.",
    "cyrillic": "Ольга Иванова, Иван Петров",
    "greek": "Ελένη Παππά, Νικόλαος Παππάς",
    "again": "Ms Miller: bob@corp.example.org",
    "clean": CLEAN_TEXT,
    "long": f"{random_text(Random(1), 50_000)} {'10.200.3.45 and ' * 2000}",
}


def luhn_valid(number):
    digits = map(int, reversed(number.replace(" ", "")))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def shape(text):
    for pattern, placeholder in (
        ("[0-9]", "0"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ):
        text = re.sub(pattern, placeholder, text)
    return text


def replaced(spark, texts, key="first key"):
    return [
        row["text"]
        for row in collect_sorted_by_id(
            replace_personal_data(documents(spark, list(texts)), key)
        )
    ]


@pytest.fixture(scope="module")
def new(spark):
    return dict(zip(PII_TEXTS, replaced(spark, PII_TEXTS.values())))


@pytest.mark.parametrize("kind", ["email", "phone", "card", "other"])
def test_replaces_values_and_preserves_format(new, kind):
    assert shape(new[kind]) == shape(PII_TEXTS[kind])
    assert not any(
        value in new[kind]
        for value in re.split("[,;] ", PII_TEXTS[kind].removeprefix("Mail "))
    )


def test_variants_of_same_entity_map_to_same_surrogate(new):
    lowercase, uppercase, same_domain, _ = (
        new["email"].removeprefix("Mail ").split(", ")
    )
    assert (
        uppercase == lowercase.upper()
        and same_domain.split("@")[1] == lowercase.split("@")[1]
        and lowercase.endswith(".org")
    )
    assert new["again"].endswith(same_domain)
    international, national, compact, uk_number = (
        re.sub(r"\D", "", number) for number in new["phone"].split("; ")
    )
    assert international == compact == f"1{national}" and uk_number.startswith("44")
    assert new["long"] == PII_TEXTS["long"].replace(
        "10.200.3.45", new["other"].split("; ")[0]
    )


def test_preserves_card_and_ip_address_validity(new):
    spaced_card, compact_card, invalid_card = new["card"].split("; ")
    assert (
        spaced_card.replace(" ", "") == compact_card
        and compact_card[0] == "4"
        and luhn_valid(compact_card)
        and not luhn_valid(invalid_card)
    )
    assert all(int(octet) < 256 for octet in new["other"].split("; ")[0].split("."))


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    pattern = r"(\w+) (\w+) met Dr\. (\w+) \2-(\w+)\. \2 and \1 left\."
    female_name, surname, male_name, second_surname = re.fullmatch(
        pattern, new["latin"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        len(
            {
                female_name,
                surname,
                male_name,
                second_surname,
                "Anna",
                "Miller",
                "John",
                "Stone",
            }
        )
        == 8
    )
    assert new["again"].startswith(f"Ms {surname}:")
    for script, pattern in (
        ("Cyrillic", r"(\w+) [А-Я][а-я]+ова, (\w+) [А-Я][а-я]+ов"),
        ("Greek", r"(\w+) [Α-Ω][α-ω]+ου, (\w+) [Α-Ω][α-ω]+ος"),
    ):
        female_name, male_name = re.fullmatch(pattern, new[script.lower()]).groups()
        assert (
            female_name in GIVEN_NAMES[script, "female"]
            and male_name in GIVEN_NAMES[script, "male"]
        )


def test_text_resembling_pii_is_unchanged(new):
    assert new["clean"] == CLEAN_TEXT


def test_surrogates_are_deterministic_per_key(spark, new):
    assert (
        replaced(spark, [PII_TEXTS["other"]])
        == [new["other"]]
        != replaced(spark, [PII_TEXTS["other"]], "second key")
    )


def test_resolves_collisions_in_small_value_space(spark):
    originals = [
        f"{a}.{b}.{c}.{d}"
        for a in (1,)
        for b in range(1, 9)
        for c in range(1, 9)
        for d in range(1, 9)
    ]
    surrogates = replaced(spark, originals * 2)
    assert surrogates[: len(originals)] == surrogates[len(originals) :]
    assert len(set(surrogates) | set(originals)) == 2 * len(originals)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "10.0.0.1"),
        (1, "10.0.0.1"),
        (1, "10.0.0.1"),
        (1, "at 10.0.0.1"),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    corpus_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "row document surrogates kind mention",
    )
    result_df = replace_personal_data(corpus_df, "key")
    actual = collect_sorted_by_id(result_df)
    surrogate_ip = actual[0]["text"]
    assert surrogate_ip != "10.0.0.1" and sorted(row["text"] for row in actual[:4]) == [
        *[surrogate_ip] * 3,
        f"at {surrogate_ip}",
    ]
    assert [row["text"] for row in actual[4:]] == EDGE_CASE_TEXTS
    assert result_df.columns == corpus_df.columns and {
        row["surrogates"] for row in actual
    } == {"mine"}
    assert "Python" not in physical_plan(result_df)
    assert replaced(spark, []) == []


def test_replaces_only_pii_in_sample_corpus(spark):
    data_dir = get_test_data_dir("sf0.01")
    pii_pattern = r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    before = collect_sorted_by_id(read_corpus_table(spark, data_dir, "documents"))
    after = collect_sorted_by_id(run_surrogate_texts(spark, data_dir))
    for input_row, output_row in zip(before, after, strict=True):
        pii_values = re.findall(pii_pattern, input_row["text"])
        assert re.sub(pii_pattern, "", output_row["text"]) == re.sub(
            pii_pattern, "", input_row["text"]
        )
        assert output_row["n_replaced"] == len(pii_values) and not any(
            value in output_row["text"] for value in pii_values
        )
