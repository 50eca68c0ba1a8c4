"""Test pattern-based and structural secret detection. All keys, tokens and passwords are synthetic."""

import base64
import json
import re
import textwrap
from random import Random

import pytest

from airledger.llm.key_formats import detect_private_key
from airledger.llm.secret_scan import find_secrets, run_secret_scan, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_sorted_by_id,
    documents,
    random_text,
    sha256,
    with_conflicting_columns,
    write_corpus,
)

RANDOM_BYTES = Random(1).randbytes(4096)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2, "big")
    )
    return bytes([tag]) + length + content


def integers(*values):
    return encode_der(
        0x30,
        *(
            encode_der(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))
            for value in values
        ),
    )


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4, "big") + string for string in strings)


def make_rsa_key(modulus):
    return integers(0, modulus, 65537, 7**150, 3**160, 5**110, 11, 13, 17)


def make_jwt(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        RANDOM_BYTES[:signature_length],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def wrap_base64(data, line_break="\n"):
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def confirmed(text):
    return [
        (secret.kind, text[secret.start : secret.end])
        for secret in find_secrets(text)
        if secret.confirmed
    ]


ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": make_rsa_key(3**160 * 5**110),
    "dsa_key": integers(0, 3**100 * 2**200 + 1, 3**100, 5**90, 7**80, 11**30),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\x01"),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, bytes.fromhex("2b8104000a"))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\x00"),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(
            0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
        ),
        encode_der(4, RANDOM_BYTES[:80]),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4, "big")
    + encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", RANDOM_BYTES[:32]),
        b"samesame" + RANDOM_BYTES[:120],
    ),
}


@pytest.mark.parametrize("kind", KEYS)
def test_keys_are_confirmed_in_every_encoding_with_exact_spans(kind):
    key = KEYS[kind]
    for encoded_key in (
        wrap_base64(key),
        wrap_base64(key, "\r\n    "),
        wrap_base64(key, "\\n"),
        wrap_base64(key, ""),
        key.hex().upper(),
    ):
        for text in (
            f"🙂 -----BEGIN KEY-----\n{encoded_key}\nand more",
            f'"KEY-----\\n{encoded_key}\\n-----END"',
            encoded_key,
        ):
            assert confirmed(text) == [(kind, encoded_key)]


@pytest.mark.parametrize("kind", KEYS)
def test_truncated_key_is_not_confirmed(kind):
    assert not any(
        detect_private_key(KEYS[kind][:length]) for length in range(len(KEYS[kind]))
    )


def test_public_keys_and_malformed_data_are_not_confirmed():
    public_key = encode_der(
        0x30, ED25519_ALGORITHM_ID, encode_der(3, b"\0" + RANDOM_BYTES[:32])
    )
    nested_der = b""
    for _ in range(2000):
        nested_der = encode_der(0x30, nested_der)
    wrong_inner_length = KEYS["pkcs8_key"].replace(b"\x04\x20", b"\x04\x1f", 1)
    for data in (
        public_key,
        integers(3**300, 65537),
        make_rsa_key(3**300),
        wrong_inner_length,
        nested_der,
        RANDOM_BYTES,
        b"\x30" + RANDOM_BYTES,
    ):
        assert confirmed(f"{wrap_base64(data)} {data.hex()}") == []


def test_corrupted_keys_do_not_raise():
    rng = Random(2)
    for key in [*KEYS.values()] * 300:
        offset = rng.randrange(len(key))
        find_secrets(wrap_base64(key[:offset] + rng.randbytes(1) + key[offset + 1 :]))


def test_detects_keys_on_adjacent_lines_and_in_encoded_file():
    encoded_key = wrap_base64(KEYS["pkcs8_key"])
    assert (
        confirmed(f"{wrap_base64(RANDOM_BYTES[:48])}\n{encoded_key}\n{encoded_key}")
        == [("pkcs8_key", encoded_key)] * 2
    )
    encoded_file = wrap_base64(
        f"-----BEGIN PRIVATE KEY-----\n{encoded_key}\n-----END PRIVATE KEY-----\n".encode(),
        "",
    )
    assert confirmed(f"tls.key: {encoded_file}\n") == [
        ("encoded_key_file", encoded_file)
    ]


@pytest.mark.parametrize("line_break", ["", "\n", "\\n"])
def test_large_encoded_file_is_fully_scanned_and_reported_as_one_span(line_break):
    key = f"-----BEGIN PRIVATE KEY-----\n{wrap_base64(KEYS['pkcs8_key'])}\n-----END PRIVATE KEY-----\n"
    certificates = (
        f"-----BEGIN CERTIFICATE-----\n{wrap_base64(RANDOM_BYTES)}\n-----END CERTIFICATE-----\n"
        * 20
    )
    for content in (
        certificates + key,
        key + certificates + key,
        json.dumps({"chain": certificates, "key": key}),
    ):
        encoded_file = wrap_base64(content.encode(), line_break)
        assert confirmed(f'bundle: "{encoded_file}"') == [
            ("encoded_key_file", encoded_file)
        ]
    assert confirmed(wrap_base64(certificates.encode(), line_break)) == []


@pytest.mark.parametrize("n_lines", range(20_000, 20_004))
def test_detects_keys_after_many_lines_with_encoded_file_prefixes(n_lines):
    benign_lines = (
        wrap_base64(b'{"name": "nobody", "role": "none at all"}').rstrip("=") + "\n"
    ) * n_lines
    for kind in ("pkcs8_key", "openssh_key"):
        assert confirmed(benign_lines + wrap_base64(KEYS[kind])) == [
            (kind, wrap_base64(KEYS[kind]))
        ]
    encoded_file = wrap_base64(
        f"-----BEGIN PRIVATE KEY-----\n{wrap_base64(KEYS['pkcs8_key'])}\n".encode(), ""
    )
    ((kind, span),) = confirmed(benign_lines + encoded_file)
    assert kind == "encoded_key_file" and span.endswith(encoded_file)


def test_detects_each_key_in_long_list_after_invalid_candidates():
    encoded_key = wrap_base64(KEYS["pkcs8_key"])
    assert (
        confirmed(f"{'30' * 32}\n" * 20_000 + f"{encoded_key}\n" * 3000)
        == [("pkcs8_key", encoded_key)] * 3000
    )


def test_jwt_requires_algorithm_and_matching_signature_length():
    for valid_jwt in (
        make_jwt({"alg": "HS256"}, 32),
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256),
    ):
        assert confirmed(f"Bearer {valid_jwt}. Next") == [("signed_token", valid_jwt)]
    for invalid_jwt in (
        make_jwt({"alg": "HS256"}, 40),
        make_jwt({"alg": "none"}, 32),
        make_jwt({"name": ["HS256"]}, 32),
    ):
        assert confirmed(invalid_jwt) == []


def test_pattern_detection_matches_regex_reference(spark, tmp_path):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ]
    rng = Random(3)
    fragments = [
        "toKen",
        "toKen",
        "API_KEY",
        "ſecret",
        *"=: \"'é🙂\n",
        "AKIA",
        "0123456",
        "abcdef",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(2000)),
    ]
    texts += [f"{random_text(rng, 100_000)} token={make_jwt({'alg': 'HS256'}, 32)}"]
    rows = collect_sorted_by_id(
        run_secret_scan(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        )
    )
    for row, text in zip(rows, texts, strict=True):
        expected = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        assert row["base_sha256"] == sha256(",".join(span for _, _, span in expected))
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [
            [rule_index for _, rule_index, _ in expected].count(i) for i in range(3)
        ]
    assert all(
        any(row[count_col] for row in rows)
        for count_col in ("n_assign", "n_access", "n_hex")
    )
    assert [span.split(":")[0] for span in rows[-1]["spans"].split(",")] == [
        "assign",
        "signed_token",
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    corpus_df = with_conflicting_columns(documents(spark, ["0" * 16]), "secrets kind")
    first, second = collect_sorted_by_id(scan_secrets(corpus_df.union(corpus_df)))
    assert first == second and first["kind"] == "mine"
    assert first["secrets"] == [
        {"kind": "hex", "start": 0, "end": 16, "confirmed": False}
    ]
    assert scan_secrets(documents(spark, [])).count() == 0
