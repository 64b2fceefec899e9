"""Test secret scanning against reference regular expressions. All credentials here are synthetic."""

import hashlib
import random
import re
import zlib

from nightledger.llm.queries import secret_spans
from nightledger.llm.secrets import (
    BASE58,
    BASE62,
    BECH32,
    find_secrets,
    is_bech32,
    redact,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import plan_of

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
TEXT_FRAGMENTS = [
    "token",
    "TOKEN",
    "to\N{KELVIN SIGN}en",
    "ſecret",
    "secret",
    "passwd",
    "password",
    "api_key",
    "apikey",
]
TEXT_FRAGMENTS += [
    "AKIA",
    "AKIAMADEUP",
    "akia",
    "=",
    "=",
    ": ",
    " ",
    '"',
    "'",
    "\n",
    "\0",
    "é",
    "😀",
]
TEXT_FRAGMENTS += ["abc", "ABCD1234", "0123456789abcdef", "0123456789abcdef" * 2]


def plain_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(matches))


def digits(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(length))
    )


def detect_secret_spans(spark, *texts):
    scanned = (
        find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [[tuple(span) for span in row.secrets] for row in scanned]


def test_generic_secret_types_match_full_text_regex_scan(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)
    ]
    texts += [None, "", "token: secret: abcdefgh", "secretoken=abcdefgh", "f" * 100_000]
    texts += ["é " * 2_000_000 + "token=abcdefgh"]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, spans in zip(rows, map(plain_spans, texts), strict=True):
        assert row[1:6] == (
            *map(spans.count, REFERENCE_PATTERNS),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
    assert all(sum(row[f"n_{kind}"] for row in rows) > 5 for kind in REFERENCE_PATTERNS)


def test_checksummed_formats_require_valid_checksum(spark):
    body = "MadeUp" * 5
    token = f"ghp_{body}{digits(zlib.crc32(body.encode()), BASE62, 6)}"
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    key = digits(
        int.from_bytes(
            payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )
    corrupted = [
        secret[:20] + ("3" if secret[20] == "2" else "2") + secret[21:]
        for secret in (token, key)
    ]
    spans = detect_secret_spans(
        spark, f"😀 {token}.", key, *corrupted, f"AGE-SECRET-KEY-1{'Q' * 58}"
    )
    assert spans == [
        [("access_token", 2, 42, True)],
        [("wallet_key", 0, 111, True)],
        [],
        [],
        [],
    ]


def test_bech32_accepts_spec_test_vectors():
    assert (
        is_bech32("A12UEL5L")
        and is_bech32(f"abcdef1{BECH32}mqqqxw")
        and not is_bech32("A12UEL5Q")
    )


def test_private_key_block_requires_end_marker(spark):
    block = (
        "-----BEGIN EC PRIVATE KEY-----\n"
        + "madeUP" * 20
        + "\n-----END EC PRIVATE KEY-----"
    )
    assert detect_secret_spans(spark, block, block[:-10]) == [
        [("private_key", 0, len(block), False)],
        [],
    ]


def test_overlapping_spans_are_redacted_once(spark):
    texts = [f"😀 token = '{'ab' * 20}' and AKIA{'X' * 16}", "clean", None, ""]
    redacted = (
        redact(find_secrets(documents(spark, enumerate(texts))), "#")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == ["😀 #' and #", "clean", None, ""]


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, "token=abcdefgh")] * 2), "secrets"
    )
    rows = find_secrets(docs).collect()
    assert [row.secrets for row in rows] == [[("assign", 0, 14, False)]] * 2
    assert_clashing_columns_preserved(rows)
    assert (
        "Exchange" not in plan_of(find_secrets(docs))
        and find_secrets(docs.limit(0)).isEmpty()
    )
