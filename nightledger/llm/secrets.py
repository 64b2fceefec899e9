"""Credential detection in text.

An Aho-Corasick automaton finds the keywords of all rules in one pass. Each rule's regex runs only at its keyword
matches, anchored at the keyword's start. Formats that include a checksum are reported only if it is valid.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, size, when

from nightledger.llm.words import map_text_batches

# Encoding alphabets, ordered by digit value, and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Translation tables applied before keyword search. Hex strings have no literal keyword, so `HEX_MASK_TABLE` creates one.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_MASK_TABLE = bytes(
    ord("h" if chr(code) in "0123456789abcdef" else ".") for code in range(256)
)

SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, verified boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "verified": pa.bool_(),
    }
)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def ends_in_crc32(token: str) -> bool:
    """Check that the last 6 Base62 digits encode the CRC-32 of the preceding 30 characters."""
    return zlib.crc32(token[-36:-6].encode()) == _decode_base_n(token[-6:], BASE62)


def ends_in_double_sha256(key: str) -> bool:
    """Validate a Base58Check checksum: the last 4 bytes must equal the first 4 of the payload's double SHA-256."""
    value = _decode_base_n(key, BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(key: str) -> bool:
    """Validate a Bech32 checksum: the polymod of the human-readable prefix and the data must equal 1."""
    prefix, _, digits = key.lower().rpartition("1")
    remainder = 1
    for value in (
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, digits),
    ):
        generator_terms = (
            term
            for bit, term in enumerate(_BECH32_GENERATOR)
            if remainder >> (25 + bit) & 1
        )
        remainder = reduce(
            int.__xor__, generator_terms, (remainder & 0x1FFFFFF) << 5 ^ value
        )
    return remainder == 1


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of the ASCII `pattern` must start with one of `keywords` after translation through the `view` table.
    The secret is the capture group `secret` if defined, otherwise the full match. If it is shorter than `min_length`
    or fails `checksum`, the match is discarded, but scanning for this rule still resumes at the end of the match.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None
    view: bytes = LOWERCASE_TABLE

    def __post_init__(self):
        if any(keyword in other for keyword, other in permutations(self.keywords, 2)):
            raise ValueError(f"a keyword of {self.kind} contains another")


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    SecretRule("access", ("akia",), "AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", ("h" * 32,), "[0-9a-f]+", min_length=32, view=HEX_MASK_TABLE),
)
# Published formats of access tokens and private keys.
FORMAT_RULES = (
    SecretRule(
        "access_token",
        ("gho_", "ghp_", "ghr_", "ghs_", "ghu_", "npm_"),
        "(gh[oprsu]|npm)_[0-9A-Za-z]{36}",
        checksum=ends_in_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("tprv", "xprv", "yprv", "zprv"),
        f"[txyz]prv[{BASE58}]{{107}}",
        checksum=ends_in_double_sha256,
    ),
    SecretRule(
        "age_key",
        ("age-secret-key-1",),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        checksum=is_bech32,
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]{64,}+-----END \1-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = {rule.view: ahocorasick.Automaton() for rule in rules}
        for rule_index, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, (*automaton.get(keyword, ()), (rule_index, len(keyword)))
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start offset, rule index) for each keyword match, in left-to-right order within each rule."""
        # Encode one byte per code point so that offsets line up with the original text.
        ascii_bytes = text.encode("ascii", "replace")
        for translation_table, automaton in self._automata.items():
            for end_index, keywords in automaton.iter(
                ascii_bytes.translate(translation_table).decode("ascii")
            ):
                yield from (
                    (end_index + 1 - length, rule_index)
                    for rule_index, length in keywords
                )

    def _spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        spans, resume_offsets = {}, [0] * len(self._rules)
        for start, rule_index in self._hits(text):
            if start >= resume_offsets[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                resume_offsets[rule_index] = match.end()
                rule = self._rules[rule_index]
                secret = match.groupdict().get("secret", match[0])
                if len(secret) >= rule.min_length and (
                    rule.checksum is None or rule.checksum(secret)
                ):
                    spans[start, rule_index] = (
                        rule.kind,
                        start,
                        match.end(),
                        rule.checksum is not None,
                    )
        return [spans[sort_key] for sort_key in sorted(spans)]

    def scan(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [self._spans(text) for text in texts], pa.list_(_ARROW_SPAN_TYPE)
        )


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add `secrets`, the spans matched in the full `text`, sorted by start offset then rule order. Does not shuffle.

    Each span has its rule's `kind`, the `start` and exclusive `end` of the full match in code points, and whether it
    was `verified` by a checksum. Each rule yields leftmost non-overlapping matches; different rules may overlap.

    Null or empty text has no spans. An existing `secrets` column is replaced. Other columns and duplicate rows are
    preserved, and empty input produces empty output.
    """
    return docs.withColumn(
        "secrets", map_text_batches(_Scanner(rules).scan, SPANS_SCHEMA)
    )


def redact(scanned_docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace the `find_secrets` spans in `text` with `mask`, merging overlapping spans. Null text stays null."""
    unmasked_segments = expr("""
        aggregate(
            secrets,
            named_struct('done', 0L, 'kept', cast(array() as array<string>)),
            (so_far, span) -> named_struct(
                'done', greatest(so_far.done, span.end),
                'kept', if(
                    span.start < so_far.done,
                    so_far.kept,
                    array_append(so_far.kept, substr(text, so_far.done + 1, span.start - so_far.done))
                )
            ),
            so_far -> array_append(so_far.kept, substr(text, so_far.done + 1))
        )
    """)
    redacted_text = when(
        size("secrets") > 0, array_join(unmasked_segments, mask)
    ).otherwise(col("text"))
    return scanned_docs.withColumn("text", redacted_text).drop("secrets")
