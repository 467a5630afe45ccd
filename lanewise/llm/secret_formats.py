"""Secret formats to scan for, and validators for those with embedded checksums."""

import hashlib
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

# Encoding alphabets, ordered by digit value, and the Bech32 generator constants (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keyword wildcard that matches any lowercase hexadecimal digit.
HEX_DIGIT = "\x80"


@dataclass(frozen=True)
class SecretFormat:
    """A detection rule for one ``kind`` of secret.

    Every match of ``pattern`` must start with one of ``keywords``. A keyword is either lowercase
    ASCII, matched case-insensitively, or a sequence of :data:`HEX_DIGIT` wildcards, matched at the
    start of a run of hex digits. The secret is the last capture group, or the whole match if there
    is none. It must have at least ``min_length`` characters and pass ``checksum``, if set.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_crc32_suffix(token: str) -> bool:
    return _decode_base_n(token[-6:], _BASE62) == zlib.crc32(token[:-6].encode())


def _is_base58check(token: str) -> bool:
    value = _decode_base_n(token, _BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _is_bech32(token: str) -> bool:
    prefix, _, data = token.lower().rpartition("1")
    codes = prefix.encode()
    remainder = 1
    for value in (
        *(c >> 5 for c in codes),
        0,
        *(c & 31 for c in codes),
        *map(_BECH32.index, data),
    ):
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


BASE_FORMATS = (
    SecretFormat(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    SecretFormat("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=16),
    SecretFormat("hex", (HEX_DIGIT * 32,), r"[0-9a-f]+", min_length=32),
)

FORMATS = (
    *BASE_FORMATS,
    SecretFormat(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_([0-9A-Za-z]{36})\b",
        checksum=_has_crc32_suffix,
    ),
    SecretFormat(
        "npm_token", ("npm_",), r"\bnpm_([0-9A-Za-z]{36})\b", checksum=_has_crc32_suffix
    ),
    SecretFormat(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{_BASE58}]{{107}}\b",
        checksum=_is_base58check,
    ),
    SecretFormat(
        "age_key",
        ("age-secret-key-1",),
        rf"\bAGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}\b",
        checksum=_is_bech32,
    ),
    SecretFormat(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END [A-Z ]*PRIVATE KEY-----",
        min_length=64,
    ),
)
