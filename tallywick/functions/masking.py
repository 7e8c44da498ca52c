"""HMAC-based pseudonymization of personally identifiable information (PII)."""

from __future__ import annotations

import hashlib

# SHA-256 block size and the HMAC ipad and opad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def _pad_key(key: str, pad: int) -> str:
    key_bytes = key.encode()
    if len(key_bytes) > _BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    padded_key = bytes(byte ^ pad for byte in key_bytes.ljust(_BLOCK_BYTES, b"\0"))
    return f"X'{padded_key.hex()}'"


def hmac_token(value: str, key: str) -> str:
    """Return SQL for the lowercase hex HMAC-SHA256 of a UTF-8 string. Nulls and empty strings pass through.

    Tokens are deterministic across tables, so masked columns can still be used as join keys.
    """
    inner_hash = (
        f"unhex(sha2(concat({_pad_key(key, _INNER_PAD)}, binary({value})), 256))"
    )
    outer_hash = f"sha2(concat({_pad_key(key, _OUTER_PAD)}, {inner_hash}), 256)"
    return f"if({value} = '', '', {outer_hash})"
