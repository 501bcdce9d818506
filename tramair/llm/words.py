"""Splitting texts into words for the operators that run in Python."""

from __future__ import annotations

_SEPARATORS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text as UTF-8; ASCII punctuation and white space separate them."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SEPARATORS).split()
