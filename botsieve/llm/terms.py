"""Terms of texts as UTF-8 bytes: runs of letters, and of digits where they count."""

from __future__ import annotations


def _separated(digits: bool) -> bytes:
    """A byte table that lower-cases A-Z and turns every separator into a space.

    All bytes of characters beyond ASCII belong to terms, so UTF-8 can be cut without decoding it.
    """
    inside = lambda b: b >= 128 or chr(b).isalpha() or digits and chr(b).isdigit()
    return bytes(ord(chr(b).lower()) if b < 128 and inside(b) else b if inside(b) else 0x20 for b in range(256))


LETTERS, LETTERS_AND_DIGITS = _separated(False), _separated(True)


def terms(text: bytes | None, table: bytes = LETTERS_AND_DIGITS) -> list[bytes]:
    """The terms of a text in order, with repeats; null has none."""
    return (text or b"").translate(table).split()
