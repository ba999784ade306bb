"""Byte-level BPE vocabularies of the tokenizers library, encoded by a faster library.

A vocabulary file names its merges by rank; tiktoken merges the same byte strings in the same
order, several times as fast. The ids are those that the tokenizers library gives.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

VOCABULARY = "byte_bpe_50k.json"
#: How byte-level BPE cuts a text before it merges: no token spans two of these pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary_path() -> str:
    """The default vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@dataclass(frozen=True)
class ByteBpe:
    encoding: tiktoken.Encoding
    #: Byte strings of the vocabulary by id, special tokens left out.
    tokens: dict[int, bytes]
    special: dict[str, int]

    def ids(self, text: str | None):
        """Token ids of a text as an unsigned 32-bit array.

        A special token's string inside the text is that token, the tokenizer's default.
        Null counts as empty.
        """
        return self.encoding.encode_to_numpy(text or "", allowed_special="all")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    letters = {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}
    assert set(letters) == set(ByteLevel.alphabet())
    return letters


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary at a local path, loaded once per process."""
    tokenizer, letters = Tokenizer.from_file(path), _byte_letters()
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    tokens = {i: bytes(letters[c] for c in token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, special_tokens=special,
                                 mergeable_ranks={token: i for i, token in sorted(tokens.items())})
    return ByteBpe(encoding, tokens, special)
