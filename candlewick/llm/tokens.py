"""Token ids of whole texts, with a memory of the words already seen."""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from candlewick.llm.common import WordMemory

ID = np.dtype("<u4")
# Marks that may end a word and form a token group of their own.
END_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Separators that Python splits on and tokenizers do not.
INNER_SEPARATORS = "\x1c\x1d\x1e\x1f"
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Byte-level vocabularies write each byte as one visible character: visible bytes as
# themselves, the others as the characters from 256 on.
BYTE_CHARS = {b: chr(b) for b in VISIBLE} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextTokens:
    """ids(text) for a tokenizers file, equal to encoding the whole text. A vocabulary that
    drops white space gives the same ids word by word, so each word is encoded once and then
    remembered; any other vocabulary encodes each text as a whole."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # control strings inside a text are plain text
        self.words = WordMemory(self._word, limit=150_000)
        self.letters = WordMemory(self._letters, limit=150_000)
        self.plain = False
        sample = "Ab, cÉ! 12 d's"
        self.by_word = self._encode(sample) == b"".join(map(self._encode, sample.split()))
        self.plain = self.by_word and all(self._letters(w) == self._encode(w) for w in ("Ab", "cÉ", "unthinkable"))

    def _encode(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        """A word of Latin letters, handed straight to the vocabulary's merges."""
        written = word.lower().encode().decode("latin-1").translate(BYTE_CHARS)
        return pack_ids([t.id for t in self.tokenizer.model.tokenize(written)])

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(END_MARKS)
        lower = letters.lower()  # may hold a mark that is no letter, as that of a dotted capital I
        if self.plain and lower.isalpha() and (letters.isascii() or max(letters) < "ɐ"):
            marks = word[len(letters) :]
            return self.letters[lower] + (self.words[marks] if marks else b"")
        return self._encode(word)

    def ids(self, text: str) -> np.ndarray:
        if not self.by_word or any(c in text for c in INNER_SEPARATORS):
            return np.frombuffer(self._encode(text), ID)
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.split())), ID)


@lru_cache(maxsize=1)
def text_tokens(path: str) -> TextTokens:
    """One tokenizer and memory per Python process, kept from task to task."""
    return TextTokens(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
