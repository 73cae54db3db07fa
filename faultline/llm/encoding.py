"""Token ids of the tokenizers library at corpus speed.

Natural text repeats its words, so the library is called once per distinct
word and task process, and texts are put together from the stored ids. Words
are cut at ASCII white space, where both supported vocabularies always start a
new piece. Texts for which this cannot be told apart cheaply (other Unicode
white space, control separators, special-token strings) go to the library
whole.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

# White space beyond ASCII, and separators that only `str.split` counts as such.
WHITE_SPACE = [*map(chr, (*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                          0x202F, 0x205F, 0x3000))]
_RARE = [*WHITE_SPACE, "<|"]  # what special-token strings begin with
_CHUNK = re.compile(r"[ \t\n\r\x0b\x0c]*[^ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+")
# What a cut before every space and newline does not allow: other white space, and
# runs of three, of which the library keeps the first two together.
_RUNS = ["\t", "\r", "\x0b", "\x0c", "\0", *(a + b + c for a in " \n" for b in " \n" for c in " \n")]
MARKS = ".,;:!?#$%&*|"


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from code point 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b) if b in plain else chr(next(spare)) for b in range(256)}


class WordIds(dict):
    """Little-endian 32-bit ids by word; missing words are encoded on first use."""

    def __init__(self, path: str, max_words: int = 1_200_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.normalizer = self.tokenizer.normalizer
        self.model = self.tokenizer.model
        self.spaces = self.normalizer is None  # this vocabulary keeps white space in its pieces
        self.letters = {b: c for b, c in byte_alphabet().items()}
        self.max_words = max_words

    def __missing__(self, word: str) -> bytes:
        if not word:
            return b""
        letters = word.rstrip(MARKS)
        bare = letters[1:] if self.spaces and letters[:1] == " " else letters
        if len(letters) < len(word) and bare.isalpha() and max(bare) < "\u0100":
            ids = self[letters] + self[word[len(letters):]]  # letters and marks are always separate pieces
        elif self.spaces and word[0] == "\n" and not word[1:2].isspace() and len(word) > 1:
            ids = self["\n"] + self[word[1:]]  # so are one newline and what follows it
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        if word.isalpha() and word.isascii():
            pieces = [word if self.spaces else word.lower()]
        else:
            text = self.normalizer.normalize_str(word) if self.normalizer else word
            letters = text[1:] if self.spaces and text[0] == " " else text
            if letters.isalpha() and max(letters) < "\u0100":
                pieces = [text.encode().decode("latin-1").translate(self.letters)]
            else:
                pieces = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return array("I", [t.id for p in pieces for t in self.model.tokenize(p)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """All ids of `text` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(c in text for c in _RARE):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > self.max_words:
            self.clear()
        if not self.spaces:
            words = text.split()
        elif text[-2:].isspace() or any(r in text for r in _RUNS):
            words = _CHUNK.findall(text)
        else:
            words = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return b"".join(map(self.__getitem__, words))


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_encoders: dict[str, WordIds] = {}


def encoder(path: str) -> WordIds:
    """The process-wide encoder of a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = WordIds(path)
    return _encoders[path]
