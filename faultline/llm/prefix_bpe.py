"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one byte-pair encoding, and that encoding
has one last token. An automaton over the vocabulary reports, for every end
position, all tokens that are suffixes of the prefix; the last token is the one
that is compatible with the last token of the prefix before it. Following the
starts of these tokens back from the end of the word gives the ids, with no
merge loop.

Two adjacent tokens are compatible when merging their text again gives the same
two tokens: no merge may join the right edge of the first with the left edge of
the second while both edge parts still stand alone.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from faultline.llm.encoding import MARKS, WHITE_SPACE, byte_alphabet, vocabulary

WORD_END = "</w>"
_ENDING = 0x1000  # added to the code point of a word's last symbol


class PrefixEncoder:
    """Encoder and decoder for a byte-level vocabulary with word ends.

    Texts are brought to composed lower case and split by the vocabulary file's
    own pattern; special-token strings inside a text give their own ids, as in
    the tokenizers library.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.names = {i: t for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.piece = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_alphabet()
        self.matches = ahocorasick.Automaton()
        for token, i in vocab.items():
            word = self._symbols(token[:-len(WORD_END)]) if token.endswith(WORD_END) and token != WORD_END else token
            self.matches.add_word(word, (i, len(word)))
        self.matches.make_automaton()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for r, (a, b) in enumerate(merges):
            self.rank[vocab[a], vocab[b]] = r
            self.parts[vocab[a + b]] = vocab[a], vocab[b], r
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.fits: dict[int, bool] = {}
        self.words: dict[str, tuple[bytes, str]] = {}
        self.max_words = max_words

    @staticmethod
    def _symbols(piece: str) -> str:
        return piece[:-1] + chr(ord(piece[-1]) + _ENDING)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Parts that stand at one edge of `token` while it is merged (side 0:
        left, 1: right), each with the rank of the merge that absorbs it."""
        found = self.edges.get((token, side))
        if found is None:
            found, part, until = [], token, float("inf")
            while True:
                found.append((part, until))
                if part not in self.parts:
                    break
                until = self.parts[part][2]
                part = self.parts[part][side]
            self.edges[token, side] = found
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of both tokens again gives these tokens."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                r = self.rank.get((a, b))
                if r is not None and r < a_until and r <= b_until:  # of equal merges the leftmost comes first
                    return False
        return True

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given in the byte alphabet."""
        n = len(piece)
        last = [-1] * (n + 1)
        start = [0] * (n + 1)
        fits = self.fits
        for end, (token, length) in self.matches.iter(self._symbols(piece)):
            end += 1
            if last[end] >= 0:
                continue
            before = end - length
            if before:
                left = last[before]
                if left < 0:
                    continue
                pair = left << 20 | token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self.compatible(left, token)
                if not fit:
                    continue
            last[end] = token
            start[end] = before
        ids = []
        while n:
            ids.append(last[n])
            n = start[n]
        return ids[::-1]

    def _encode(self, text: str) -> tuple[bytes, str]:
        """Ids and decoded text of a stretch without special tokens."""
        text = "".join(c.lower() for c in unicodedata.normalize("NFC", text))
        ids = [i for p in self.piece.findall(text)
               for i in self.encode_piece(p if p.isalpha() and p.isascii() else p.encode().decode("latin-1").translate(self.letters))]
        return array("I", ids).tobytes(), " ".join(map(self.names.__getitem__, ids))

    def _word(self, word: str) -> tuple[bytes, str]:
        known = self.words.get(word)
        if known is None:
            letters = word.rstrip(MARKS)
            if letters != word and letters.isalpha() and max(letters) < "\u0100":
                ids, text = self._word(letters)  # letters and marks are always separate pieces
                more, marks = self._word(word[len(letters):])
                return ids + more, f"{text} {marks}"
            if len(self.words) >= self.max_words:
                self.words.clear()
            known = self.words[word] = self._encode(word)
        return known

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """Little-endian 32-bit ids of `text`, and what they decode to: the
        vocabulary's tokens joined by spaces (its file names no decoder)."""
        found = []
        for part in self.at_special.split(text or "") if "<|" in (text or "") else [text or ""]:
            if part in self.special:
                found.append((array("I", [self.special[part]]).tobytes(), part))
            elif any(c in part for c in WHITE_SPACE):
                found.append(self._encode(part))
            else:
                found += map(self._word, part.split())
        return b"".join([ids for ids, _ in found]), " ".join([text for ids, text in found if ids])


_encoders: dict[str, PrefixEncoder] = {}


def encode_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Encode and decode every whole text; a null text is empty.

    Returns one row per input row: doc_id, n_tokens, the SHA-256 of the ids as
    little-endian 32-bit integers and of the decoded text, and with `keep_ids`
    also ids and decoded text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = PrefixEncoder(tokenizer)
        one = _encoders[tokenizer]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids, decoded = one.encode(text.as_py())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest())
                            + ((list(array("I", ids)), decoded) if keep_ids else ()))
            types = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
            columns = list(zip(*rows)) or [[] for _ in range(3 + 2 * keep_ids)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][:1 + len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(
        encode, schema + ", ids array<int>, decoded string" * keep_ids)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary("word_bpe_49k.json"))
