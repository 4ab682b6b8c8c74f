"""Tokenizers as plain functions from text to ids, safe for texts of any length."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

#: How byte-level vocabularies expect text to be split: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the splitting pattern would take too many steps over.
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{1000,}")


@dataclass(eq=False)
class ByteLevelEncoder:
    """Byte-pair encoding of UTF-8 by merge ranks, without special tokens.

    Pickles as its ranks, so that it can be sent to tasks.
    """

    ranks: dict[bytes, int]
    _made: tuple = field(default=(), repr=False)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_made": ()}

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text, in order."""
        if not self._made:
            import tiktoken

            self._made = tuple(
                tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})
                for pattern in (PATTERN, r"(?s).+")
            )
        by_words, whole = self._made
        ids, start = [], 0
        for gap in _LONG_GAP.finditer(text):
            # The last character of white space goes with the word after it.
            end = gap.end() if gap.end() == len(text) else gap.end() - 1
            ids += by_words.encode_ordinary(text[start : gap.start()])
            ids += whole.encode_ordinary(text[gap.start() : end])
            start = end
        return ids + by_words.encode_ordinary(text[start:]) if start else by_words.encode_ordinary(text)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id."""
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return tokens

    @classmethod
    def from_json(cls, content: bytes) -> ByteLevelEncoder:
        """From a tokenizer file that spells every byte as one printable character."""
        stored = json.loads(content)
        special = {token["content"] for token in stored["added_tokens"]}
        printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = stored["model"]["vocab"].items()
        return cls({bytes(byte_of[c] for c in token): i for token, i in vocabulary if token not in special})


@dataclass(eq=False)
class PieceEncoder:
    """Encoding by a sentence-piece model, which puts a space before the text; pickles as the model's bytes."""

    model: bytes
    _made: object = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {"model": self.model, "_made": None}

    def _processor(self):
        if self._made is None:
            import sentencepiece

            self._made = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return self._made

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text, in order."""
        return self._processor().encode(text, num_threads=1)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id: byte pieces as that byte, others in UTF-8 with the space mark as a space."""
        pieces = self._processor()
        return [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)])
            if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())
        ]
