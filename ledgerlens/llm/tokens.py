"""Tokenising texts inside tasks, remembering the token ids of words seen before."""

from __future__ import annotations

import json
from array import array

from tokenizers import Tokenizer

#: How byte-level tokenizers write the bytes that have no printable Latin-1 character: code points from 256 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_AS_CHARACTER = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}
_LAST_LATIN = "\u024F"
#: Without the apostrophe, which may belong to a piece with letters.
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokenizer(dict):
    """Token ids (32 bits each) by word, for byte-level tokenizers that drop white space.

    Such a tokenizer gives a text the ids of its words one after another. It must ignore
    case and keep letters together. Words that hold one of its added tokens, such as a
    marker for the end of a text, are tokenised as they stand. The memory is emptied when it holds
    ``MOST_WORDS`` words, and long words are not kept.
    """

    MOST_WORDS = 700_000
    LONGEST_KEPT = 40
    _by_file: dict[str, WordTokenizer] = {}

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._added = [t["content"].lower().encode() for t in json.loads(definition).get("added_tokens") or []]

    @classmethod
    def of(cls, definition: str) -> WordTokenizer:
        """The tokenizer with this JSON definition, shared by the tasks of a Python worker."""
        if definition not in cls._by_file:
            cls._by_file[definition] = cls(definition)
        return cls._by_file[definition]

    def __missing__(self, word: bytes) -> bytes:
        # Letters and the marks after them are separate pieces, so either may be known already.
        # Some capitals turn into a letter and an accent, which joins the marks.
        before = word.rstrip(_MARKS)
        if before and before != word and before.decode().lower()[-1].isalpha():
            ids = self[before] + self[word[len(before):]]
        else:
            ids = array("I", self._encode(word)).tobytes()
        if len(word) <= self.LONGEST_KEPT:
            if len(self) >= self.MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _encode(self, word: bytes) -> list[int]:
        # Latin letters form one piece, so the steps that find the pieces can be left out.
        if word.isalpha():
            return [token.id for token in self._tokenizer.model.tokenize(word.decode())]
        text = word.decode()
        if text.isalpha() and max(text) <= _LAST_LATIN and "\u0130" not in text:
            piece = text.lower().encode().decode("latin-1").translate(_AS_CHARACTER)
            return [token.id for token in self._tokenizer.model.tokenize(piece)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def ids(self, text: bytes) -> bytes:
        """The token ids of a UTF-8 text."""
        lower = text.lower()
        if not any(token in lower for token in self._added):
            return b"".join(map(self.__getitem__, lower.split()))
        return b"".join(
            array("I", self._tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
            if any(token in known for token in self._added) else self[known]
            for word, known in zip(text.split(), lower.split(), strict=True))
