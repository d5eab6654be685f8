"""Token ids of whole texts, with repeated words encoded once per task."""

from __future__ import annotations

from array import array
from functools import lru_cache

from tokenizers import Tokenizer

from marketbars.llm.common import in_pieces

#: Words that a task remembers, some 200 bytes each; beyond it the memory starts anew.
REMEMBERED_WORDS = 500_000

#: Byte-level BPE writes each byte as a visible character: itself, or the next free one from U+0100 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SYMBOLS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in VISIBLE)}
SPACE = chr(BYTE_SYMBOLS[ord(" ")])


class _Words(dict):
    """Ids of words, each after ``lead``, as bytes; None where a word can't stand alone.

    A mark that follows a letter or digit, and a line break between two visible
    characters, always start a new piece, so such words are put together from
    their parts.
    """

    def __init__(self, encode, lead: str, bare: "_Words | None" = None):
        super().__init__()
        self.line_break = encode("\n")
        self.encode, self.lead, self.bare = encode, lead, self if bare is None else bare

    def __missing__(self, word: str):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word.isalpha():
            ids = self.encode(self.lead + word)
        elif not word or not (word[0].isprintable() and word[-1].isprintable()):
            ids = None
        elif "\n" in word:
            first, rest = word.split("\n", 1)
            parts = self[first] if first else None, self.bare[rest] if rest else None
            return None if None in parts else parts[0] + self.line_break + parts[1]
        elif len(word) > 1 and word[-1] in ".,!?;:|" and word[-2].isalnum() and word[-2].isascii() | word[-2].isalpha():
            return self[word[:-1]] + self.bare[word[-1]]
        else:
            ids = self.encode(self.lead + word)
        self[word] = ids
        return ids


class TokenEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Such a tokenizer always starts a new piece at a single space between two
    visible characters, so the ids of a text are those of its words in turn.
    Texts with other white space beside a space, or with a special token, are
    encoded in one go.
    Ids are returned as little-endian unsigned 16-bit integers.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary doesn't fit 16-bit ids")
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory, so that idle workers hold none."""
        self.bare = _Words(self._whole, "")
        self.words = _Words(self._whole, " ", self.bare)

    def _whole(self, text: str) -> bytes:
        word = text.removeprefix(" ")
        if word.isalpha():  # one piece, so the model alone will do
            symbols = f"{SPACE}{word}"[len(word) == len(text):] if word.isascii() else text.encode().decode("latin-1").translate(BYTE_SYMBOLS)
            return array("H", [t.id for t in self.model.tokenize(symbols)]).tobytes()
        return array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not rest or not first or not first[-1].isprintable() or any(s in text for s in self.special):
            return self._whole(text)
        try:
            return self.bare[first] + b"".join(map(self.words.__getitem__, rest))
        except TypeError:  # a None: some space stands beside other white space
            return self._whole(text)


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    return TokenEncoder(path)


def encode_all(path: str, batches, end_id: int):
    """Each Arrow batch with the 16-bit ids of its second column's texts, ``end_id`` after each."""
    model, end = encoder(path), array("H", [end_id]).tobytes()
    try:
        for batch in in_pieces(batches):
            yield batch, [model.encode(t) + end for t in batch.column(1).to_pylist()]
    finally:
        model.forget()
