"""Token ids of whole texts, with the tokenizer called once per distinct word instead of per text.

Byte-level tokenizers split a text into words before they merge bytes, so the ids of each word can be
remembered. Texts in Latin script are split here by the same rule. Other texts are cut before spaces, where a
word always starts, and each piece goes to the tokenizer. Texts that hold one of the tokenizer's added
tokens, or irregular white space beside other scripts, go to it whole.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

TOKENIZER_FILE = "byte_bpe_50k.json"
# Longer pieces, such as sentences written without spaces, rarely come again.
LONGEST_WORD = 64
# Bytes of remembered words, twice at most, and what an entry takes besides its characters and ids.
WORD_BYTES, ENTRY_BYTES = 48 << 20, 200
# A space inside a longer run of white space, or one that ends such a run and the text.
IRREGULAR = re.compile(r"\s (?:\s|$)")
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
LETTERS = re.compile(f" ?[{LATIN}]+")
# Anything but ASCII text, Latin letters and common punctuation.
OTHER_SCRIPT = re.compile(f"[^\\t-\\r -~{LATIN}‐-‧€]")
# How byte-level tokenizers split such a text: letters, digits and signs each with a space before them, English endings, white space.
WORDS = re.compile(rf" ?[{LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+")
# Byte-level vocabularies write a byte as the character of that number if it is printable,
# and the others in turn as the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
OTHERS = iter(range(256, 512))
WRITTEN = "".join(chr(b if b in PRINTABLE else next(OTHERS)) for b in range(256))


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordIds(dict):
    """The ids of words as bytes, looked up in the tokenizer when missing. Only short words are remembered, and those not met for long forgotten."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.model, self.older, self.held = tokenizer, tokenizer.model, {}, 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            if LETTERS.fullmatch(piece):
                written, _ = charmap_decode(piece.encode(), "strict", WRITTEN)
                ids = array("I", [t.id for t in self.model.tokenize(written)]).tobytes()
            else:
                ids = whole_ids(self.tokenizer, piece)
        if len(piece) <= LONGEST_WORD:
            self.held += ENTRY_BYTES + 4 * len(piece) + len(ids)
            if self.held > WORD_BYTES:
                self.older, self.held = dict(self), 0
                self.clear()
            self[piece] = ids
        return ids


def whole_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class TextEncoder:
    """Encodes texts as unsigned 32-bit ids in the machine's byte order, which is little-endian wherever Spark runs."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordIds(self.tokenizer)
        split = self.tokenizer.pre_tokenizer
        self.by_word = self.tokenizer.normalizer is None and isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        look_up = self.words.__getitem__
        for text in texts:
            text = text or ""
            if not self.by_word or any(t in text for t in self.added):
                yield whole_ids(self.tokenizer, text)
            elif not OTHER_SCRIPT.search(text):
                yield b"".join(map(look_up, WORDS.findall(text)))
            elif "\0" in text or IRREGULAR.search(text):
                yield whole_ids(self.tokenizer, text)
            else:
                yield b"".join(map(look_up, text.replace(" ", "\0 ").split("\0")))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    return TextEncoder(path)
