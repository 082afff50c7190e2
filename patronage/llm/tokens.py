"""Whole texts to token ids with a tokenizer file, one library call per new word."""

from __future__ import annotations

import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

# Words that a worker remembers before it starts to forget those not met lately.
KNOWN_WORDS = 150_000
_LAST_MARK = re.compile(rb"(?<=[a-z])(?=[.,](?:\s|$))")


def default_tokenizer() -> str:
    """The file ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Encodes texts with a tokenizer that never joins text across white space.

    Such a tokenizer gives a text the ids of its words in turn, so a word is
    encoded when it is new and then looked up here.  If the tokenizer also
    ignores case and splits off punctuation, words are looked up without
    either.  Ids are little-endian unsigned 32-bit.
    """

    def __init__(self, spec: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.earlier: dict[bytes, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        if self._library("a") + self._library("b") != self._library("a b"):
            raise ValueError("this tokenizer encodes a word differently after white space")
        self.folds = self._library("ab") + self._library(".") == self._library("AB.")
        self.plain = self.folds and self._model("ab") == self._library("ab")

    def _library(self, text: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.tokenizer.encode(text, add_special_tokens=False).ids))

    def _model(self, word: str) -> bytes:
        return b"".join([self.packed[token.id] for token in self.tokenizer.model.tokenize(word)])

    def __missing__(self, word: bytes) -> bytes:
        """Encode a new word; one of lower-case ASCII letters goes straight to the BPE model."""
        ids = self.earlier.get(word)
        if ids is None:
            plain = self.plain and word.isalpha() and word.islower()
            ids = self._model(word.decode()) if plain else self._library(word.decode("utf-8", "replace"))
        self[word] = ids
        return ids

    def _words(self, text: bytes) -> list[bytes]:
        folded = text.lower()
        if not self.folds or any(token in folded for token in self.special):
            return text.split()
        return _LAST_MARK.sub(b" ", folded).split()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, packed; all of its words count."""
        packed = [b"".join(map(self.__getitem__, self._words(text))) for text in texts]
        if len(self) > KNOWN_WORDS:
            self.earlier = dict(self)
            self.clear()
        return packed

    def decode(self, ids: list[list[int]]) -> list[str]:
        """Texts as the library decodes them, special tokens included."""
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder_for(spec: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON, kept by each Python worker."""
    return WordEncoder(spec)
