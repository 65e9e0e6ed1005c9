"""Token ids of texts, whole or with each distinct word merged once.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges
bytes inside each of them alone.  A space always opens a new pre-token unless
white space stands on both sides of it, so the words between single spaces have
the same ids wherever they occur.  Most words of a corpus are vocabulary
strings that encode as one id: ``whole_tokens`` proves this for each of them
beforehand, with the tokenizer itself.  Only the rest go through the merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers cut a text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: From this character on, Unicode versions differ on what is a letter.
_UNSETTLED = re.compile("[\u0530-\U0010ffff]")

#: Blanks in a row that the faster library can run out of stack on, and the length of text that may hold more.
_MANY_BLANKS = re.compile(r"\s{100000}")
_LONG_TEXT = 100_000

#: Where white space surrounds a space, or ends a text with one, the tokenizer
#: joins blanks across the space and the text has to be encoded whole.
_JOINED_BLANKS = re.compile(r"\s \s|\s $")

#: Merged words remembered at a time; only speed depends on it.
REMEMBERED = 600_000


def whole_tokens(spec: str) -> dict[str, int]:
    """Vocabulary words that encode after a space as exactly one token, with its id."""
    tokenizer = Tokenizer.from_str(spec)
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    words = [(t, i) for t, i in zip(texts, ids) if t[:1] == " " and "�" not in t and " " not in t[1:]]
    proofs = tokenizer.encode_batch([t for t, _ in words], add_special_tokens=False)
    return {t[1:]: i for (t, i), proof in zip(words, proofs) if proof.ids == [i]}


def byte_merger(described: dict) -> tiktoken.Encoding | None:
    """The same merges in a faster library, where ids follow the order of merges."""
    signs = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in signs]
    byte = {chr(b): b for b in signs} | {chr(256 + i): b for i, b in enumerate(rest)}
    vocabulary = described["model"]["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
    order = [vocabulary[left + right] for left, right in merges]
    if order != sorted(set(order)) or order[0] < 256:
        return None
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()
             if all(c in byte for c in token) and (len(token) == 1 or i >= order[0]) and i <= order[-1]}
    return tiktoken.Encoding("words", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Token ids of any text as the tokenizers library gives them, by a faster library where both agree."""

    def __init__(self, spec: str):
        described = json.loads(spec)
        before = described.get("pre_tokenizer") or {}
        if (described["model"].get("type", "BPE"), before.get("type"), before.get("add_prefix_space"),
                before.get("use_regex", True), described.get("normalizer")) != ("BPE", "ByteLevel", False, True, None):
            raise ValueError("only byte-level BPE without prefix space or normalizer cuts texts this way")
        self.tokenizer = Tokenizer.from_str(spec)
        self.merger = byte_merger(described)
        self.added = [t["content"] for t in described.get("added_tokens", [])]

    def ids(self, text: str) -> list[int]:
        if (self.merger and (text.isascii() or not _UNSETTLED.search(text)) and not self.has_added(text)
                and (len(text) < _LONG_TEXT or not _MANY_BLANKS.search(text))):
            return self.merger.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def has_added(self, text: str) -> bool:
        """Whether an added token's string occurs in ``text``."""
        for token in self.added:
            if token in text:
                return True
        return False


class Pieces(dict):
    """Maps a word that follows a space to ``value(ids)``, starting from the whole tokens."""

    def __init__(self, spec: str, whole: dict[str, int], value: Callable[[list[int]], object]):
        self.encoder = Encoder(spec)
        self.whole = {word: value([i]) for word, i in whole.items()}
        super().__init__(self.whole)
        self.value = value

    def __missing__(self, word: str):
        value = self[word] = self.value(self.encoder.ids(" " + word))
        return value

    def values(self, text: str) -> list:
        """Values that, in order, make up those of the whole text."""
        if _JOINED_BLANKS.search(text) or self.encoder.has_added(text):
            return [self.value(self.encoder.ids(text))]
        if len(self) > REMEMBERED:
            self.clear()
            self.update(self.whole)
        first, *words = text.split(" ")
        return [self.value(self.encoder.ids(first)), *map(self.__getitem__, words)]
