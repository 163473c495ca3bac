"""Token ids of whole texts, through a cache of words.

A byte-pair tokenizer that drops white space gives each word the same ids
wherever it stands, so a word is encoded once per Python worker and looked up after that.
"""

from __future__ import annotations

import json
import os
from array import array
from unicodedata import is_normalized

import regex
import tokenizers
from tokenizers import Tokenizer

#: Beyond so many words the cache starts anew, and those used again are taken over from the one before.
#: Both take some 60 MB in each Python worker, and an executor keeps several workers.
CACHED_WORDS = 200_000
#: The same limit for the letters of all these words, since a text may hold very long ones.
CACHED_LETTERS = 5_000_000
#: Characters that Python splits at but the tokenizers do not, or that fold to
#: lower case by context; texts that hold one are encoded whole.
_CONTEXTUAL = regex.compile("[\x1c-\x1fΣİ]")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: printable bytes stand for themselves."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {**{b: chr(b) for b in plain}, **{b: chr(256 + i) for i, b in enumerate(others)}}


class TokenEncoder:
    """``encode(text)`` gives the ids as little-endian 32-bit numbers, without special tokens added."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        layout = json.loads(self.tokenizer.to_str())
        self.special = [t["content"].lower() for t in layout["added_tokens"]]
        self.pattern = self._word_pattern(layout)
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.cached_letters = 0

    @staticmethod
    def _word_pattern(layout: dict):
        """The split pattern of a lower-casing, space-dropping, byte-level tokenizer, else None."""
        kinds = [n["type"] for n in (layout["normalizer"] or {}).get("normalizers", [])]
        steps = (layout["pre_tokenizer"] or {}).get("pretokenizers", [])
        if kinds == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"] \
                and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and not steps[1]["add_prefix_space"]:
            return regex.compile(steps[0]["pattern"]["Regex"])
        return None

    def _part(self, part: str) -> bytes:
        # A part has the same ids when it stands alone as a word, so both share the cache.
        ids = self.words.get(part) or self.earlier.get(part)
        if ids is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        self.words[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        return b"".join(map(self._part, self.pattern.findall(word)))

    def encode(self, text: str) -> bytes:
        lower = text.lower()
        if (self.pattern is None or not (text.isascii() or is_normalized("NFC", text)) or _CONTEXTUAL.search(text)
                or any(s in lower for s in self.special)):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.words) > CACHED_WORDS or self.cached_letters > CACHED_LETTERS:
            self.words, self.earlier, self.cached_letters = {}, self.words, 0
        words, known = lower.split(), self.words
        for w in set(words).difference(known):
            known[w] = self.earlier.get(w) or self._word(w)
            self.cached_letters += len(w)
        return b"".join([known[w] for w in words])


def lasting_encoder(tokenizer_file: str) -> TokenEncoder:
    """The encoder of a file, kept with its words for all tasks of a Python worker.

    Functions of this package reach each task as new copies, so the encoders are held by
    the tokenizer package, which a worker imports once.
    """
    held = tokenizers.__dict__.setdefault("_word_encoders", {})
    key = tokenizer_file, os.stat(tokenizer_file).st_mtime_ns
    if key not in held:
        held[key] = TokenEncoder(tokenizer_file)
    return held[key]
