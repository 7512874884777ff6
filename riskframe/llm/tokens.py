"""Fast exact tokenizing of whole texts with a word cache.

BPE tokenizers first cut a text into words, and merge bytes within each. A cut
before a space between two visible characters is always such a word border, and
so is one between a Latin letter and the ASCII punctuation after it or around a
single line feed. So the ids of a text are those of its parts, and each part is
tokenized once and then looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial
from string import punctuation

from tokenizers import Tokenizer

from riskframe.llm.text_hash import KEPT_BETWEEN_TASKS

#: Texts held in a cache before the unused ones are forgotten, which bounds its memory.
MAX_PARTS = 400_000

_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_PUNCTUATION = r"!-/:-@\[-`{-~"
_SPACES_TOGETHER = re.compile(r"\s (?!\S)")
_WORDS = re.compile(r"(?<=\S)(?= \S)")
_PARTS = re.compile(rf"(?<=[{_LATIN}])(?=[{_PUNCTUATION}])|(?<=[!-~{_LATIN}])(?=\n)|(?<=[!-~{_LATIN}]\n)(?=[!-~{_LATIN}])")


#: Byte-level models write a byte as the character of its number if that is visible, others as 256, 257, ...
_HIDDEN = [b for b in range(256) if not 0x21 <= b <= 0x7E and not 0xA1 <= b <= 0xFF or b == 0xAD]
_VISIBLE = {b: 256 + k for k, b in enumerate(_HIDDEN)}
_SPACE = chr(_VISIBLE[0x20])


def _piece(word: str, space: bool, lower: bool) -> str:
    """A Latin word as byte-level models spell it, with or without its leading space and capitals."""
    lead, core = (_SPACE if space else "", word[1:]) if word[0] == " " else ("", word)
    core = core.lower() if lower else core
    return lead + (core if core.isascii() else core.encode().decode("latin-1").translate(_VISIBLE))


class _Recent(dict):
    """Values by text, computed when missing; what has not been used of late is forgotten."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, text: str) -> bytes:
        value = self.older.get(text)
        if value is None:
            value = self.compute(text)
        self[text] = value
        return value

    def forget(self) -> None:
        """Keep only what is used again before the next call."""
        if len(self) > MAX_PARTS:
            self.older = self.copy()
            self.clear()


class CachedTokenizer:
    """Encodes texts to the ids that ``tokenizers`` gives for ``path``, without special tokens.

    The strings of special tokens in a text are ordinary text. Latin words go
    to the BPE model directly, in the form that the tokenizer's own
    preparation was seen to give them; everything else takes that preparation.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self.first, self.later = _Recent(partial(self._word, "")), _Recent(partial(self._word, " "))
        self.latin, self.parts = _Recent(self._latin_word), _Recent(self._part)
        self.caches = (self.first, self.later, self.latin, self.parts)
        forms = [(space, lower) for space in (True, False) for lower in (True, False)]
        self.form = next((f for f in forms if all(self._pieces(w) == [_piece(w, *f)] for w in (" Aé", "Aé"))), None)

    def _pieces(self, part: str) -> list[str]:
        text = self.normalizer.normalize_str(part) if self.normalizer else part
        return [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(text)]

    def _ids(self, pieces: list[str]) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for piece in pieces for token in self.model.tokenize(piece)])

    def _part(self, part: str) -> bytes:
        return self._ids(self._pieces(part))

    def _latin_word(self, word: str) -> bytes:
        return self._ids([_piece(word, *self.form)])

    def _word(self, lead: str, word: str) -> bytes:
        core = word.rstrip(punctuation)
        if self.form and core.isalpha() and max(core) < "ɐ" and "İ" not in core:
            return self.latin[lead + core] + (self.parts[word[len(core):]] if len(core) < len(word) else b"")
        return b"".join([self.parts[p] for p in _PARTS.split(lead + word) if p])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; NULL is empty."""
        if not text:
            return b""
        for cache in self.caches:
            cache.forget()
        if self.form and self.form[1] and "Σ" not in text:  # the one letter that Python lower-cases by its place
            text = text.lower()
        if _SPACES_TOGETHER.search(text):
            return b"".join(map(self.first.__getitem__, _WORDS.split(text)))
        first, *later = text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


_LOADED: dict[str, CachedTokenizer] = {}
KEPT_BETWEEN_TASKS.append(_LOADED)


def cached_tokenizer(path: str) -> CachedTokenizer:
    """This process's tokenizer for ``path``, so that tasks share its cache."""
    if path not in _LOADED:
        _LOADED[path] = CachedTokenizer(path)
    return _LOADED[path]
