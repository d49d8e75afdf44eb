"""Token ids of whole texts by a tokenizer file, with a memory of pieces already encoded.

Byte-pair tokenizers that first split at words never merge across certain places: before white
space that follows other text, and between letters and the punctuation after them. Texts are cut
at such places, and every distinct piece is encoded once per worker.
"""

from __future__ import annotations

import os
import re

import numpy as np

_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_MARKS = re.escape(".,;:!?&*$%#|")
_PIECES = re.compile(rf"\s*[{_LETTERS}]+(?=[{_MARKS}\s]|\Z)|[{_MARKS}]\S*|\s*\S+|\s+")
_SPACELESS = re.compile(rf"[{_LETTERS}]+(?=[{_MARKS}\s]|\Z)|[{_MARKS}]\S*|\S+")
_RARE_SPACE = re.compile(r"[^\S \t\n\r]")

MEMORY = 700_000
_encoders: dict[str, "Encoder"] = {}


def encoder(path: str) -> "Encoder":
    """The worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = self._tokenizer.get_added_tokens_decoder()
        self._names = [t.content for t in special.values()]
        self._break_id = max(special, default=None)
        self._break = special[self._break_id].content if special else None
        self._known: dict[str, bytes] = {}
        # tokenizers that drop white space or case need fewer distinct pieces
        spaceless = self._plain("\n a  b ") == self._plain("a b")
        self._split = (_SPACELESS if spaceless else _PIECES).findall
        self._folds_case = self._plain("THE ÄÉ") == self._plain("the äé")

    def _folded(self, text: str) -> str:
        """The text in lower case if the tokenizer would lower it anyway; beyond Latin-1 the rules are its own."""
        if self._folds_case:
            try:
                text.encode("latin-1")
                return text.lower()
            except UnicodeEncodeError:
                pass
        return text

    def _plain(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Encodes new pieces in one call, held apart by a special token, which nothing merges with."""
        if len(self._known) > MEMORY:
            self._known.clear()
        new = [p for p in pieces if p not in self._known]
        if not new:
            return
        encoded = self._tokenizer.encode_batch_fast([self._break.join(new)], add_special_tokens=False)[0]
        ids = np.asarray(encoded.ids, "<u4")
        data, start = ids.tobytes(), 0
        for piece, cut in zip(new, [*(4 * np.flatnonzero(ids == self._break_id)).tolist(), len(data)], strict=True):
            self._known[piece] = data[start:cut]
            start = cut + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. A text with rare kinds of space or with the name of a special
        token in it is encoded as it stands."""
        if self._break is None:
            return [self._plain(t) for t in texts]
        whole = [bool(_RARE_SPACE.search(t)) or any(n in t for n in self._names) for t in texts]
        split = [[] if w else self._split(self._folded(t)) for t, w in zip(texts, whole)]
        self._learn(set().union(*split))
        find = self._known.__getitem__
        return [self._plain(t) if w else b"".join(map(find, s)) for t, w, s in zip(texts, whole, split)]
