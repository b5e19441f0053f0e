"""Token ids of whole texts from a byte-level BPE tokenizer file, remembering words already seen.

The file is a ``tokenizers`` definition (JSON).  Its vocabulary is run by
``tiktoken``, which gives the same ids several times faster.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import tiktoken

#: Words remembered by a worker process before it starts afresh (about 200 bytes each).
REMEMBERED = 800_000

#: How byte-level BPE cuts a text before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_of_signs() -> dict[str, int]:
    """The byte behind each sign of a byte-level vocabulary: itself if visible, else numbered from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}


def _encoding(definition: dict) -> tiktoken.Encoding:
    model, special = definition["model"], {t["content"]: t["id"] for t in definition["added_tokens"]}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    sign = _bytes_of_signs()
    ranks = {bytes(sign[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder(dict):
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never joins characters across a single space or line break
    that follows a word, so a word with the separator before it has the same
    ids in every text.  They are kept under the word as bytes (unsigned
    32-bit, little-endian).  Texts with other white space are encoded whole.
    """

    def __init__(self, definition: str):
        super().__init__()
        parsed = json.loads(definition)
        self.encoding = _encoding(parsed)
        ends = (".", "!", "?", "Ċ")
        #: For every id, whether its token ends a sentence or a line.
        self.ends_sentence = np.zeros(self.encoding.n_vocab, dtype=bool)
        self.ends_sentence[[i for token, i in parsed["model"]["vocab"].items() if token.endswith(ends)]] = True

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        line = word[:1] == "\n"
        body = word[1:] if line else word
        found = self.whole(word if line else f" {word}") if body.split() == [body] else None
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        first, *words = text.replace("\n", " \n").split(" ")
        parts = list(map(self.__getitem__, words))
        if first.split() != [first] or None in parts:
            return self.whole(text)
        return self.whole(first) + b"".join(parts)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The process's encoder for a tokenizer definition; its memory serves all later tasks."""
    return Encoder(definition)


def encode_all(definition: str, texts: Iterable[str | None]) -> list[bytes]:
    own = encoder(definition)
    return [own.encode(text or "") for text in texts]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
