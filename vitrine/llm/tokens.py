"""Token ids of text columns, with each distinct word encoded once.

A tokenizer that drops white space and never joins letters across it gives a
text the ids of its words in turn. Encoding the distinct words of a batch and
looking the rest up takes a fraction of the time of encoding whole texts.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vitrine.llm.words import gather, split_words

#: Letters, then ASCII signs other than the apostrophe, which some tokenizers
#: keep with the letters after it ("'s").
_LETTERS_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


#: Bytes of text encoded at once: fewer mean less memory, more mean fewer repeated look-ups.
ENCODED_BYTES = 4 << 20


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Ids of whole texts by a word tokenizer; remembers words in about ``room`` bytes."""

    def __init__(self, path: str, room: int = 128 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._room, self._used = room, 0
        self._known: dict[str, bytes] = {"": b""}
        one, two, both = self._encode(["ab.", "cd", "ab.\n cd"])
        if one + two != both or self._encode(["ab"]) + self._encode(["."]) != [one[:-4], one[-4:]]:
            raise ValueError(f"{path} does not encode words one by one")
        self._lower = self._encode(["AB"]) == self._encode(["ab"])

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids begin; a null text has none."""
        words, bounds = split_words(texts, self._lower)
        if not len(words):
            return np.empty(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        parts = [m.groups() if (m := _LETTERS_SIGNS.fullmatch(w)) else (w, "")
                 for w in words.dictionary.to_pylist()]
        if self._used > self._room:
            self._known, self._used = {"": b""}, 0
        known = self._known
        new = list({p for pair in parts for p in pair if p not in known})
        codes = self._encode(new)
        known.update(zip(new, codes))
        self._used += sum(map(len, codes)) + sum(map(len, new)) + 180 * len(new)  # objects and their places
        coded = [known[a] + known[b] for a, b in parts]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        ids = np.frombuffer(b"".join(coded), "<u4")
        codes = np.asarray(words.indices)
        own = lengths[codes]
        flat = ids[gather((np.cumsum(lengths) - lengths)[codes], own)]
        return flat, np.concatenate(([0], np.cumsum(own)))[bounds]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, which keeps its words from task to task."""
    return WordEncoder(path)
