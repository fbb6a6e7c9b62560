"""Token ids of whole texts, with a memory of the words seen."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: White space as the tokenizers' patterns know it.
SPACE = "\t-\r \x85\xa0  -     　"
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
RUN = re.compile(f"[{SPACE}][ \n]")
SINGLE_MARK = re.compile("(?<=[a-z0-9\xdf-\xf6\xf8-\xff])([.,;:!?])(?![^ \n])")
NOT_LATIN = re.compile("[^\x00-\xff]")
BAR, TOGETHER = "|", 2_000  # what stands between units that are encoded together, and how many are


class Encoder:
    """Ids as the tokenizer gives them for the whole text, without special tokens around it.

    Strings of special tokens inside a text become those tokens, as the tokenizer
    reads them by default; with ``plain`` they are ordinary text.

    No token of a word-level tokenizer reaches from a word into the white space
    behind it, so a text's ids are those of its units (white space, then a word)
    one after another.  The ids of the first ``most`` units met are kept: frequent
    words come early.
    """

    def __init__(self, path: str, most: int = 500_000, plain: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self._forget(most)
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.drops_space = encode("a b") == encode("\n\ta\xa0 b ") == encode("a") + encode("b")
        # Capitals and marks behind a word then make no new units.
        self.lowers = encode("Ab, C1.") == encode("ab") + encode(",") + encode("c1") + encode(".")

    def _forget(self, most: int) -> None:
        self.most = most
        self.spaced: dict[str, bytes] = {}  # by the word behind one space, or by line break and word
        self.exact: dict[str, bytes] = {}
        self.drops_space = self.lowers = False

    def encoded(self, units: list[str]) -> list[bytes]:
        """The ids of each unit by itself."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]

    def encoded_together(self, units: list[str]) -> list[bytes]:
        """As ``encoded``, for units without white space inside that start with some or come
        from a tokenizer that drops it: such units do not change each other's ids."""
        barred = [unit for unit in units if BAR in unit]
        plain = [unit for unit in units if BAR not in unit]
        glue = f" {BAR} " if self.drops_space else f" {BAR}"
        texts = [glue.join([*plain[at:at + TOGETHER], ""]) for at in range(0, len(plain), TOGETHER)]
        (bar,) = self.tokenizer.encode(f" {BAR}", add_special_tokens=False).ids
        ids = np.array([i for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) for i in e.ids], np.uint32)
        stops = (4 * np.flatnonzero(ids == bar)).tolist()
        data = ids.tobytes()
        found = dict(zip(plain, [data[a:b] for a, b in zip([0, *(stop + 4 for stop in stops)], stops, strict=False)], strict=True))
        found |= zip(barred, self.encoded(barred))
        return [found[unit] for unit in units]

    def _units(self, text: str) -> tuple[list[str], list[str]]:
        """The text's units in order: first exact ones, then those with a space before them."""
        if self.drops_space and not any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # which split() takes for white space
            if self.lowers and not NOT_LATIN.search(text):
                text = SINGLE_MARK.sub(r" \1", text.lower())
            return text.split(), []
        if RUN.search(text):
            return UNIT.findall(text), []
        first, *units = text.replace("\n", " \n").split(" ")
        return [first], units

    def all_ids(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; new units of all texts are encoded together."""
        split = [self._units(text) for text in texts]
        added = []
        for side, (known, space) in enumerate(((self.exact, ""), (self.spaced, " "))):
            new = list({unit for units in split for unit in filterfalse(known.__contains__, units[side])})
            encode = self.encoded_together if space or self.drops_space else self.encoded
            known.update(zip(new, encode([unit if unit[:1] == "\n" else space + unit for unit in new]) if new else ()))
            added.append((known, new))
        ids = [b"".join(chain(map(self.exact.__getitem__, exact), map(self.spaced.__getitem__, spaced))) for exact, spaced in split]
        if len(self.spaced) + len(self.exact) > self.most:
            for known, new in added:
                for unit in new:
                    del known[unit]
        return ids

    def ids(self, text: str) -> bytes:
        return self.all_ids([text])[0]


def grouped(values: pa.Array, most: int = 1 << 20) -> Iterator[list[str]]:
    """The texts of an Arrow array, null as empty, in lists of about ``most`` characters."""
    texts, held = [], 0
    for value in values:
        texts.append(value.as_py() or "")
        held += len(texts[-1])
        if held >= most:
            yield texts
            texts, held = [], 0
    if texts:
        yield texts


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
