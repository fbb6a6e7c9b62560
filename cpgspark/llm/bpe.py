"""Byte-level BPE, encoded by segment trees over the ranks of neighbouring pairs.

Each piece of a text starts as its bytes.  A tree holds the merge rank of every
pair of neighbours, and its root names the leftmost pair of the lowest rank.  A
merge changes that pair and its two neighbours only, so the tree is mended in
logarithmically many nodes, until no pair can be merged.  Short pieces are
merged together, one tree a row; long ones have a tree each.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from cpgspark.llm.storage import read
from cpgspark.llm.tokens import Encoder, grouped, tokenizer_file

#: How byte-level tokenizers part a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONG = 6  # pieces of over 2 ** 6 bytes have a tree of their own
BLOCK = 1 << 16  # bytes of pieces merged together
NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others in turn from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (chr(256 + i) for i in range(256))
    return [chr(b) if b in shown else next(hidden) for b in range(256)]


class Merges:
    """Merge ranks by pairs of ids."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in merges]
        left, right = (np.array([vocab[pair[side]] for pair in pairs], np.int64) for side in (0, 1))
        self.made = np.array([vocab["".join(pair)] for pair in pairs], np.int64)
        keys = left << 32 | right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.rank = dict(zip(zip(left.tolist(), right.tolist()), range(len(pairs))))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NONE)


def merge_long(ids: list[int], merges: Merges) -> list[int]:
    """The ids of one piece after all merges."""
    n = len(ids)
    width = 1 << (n - 1).bit_length()
    worst = (len(merges.made), 0)
    rank = lambda a, b, at: (merges.rank.get((ids[a], ids[b]), worst[0]), at)
    tree = [worst] * width + [rank(i, i + 1, i) for i in range(n - 1)] + [worst] * (width - n + 1)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after, before = [*range(1, n), -1], [*range(-1, n - 1)]
    while tree[1][0] < worst[0]:
        best, at = tree[1]
        gone, ids[at] = after[at], int(merges.made[best])
        ids[gone], after[at] = -1, after[gone]
        changed = [(gone, worst), (at, worst if after[at] < 0 else rank(at, after[at], at))]
        if after[at] >= 0:
            before[after[at]] = at
        if before[at] >= 0:
            changed.append((before[at], rank(before[at], at, before[at])))
        for leaf, value in changed:
            node = leaf + width
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least
    return [i for i in ids if i >= 0]


def merge_rows(ids: np.ndarray, merges: Merges) -> np.ndarray:
    """Many short pieces at once: a row of ids each, -1 behind its end and, in the
    result, where an id was merged into the one before."""
    n, size = ids.shape
    width = 1 << max(size - 1, 1).bit_length()
    bits = width.bit_length()
    tree = np.full((n, 2 * width), NONE)
    ranked = lambda ranks, at: np.where(ranks == NONE, NONE, ranks << bits | at)
    tree[:, width:width + size - 1] = ranked(merges.ranks(ids[:, :-1], ids[:, 1:]), np.arange(size - 1))
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    # Neighbours by place; place ``size`` stands for none and holds an id that merges with nothing.
    ids = np.append(ids, np.full((n, 1), -1), axis=1)
    after = np.tile(np.minimum(np.arange(1, size + 2), size), (n, 1))
    before = np.tile(np.append(np.arange(-1, size - 1), size) % (size + 1), (n, 1))
    rows = np.flatnonzero(tree[:, 1] != NONE)
    while len(rows):
        root = tree[rows, 1]
        at = root & (1 << bits) - 1
        gone = after[rows, at]
        ids[rows, at] = merges.made[root >> bits]
        ids[rows, gone] = -1
        following, previous = after[rows, gone], before[rows, at]
        after[rows, at] = following
        before[rows, following] = at
        tree[rows, width + gone] = NONE
        new = ids[rows, at]
        tree[rows, width + at] = ranked(merges.ranks(new, ids[rows, following]), at)
        has = previous < size
        tree[rows[has], width + previous[has]] = ranked(merges.ranks(ids[rows, previous], new), previous)[has]
        for node in (width + gone, width + at, width + np.where(has, previous, at)):
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        rows = rows[tree[rows, 1] != NONE]
    return ids[:, :size]


class TreeEncoder(Encoder):
    """Ids as the tokenizers library gives them for a byte-level BPE file."""

    def __init__(self, path: str, most: int = 200_000):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, before = stored["model"], stored["pre_tokenizer"]
        odd = [token for token in stored["added_tokens"] if token["lstrip"] or token["rstrip"] or token["single_word"]]
        if (model["type"] != "BPE" or before["type"] != "ByteLevel" or before["add_prefix_space"] or stored["normalizer"]
                or model.get("ignore_merges") or odd):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        self._forget(most)
        letters = byte_letters()
        vocab = model["vocab"]
        self.merges = Merges(vocab, model["merges"])
        self.parts = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.first = np.array([vocab[letter] for letter in letters], np.int64)
        self.added = {token["content"]: token["id"] for token in stored["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None

    def _pieces(self, unit: str) -> list[str | int]:
        """The parts of a unit that are merged each for itself, and ids of special tokens."""
        found: list[str | int] = []
        for turn, part in enumerate(self.marks.split(unit) if self.marks else [unit]):
            if turn % 2:
                found.append(self.added[part])
            else:  # letters and digits of the library's own Unicode version
                found += [part[a:b] for _, (a, b) in self.parts.pre_tokenize_str(part)]
        return found

    def encoded(self, units: list[str]) -> list[bytes]:
        marked = self.marks and self.marks.search("\n".join(units))
        pieces = [PIECES.findall(unit) if unit.isascii() and not marked else self._pieces(unit) for unit in units]
        distinct = set(chain.from_iterable(pieces))
        known = {i: array("I", [i]).tobytes() for i in self.added.values()}
        by_size: dict[int, list[tuple[str, bytes]]] = defaultdict(list)
        for piece in distinct.difference(known):
            data = piece.encode()
            by_size[(len(data) - 1).bit_length()].append((piece, data))
        # Few enough rows at once for their trees to stay in the processor's cache.
        blocks = ((bits, group[at:at + (BLOCK >> bits) + 1]) for bits, group in by_size.items()
                  for at in range(0, len(group), (BLOCK >> bits) + 1))
        for bits, group in blocks:
            names, data = zip(*group)
            if bits > LONG:
                ids = [merge_long(self.first[np.frombuffer(piece, np.uint8)].tolist(), self.merges) for piece in data]
                known |= {name: array("I", found).tobytes() for name, found in zip(names, ids)}
                continue
            filled = np.arange(1 << bits) < np.fromiter(map(len, data), np.int64, len(data))[:, None]
            ids = np.full(filled.shape, -1, np.int64)
            ids[filled] = self.first[np.frombuffer(b"".join(data), np.uint8)]
            ids = merge_rows(ids, self.merges) if bits else ids
            left = ids >= 0
            stored = ids[left].astype("<u4").tobytes()
            stops = [0, *accumulate((4 * left.sum(axis=1)).tolist())]
            known.update(zip(names, [stored[a:b] for a, b in zip(stops, stops[1:])]))
        return [known[found[0]] if len(found) == 1 else b"".join(map(known.__getitem__, found)) for found in pieces]

    encoded_together = encoded


@lru_cache(maxsize=1)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id stands for."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    found = {i: bytes(map(byte_of.__getitem__, token)) for token, i in stored["model"]["vocab"].items()}
    found |= {token["id"]: token["content"].encode() for token in stored["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def decoded(ids: bytes, tokens: list[bytes]) -> str:
    """The text that ids stand for; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def tree_encoder(path: str) -> TreeEncoder:
    """One encoder for each worker process."""
    return TreeEncoder(path)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids, as little-endian unsigned 32-bit integers, of each row's whole text.

    Null and empty texts have no ids; null doc_ids stay null; repeated rows each give one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tree_encoder(tokenizer_path)
        for batch in batches:
            ids = [found for texts in grouped(batch.column(1)) for found in encoder.all_ids(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids stand for; null ids give an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(tokenizer_path)
        for batch in batches:
            texts = [decoded(ids.as_py() or b"", tokens) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its ids and checksums of them and of the text read back."""
    path = tokenizer_file("byte_bpe_50k.json")
    back = decode_ids(encode_texts(read(spark, tables_dir, "documents"), path), path)
    return back.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
