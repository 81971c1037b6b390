"""Byte-level BPE: token ids of whole texts, and texts of token ids, in constant memory.

Encoding is a transducer with bounded lookahead. Merges are applied in the order of the
merge list, so text that follows a place can change token boundaries before it only
through a chain of merges, each one later in the list and further left than the one
before. ``sufficient_lookahead`` finds the longest such chain of a given list. Bytes are
read into a window, merged, and every token that ends more than this lookahead before the
window's end is final and leaves; the rest stays for the next window. So an unbroken run
of letters or blanks of any length is encoded exactly without being held as symbols.

Decoding maps ids to bytes and feeds them block by block to an incremental UTF-8 decoder,
which keeps the bytes of an unfinished character between blocks.

Defined cases: null and empty texts have no tokens (an empty binary, decoded as an empty
text). Strings of special tokens in a text become that token. Bytes that are no UTF-8
decode to U+FFFD; an id outside the vocabulary is an error.
"""

from __future__ import annotations

import codecs
import heapq
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level BPE cuts a text before merging: contractions, words, numbers, signs, blanks.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A piece always starts at a blank that follows something else, so texts can be cut there.
CUT = regex.compile(r"(?<=\S) ")
BLOCK = 1 << 16
# Pieces up to this length are remembered, so many at a time; longer ones are rarely met again.
REMEMBERED, GENERATION = 32, 1 << 17


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes after which no further text can change a token boundary.

    Consider two texts that agree up to some place, and the leftmost boundary by which
    their tokens differ. A merge (x, y) can move this difference to the boundary between x
    and y only if y reaches the earlier difference: either y was the left part of the merge
    that made it, or y grew to the right out of that merge's result. Both ways the
    difference moves by the length of the earlier merge's left part.
    """
    by_left: dict[bytes, int] = {}  # token -> furthest move through a merge with it on the left
    by_start: dict[bytes, int] = {}  # token -> the same through a merge that made it or its beginning
    most = 0
    for x, y in merges:
        moved = max(len(y), by_left.get(y, 0), by_start.get(y, 0))
        most = max(most, moved)
        by_left[x] = max(by_left.get(x, 0), moved + len(x))
        by_start[x + y] = max(by_start.get(x + y, 0), moved + len(x), by_start.get(x, 0))
    return most


@dataclass
class Vocabulary:
    """Tokens by id, merges of two ids as (place in the merge list, merged id), special tokens."""

    tokens: list[bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]
    lookahead: int
    byte_ids: list[int] = field(default_factory=list)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for
    themselves, the others for the code points from 256 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file (JSON) that describes a plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    cut, model, added = spec["pre_tokenizer"] or {}, spec["model"], spec["added_tokens"]
    plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
    if not plain or spec["normalizer"] or model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError(f"{path} has special tokens that take in what is around them")
    letters = _byte_letters()

    def raw(token: str) -> bytes:
        return bytes(letters[c] for c in token)

    ids = {raw(t): i for t, i in model["vocab"].items()}
    pairs = [tuple(raw(t) for t in (m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    made = {bytes([b]) for b in range(256)}
    for x, y in pairs:
        if x not in made or y not in made:
            raise ValueError(f"{path} merges {x!r} and {y!r} before both exist")
        made.add(x + y)
    special = {t["content"]: t["id"] for t in added}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in [*ids.items(), *((t.encode(), i) for t, i in special.items())]:
        tokens[i] = token
    merges = {(ids[x], ids[y]): (rank, ids[x + y]) for rank, (x, y) in enumerate(pairs)}
    return Vocabulary(tokens, merges, special, sufficient_lookahead(pairs), [ids[bytes([b])] for b in range(256)])


def merged(data: bytes, vocabulary: Vocabulary) -> list[int]:
    """Token ids of ``data`` taken as one whole piece: earliest merges first, from the left."""
    ids, merges = [vocabulary.byte_ids[b] for b in data], vocabulary.merges
    n = len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(*m, i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := merges.get((ids[i], ids[i + 1])))]
    heapq.heapify(queue)
    # (rank, merged id, place) of one merge sort like (rank, place): a rank has one merged id.
    while queue:
        _, new, i, x, y = heapq.heappop(queue)
        j = after[i]
        if ids[i] != x or j >= n or ids[j] != y:
            continue  # one of the two has been merged meanwhile
        ids[i], ids[j] = new, -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if m := merges.get((new, ids[k])):
                heapq.heappush(queue, (*m, i, new, ids[k]))
        if (h := before[i]) >= 0 and (m := merges.get((ids[h], new))):
            heapq.heappush(queue, (*m, h, ids[h], new))
    return [i for i in ids if i >= 0]


def stable_tokens(chunks: Iterable[bytes], vocabulary: Vocabulary) -> Iterator[list[int]]:
    """Token ids of one piece that arrives in chunks, each given out once nothing can change it."""
    rest = b""
    for chunk in chunks:
        rest += chunk
        settled = len(rest) - vocabulary.lookahead
        if settled <= 0:
            continue
        out, end = [], 0
        for i in merged(rest, vocabulary):
            if end + len(vocabulary.tokens[i]) >= settled:
                break
            end += len(vocabulary.tokens[i])
            out.append(i)
        rest = rest[end:]
        yield out
    yield merged(rest, vocabulary)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class Encoder(dict):
    """Piece -> packed token ids, worked out when first asked for.

    Two generations of pieces are kept: when the younger one is full it replaces the
    older, from which pieces still in use come back.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.older = vocabulary, {}
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > REMEMBERED:
            chunks = (piece[i : i + 4096].encode("utf-8", "replace") for i in range(0, len(piece), 4096))
            return b"".join(map(_packed, stable_tokens(chunks, self.vocabulary)))
        if len(self) >= GENERATION:
            self.older = dict(self)
            self.clear()
        out = self.older.get(piece) or _packed(merged(piece.encode("utf-8", "replace"), self.vocabulary))
        self[piece] = out
        return out

    def _plain(self, text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            cut = CUT.search(text, at + BLOCK)
            end = cut.start() if cut else len(text)
            yield b"".join(map(self.__getitem__, PIECES.findall(text[at:end])))
            at = end

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, each as four bytes, lowest first."""
        parts = self.special.split(text) if self.special else [text]
        ids = self.vocabulary.special
        return b"".join(x for i, p in enumerate(parts) for x in ([_packed([ids[p]])] if i % 2 else self._plain(p)))


def decode(ids: bytes, vocabulary: Vocabulary) -> str:
    """The text of packed token ids."""
    reader, numbers = codecs.getincrementaldecoder("utf-8")("replace"), np.frombuffer(ids, "<u4")
    out = []
    for at in range(0, len(numbers), BLOCK):
        out.append(reader.decode(b"".join(map(vocabulary.tokens.__getitem__, numbers[at : at + BLOCK].tolist()))))
    return "".join([*out, reader.decode(b"", final=True)])


def token_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of a text column as binary: unsigned 32-bit integers, lowest byte first.

    The vocabulary (a few MB, whatever the data) travels with the function.
    """

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield pd.Series([encoder.encode(t or "") for t in texts], dtype=object)

    return encoded(text)


def token_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a column of packed token ids."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield pd.Series([decode(x or b"", vocabulary) for x in packed], dtype=object)

    return decoded(ids)
