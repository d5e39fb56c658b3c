"""Encode and decode with a byte-pair vocabulary file, one piece at a time.

A text is cut where the library would cut it anyway, and each distinct piece
is encoded once per task process.  A long stretch without such a place is cut
in halves, the halves are encoded on their own, and windows around each join
are encoded again, growing until both sides agree.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space before a visible character starts a new piece in both kinds of
#: vocabulary; the ranges hold no character that any library counts as space.
CUT = re.compile("(?: )(?=[!-~¡-ᙿ])")
LEAF = 1024
KEPT_PIECES = 1_000_000
FIRST_PIECES = 100_000  # kept from one task to the next
PIECES_AT_ONCE = 256
#: Stands between pieces that are encoded together; no other character has its token.
MARK = "\x01"


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies: itself
    where it is visible in Latin-1, else the next free character from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PieceCodec:
    """Encodes and decodes whole texts exactly as the vocabulary's library does."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.special = {x["content"] for x in described["added_tokens"]}
        self.joins = not described["normalizer"]  # texts reach the merges unchanged
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.kept: dict[str, bytes] = {}
        self._bytes: list[bytes] | None = None
        self._byte_strings: pa.BinaryArray | None = None  # the same as a column
        self.mark = self._plain([" " + MARK])[0]

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each whole text, without added special tokens."""
        if len(self.kept) > KEPT_PIECES:
            self.forget_pieces()
        cut = []
        for text in texts:
            # A normalizer of words takes a line break for a space.
            rest = CUT.split(text) if self.joins else text.replace("\n", " ").split(" ")
            cut.append((rest.pop(0), rest))
        new = set().union(*[rest for _, rest in cut]).difference(self.kept)
        long = {x for x in new if len(x) > LEAF}
        short = [x for x in new if len(x) <= LEAF]
        self._keep([x for x in short if MARK not in x])
        self.kept.update((x, _packed(self._piece(" " + x))) for x in short if MARK in x)
        self.kept.update((x, _packed(self._piece(" " + x))) for x in long)
        find = self.kept.__getitem__
        together = list({first for first, _ in cut if len(first) <= LEAF})
        firsts = dict(zip(together, map(_packed, self._plain(together))))
        found = [np.frombuffer((firsts[first] if first in firsts else _packed(self._piece(first)))
                               + b"".join(map(find, rest)), np.uint32) for first, rest in cut]
        for x in long:
            del self.kept[x]
        return found

    def forget_pieces(self) -> None:
        """Keep only the pieces that came first; frequent ones are among them."""
        self.kept = dict(islice(self.kept.items(), FIRST_PIECES))

    def _keep(self, pieces: list[str]) -> None:
        """Encode pieces that follow a space, many in one text with marks between."""
        groups = [pieces[k:k + PIECES_AT_ONCE] for k in range(0, len(pieces), PIECES_AT_ONCE)]
        between = f" {MARK} "
        texts = [f" {between.join(group)} {MARK}" for group in groups]
        for group, ids in zip(groups, self._plain(texts)):
            ids = np.array(ids, np.uint32)
            ends = 4 * (np.flatnonzero(ids == self.mark[-1]) + 1)
            starts, packed = np.append(0, ends[:-1]).tolist(), ids.tobytes()
            ends = (ends - 4 * len(self.mark)).tolist()
            self.kept.update(zip(group, [packed[a:b] for a, b in zip(starts, ends)]))

    def encode(self, text: str) -> list[int]:
        """Token ids of one whole text."""
        return self.encode_texts([text])[0].tolist()

    def _piece(self, piece: str) -> list[int]:
        if len(piece) > LEAF and self.joins:
            return self._unsplit(piece)
        return self._plain([piece])[0] if piece else []

    def _unsplit(self, text: str) -> list[int]:
        """A long piece: its pre-tokens in turn, long ones from halves."""
        if any(x in text for x in self.special):
            return self._plain([text])[0]
        spans = [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        short = [x for x in dict.fromkeys(spans) if len(x) <= LEAF]
        ids = dict(zip(short, self._plain(short)))
        return [i for x in spans for i in (ids[x] if x in ids else self.encode_halves(x))]

    def encode_halves(self, text: str, leaf: int = LEAF) -> list[int]:
        """One pre-token of any length, from leaves that are encoded in one batch."""
        leaves = [text[k:k + leaf] for k in range(0, len(text), leaf)]
        parts = self._plain(leaves)
        while len(parts) > 1:
            parts = [self.join(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k]
                     for k in range(0, len(parts), 2)]
        return parts[0] if parts else []

    def join(self, left: list[int], right: list[int], width: int = 8) -> list[int]:
        """The encoding of two neighbouring parts of one pre-token.

        The window around the join grows until its encoding starts as the left
        part has it and ends as the right part has it.  Every pair of
        neighbouring tokens has then come from one real encoding, which makes
        the whole sequence the encoding of the whole text.
        """
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            while a and self.token_bytes(left[a])[0] & 0xC0 == 0x80:
                a -= 1  # not inside a character
            while b < len(right) and self.token_bytes(right[b])[0] & 0xC0 == 0x80:
                b += 1
            window = self._plain([self.decode(left[a:] + right[:b])])[0]
            same_left = a == 0 or window[:2] == left[a:a + 2]
            same_right = b == len(right) or window[-2:] == right[b - 2:b]
            if same_left and same_right:
                return left[:a] + window + right[b:]
            width *= 2

    def token_bytes(self, token: int) -> bytes:
        if self._bytes is None:
            of = byte_characters()
            table = [b""] * self.library.get_vocab_size(with_added_tokens=True)
            for word, k in self.library.get_vocab(with_added_tokens=True).items():
                table[k] = (word.encode() if word in self.special
                            else bytes(of[c] for c in word) if all(c in of for c in word)
                            else word.encode())
            self._bytes = table
        return self._bytes[token]

    def decode(self, ids: list[int]) -> str:
        """The text of byte-level token ids, special tokens included."""
        if self._bytes is None:
            self.token_bytes(0)
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")

    def decode_texts(self, token_ids: pa.ListArray) -> pa.StringArray:
        """``decode`` of each list, without a Python object for each token."""
        if self._bytes is None:
            self.token_bytes(0)
        if self._byte_strings is None:
            self._byte_strings = pa.array(self._bytes, pa.binary())
        ends = np.cumsum([0, *pc.list_value_length(token_ids).to_pylist()]).astype(np.int32)
        parts = pa.ListArray.from_arrays(pa.array(ends), self._byte_strings.take(token_ids.flatten()))
        texts = pc.binary_join(parts, b"").to_pylist()
        return pa.array([x.decode("utf-8", "replace") for x in texts], pa.string())


@lru_cache(maxsize=4)
def codec(path: str) -> PieceCodec:
    """One codec for each vocabulary file and process."""
    return PieceCodec(path)
