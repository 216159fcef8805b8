"""Token ids of many texts, from a byte-level BPE file of the ``tokenizers`` library.

Such a tokenizer never merges over a space between two other characters, nor over the end of a word before
a punctuation mark, so a text's ids are those of its pieces cut there. Every distinct piece is encoded once
and remembered, since encoding costs about ten microseconds a word and finding a known word a small part of it.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from coinlake.llm.words import mix, seeds, text_bytes

REMEMBERED = 4_000_000  # pieces; beyond, the memory starts anew
SALT = seeds(2, salt=21)
SPACE = 0x20
MARKS = b".,;:!?"
PRINTED = np.zeros(256, bool)
PRINTED[0x21:0x7F] = True
# first bytes of two-byte characters and of most longer ones; the others may begin a kind of white space
LEADS = np.zeros(256, bool)
LEADS[0xC3:0xE0] = LEADS[0xE4:0xF5] = True
LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
# first bytes of two-byte characters that are all letters, but for the signs of multiplication and division
LETTER_LEADS = np.zeros(256, bool)
LETTER_LEADS[0xC3:0xCA] = LETTER_LEADS[0xD0:0xD2] = True
SIGNS = np.zeros(256, bool)
SIGNS[[0x97, 0xB7]] = True
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks for the first n of eight bytes


class PieceEncoder:
    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        size = self.tokenizer.get_vocab_size()
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.cuts = np.zeros(256, bool)
        self.cuts[[SPACE, *MARKS]] = True
        for token in self.tokenizer.get_added_tokens_decoder().values():
            self.cuts[[byte for byte in token.content.encode() if byte != SPACE]] = False  # these stay whole in texts
        self._forget()

    def _forget(self) -> None:
        # piece 0 is the end of a text; the arrays have room for more pieces and ids than there are
        self.pieces = self.used = 1
        self.known = np.zeros(1, np.uint64)  # hashes of pieces
        self.first, self.count = np.zeros(1, np.int64), np.ones(1, np.int64)  # where their ids are in ids
        self.ids = np.zeros(1, np.uint32)
        self.slots = np.full(1 << 16, -1, np.int32)  # a piece stands at its hash, or in the next free slot

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and where each text's ids begin and end."""
        data, offsets = text_bytes(texts)
        starts = self._starts(data, offsets)
        if self.pieces > REMEMBERED:
            self._forget()
        piece = np.zeros(0, np.int32)
        if len(starts):
            bounds = np.append(starts, len(data))
            hashes = _hashes(data, bounds)
            piece = self._find(hashes)
            new = np.flatnonzero(piece < 0)
            if len(new):
                distinct, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
                piece[new] = self._learn(data, bounds, new[at], distinct)[which]
        self.ids[0] = end_id
        ends = np.searchsorted(starts, offsets[1:])
        piece = np.insert(piece, ends, 0)
        count = self.count[piece]
        sums = np.append(0, np.cumsum(count))
        ids = self.ids[np.arange(sums[-1]) + np.repeat(self.first[piece] - sums[:-1], count)]
        return ids, np.append(0, sums[ends + np.arange(1, len(texts) + 1)])

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start."""
        at = np.flatnonzero(self.cuts[data[1:-1]]) + 1
        after_space = PRINTED[data[at + 1]] | LEADS[data[at + 1]]
        cut = np.zeros(len(data), bool)
        cut[at] = np.where(data[at] == SPACE, _solid(data, at) & after_space, _letter(data, at))
        # a space whose neighbour belongs to another text is no place to cut
        cut[offsets[1:-1][offsets[1:-1] > 0] - 1] = False
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(cut)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1."""
        last = len(self.slots) - 1
        slot = (hashes & np.uint64(last)).astype(np.int64)
        piece = self.slots[slot]
        others = np.flatnonzero((piece >= 0) & (self.known[piece] != hashes))
        while len(others):
            slot[others] = slot[others] + 1 & last
            piece[others] = found = self.slots[slot[others]]
            others = others[(found >= 0) & (self.known[found] != hashes[others])]
        return piece

    def _place(self, pieces: np.ndarray) -> None:
        """Give new pieces their slots."""
        last = len(self.slots) - 1
        slot = (self.known[pieces] & np.uint64(last)).astype(np.int64)
        while len(pieces):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = pieces[free]
            left = self.slots[slot] != pieces
            slot, pieces = slot[left] + 1 & last, pieces[left]

    def _learn(self, data: np.ndarray, bounds: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Encode new pieces, and return their numbers."""
        spaces = np.append(0, np.cumsum(data == SPACE, dtype=np.int32 if len(data) < 1 << 31 else np.int64))
        heads, tails = bounds[at], bounds[at + 1]
        # pieces whose only space comes first can be encoded as one text, and told apart by it
        plain = (data[heads] == SPACE) & (spaces[tails] - spaces[heads] == 1) & (tails - heads > 1) & _solid(data, tails)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        raw = data.tobytes()
        texts = [raw[a:b] for a, b in zip(heads[order].tolist(), tails[order].tolist(), strict=True)]
        alike = int(plain.sum())
        joined = [b"".join(texts[i : min(i + 500, alike)]).decode() for i in range(0, alike, 500)]
        together = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        apart = [e.ids for e in self.tokenizer.encode_batch_fast([x.decode() for x in texts[alike:]], add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *together])
        counts = np.append(np.diff(np.append(np.flatnonzero(self.spaced[ids]), len(ids))), [len(x) for x in apart]).astype(np.int64)
        ids = np.append(ids, np.array([i for x in apart for i in x], np.uint32))

        pieces, used = self.pieces + len(at), self.used + len(ids)
        self.known, self.first, self.count = (_roomy(x, pieces) for x in (self.known, self.first, self.count))
        self.ids = _roomy(self.ids, used)
        own = slice(self.pieces, pieces)
        self.known[own], self.count[own] = hashes[order], counts
        self.first[own] = self.used + np.cumsum(counts) - counts
        self.ids[self.used : used] = ids
        numbers = np.empty(len(at), np.int32)
        numbers[order] = np.arange(self.pieces, pieces)
        if 2 * pieces > len(self.slots):
            self.slots = np.full(4 << pieces.bit_length(), -1, np.int32)
            self._place(np.arange(1, pieces, dtype=np.int32))
        else:
            self._place(numbers)
        self.pieces, self.used = pieces, used
        return numbers


def _roomy(array: np.ndarray, size: int) -> np.ndarray:
    """The array, or a copy of at least twice its length if it is shorter than ``size``."""
    return array if size <= len(array) else np.append(array, np.empty(max(size, 2 * len(array)) - len(array), array.dtype))


def _solid(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely no white space."""
    return PRINTED[data[at - 1]] | (data[at - 1] >= 0x80) & (data[at - 2] >= 0xC3) & (data[at - 2] < 0xE0)


def _letter(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely a letter."""
    last, lead = data[at - 1], data[at - 2]
    return LETTERS[last] | (last >= 0x80) & (last < 0xC0) & LETTER_LEADS[lead] & ~((lead == 0xC3) & SIGNS[last])


def _hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each piece, the same for equal pieces within this process."""
    starts, lengths = bounds[:-1], np.diff(bounds)
    padded = np.append(data, np.zeros(16, np.uint8))
    eight = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    head = eight[starts] & FIRST_BYTES[np.minimum(lengths, 8)]
    tail = eight[starts + 8] & FIRST_BYTES[np.clip(lengths - 8, 0, 8)]
    hashes = mix(mix(head + lengths.astype(np.uint64) * SALT[0]) ^ tail * SALT[1])
    long = np.flatnonzero(lengths > 16)
    raw = data.tobytes()
    whole = [hash(raw[a:b]) for a, b in zip(starts[long].tolist(), bounds[long + 1].tolist(), strict=True)]
    hashes[long] = np.array(whole, np.int64).view(np.uint64)
    return hashes
