"""Words and word shingles of a column of texts, as 64-bit hashes.

A word is a run of bytes other than the space and the ASCII control characters 9 to 13;
A-Z count as a-z. All work is done on whole Arrow columns with numpy, so its cost is a few
nanoseconds a byte. Equal words always have equal hashes; two different words share one with
a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20  # text handled at once, so that numpy's working arrays stay small


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(count: int, salt: int = 0) -> np.ndarray:
    """``count`` fixed pseudo-random odd 64-bit multipliers."""
    start = np.uint64(salt * 1_000_003 + 1)
    return mix((np.arange(count, dtype=np.uint64) + start) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


SPACES = [0x20, *range(0x09, 0x0E)]
WORDS = np.ones(256, np.uint8)  # the kind of each byte: neighbours of one kind form a word, and 0 is none
WORDS[SPACES] = 0
MARKS_APART = WORDS.copy()  # here runs of ASCII punctuation are words of their own
MARKS_APART[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2
BYTE_VALUE = seeds(256, salt=1)
BYTE_VALUE[ord("A") : ord("Z") + 1] = BYTE_VALUE[ord("a") : ord("z") + 1]
BYTE_VALUE[SPACES] = 0
PLACE_VALUE = seeds(1 << 16, salt=2)


@dataclass
class Words:
    """The words of several texts, one after another."""

    hashes: np.ndarray  # uint64, one for each word
    first: np.ndarray  # index of each text's first word; one entry more than texts
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text starts in data; one entry more than texts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``most`` bytes of text; a longer text stays whole."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def split_words(texts: pa.Array, kinds: np.ndarray = WORDS) -> Words:
    data, offsets = text_bytes(texts)
    kind = kinds[data]
    letter = kind > 0
    begins, stops = letter.copy(), letter.copy()
    begins[1:] &= kind[1:] != kind[:-1]
    stops[:-1] &= kind[1:] != kind[:-1]
    full = offsets[:-1] < offsets[1:]  # texts may touch without a space between them
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads] = letter[heads]
    stops[tails] = letter[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if len(starts):
        lengths = np.diff(np.append(starts, len(data)))
        place = np.ones(len(data) - starts[0], np.int32)
        place[0] = 0
        place[starts[1:] - starts[0]] -= lengths[:-1].astype(np.int32)
        np.cumsum(place, out=place)  # each byte's place in its word
        if lengths.max() <= len(PLACE_VALUE):
            value = PLACE_VALUE[place]
        else:
            value = PLACE_VALUE[place & 0xFFFF] * ((place >> 16).astype(np.uint64) * np.uint64(2) + np.uint64(1))
        value *= BYTE_VALUE[data[starts[0] :]]
        hashes = mix(np.add.reduceat(value, starts - starts[0]) + (ends - starts).astype(np.uint64))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the index of each text's first run.

    A text of fewer words has one run, its whole sequence; one without words has none.
    """
    hashes, first = words.hashes, words.first
    counts = np.diff(first)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(min(size, len(hashes))):
        runs[: len(hashes) - k] += hashes[k:] * PLACE_VALUE[k]
    whole = np.arange(len(hashes)) + size <= np.repeat(first[1:], counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    runs[first[short]] = counts[short].astype(np.uint64)
    for k in range(size - 1):
        longer = short[counts[short] > k]
        runs[first[longer]] += hashes[first[longer] + k] * PLACE_VALUE[k]
    whole[first[short]] = True
    return mix(runs[whole]), np.append(0, np.cumsum(whole))[first]


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles, in ascending order."""
    runs, first = shingles(words, size)
    return [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys stand together."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)
