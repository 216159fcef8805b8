"""Languages of mixed texts: a Viterbi path over the scores of their words.

A word's script, told from its characters' ranges, leaves only the languages that use it. Each of these
scores the word by how often it has the word's byte trigrams. The best path through a text pays
``SWITCH`` for each change of language, so a foreign name doesn't break a span but a foreign sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.words import Words, mix, seeds, slices, split_words

BITS = 16  # trigrams are counted in 2 ** BITS buckets for each language
SWITCH = 12.0  # in natural logarithms of probability
LEAST_SHARE = 0.01  # of a language's words in a script, for it to be a candidate there
SLICE = 4 << 20
LETTER = seeds(3, salt=41)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# scripts by a character's first byte: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic and its
# neighbours, the scripts of South and South-East Asia, kana and Chinese, Hangul
SCRIPT = np.zeros(256, np.int8)
SCRIPT[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
for number, (low, high) in enumerate([(0xC3, 0xCC), (0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7), (0xD8, 0xDF), (0xE0, 0xE1), (0xE3, 0xE9), (0xEA, 0xED)], 1):
    SCRIPT[low : high + 1] = number
OTHER, SCRIPTS = 9, 10


def main_languages(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row for each document: doc_id, lang_pred, score and spans.

    ``spans`` lists (word, n_words, lang) from the first word on. lang_pred is the language of most words
    that have letters, and score its share of them. A text without letters, or one seen when there is
    nothing to learn from, is ``und`` with score 0 and no spans. Rows of ``training`` without language or
    text teach nothing. Other columns of either table are ignored.
    """
    known = training.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    known = known.where("lang is not null and text is not null")
    langs = [row.lang for row in known.select("lang").distinct().orderBy("lang").collect()]  # as many as languages
    counts = known.mapInArrow(_count(langs), "lang int, bucket int, count long").groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    model = _model(counts.toArrow(), len(langs))  # at most 2 ** BITS buckets and the scripts for each language
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, lang_pred string, score double, spans array<struct<word:int,n_words:int,lang:string>>"
    return docs.mapInArrow(_predict(langs, *model), schema)


def _trigrams(words: Words) -> np.ndarray:
    """The bucket of the three bytes that end at each byte of the texts."""
    data = LOWER[words.data].astype(np.uint64)
    hashed = data * LETTER[0]
    hashed[1:] += data[:-1] * LETTER[1]
    hashed[2:] += data[:-2] * LETTER[2]
    return (mix(hashed) >> np.uint64(64 - BITS)).astype(np.int32)


def _scripts(words: Words, texts: pa.Array) -> np.ndarray:
    """Each word's script; 0 for words without letters.

    First bytes also cover signs and digits of a script and miss rare letters, so Unicode decides which texts have
    letters at all. One with letters of no listed script has all its words in ``OTHER``.
    """
    if not len(words.starts):
        return np.zeros(0, np.int8)
    scripts = np.maximum.reduceat(SCRIPT[words.data], words.starts)
    sizes = np.diff(words.first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
    listed = np.bincount(text, scripts, len(sizes)) > 0
    return np.where(lettered[text], np.where(listed[text], scripts, OTHER), 0).astype(np.int8)


def _count(langs: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = pa.array(langs, pa.string())
        counts = np.zeros((len(langs), (1 << BITS) + SCRIPTS), np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                words = split_words(part.column("text"))
                lang = pc.index_in(part.column("lang"), number).to_numpy(zero_copy_only=False)
                buckets, scripts = _trigrams(words), (1 << BITS) + _scripts(words, part.column("text")).astype(np.int64)
                of_byte, of_word = np.repeat(lang, np.diff(words.offsets)), np.repeat(lang, np.diff(words.first))
                for k in np.unique(lang):
                    counts[k] += np.bincount(buckets[of_byte == k], minlength=counts.shape[1])
                    counts[k] += np.bincount(scripts[of_word == k], minlength=counts.shape[1])
        lang, bucket = np.nonzero(counts)
        if len(lang):
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(counts[lang, bucket])], ["lang", "bucket", "count"]
            )

    return run


def _model(counts: pa.Table, langs: int) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of trigrams by language, and which languages use each script."""
    table = np.zeros((langs, (1 << BITS) + SCRIPTS))
    table[counts.column("lang").to_numpy(), counts.column("bucket").to_numpy()] = counts.column("count").to_numpy()
    grams, scripts = table[:, : 1 << BITS] + 0.5, table[:, 1 << BITS :]
    logs = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    uses = scripts / np.maximum(1, scripts[:, 1:].sum(axis=1, keepdims=True)) >= LEAST_SHARE
    uses[:, ~uses.any(axis=0)] = True  # nobody's script narrows nothing
    return logs, uses


def best_paths(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The language of each word on its text's best path; ``scores`` has a row for each word."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    heads, longest = first[:-1][order], int(counts.max(initial=0))
    alive = np.searchsorted(-counts[order], -np.arange(longest), side="left")  # texts longer than each place
    state = np.zeros((len(order), scores.shape[1]), np.float32)
    stays = np.zeros(scores.shape, bool)
    before = np.zeros(len(scores), np.int16)  # the best language up to the word before
    for place in range(longest):
        at = heads[: alive[place]] + place
        own = state[: alive[place]]
        top = own.argmax(axis=1)
        switched = own[np.arange(len(own)), top][:, None] - SWITCH
        stays[at] = own >= switched
        before[at] = top
        np.maximum(own, switched, out=own)
        own += scores[at]
    path = np.zeros(len(scores), np.int16)
    now = state.argmax(axis=1).astype(np.int16)
    for place in range(longest - 1, -1, -1):
        at = heads[: alive[place]] + place
        own = now[: alive[place]]
        path[at] = own
        now[: alive[place]] = np.where(stays[at, own], own, before[at])
    return path


def _predict(langs: list[str], logs: np.ndarray, uses: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*langs, "und"], object)
        span = pa.struct([("word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())])
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                words = split_words(part.column("text"))
                rows, scripts, first = part.num_rows, _scripts(words, part.column("text")), words.first
                best, share = np.full(rows, len(langs)), np.zeros(rows)
                cuts, lengths, offsets, spoken = np.zeros(0, int), np.zeros(0, int), np.zeros(rows + 1, np.int32), np.zeros(0, int)
                if langs and scripts.any():
                    buckets = _trigrams(words)
                    scores = np.stack([np.add.reduceat(own[buckets], words.starts) for own in logs], axis=1)
                    scores[~uses.T[scripts]] = -1e4
                    scores[scripts == 0] = 0
                    path = best_paths(scores, first)
                    text = np.repeat(np.arange(rows), np.diff(first))
                    votes = np.bincount((text * len(langs) + path)[scripts > 0], minlength=rows * len(langs)).reshape(rows, -1)
                    full = votes.sum(axis=1) > 0
                    best[full] = votes[full].argmax(axis=1)
                    share[full] = votes[full].max(axis=1) / votes[full].sum(axis=1)
                    changes = np.ones(len(path), bool)
                    changes[1:] = (path[1:] != path[:-1]) | (text[1:] != text[:-1])
                    changes &= full[text]
                    cuts = np.flatnonzero(changes)
                    ends = np.minimum(np.append(cuts[1:], len(path)), first[text[cuts] + 1])
                    lengths, spoken = ends - cuts, path[cuts]
                    offsets = np.searchsorted(text[cuts], np.arange(rows + 1)).astype(np.int32)
                    cuts = cuts - first[text[cuts]]
                parts = [pa.array(cuts, pa.int32()), pa.array(lengths, pa.int32()), pa.array(names[spoken], pa.string())]
                spans = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, fields=list(span)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(share), spans], ["doc_id", "lang_pred", "score", "spans"]
                )

    return run
