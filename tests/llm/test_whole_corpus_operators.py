"""Manifest, packing and source divergence against brute force. All texts are made up."""

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinlake.llm import merkle_manifest, sequence_packing, source_divergence

WORDS = "Kalo lomi nera ruta vosh pelling dorianna-ix ANIX été ß straße information informational it's 42nd".split()
# extra columns have names that the operators use themselves
SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, digest string, place string, term string, task int, bucket string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(120)]
    texts += [None, "", "   ", "1 2 3", "x" * 40_000, "lomi nera " * 3_000, texts[0], texts[0], "end", "endless", "🙂 é\x00a"]
    langs, sources = ["en", "de", None, "", "xx"], ["s1", "s2", None, "s3"]
    # one source has half of all rows
    rows = [
        (i * 3, text, "hot" if i % 2 else rng.choice(sources), "en" if i % 3 else rng.choice(langs), None if text is None else len(text))
        for i, text in enumerate(texts)
    ]
    return [row + ("a", "b", "c", 1, "d") for row in rows] + [(9_999, None, "alone", "zz", 5, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    doc_id, text, source, lang, n_chars = row[:5]
    values = (doc_id, source, lang, None if n_chars is None else n_chars + more, text)
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [hashed(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_manifest_equals_a_plain_tree(spark, docs, rows):
    rows = rows + [(20_000 + i, str(i), "s", "many", i) for i in range(9_000)]  # three blocks of one tree
    docs = docs.select("doc_id", "text", "source", "lang", "n_chars", "digest", "place").union(
        spark.createDataFrame([row + ("x", "y") for row in rows[-9_000:]], docs.schema[:7])
    )
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[0]):
        groups[row[3]].append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))

    def top(changed=None):
        return root_of([root_of([leaf(row, row[0] == changed) for row in groups[name]]) for name in names])

    changed = F.col("doc_id") % 7 == 0
    found = merkle_manifest.manifest(docs, changes={"n_chars": F.col("n_chars") + 1}, changed=changed)
    found = found.withColumn("folded", merkle_manifest.folded("leaf", "proof")).collect()
    assert len(found) == len(rows)
    leaves, lang_of = {row[0]: leaf(row) for row in rows}, {row[0]: row[3] for row in rows}
    subroots, root = {name: root_of([leaf(r) for r in groups[name]]) for name in names}, top()
    for row in found:
        assert row.leaf == leaves[row.doc_id] and row.subroot == subroots[lang_of[row.doc_id]] and row.root == row.folded == root
        if row.doc_id % 7:
            assert row.version_root == root
        elif row.doc_id < 200 or row.doc_id > 28_950:
            assert row.version_root == top(row.doc_id)


def test_a_version_shares_untouched_nodes():
    root = merkle_manifest.grow([str(i) for i in range(8)], 3)
    version = merkle_manifest.with_leaf(root, 3, 5, "other")
    assert version[1] is root[1] and version[2][2] is root[2][2] and version[0] != root[0]
    assert version[0] == merkle_manifest.grow(["0", "1", "2", "3", "4", "other", "6", "7"], 3)[0]


def test_manifest_of_repeated_rows_and_of_none(docs):
    twice = merkle_manifest.manifest(docs.union(docs))
    assert twice.count() == 2 * docs.count() and twice.select("root").distinct().count() == 1
    assert merkle_manifest.manifest(docs.limit(0)).count() == 0


def test_packed_sequences_hold_all_ids(spark, docs, rows, scratch_dir, tmp_path):
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    capacity, expected, total = 100, {}, 0
    for row in rows:
        ids = np.array(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2], "<u4")
        total += len(ids)
        cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            expected[row[0], piece] = (a, b - a, zlib.crc32(ids[a:b].tobytes()))
    sequence_packing.write_sequences(docs, f"{scratch_dir}/packed", capacity)
    found = sequence_packing.packed_pieces(spark, f"{scratch_dir}/packed").collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.offset + r.length))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and parts[-1][1] <= capacity and all(a[1] == b[0] for a, b in zip(parts, parts[1:], strict=False))
    assert len(sequences) <= -(-total // capacity) * 1.02 + 1
    assert sequence_packing.packed(docs.limit(0)).count() == 0


def test_the_fullest_combination_is_found():
    rng = random.Random(3)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        counts = np.bincount(lengths, minlength=41)
        used = sequence_packing.fullest_combination(counts.tolist(), 40)
        sums = {0}
        rest = sorted(lengths)
        longest = rest.pop()
        for length in rest:
            sums |= {s + length for s in sums}
        assert sum(n * k for n, k in used.items()) == max(s + longest for s in sums if s + longest <= 40)
        assert all(counts[n] >= k for n, k in used.items()) and longest in used


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_divergence_equals_brute_force(docs, rows):
    counts, docs_with, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, source, lang, *_ in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        counts[lang, source].update(words)
        docs_with[lang].update(set(words))
        sources[lang].add(source)
    expected = set()
    for lang, names in sources.items():
        terms = [t for t, n in docs_with[lang].items() if n >= 3]
        whole = sum((counts[lang, s] for s in names), Counter())

        def share(of, terms=terms):
            total = sum(of[t] for t in terms)
            return {t: 1 + 10**9 * (of[t] + 1) // (total + len(terms)) for t in terms}

        shares, q = {s: share(counts[lang, s]) for s in names}, share(whole)
        for own in names:
            p = shares[own]
            pairs = [(-sum((p[t] - shares[o][t]) ** 2 // shares[o][t] for t in terms), o) for o in names if o != own]
            typical = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in terms if counts[lang, own][t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", typical)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
                expected |= {(lang, own, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1) if part == "pair" or rank <= 4}
    found = source_divergence.divergence(docs, top=4)
    assert set(map(tuple, found.collect())) == expected
    assert source_divergence.divergence(docs.limit(0)).count() == 0
