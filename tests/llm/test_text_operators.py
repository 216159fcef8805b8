"""Text operators against brute force, exact round trips and held-out rows. All texts are made up."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinlake.llm import (
    byte_pair_ids,
    decontamination,
    importance_sampling,
    language_spans,
    page_text,
    pitman_yor,
    poisson_mixing,
    signature_join,
    span_dedup,
    token_store,
    winnowing,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ne ru ta vo shi pel dor an ix".split()
# columns that clash with names the operators use, an unused column, and nulls
SCHEMA = "doc_id long, text string, source string, lang string, score string, `count` int"


def sentence(rng, words=12):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts():
    """Distinct texts, copies, near copies, and odd ones."""
    rng = random.Random(5)
    base = [" ".join(sentence(rng) for _ in range(rng.randint(3, 9))) for _ in range(40)]
    near = [re.sub(r"^\S+", "changed", text) for text in base[:12]]
    odd = ["", None, "   ", "one", "One", "two words", "x" * 70_000, "a b " * 9_000, "é ß  \n\n 🙂 <b>"]
    return base + near + base[3:6] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, f"s{i % 3}", "en", "x", i) for i, text in enumerate(texts)]
    rows += [rows[0], (None, "no id here at all", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def shingle_set(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [shingle_set(text) for text in texts]
    component = list(range(len(sets)))
    for _ in sets:  # smallest reachable id, by repeated relabelling
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
        if all(component[component[i]] == component[i] for i in range(len(sets))):
            break
    rows = signature_join.near_duplicate_classes(docs).where("doc_id is not null").collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    kept = signature_join.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == {component[i] for i in range(len(sets))}


def test_signature_tree_connects_all_links():
    rng = np.random.default_rng(3)
    groups = [rng.integers(0, 2**63, 60).astype(np.uint64) for _ in range(30)]
    sets = [np.unique(np.append(own[: 60 - rng.integers(0, 6)], rng.integers(0, 2**63, 2).astype(np.uint64))) for own in groups for _ in range(6)]
    links = signature_join.tree_links(sets, np.arange(len(sets)), 75)
    assert len(links) == 30 * 5
    assert all(a // 6 == b // 6 for a, b in links)


def test_benchmark_items_are_found_also_when_edited(spark, docs):
    rng = random.Random(8)
    items = [(i, sentence(rng, 20 + i)) for i in range(12)] + [(90, None), (91, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = [(1000 + i, f"{sentence(rng)} {re.sub('^[^ ]+', 'edited', text).upper()} {sentence(rng)}") for i, text in items[:12]]
    leaks = docs.unionByName(spark.createDataFrame(leaks, "doc_id long, text string"), allowMissingColumns=True)
    found = decontamination.benchmark_matches(leaks, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1000 + i, i) for i in range(12)}
    kept = decontamination.without_benchmark(leaks, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_short_benchmark_items_are_found_whole(spark):
    benchmark = spark.createDataFrame([(1, "Blue Whale"), (2, "blue whale"), (3, "one two three four"), (4, " ")], "item_id long, text string")
    texts = ["a blue  whale and a BLUE WHALE", "whale blue", "blue", "Blue whale", "zero one two three four five", "one two three", "", None, "so blue"]
    docs = spark.createDataFrame([*enumerate(texts), (20, "whale song of the sea")], "doc_id long, text string")
    found = decontamination.benchmark_matches(docs.coalesce(1), benchmark).collect()
    want = {(0, 1, 1, 2), (0, 2, 1, 2), (3, 1, 0, 2), (3, 2, 0, 2), (4, 3, 1, 4)}
    assert {(r.doc_id, r.item_id, r.word, r.n_words) for r in found} == want and len(found) == len(want)
    assert {r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()} == {1, 2, 5, 6, 7, 8, 20}


def test_edits_inside_benchmark_items_are_found(spark):
    rng = random.Random(18)
    items, leaks = [], []
    for i in range(300):
        size, changed = ((40, 1), (80, 4), (120, 9))[i % 3]  # all stay just above the threshold
        words = sentence(rng, size).split()
        items.append((i, " ".join(words)))
        at = rng.randrange(size // 4, size // 2)
        words[at : at + changed] = sentence(rng, changed).split()
        leaks.append((i, f"{sentence(rng, 30)} {' '.join(words)} {sentence(rng, 30)}"))
    docs, benchmark = spark.createDataFrame(leaks, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    near = {i for i, text in items if _weighted_likeness(text, " ".join(leaks[i][1].split()[30:-30])) >= 0.75}
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert len(near) == 300 and all(doc == item for doc, item in found)
    assert len(found) >= 0.95 * len(near), len(found)


def _weighted_likeness(one, other):
    counts = [Counter(zip(*(text.lower().split()[k:] for k in range(5)), strict=False)) for text in (one, other)]
    return (counts[0] & counts[1]).total() / (counts[0] | counts[1]).total()


def test_quality_sample_drops_what_labels_call_bad(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 60) + (" nastyword" * 2 if i % 4 == 0 else "")) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string").withColumn("key", F.lit(1))
    labels = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "1 as quality", "int(doc_id % 4 = 0) as toxic")
    kept = {r.doc_id for r in importance_sampling.resample(docs, labels).collect()}
    assert not {i for i in kept if i is not None and i % 4 == 0}
    assert len(kept) >= 890
    by_good_alone = importance_sampling.resample(docs, labels.where("toxic = 0"))
    assert by_good_alone.columns == ["doc_id", "text", "key", "score"]
    alone = {r.doc_id for r in by_good_alone.collect()}
    assert len({i for i in alone if i is not None and i % 4 == 2}) >= 0.99 * 300  # the labelled good ones
    assert not {i for i in alone if i is not None and i % 4 == 0} and len(alone) >= 0.95 * 900
    assert importance_sampling.resample(docs, labels.where("toxic = 1")).count() == docs.count()  # nothing to aim at


def test_mixture_has_the_wanted_shares(spark, docs):
    many = spark.range(30_000).selectExpr("id as doc_id", "'t' as text", "if(id % 3 = 0, 'small', 'large') as source")
    weights = spark.createDataFrame([("small", 3.0), ("large", 1.0), ("none", 1.0)], "source string, weight double")
    shares = {r.source: r["count"] for r in poisson_mixing.mix_sources(many, weights).groupBy("source").count().collect()}
    assert shares["small"] == pytest.approx(22_500, rel=0.05) and shares["large"] == pytest.approx(7_500, rel=0.05)
    assert poisson_mixing.mix_sources(docs).columns == docs.columns
    clashing = many.selectExpr("*", "doc_id as _key", "'x' as _source", "-1 as _count")
    assert poisson_mixing.mix_sources(clashing, weights).where("_key <> doc_id or _source <> 'x' or _count <> -1").count() == 0
    assert poisson_mixing.mix_sources(docs.limit(0)).count() == 0


def test_token_store_round_trip(spark, docs, scratch_dir):
    path = f"{scratch_dir}/store"
    token_store.write_store(docs, path)
    tokenizer = Tokenizer.from_file(token_store.os.path.join(token_store.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    keys = docs.select("doc_id").distinct().withColumn("occurrence", F.lit(0))
    unknown = spark.createDataFrame([(10**9, 0)], "doc_id long, occurrence int")
    ids = {r.doc_id: r.ids for r in token_store.read_ids(spark, path, keys.union(unknown)).collect()}
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    assert ids == want
    start = 0
    for row in sorted(token_store.summaries(spark, path).collect(), key=lambda r: r.start):
        raw = np.array(want[row.doc_id], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(want[row.doc_id]), zlib.crc32(raw))
        start += row.n_tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return token_store.os.path.join(token_store.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_of_pieces_are_those_of_whole_texts(tokenizer_file):
    tokenizer, encoder = Tokenizer.from_file(tokenizer_file), byte_pair_ids.PieceEncoder(tokenizer_file)
    rng = random.Random(8)
    # made-up texts of parts that tokenizers treat in special ways
    parts = " |  |\n|\n\n|\t|\r|\0|.|,|!|?|;|:|'|'s|'ll|...|×|÷|é|É|ß|œ|ж|Я|ю.|ω|中文|\u00a0|\u2003|\u3000|\u0301|🙂|7|42|a|it|The|<|endoftext|".split("|")
    parts += ["|", "<|endoftext|>", "word", "informational" * 3, " lomi", " Über", " naïve"]
    for _ in range(40):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 60))] + [None]
        ids, bounds = encoder.encode(pa.array(texts), 2)
        got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert got == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]


def test_a_word_is_encoded_once_whatever_mark_follows(tokenizer_file):
    encoder, seen = byte_pair_ids.PieceEncoder(tokenizer_file), []

    class Recorder:
        def encode_batch_fast(self, texts, tokenizer=encoder.tokenizer, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorder()
    encoder.encode(pa.array(["A lomi nerà lomi. lomi, nerà! Lomi", "or lomi? nerà; lomi: lomi so"]), 2)
    encoder.encode(pa.array(["no lomi! nerà, or"]), 2)
    assert "".join(seen).count(" lomi") == "".join(seen).count(" nerà") == 1


def test_perfect_hash_gives_every_key_its_own_slot():
    for count in (1, 2, 7, 5000):
        hashes = byte_pair_ids.mix(np.arange(count, dtype=np.uint64) + np.uint64(99))
        slots = token_store.slots_of(hashes, token_store.perfect_hash(hashes), count)
        assert sorted(slots) == list(range(count))


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)
    passage = " ".join(sentence(rng) for _ in range(5))
    rows = [(i, f"{sentence(rng)} {passage} {sentence(rng)}" if i % 2 else sentence(rng, 40)) for i in range(10)] + [(50, None), (51, "")]
    got = {r.doc_id: r for r in span_dedup.without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in got if passage in (got[i].text or "")] == [1]
    assert {i: r.n_removed for i, r in got.items()} == {i: 5 * (i in (3, 5, 7, 9)) for i in got}
    assert all(got[i].text == text for i, text in rows if not i % 2 or i > 49)


def test_short_passages_and_those_in_mid_sentence_stay_once(spark):
    rng = random.Random(14)
    joined, *rest = (sentence(rng, size) for size in (31, 6, 16))  # the rest has 22 words
    short = f"{sentence(rng, 2)} {sentence(rng, 3)}"
    rows = [(i, f"{sentence(rng)} {sentence(rng, 4)[:-1]} {joined} {' '.join(rest)} {sentence(rng)} {short} {sentence(rng)}") for i in range(4)]
    got = {r.doc_id: r for r in span_dedup.without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.n_removed for i, r in got.items()} == {0: 0, 1: 4, 2: 4, 3: 4}
    assert got[0].text == rows[0][1]
    assert not [i for i in (1, 2, 3) if short in got[i].text or rest[0] in got[i].text or rest[1] in got[i].text]


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(6)
    other = str.maketrans("kalominertuvshpdx", "qzwybcfgjaeiouklm")
    rows = [(i, sentence(rng, 30).translate(other) if i % 2 else sentence(rng, 30), "bb" if i % 2 else "aa") for i in range(200)]
    train = spark.createDataFrame(rows[:150], "doc_id long, text string, lang string")
    mixed = f"{sentence(rng, 30)} {sentence(rng, 20).translate(other)}"
    test = spark.createDataFrame([*rows[150:], (900, mixed, None), (901, "123 ###", None), (902, None, None)], train.schema)
    got = {r.doc_id: r for r in language_spans.main_languages(test, train).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[150:])
    assert [(s.lang, s.word, s.n_words) for s in got[900].spans] == [("aa", 0, 30), ("bb", 30, 20)]
    assert [(got[i].lang_pred, got[i].score) for i in (901, 902)] == [("und", 0.0), ("und", 0.0)]


def test_only_letters_have_a_language(spark):
    rng = random.Random(6)
    train = spark.createDataFrame([(i, sentence(rng, 30), "aa") for i in range(20)], "doc_id long, text string, lang string")
    without, letters = ["3 × 4", "。、", "٣٤", "🙂 !", ""], ["ＡＢＣ", "x", "ªº", "ⴰⴱ", "кот 3"]
    got = {r.doc_id: r.lang_pred for r in language_spans.main_languages(spark.createDataFrame([*enumerate(without + letters)], "doc_id long, text string"), train).collect()}
    assert [got[i] for i in range(10)] == ["und"] * 5 + ["aa"] * 5


def test_main_text_keeps_anchored_headings_and_captions(spark):
    kept = ["Side effects", "None are known.", "Related work", "A picture of it", "Terms"]
    html = (
        f"<html><body><div id='sidebar'>Other pages</div><article><h2 id='side-effects'>{kept[0]}</h2><p>{kept[1]}</p><h2 id=related-work>{kept[2]}</h2>"
        f"<figure><img src=a><figcaption>{kept[3]}</figcaption></figure><section id='legal'><p>{kept[4]}</p></section><div id=comments>I disagree</div></article>"
    )
    pages = spark.createDataFrame([(1, "http://a.example/1", html)] * 2, "page_id long, url string, html string").withColumn("path", F.lit("x"))
    assert [r.text for r in page_text.page_texts(pages).collect()] == ["\n".join(kept)] * 2


def test_main_text_without_the_rest(spark):
    article = "<article><h1>Title &amp; more</h1><p>First  para <a href=x>link</a>.<p>Second<br>line</article>"
    html = f"<html><body><nav>Menu</nav><div class='cookie-notice'>Notice</div>{article}<section class=comments><p>{'I disagree. ' * 40}</section><script>x('</p>')</script><footer>End"
    pages = spark.createDataFrame([(1, "http://a.example/1", html), (2, None, None), (3, "http://a.example/3", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.page_texts(pages).collect()}
    text = "Title & more\nFirst para link.\nSecond line"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_main_text_has_title_lead_and_all_sections(spark):
    rng = random.Random(15)
    pages, want = [], {}
    for i in range(6):
        title, lead, *parts = (sentence(rng, size) for size in (5, 12, 150, 90))
        article = f"<h1><a href=/{i}>{title}</a></h1><div class=share>Tweet</div><p class=lead>{lead}</p><div class='body w-1/2'><p>{parts[0]}</p></div><div class=more>{parts[1]}</div>"
        article = f"<article class=w-1/2>{article}</article>" if i % 2 else f"<div class=post>{article}</div>"
        beside = f"<div class=sidebar>{sentence(rng, 60)}</div><ul>{''.join(f'<li><a href=/{k}>{sentence(rng, 9)}</a>' for k in range(9))}</ul>"
        pages.append((i, f"http://{'ab'[i % 2]}.example/{i}", f"<html><body><div class=page>{beside}{article}</div><footer>End</footer>"))
        want[i] = "\n".join([title, lead, *parts])
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.page_texts(pages).collect()} == want


def test_winnowing_keeps_its_guarantee(spark):
    rng = random.Random(7)
    shared = sentence(rng, winnowing.GRAM + winnowing.WINDOW - 1)
    rows = [(i, f"{sentence(rng, 9 + i)} {shared} {sentence(rng, 20)}") for i in range(6)]
    docs = winnowing.with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), "text", "runs")
    prints = [set(r.hashes) for r in docs.select(winnowing.hashes("runs").alias("hashes")).collect()]
    assert set.intersection(*prints)


def test_winnowing_hashes_each_run_once(docs):
    found = winnowing.with_fingerprint(docs.where("text is not null"), "text", "runs")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("xxhash64(") == 1


def test_edited_texts(docs):
    rows = winnowing.edit_likeness(docs).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(9)
    vocabulary = [sentence(rng, 1)[:-1] for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(vocabulary[(i % 5) * 600 : (i % 5 + 1) * 600], k=300))) for i in range(400)] + [(900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = pitman_yor.score_texts(docs, "doc_id % 10 <> 0").collect()
    held_out = [r for r in got if not r.training]
    assert len(got) == 401 and len(held_out) == 41
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert {r.doc_id: r.n_tokens for r in got}[900] == 1
    again = {r.doc_id: r.score for r in pitman_yor.score_texts(docs.union(docs.selectExpr("doc_id + 1000", "text")).repartition(5)).collect()}
    assert all(again[i] == pytest.approx(again[i + 1000], rel=1e-12) for i, _ in rows)


def test_model_knows_which_words_follow_each_other(spark):
    rng = random.Random(21)
    pairs = [(f"{a}x", f"{a}y") for a in ("ka", "lo", "mi", "ne", "ru", "ta", "vo", "shi")]
    rows = [(i, " ".join(" ".join(rng.choice(pairs)) for _ in range(30)), True) for i in range(60)]
    rows += [(100, " ".join(f"{a} {b}" for a, b in pairs), False), (101, " ".join(f"{a} {b}" for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1], strict=True)), False)]
    got = {r.doc_id: r for r in pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string, teaches boolean"), "teaches").collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score)  # the same words in another order
    assert got[100].score > got[101].score + 8


def test_pairs_of_words_are_counted_and_seated():
    rng = random.Random(22)
    texts = [" ".join(rng.choices("ab cd ef gh".split(), [9, 5, 2, 1], k=400)) for _ in range(6)]
    row = pa.RecordBatch.from_pydict({"doc_id": range(6), "training": [True] * 6, "text": texts})
    words = pitman_yor.split_words(row.column("text"))
    _, at, codes = np.unique(words.hashes, return_index=True, return_inverse=True)
    all_codes = np.append(codes.reshape(6, -1), np.full((6, 1), len(at)), axis=1).astype(np.int32).reshape(-1)
    packed = {"codes": pitman_yor.pack(all_codes), "words": pitman_yor.pack(pitman_yor._spelled(words, at))}
    block = pitman_yor.Block({"block": 0, "lengths": [401] * 6, "training": [True] * 6, **packed})
    keys = pitman_yor.pack(np.diff(block.keys >> pitman_yor.CUT, prepend=np.uint64(0)))
    sent = pa.table({"part": [0], "block": [0], "keys": [keys], "n": [pitman_yor.pack(block.counts())]})
    customers, tables, own = block.seat(pitman_yor._count_runs(sent), len(all_codes), 0.7, 1)
    neighbours = Counter(zip(np.append(len(at), all_codes[:-1]).tolist(), all_codes.tolist(), strict=True))
    assert own.all() and dict(zip(zip(block.context.tolist(), block.word.tolist(), strict=True), customers.tolist(), strict=True)) == neighbours
    assert (tables >= 1).all() and (tables <= customers).all() and (tables > 1).any()


def test_spelling_keeps_its_context_in_a_large_vocabulary(spark):
    rng = random.Random(16)
    letters = "abcdefghijklmnopqrstuvwxyz"
    many = ["".join(rng.choices(letters, k=9)) for _ in range(80_000)]  # over 300,000 contexts with their next byte
    many += ["".join(rng.choices(letters, k=3)) + end for end in ("qabc1", "zabc2") for _ in range(300)]
    rows = [(i, " ".join(many[i::40]), True) for i in range(40)] + [(100, "mmmmqabc1", False), (101, "mmmmqabc2", False)]
    got = {r.doc_id: r.score for r in pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string, teaches boolean"), "teaches").collect()}
    assert got[100] > got[101] + 1  # only the fourth byte back tells which digit follows


@pytest.mark.parametrize(("customers", "opening", "discount"), [(1000, 50.0, 0.8), (200, 10.0, 0.8), (5, 0.3, 0.5), (1, 3.0, 0.5)])
def test_tables_are_as_many_as_when_seating_one_by_one(customers, opening, discount):
    rng = np.random.default_rng(19)
    tables = np.ones(4000)
    for n in range(1, customers):
        tables += rng.random(4000) < opening / (opening + n - discount * tables)
    got = pitman_yor.seat(np.full(4000, customers), np.full(4000, opening), discount, rng)
    assert got.mean() == pytest.approx(tables.mean(), rel=0.03)
    assert got.std() == pytest.approx(tables.std(), rel=0.15)


def test_words_of_a_text_are_seated_by_chance():
    rng, size, times = random.Random(17), 20, 2000
    discount, strength, total = pitman_yor.TEXT_DISCOUNT, pitman_yor.TEXT_STRENGTH, 0.0
    for _ in range(times):  # one customer after another
        tables = 0
        for n in range(size):
            new = (strength + discount * tables) * 0.5
            chance = n - discount * tables + new
            tables += rng.random() * chance < new
        total += chance / (strength + size - 1)
    codes, lengths = np.zeros(size * times, np.int32), np.full(times, size)
    got = 10 ** pitman_yor.in_text(codes, lengths, np.array([0.5, 0.5]), np.random.default_rng(1))[size - 1 :: size]
    assert got.mean() == pytest.approx(total / times, rel=0.03)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        signature_join.near_duplicate_classes(none),
        decontamination.benchmark_matches(none, benchmark),
        importance_sampling.resample(none, labels),
        token_store.stored_summaries(none),
        span_dedup.without_repeated_spans(none),
        language_spans.main_languages(none, none),
        winnowing.edit_likeness(none),
        pitman_yor.score_texts(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
