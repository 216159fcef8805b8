"""Rescaled search interest against a plain loop and a file worked out by hand. Made-up scores."""

import math
import random
from collections import defaultdict

import pytest

from coinlake.operators import interest_scale, model
from coinlake.sources import landed
from helpers import data_dir

COLUMNS = "_c0 string, date string, keyword_interest string, keyword string, coin_id string, source_file string"


def rescaled_by_loop(rows):
    """rows: (file, n, at, score) -> {(file, segment, at, score): interest}"""
    files, found = defaultdict(set), []
    for file, n, at, score in rows:
        files[file].add((n, at, score))
    for file, entries in files.items():
        before, factor, segments = None, 1.0, []
        for n, at, score in sorted(entries, key=lambda e: (e[0], e[1], e[2] is not None, e[2] or 0)):
            dropped = False
            if before is None or at <= before[0]:
                if before and at == before[0] and (score or 0) > 0 and (before[1] or 0) > 0:
                    factor, dropped = factor * before[1] / score, True
                else:
                    factor = 1.0
                    segments.append([])
            if not dropped:
                segments[-1].append((at, score, None if score is None else score * factor))
            before = (at, score)
        for number, entries_of in enumerate(segments, 1):
            top = max((v for *_, v in entries_of if v is not None), default=0)
            scale = 100 / top if top > 0 else 1
            found += [(*file, number, at, score, None if v is None else round(v * scale, 6)) for at, score, v in entries_of]
    return sorted(found, key=str)


def rows_of(df):
    return sorted([(*r[:6], None if r.interest is None else round(r.interest, 6)) for r in df.collect()], key=str)


def test_three_pulls_and_a_break(spark):
    hours = ["00", "01", "02", "02", "03", "04", "04", "05", "05", "06"]
    scores = ["50", "100", "40", "80", "100", "20", "100", "0", "60", "30"]
    rows = [(str(i), f"2024-01-01 {h}:00:00", s, "a token", "a", "f.csv") for i, (h, s) in enumerate(zip(hours, scores, strict=True))]
    found = {(r.segment, r.recorded_at.hour): r.interest for r in interest_scale.rescale_interest(spark.createDataFrame(rows * 2, COLUMNS)).collect()}
    # the second pull counts half of the first one, the third a fifth of that; at five o'clock a zero breaks the chain
    expected = {(1, 0): 50, (1, 1): 100, (1, 2): 40, (1, 3): 50, (1, 4): 10, (1, 5): 0, (2, 5): 100, (2, 6): 50}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k], v, abs_tol=1e-9) for k, v in expected.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("stretch", [10_000, 7])
def test_given_files_equal_a_plain_loop(spark, folder, stretch, monkeypatch):
    monkeypatch.setattr(interest_scale, "STRETCH", stretch)  # short stretches: pulls run over several
    trends = landed.trend_rows(spark, data_dir(folder))
    typed = model.type_trends(trends, "source_file", "_c0").collect()
    rows = [((r.source_file, r.coin_id, r.keyword), int(r["_c0"]), r.recorded_at, r.trend_value) for r in typed if r.recorded_at and r["_c0"].isdigit()]
    assert rows_of(interest_scale.rescale_interest(trends)) == rescaled_by_loop(rows)


def test_random_files_equal_a_plain_loop(spark):
    rng, rows = random.Random(4), []
    for file in ("a.csv", "b.csv"):
        hour = 0
        for n in range(60):
            hour += rng.choice([1, 1, 1, 1, 0, -3])
            rows.append((file, n, max(hour, 0), rng.choice([None, 0, 7, 40, 100])))
    stored = [(str(n), f"2024-01-{1 + h // 24:02} {h % 24:02}:00:00", None if s is None else f"{s}.0", "k", "c", f) for f, n, h, s in rows]
    df = spark.createDataFrame([*stored, ("x1", "2024-01-01", "5", "k", "c", "a.csv"), ("3", None, "5", "k", "c", "a.csv")], COLUMNS)
    from datetime import datetime, timedelta

    start = datetime(2024, 1, 1)
    assert rows_of(interest_scale.rescale_interest(df)) == rescaled_by_loop([((f, "c", "k"), n, start + timedelta(hours=h), s) for f, n, h, s in rows])
