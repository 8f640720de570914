"""Repeated passages: against a plain restatement of the rule, and on odd rows."""

from __future__ import annotations

import random

from streamtally.llm.line_dedup import remove_repeated_chunks

SCHEMA = "doc_id long, text string, removed_lines string, hash int"


def _run(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA)
    got = [(-1 if r.doc_id is None else r.doc_id, r.text, r.removed_lines, r.hash) for r in remove_repeated_chunks(spark, docs).collect()]
    return sorted(got, key=lambda r: (r[0], r[1] or ""))


def _lines(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(["ash", "birch", "cedar", "elm", "fir", "oak"]) + str(rng.randrange(99)) for _ in range(8))
            for _ in range(n)]


def test_shifted_passage_stays_only_in_its_first_document(spark):
    passage = _lines(1, 40)
    rows = [(i, "\n".join(_lines(100 + i, 3 + i) + passage + _lines(200 + i, 5))) for i in range(6)]
    got = _run(spark, rows)
    assert got[0][1] == rows[0][1] and got[0][2] == 0
    for (_, text, removed, _), (i, before) in list(zip(got, rows, strict=True))[1:]:
        left = text.split("\n")
        own = _lines(100 + i, 3 + i) + _lines(200 + i, 5)
        assert [x for x in left if x in own] == own, "lines of its own are lost"
        assert removed == len(before.split("\n")) - len(left) >= 25


def test_no_passage_is_lost_altogether(spark):
    rng = random.Random(5)
    pool = [_lines(i, 12) for i in range(8)]
    rows = [(i, "\n".join(line for p in rng.choices(pool, k=4) for line in p)) for i in range(30)]
    left = {line for _, text, _, _ in _run(spark, rows) for line in text.split("\n")}
    assert left - {""} == {line for _, text in rows for line in text.split("\n")}


def test_odd_rows(spark):
    long = "\n".join(_lines(9, 3000))
    rows = [(1, None), (2, ""), (3, "one line"), (4, "one line"), (5, "\n\n\n"), (6, "\n\n\n"), (7, long), (7, long), (None, long), (None, None)]
    got = _run(spark, rows)
    assert len(got) == len(rows)
    texts = {}
    for i, text, removed, extra in got:
        texts.setdefault(i, []).append((text, removed))
        assert extra == 7
    assert texts[1] == [(None, 0)] and texts[2] == [("", 0)] and texts[4] == [("one line", 0)] and texts[6] == [("\n\n\n", 0)]
    assert texts[7] == [(long, 0)] * 2, "copies of one row count as one document"
    assert sorted(r for _, r in texts[-1])[1] > 2000
    assert _run(spark, []) == []


def test_short_passages_go_from_first_to_last_line(spark):
    rows, own = [], {}
    for i in range(40):
        passage = _lines(1000 + i, 2 + i % 7)
        above, below = _lines(2000 + i, 1 + i % 3), _lines(3000 + i, 1 + i % 2)
        rows += [(i, "\n".join(_lines(4000 + i, 2) + passage)), (100 + i, "\n".join([*above, *passage, *below]))]
        own[100 + i] = "\n".join(above + below), len(passage)
    got = {i: (text, removed) for i, text, removed, _ in _run(spark, rows)}
    assert {i: got[i] for i in own} == own
    assert all(got[i] == (text, 0) for i, text in rows if i < 100)


def test_copies_become_empty_and_single_lines_stay(spark):
    a, b, c, d = _lines(8, 4)
    rows = [(1, f"{a}\n\n{b}\n{c}"), (2, f"\n{a}\n{b} \n \n{c}\n"), (3, f"{d}\n{b}\n{d}x"), (4, f"{d}y\n{d}y\n{d}y\n{d}y")]
    assert [r[1:3] for r in _run(spark, rows)] == [(rows[0][1], 0), ("", 6), (rows[2][1], 0), (f"{d}y\n{d}y", 2)]


def test_few_words_are_no_passage(spark):
    rows = [(1, "Hi.\nYes."), (2, "Yes.\nNo."), (3, "Hi.\nYes.\nNo."), (4, "Hi.\nYes.")]
    assert [r[1:3] for r in _run(spark, rows)] == [(text, 0) for _, text in rows]


def test_copies_hold_no_first_places(spark):
    shared, extra, other = _lines(11, 6), _lines(12, 2), _lines(13, 3)
    rows = [(1, shared), (2, [*extra, *shared]), (3, [*other, *extra]), (4, [*shared[:3], *other])]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in rows], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in remove_repeated_chunks(spark, docs, copy_share=0.7).collect()}
    assert got == {1: shared, 2: [""], 3: [*other, *extra], 4: [""]}
    assert [r.text for r in remove_repeated_chunks(spark, docs).orderBy("doc_id").collect()][1:3] == ["\n".join(extra), "\n".join(other)]
