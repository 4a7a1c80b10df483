"""Line dedup: which passages go, which stay, and odd rows."""

from __future__ import annotations

import random

from marklake.llm.line_dedup import drop_repeated_lines

PASSAGE = "This made-up passage stands in many texts. It has several sentences, all alike.\nAnd it has a second line of its own."


def texts_after(spark, rows):
    frame = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, id string, n_lines_deleted int")
    return {r.doc_id: r.text for r in drop_repeated_lines(frame).collect()}


def test_passages_stay_in_the_earliest_document_only(spark):
    own = [f"Text number {i} has words of its own, like w{i} and v{i}." for i in range(40)]
    rows = [(i, f"{t} {PASSAGE} And {t}" if i % 2 else f"{t}\n{PASSAGE}") for i, t in enumerate(own)]
    got = texts_after(spark, rows)
    assert got[0] == rows[0][1]
    for i, t in enumerate(own[1:], 1):
        assert got[i] == (f"{t} And {t}" if i % 2 else t)


def test_texts_that_share_only_short_lines_are_unchanged(spark):
    rows = [(i, f"Yes. No.\nThis is text w{i} v{i} with words u{i} that are new. Thanks.") for i in range(20)]
    assert texts_after(spark, rows) == dict(rows)


def test_copies_and_odd_rows(spark):
    junk = "Same line again and again here.\n" * 5
    rows = [(1, PASSAGE), (2, PASSAGE.upper()), (3, junk), (4, junk), (5, None), (6, ""), (7, " \n "), (8, "é" * 100_000)]
    got = texts_after(spark, rows)
    assert got == {**dict(rows), 2: "", 4: ""}
    assert texts_after(spark, [(None, PASSAGE), (9, PASSAGE)]) == {None: PASSAGE, 9: PASSAGE}
    assert texts_after(spark, [(3, PASSAGE), (3, PASSAGE)]) == {3: PASSAGE}
    assert texts_after(spark, [(1, None)]) == {1: None}


def test_rows_that_repeat_an_id_keep_their_own_lines(spark):
    own = "These words are only in this one text. And so are these ones here."
    frame = spark.createDataFrame([(1, PASSAGE), (2, own + " " + PASSAGE), (2, PASSAGE + " " + own), (2, PASSAGE)], "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(frame).collect()) == sorted([PASSAGE, own, own, ""])


def made_up(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]


def test_passages_inside_long_lines_are_cut(spark):
    first, a, b, c = made_up(1, 90), made_up(2, 30), made_up(3, 30), made_up(4, 30)
    edited = a + first[5:40] + b + first[41:85] + c
    got = texts_after(spark, [(1, " ".join(first)), (2, " ".join(edited)), (3, " ".join(a + made_up(5, 9) + first[50:57]))])
    assert got == {1: " ".join(first), 2: " ".join(a + b + c), 3: " ".join(made_up(5, 9) + first[50:57])}


def test_text_without_spaces(spark):
    """The Chinese characters are drawn at random."""
    draw = random.Random(6)
    own, passage, other = ("".join(chr(draw.randrange(0x4E00, 0x9F00)) for _ in range(40)) for _ in range(3))
    rows = [(1, f"{passage}。"), (2, f"{own}。{passage}。{other}"), (3, f"{own[:15]}{other[::-1]}")]
    assert texts_after(spark, rows) == {1: rows[0][1], 2: f"{own}。{other}", 3: rows[2][1]}


def test_no_passage_of_an_earlier_document_is_left(spark):
    """Random texts of few words, held against a plain search of all runs of words."""
    draw = random.Random(7)
    pool = [made_up(i, 25) for i in range(12)]
    texts = []
    for _ in range(60):
        words = [w for part in draw.choices(pool, k=4) for w in part[draw.randrange(15) : draw.randrange(15, 26)]]
        texts.append(" ".join(w + draw.choice([".", "", "", "", ""]) for w in words))
    got = texts_after(spark, list(enumerate(texts)))
    seen = set()
    for i, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {w for run in runs if run in seen for w in run}
        left = got[i].split()
        assert [w for w in words if w not in repeated] == [w for w in left if w not in repeated]
        assert not any(" ".join(run) in got[i] for run in runs if run in seen)
        seen.update(runs)


def test_moved_passages_are_cut(spark):
    p, q, own = (" ".join(made_up(i, 60)) + "." for i in (20, 21, 22))
    assert texts_after(spark, [(1, f"{p} {q}"), (2, f"{q} {own} {p}"), (3, f"{q} {p}")]) == {1: f"{p} {q}", 2: own, 3: ""}


def test_every_copy_of_an_earlier_passage_is_cut(spark):
    p, own, more = (" ".join(made_up(i, 60)) + "." for i in (23, 24, 25))
    assert texts_after(spark, [(1, p), (2, f"{p} {own} {p} {more} {p}")]) == {1: p, 2: f"{own} {more}"}
