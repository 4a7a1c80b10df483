"""The personal-data scan: plain patterns, the tagger, and odd rows. All data here is made up."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np

from marklake.llm.personal_data import (
    WINDOW,
    Tagger,
    character_codes,
    default_tagger,
    example_texts,
    find_personal_data,
    passes_luhn,
    span_tags,
    tagged_spans,
)

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def plain_spans(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    out += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    out += [("card", *m.span()) for m in cards if 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return out


def check(rows, texts):
    assert len(rows) == len(texts)
    for r, text in zip(rows, texts, strict=True):
        base = plain_spans(text)
        listed = [f"{k}:{a}:{b}" for k, a, b in base]
        assert r.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in base) for k in ("email", "ip", "card", "phone"))
        assert set(listed) <= set(r.spans.split(","))


def test_sample_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id")
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    check(rows, [r.text for r in docs.collect()])
    assert min(sum(r[f"n_{k}"] for r in rows) for k in ("email", "ip", "card", "phone")) > 0


def test_odd_rows(spark):
    texts = [
        None,
        "",
        "é a@b.c@d.e @x.y a.@-.- a@b a@b..c q@w.com. @@ z@z@z.zz",
        "1.2.3.4.5.6.7.8 1.2.3.999 0001.2.3.4 256.1.1.1 1..2.3.4",
        "4111 1111 1111 1111 4111-1111-1111-1111-2 41111111111111111111111 4111111111111111",
        "+1 (555) 010-0199 +1-2 +49 30 0000000 ++1 555 010 0199 +12345678901234567",
        "9" * 3000 + "." + "a" * 100_000 + "@" + "b.c" * 2000,
        "write to jana.k @ example.com today",
    ]
    frame = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = find_personal_data(frame).orderBy("doc_id").collect()
    check(rows, texts)
    assert rows[7].spans == "email:9:29"
    assert find_personal_data(frame.limit(0)).count() == 0


def test_tagger_on_new_texts():
    examples = example_texts(400, seed=9)
    found = tagged_spans([t for t, _ in examples], default_tagger())
    right = sum(len(set(f) & set(spans)) for f, (_, spans) in zip(found, examples, strict=True))
    assert right > 0.85 * sum(len(spans) for _, spans in examples)
    assert right > 0.85 * sum(map(len, found))


def test_gradients_match_differences():
    tagger = Tagger(hidden=3, seed=4)
    text, spans = example_texts(1, seed=3)[0]
    codes = np.stack([np.resize(character_codes(text), WINDOW)[i : i + 10] for i in (0, 9)])
    tags = np.stack([np.resize(span_tags(len(text), spans), WINDOW)[i : i + 10] for i in (0, 9)])
    _, gradients = tagger.loss_and_gradients(codes, tags)
    for name, g in gradients.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        losses = []
        for change in (1e-5, -2e-5):
            tagger.parameters[name][at] += change
            losses.append(tagger.loss_and_gradients(codes, tags)[0])
        tagger.parameters[name][at] += 1e-5
        assert abs((losses[0] - losses[1]) / 2e-5 - g[at]) < 1e-4


def test_long_digit_runs_and_checked_cards(spark):
    """Made-up numbers: an address behind thousands of zeros, and cards with a wrong last digit."""
    texts = ["0" * 6000 + "1.2.3.4", "9" * 6000 + ".2.3.4", "card 4000 0000 0000 0003 or 4000000000000003", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = find_personal_data(frame).orderBy("doc_id").collect()
    assert [r.n_ip for r in rows] == [1, 0, 0, 0]
    assert "card" not in rows[2].spans
