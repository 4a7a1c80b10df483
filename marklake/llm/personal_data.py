"""Personal data in texts: fixed patterns, and a character tagger for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. A
bidirectional LSTM reads the characters in both directions and scores a tag for each; CRF
transitions make the tags of a window agree. It is trained in numpy from labelled spans.

All four kinds hold digits or an @, so only stretches around these are tagged. A stretch is
read in overlapping windows. Each character takes its tag from the window in which it lies
most central, and the spans of a text are read off all its tags at once.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from functools import cache, partial
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.llm.training import CHARACTERS, Adam, character_codes, joined_spans, overlap_test, sigmoid
from marklake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Tag 0 is outside; kind k begins with 2k + 1 and goes on with 2k + 2.
TAGS = 2 * len(KINDS) + 1
WINDOW, STRIDE, CONTEXT = 64, 32, 24

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
STRETCH = re.compile(r"[0-9@](?:[^0-9@\n]{0,12}[0-9@])*+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches of local part, @ and dotted domain, found from each @."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        else:
            end = max(end, at)
        at = text.find("@", max(end, at + 1))


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and then start."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if len(m[0]) < 40 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


class Tagger:
    """A bidirectional LSTM over characters with a linear-chain CRF on top."""

    def __init__(self, hidden: int = 24, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.parameters = {"out": draw.standard_normal((2 * hidden, TAGS)) * 0.1, "out_bias": np.zeros(TAGS)}
        for way in ("forth", "back"):
            # A character's embedding is its share of the gates.
            self.parameters[f"{way}_in"] = draw.standard_normal((CHARACTERS, 4 * hidden)) * 0.3
            self.parameters[f"{way}_in"][:, hidden : 2 * hidden] += 1
            self.parameters[f"{way}_loop"] = draw.standard_normal((hidden, 4 * hidden)) / np.sqrt(hidden)
        self.parameters["moves"] = np.zeros((TAGS, TAGS))

    def _read(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list[tuple]]:
        """Hidden states (window, place, unit) in reading order, and what the gradients need."""
        inputs, loop, n = self.parameters[f"{way}_in"][codes], self.parameters[f"{way}_loop"], self.hidden
        h, c = np.zeros((len(codes), n)), np.zeros((len(codes), n))
        states, steps = np.empty((*codes.shape, n)), []
        for t in range(codes.shape[1]):
            gates = inputs[:, t] + h @ loop
            open_, forget, out = (sigmoid(gates[:, k * n : (k + 1) * n]) for k in range(3))
            new = np.tanh(gates[:, 3 * n :])
            before, h_before = c, h
            c = forget * c + open_ * new
            h = out * np.tanh(c)
            states[:, t] = h
            steps.append((open_, forget, out, new, before, c, h_before))
        return states, steps

    def emissions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        forth, steps_forth = self._read(codes, "forth")
        back, steps_back = self._read(codes[:, ::-1], "back")
        states = np.concatenate([forth, back[:, ::-1]], axis=2)
        return states @ self.parameters["out"] + self.parameters["out_bias"], states, steps_forth, steps_back

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores, moves = self.emissions(codes)[0], self.parameters["moves"]
        best, came = scores[:, 0], []
        for t in range(1, codes.shape[1]):
            options = best[:, :, None] + moves
            came.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[:, t]
        out = [best.argmax(axis=1)]
        for back in reversed(came):
            out.append(back[np.arange(len(codes)), out[-1]])
        return np.stack(out[::-1], axis=1)

    def loss_and_gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, by the forward-backward recursions."""
        scores, states, steps_forth, steps_back = self.emissions(codes)
        moves, (n, length) = self.parameters["moves"], codes.shape

        def summed(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = summed(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = summed(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = summed(ahead[:, -1], 1)
        rows = np.arange(n)[:, None]
        truth = scores[rows, np.arange(length), tags].sum(axis=1) + moves[tags[:, :-1], tags[:, 1:]].sum(axis=1)

        error = np.exp(ahead + behind - total[:, None, None])
        error[rows, np.arange(length), tags] -= 1
        error /= n
        pairs = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        to_moves = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(to_moves, (tags[:, :-1], tags[:, 1:]), 1)
        flat = error.reshape(-1, TAGS)
        gradients = {"moves": to_moves / n, "out": states.reshape(len(flat), -1).T @ flat, "out_bias": flat.sum(axis=0)}
        to_states = error @ self.parameters["out"].T
        gradients |= self._through_time(codes, "forth", steps_forth, to_states[:, :, : self.hidden])
        gradients |= self._through_time(codes[:, ::-1], "back", steps_back, to_states[:, ::-1, self.hidden :])
        return float((total - truth).mean()), gradients

    def _through_time(self, codes: np.ndarray, way: str, steps: list[tuple], to_states: np.ndarray) -> dict[str, np.ndarray]:
        loop = self.parameters[f"{way}_loop"]
        to_loop, to_inputs = np.zeros_like(loop), np.zeros_like(self.parameters[f"{way}_in"])
        to_h = to_c = np.zeros((len(codes), self.hidden))
        for t in range(codes.shape[1] - 1, -1, -1):
            open_, forget, out, new, before, c, h_before = steps[t]
            to_h = to_h + to_states[:, t]
            squashed = np.tanh(c)
            to_c = to_c + to_h * out * (1 - squashed**2)
            gates = np.concatenate(
                [
                    to_c * new * open_ * (1 - open_),
                    to_c * before * forget * (1 - forget),
                    to_h * squashed * out * (1 - out),
                    to_c * open_ * (1 - new**2),
                ],
                axis=1,
            )
            to_loop += h_before.T @ gates
            np.add.at(to_inputs, codes[:, t], gates)
            to_h, to_c = gates @ loop.T, to_c * forget
        return {f"{way}_loop": to_loop, f"{way}_in": to_inputs}


def span_tags(length: int, spans: Sequence[Span]) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    return tags


def train_tagger(examples: Sequence[tuple[str, Sequence[Span]]], steps: int = 400, seed: int = 1) -> Tagger:
    """Trains on random windows of the texts; ``examples`` are texts with their labelled spans."""
    tagger, draw = Tagger(seed=seed), np.random.default_rng(seed)
    adam = Adam(tagger.parameters, 0.01)
    padded = []
    for text, spans in examples:
        codes, tags = np.zeros(len(text) + 2 * WINDOW, np.int64), np.zeros(len(text) + 2 * WINDOW, np.int64)
        codes[WINDOW : WINDOW + len(text)], tags[WINDOW : WINDOW + len(text)] = character_codes(text), span_tags(len(text), spans)
        padded.append((codes, tags))
    for step in range(steps):
        codes, tags = np.zeros((64, WINDOW), np.int64), np.zeros((64, WINDOW), np.int64)
        for row, i in enumerate(draw.integers(len(padded), size=64)):
            at = draw.integers(WINDOW // 2, len(padded[i][0]) - WINDOW)
            codes[row], tags[row] = (x[at : at + WINDOW] for x in padded[i])
        adam.step(tagger.loss_and_gradients(codes, tags)[1], 0.01 * (1 - step / steps) + 0.0005)
    return tagger


def example_texts(n: int = 4000, seed: int = 1) -> list[tuple[str, list[Span]]]:
    """Texts with labelled personal data, all made up for training, among other numbers."""
    draw = random.Random(seed)
    digits = lambda k: "".join(draw.choices("0123456789", k=k))

    def word() -> str:
        made = "".join(draw.choice("bcdfghklmnprstvwzéü") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
        return draw.choice([made, made, made.title(), made.upper()])

    def card() -> str:
        body = draw.choice("3456") + digits(14)
        number = next(body + d for d in "0123456789" if passes_luhn(body + d))
        return draw.choice(["", " ", "-"]).join(number[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        area, local = digits(3), f"{digits(3)}{draw.choice('- .')}{digits(4)}"
        return draw.choice([f"+{draw.randint(1, 99)} ({area}) {local}", f"+{draw.randint(1, 99)} {area} {local}", f"({area}) {local}", f"{area}-{local}"])

    def email() -> str:
        local = word().lower() + draw.choice([".", "_", "", "-"]) + draw.choice([word().lower(), digits(2)])
        host = f"{word().lower()}.{draw.choice(['com', 'org', 'net', 'example.com'])}"
        return local + draw.choice(["@", "@", "@", " @ ", "(at)@"]) + host

    make = {"email": email, "ip": lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)), "card": card, "phone": phone}
    others = [
        lambda: digits(draw.randint(1, 8)),
        lambda: f"{draw.randint(1, 31)}.{draw.randint(1, 12)}.20{digits(2)}",
        lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}",
        lambda: f"{digits(1)}.{digits(1)}.{digits(2)}",
        lambda: f"${digits(3)}.{digits(2)}",
        lambda: f"@{word().lower()}",
        lambda: "".join(draw.choices("0123456789abcdef", k=draw.randint(16, 40))),
    ]
    out = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(draw.randint(4, 12)):
            chance = draw.random()
            if chance < 0.15:
                kind = draw.choice(KINDS)
                value = make[kind]()
                spans.append((kind, len(text), len(text) + len(value)))
            else:
                value = draw.choice(others)() if chance < 0.3 else word()
            text += value + draw.choice([" ", " ", " ", ", ", ". ", "\n", "; "])
        out.append((text, spans))
    return out


@cache
def default_tagger() -> Tagger:
    return train_tagger(example_texts())


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and @ with some context, merged where they meet."""
    start = end = -1
    for m in STRETCH.finditer(text):
        a, b = max(m.start() - CONTEXT, 0), min(m.end() + CONTEXT, len(text))
        if a > end:
            if end > 0:
                yield start, end
            start = a
        end = b
    if end > 0:
        yield start, end


def tagged_spans(texts: Sequence[str], tagger: Tagger, batch: int = 1024) -> list[list[Span]]:
    """The tagger's spans in each whole text."""
    places = [(i, a, b, at) for i, text in enumerate(texts) for a, b in _stretches(text) for at in range(a, max(b - STRIDE, a + 1), STRIDE)]
    tags: dict[tuple[int, int], np.ndarray] = {}
    centre = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    nearest: dict[tuple[int, int], np.ndarray] = {}
    for first in range(0, len(places), batch):
        part = places[first : first + batch]
        codes = np.zeros((len(part), WINDOW), np.int64)
        for row, (i, _, b, at) in enumerate(part):
            found = character_codes(texts[i][at : min(at + WINDOW, b)])
            codes[row, : len(found)] = found
        for (i, a, b, at), said in zip(part, tagger.tags(codes), strict=True):
            if (i, a) not in tags:
                tags[i, a], nearest[i, a] = np.zeros(b - a, np.int64), np.full(b - a, -1)
            n = min(WINDOW, b - at)
            here = slice(at - a, at - a + n)
            better = centre[:n] > nearest[i, a][here]
            tags[i, a][here][better] = said[:n][better]
            nearest[i, a][here][better] = centre[:n][better]
    spans: list[list[Span]] = [[] for _ in texts]
    for (i, a), said in tags.items():
        kinds = (said + 1) // 2
        begins = (kinds > 0) & ((said % 2 == 1) | (kinds != np.append(0, kinds[:-1])))
        ends = (kinds > 0) & np.append(begins[1:] | (kinds[1:] != kinds[:-1]), True)
        for start, end in zip(np.flatnonzero(begins), np.flatnonzero(ends), strict=True):
            spans[i].append((KINDS[kinds[start] - 1], int(a + start), int(a + end + 1)))
    return spans


def _plausible(text: str, span: Span) -> bool:
    """Whether a tagged span has what its kind needs, whatever its exact form."""
    kind, start, end = span
    value = text[start:end]
    digits = "".join(c for c in value if c in "0123456789")
    if kind == "card":
        return len(digits) > 11 and passes_luhn(digits)
    return {"email": "@" in value and len(value) > 5, "ip": len(digits) > 3, "phone": len(digits) > 6}[kind]


def _scan(batches: Iterator[pd.DataFrame], tagger: Tagger) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [text or "" for text in batch.pop("text")]
        base = [pattern_spans(text) for text in texts]
        every = []
        for text, known, tagged in zip(texts, base, tagged_spans(texts, tagger), strict=True):
            overlaps = overlap_test(known)
            new = [s for s in tagged if _plausible(text, s) and not overlaps(*s[1:])]
            every.append(sorted([*known, *new], key=lambda s: (KINDS.index(s[0]), s[1])))
        counts = {f"n_{kind}": [sum(s[0] == kind for s in known) for known in base] for kind in KINDS}
        digests = [sha256(joined_spans(known).encode()).hexdigest() for known in base]
        yield batch.assign(**counts, base_sha256=digests, spans=[joined_spans(s) for s in every])


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text, one row per input row.

    ``spans`` lists kind:start:end in characters, end exclusive, by kind and then start: the
    matches of the patterns, and spans of the tagger that overlap none of them. ``n_email``,
    ``n_ip``, ``n_card`` and ``n_phone`` count pattern matches, and ``base_sha256`` is the
    digest of their list. NULL and empty texts have none. Ids may be NULL or repeat; other
    columns are ignored.
    """
    # Ids go through pandas as strings, which keeps NULLs and all digits.
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id string, {', '.join(f'n_{k} bigint' for k in KINDS)}, base_sha256 string, spans string"
    found = texts.mapInPandas(partial(_scan, tagger=tagger or default_tagger()), schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return find_personal_data(read_table(spark, folder, "documents"))
