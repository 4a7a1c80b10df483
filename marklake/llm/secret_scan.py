"""Secrets in texts: fixed patterns, and a character network for what they miss.

Patterns find assigned passwords and tokens, access key ids and long hexadecimal strings.
Every other token of twelve characters or more is a candidate. A convolutional network reads
its characters and those around it, and gives the probability that it is a secret. It is
trained in numpy on labelled findings; part of them are held back to calibrate its
probabilities and to choose the highest threshold that still finds the wanted share of the
secrets among them.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from functools import cache, partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.llm.training import CHARACTERS, Adam, character_codes, joined_spans, overlap_test, sigmoid
from marklake.sources.tables import read_table

KINDS = ("assign", "access", "hex", "model")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}+")
BEFORE, INSIDE, AFTER = 24, 48, 8
WIDTH = 5
#: Windows that the network reads at a time.
SLICE = 512


class Finding(NamedTuple):
    text: str
    start: int
    end: int
    secret: bool


def long_tokens(text: str) -> list[tuple[int, int]]:
    """Where the tokens of twelve characters or more are."""
    return [m.span() for m in CANDIDATE.finditer(text)]


def pattern_spans(text: str, tokens: Sequence[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns, by start and then kind.

    A hexadecimal string lies within one of the text's ``long_tokens``, so only these are
    searched for it. Assignments are searched for only where one of their names occurs.
    """
    found = []
    lowered = text.lower() if "=" in text or ":" in text else ""
    if any(name in lowered for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for token in tokens for m in HEX.finditer(text, *token)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _cut(text: str, start: int, end: int) -> Iterator[tuple[str, int]]:
    """The candidate with its surroundings, and how many characters of it that holds.

    A long candidate gives several windows. All are filled up to one length.
    """
    for at in range(start, end, INSIDE):
        to = min(at + INSIDE, end)
        before = text[max(at - BEFORE, 0) : at].rjust(BEFORE, "\0")
        yield (before + text[at : to + AFTER]).ljust(BEFORE + INSIDE + AFTER, "\0"), to - at


def _codes(windows: Sequence[tuple[str, int]]) -> np.ndarray:
    """Codes of the windows' characters, a row each.

    Characters of the candidate itself are told apart from the same characters around it.
    """
    texts, inside = zip(*windows, strict=True)
    codes = character_codes("".join(texts)).reshape(len(texts), -1)
    place = np.arange(codes.shape[1]) - BEFORE
    return codes + CHARACTERS * ((place >= 0) & (place < np.array(inside)[:, None]))


def _windows(text: str, start: int, end: int) -> np.ndarray:
    return _codes([*_cut(text, start, end)])


class SecretNetwork(NamedTuple):
    parameters: dict[str, np.ndarray]
    #: Calibration of the logit, and the least probability of a secret.
    slope: float
    shift: float
    threshold: float

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        p, logits = self.parameters, [np.empty(0)]
        for i in range(0, len(windows), SLICE):
            highest = (_patches(p, windows[i : i + SLICE]) @ p["filters"]).max(axis=1)
            logits.append(_dense_layers(p, np.maximum(highest + p["filter_bias"], 0))[0])
        return sigmoid(self.slope * np.concatenate(logits) + self.shift)


def _patches(p: dict[str, np.ndarray], codes: np.ndarray) -> np.ndarray:
    embedded = p["embedding"][codes]
    places = codes.shape[1] - WIDTH + 1
    return np.concatenate([embedded[:, i : i + places] for i in range(WIDTH)], axis=2)


def _dense_layers(p: dict[str, np.ndarray], pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled @ p["dense"] + p["dense_bias"], 0)
    return hidden @ p["out"] + p["out_bias"][0], hidden


def _forward(p: dict[str, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, tuple]:
    patches = _patches(p, codes)
    filtered = patches @ p["filters"] + p["filter_bias"]
    peak = filtered.argmax(axis=1)
    pooled = np.maximum(np.take_along_axis(filtered, peak[:, None], 1)[:, 0], 0)
    logits, hidden = _dense_layers(p, pooled)
    return logits, (patches, peak, pooled, hidden)


def _gradients(p: dict[str, np.ndarray], codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    logits, (patches, peak, pooled, hidden) = _forward(p, codes)
    error = (sigmoid(logits) - labels) / len(labels)
    to_hidden = np.outer(error, p["out"]) * (hidden > 0)
    to_pooled = to_hidden @ p["dense"].T * (pooled > 0)
    rows = np.arange(len(codes))[:, None]
    best = patches[rows, peak]
    to_patches = to_pooled[:, :, None] * p["filters"].T[None]
    embedding = np.zeros_like(p["embedding"])
    size = embedding.shape[1]
    for i in range(WIDTH):
        cells = codes[rows, peak + i][:, :, None] * size + np.arange(size)
        np.add.at(embedding.reshape(-1), cells.ravel(), to_patches[:, :, i * size : (i + 1) * size].ravel())  # fastest on flat arrays
    return {
        "embedding": embedding,
        "filters": np.einsum("nfp,nf->pf", best, to_pooled),
        "filter_bias": to_pooled.sum(axis=0),
        "dense": pooled.T @ to_hidden,
        "dense_bias": to_hidden.sum(axis=0),
        "out": hidden.T @ error,
        "out_bias": np.array([error.sum()]),
    }


def train_secret_network(
    findings: Sequence[Finding], recall: float = 0.98, epochs: int = 8, filters: int = 32, seed: int = 1
) -> SecretNetwork:
    """Trains on three quarters of the findings; the rest set calibration and threshold."""
    draw = np.random.default_rng(seed)
    codes = np.array([_windows(*f[:3])[0] for f in findings])
    labels = np.array([f.secret for f in findings], float)
    order = draw.permutation(len(codes))
    held, used = order[: len(order) // 4], order[len(order) // 4 :]
    shapes = {"embedding": (2 * CHARACTERS, 8), "filters": (8 * WIDTH, filters), "dense": (filters, 16), "out": (16,)}
    p = {k: draw.standard_normal(s) / np.sqrt(s[0] if k != "embedding" else 2) for k, s in shapes.items()}
    p |= {"filter_bias": np.zeros(filters), "dense_bias": np.zeros(16), "out_bias": np.zeros(1)}
    adam = Adam(p, 0.005)
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(used), max(len(used) // 128, 1)):
            adam.step(_gradients(p, codes[batch], labels[batch]))

    logits, truth = _forward(p, codes[held])[0], labels[held]
    slope, shift = 1.0, 0.0
    design = np.column_stack([logits, np.ones(len(logits))])
    for _ in range(20):  # Newton's method for a logistic fit of the held-back labels
        q = sigmoid(slope * logits + shift)
        curvature = design.T @ (design * (q * (1 - q))[:, None]) + 0.01 * np.eye(2)
        slope, shift = np.array([slope, shift]) + np.linalg.solve(curvature, design.T @ (truth - q) - 0.01 * np.array([slope - 1, shift]))
    secrets = np.sort(sigmoid(slope * logits + shift)[truth == 1])
    return SecretNetwork(p, float(slope), float(shift), float(secrets[int((1 - recall) * len(secrets))]))


#: Keys by their characters; only long ones can be told from words.
KEY_SHAPES = {
    "mixed": (string.ascii_letters + string.digits, 12),
    "base64": (string.ascii_letters + string.digits + "+/_-", 16),
    "lower": (string.ascii_lowercase + string.digits, 12),
    "upper hex": (string.digits + "ABCDEF", 16),
    "letters": (string.ascii_letters, 16),
}
PREFIXES = ("", "", "", "sk-", "ghp_", "pk_live_", "xoxb-")

# Beginnings, middles and ends of syllables in several European languages.
# Some syllables lack a vowel, as where an accented letter ends a token.
ONSETS = "b bl br c ch d dr f fl g gr h j k kr l m n p pf pr qu r s sch sh st str t th tr v w wh z zw".split()
VOWELS = ["", "", "", *"a e i o u y a e i o u ai au ea ei eu ie io oi oo ou".split()]
CODAS = ["", "", "", *"ble ch cht ck ft ht l ll m n nd ng ns nt ng pf r rd rs rt s ss st t th tz x".split()]


def example_findings(n: int = 12000, seed: int = 1, shape: str | None = None) -> list[Finding]:
    """Labelled findings made up for training: random keys in code and prose, and look-alikes.

    Keys have one of ``KEY_SHAPES``, or the one given. Look-alikes are long words, names with
    numbers, file paths, dates, hosts and identifiers.
    """
    draw = random.Random(seed)

    def word(most: int = 4) -> str:
        return "".join(draw.choice(ONSETS) + draw.choice(VOWELS) + draw.choice(CODAS) for _ in range(draw.randint(1, most)))

    def key() -> str:
        alphabet, least = KEY_SHAPES[shape or draw.choice(list(KEY_SHAPES))]
        return draw.choice(PREFIXES) + "".join(draw.choices(alphabet, k=draw.randint(least, 60)))

    def look_alike() -> str:
        number, words = str(draw.randint(1, 10 ** draw.randint(1, 15))), [word() for _ in range(draw.randint(2, 5))]
        date = f"20{draw.randint(10, 29)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"
        name = draw.choice("-_/").join(words)
        long = draw.choice([str.lower, str.title, str.upper])(word(9))
        shapes = [f"{name}-{number}", f"/{name}/{number}", f"{date}_{name}", f"{name.title()}{number}", "".join(words) + number, name, number, date + "-" + number]
        return draw.choice([long, draw.choice(shapes)])

    out = []
    while len(out) < n:
        secret = draw.random() < 0.4
        value = key() if secret else look_alike()
        lead = draw.choice(["key: ", "auth=", 'credential = "', "Bearer ", "", "", "", "id=", "see ", "file "])
        before = " ".join(word() for _ in range(draw.randint(0, 6))) + " " + lead
        text = before + value + draw.choice(['"', " ", ".", ", ", "\n", ""]) + " ".join(word() for _ in range(draw.randint(0, 4)))
        if len(value) >= 12:
            out.append(Finding(text, len(before), len(before) + len(value), secret))
    return out


@cache
def default_network() -> SecretNetwork:
    return train_secret_network(example_findings())


def _scan(batches: Iterator[pd.DataFrame], network: SecretNetwork) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans, windows, owners = [], [], []
        for row, text in enumerate(batch.pop("text")):
            text = text or ""
            tokens = long_tokens(text)
            base = pattern_spans(text, tokens)
            spans.append(base)
            overlaps = overlap_test(base)
            for token in tokens:
                if not overlaps(*token):
                    for window in _cut(text, *token):
                        windows.append(window)
                        owners.append((row, *token))
        added: dict[int, set[tuple[str, int, int]]] = {}
        for i in range(0, len(windows), SLICE):
            for (row, start, end), p in zip(owners[i : i + SLICE], network.probabilities(_codes(windows[i : i + SLICE])), strict=True):
                if p >= max(network.threshold, 0.5):
                    added.setdefault(row, set()).add(("model", start, end))
        every = [sorted({*base, *added.get(i, ())}, key=lambda s: (s[1], KINDS.index(s[0]))) for i, base in enumerate(spans)]
        counts = {f"n_{kind}": [sum(s[0] == kind for s in base) for base in spans] for kind in KINDS[:3]}
        digests = [sha256(joined_spans(base).encode()).hexdigest() for base in spans]
        yield batch.assign(**counts, base_sha256=digests, spans=[joined_spans(s) for s in every])


def find_secrets(
    docs: DataFrame, network: SecretNetwork | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Secrets in every whole text, one row per input row.

    ``spans`` lists kind:start:end in characters, end exclusive, by start; ``model`` is the
    kind of those that only the network found. ``n_assign``, ``n_access`` and ``n_hex``
    count pattern matches, and ``base_sha256`` is the digest of their list. NULL and empty
    texts have none. Ids may be NULL or repeat; other columns are ignored.
    """
    # Ids go through pandas as strings, which keeps NULLs and all digits.
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id string, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    found = texts.mapInPandas(partial(_scan, network=network or default_network()), schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return find_secrets(read_table(spark, folder, "documents"))
