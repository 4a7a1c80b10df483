"""Gradient steps for the small numpy models, and the codes by which they read characters."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable

import numpy as np

#: Characters by code: 0 pads, 1 to 127 are ASCII, 128 is any other character.
CHARACTERS = 129


def character_codes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), CHARACTERS - 1).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam updates, in place, of a dictionary of parameters."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(p) for k, p in parameters.items()}
        self.square = {k: np.zeros_like(p) for k, p in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray], rate: float | None = None) -> None:
        self.steps += 1
        norm = np.sqrt(sum(float((g**2).sum()) for g in gradients.values()))
        for k, g in gradients.items():
            g = g / max(norm / 5, 1)
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g**2 - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.999**self.steps)
            self.parameters[k] -= (rate or self.rate) * mean / (np.sqrt(square) + 1e-8)


def joined_spans(spans: Iterable[tuple[str, int, int]]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def overlap_test(spans: Iterable[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """A test whether a stretch overlaps any of the spans, which takes a binary search."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(span[1:] for span in spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and ends[before - 1] > start

    return overlaps
