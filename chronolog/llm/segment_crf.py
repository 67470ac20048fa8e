"""A semi-Markov conditional random field over short pieces of text.

Labels belong to whole segments, so features see a candidate as one: its shape, its
number of digits, its check digit, what stands around it. Dynamic programming over
segments of bounded length chooses boundaries and labels jointly.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\s]")
OUTSIDE = ""
MOST_TOKENS = 16  # in one segment
READ_TOKENS = 1000  # at a time, of a longer text
AHEAD_TOKENS = 4 * MOST_TOKENS  # read beyond the place up to which a reading is final


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _shape(token: str) -> str:
    return f"{min(len(token), 20)}" if token.isdecimal() else "a" if token.isalpha() else token


def _solid(text: str) -> bool:
    """Letters or digits only; raised and circled digits are marks."""
    return text.isalpha() or text.isdecimal()


class Piece:
    """Tokens of a text, or of ``most`` tokens between two places in it, and the
    features of its segments. ``before`` is the token before the first."""

    def __init__(self, text: str, begin: int = 0, end: int | None = None, most: int | None = None, before: str = "^"):
        self.text, self.before = text, before
        self.spans = [m.span() for m in islice(TOKEN.finditer(text, begin, len(text) if end is None else end), most)]
        self.tokens = [text[a:b] for a, b in self.spans]

    def segments(self, begin: int):
        """``(end, features)`` of the segments from token ``begin`` that may be
        something: with @, or digits and no letters, and no loose mark at either end."""
        tokens = self.tokens
        if not (_solid(tokens[begin]) or tokens[begin] in "+("):
            return
        left = self.text[self.spans[begin][0] - 1 : self.spans[begin][0]]
        before = (tokens[begin - 1] if begin else self.before).lower()
        around = f"<{_shape(before) if not left or left.isspace() else 'glued ' + _shape(before)}"
        # The word before, also over one mark as in "phone: 5".
        cue = before if begin == 0 or before.isalpha() else tokens[begin - 2].lower() if begin > 1 else self.before.lower()
        shape, digits, at, letters = [], "", False, False
        for end in range(begin, min(begin + MOST_TOKENS, len(tokens))):
            token = tokens[end]
            if end > begin and self.spans[end][0] > self.spans[end - 1][1]:
                shape.append("_")
            shape.append(_shape(token))
            digits += token if token.isdecimal() else ""
            at |= token == "@"
            letters |= token.isalpha()
            if (at or digits and not letters) and _solid(token):
                right = self.text[self.spans[end][1] : self.spans[end][1] + 2]
                glued = _solid(right[:1]) or len(right) == 2 and not right[0].isspace() and _solid(right[1])
                yield end + 1, self._features("".join(shape), digits, at, around, glued, cue)

    def _features(self, shape: str, digits: str, at: bool, around: str, glued: bool, cue: str) -> tuple[str, ...]:
        marks = "".join(sorted(set(re.sub("[0-9a]", "", shape))))
        n = len(digits)
        if at:
            name, _, host = shape.partition("@")
            mail = "mail" if "_" not in shape and "@" not in host and "." in host and name else "no mail"
            return (mail, "glued" if glued else "free", around if "glued" in around else "<")
        checked = "checked" if 13 <= n <= 19 and luhn(digits) else "unchecked"
        return (f"={shape}", f"{n} {marks}", f"{n} {checked}", "glued" if glued else "free", around, f"{cue} {n}")


class SegmentCRF:
    def __init__(self, labels: list[str]):
        self.labels = [OUTSIDE, *labels]
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def _score(self, features: tuple[str, ...], label: str) -> float:
        return sum(self.weights.get((f, label), 0.0) for f in features)

    def _arcs(self, piece: Piece):
        """``(begin, end, label, features)`` of all segments; a token outside is one."""
        for begin, token in enumerate(piece.tokens):
            yield begin, begin + 1, OUTSIDE, (f"o{_shape(token)}", "o")
            for end, features in piece.segments(begin):
                for label in self.labels[1:]:
                    yield begin, end, label, features

    def read(self, text: str, begin: int, end: int) -> Iterator[tuple[int, int, str]]:
        """The labelled character ranges between two places in ``text``. A long text is
        read in overlapping pieces: each goes on where the one before is final, which
        is never inside a labelled segment."""
        before, label = "^", OUTSIDE
        while True:
            piece = Piece(text, begin, end, READ_TOKENS, before)
            found = self.best(piece, label)
            n = len(piece.tokens)
            final = n if n < READ_TOKENS else n - AHEAD_TOKENS
            final = next((first for first, last, _ in found if first < final < last), final)
            yield from ((piece.spans[first][0], piece.spans[last - 1][1], kind) for first, last, kind in found if last <= final)
            if final == n:
                return
            begin, before = piece.spans[final][0], piece.tokens[final - 1]
            label = next((kind for _, last, kind in found if last == final), OUTSIDE)

    def best(self, piece: Piece, label: str = OUTSIDE) -> list[tuple[int, int, str]]:
        """The labelled segments ``(begin, end, label)`` of the likeliest reading after
        a segment with ``label``."""
        n = len(piece.tokens)
        top: list[dict] = [{} for _ in range(n + 1)]
        top[0][label] = (0.0, None)
        entry: dict[tuple[int, str], tuple[float, str]] = {}
        for begin, end, label, features in self._arcs(piece):
            if (begin, label) not in entry:
                entry[begin, label] = max((s + self.weights.get((f"after {last}", label), 0.0), last) for last, (s, _) in top[begin].items())
            before, last = entry[begin, label]
            score = before + self._score(features, label)
            if label not in top[end] or score > top[end][label][0]:
                top[end][label] = score, (begin, last)
        found, at, label = [], n, max(top[n], key=lambda k: top[n][k][0])
        while at:
            begin, last = top[at][label][1]
            if label:
                found.append((begin, at, label))
            at, label = begin, last
        return found[::-1]

    def fit(self, examples: list[tuple[str, list[tuple[int, int, str]]]], epochs: int = 6, rate: float = 0.5) -> None:
        """Maximum likelihood by stochastic gradients. An example is a text and its
        labelled character ranges."""
        square: dict[tuple[str, str], float] = defaultdict(lambda: 1e-6)
        pieces = []
        for text, ranges in examples:
            piece = Piece(text)
            first, last = {a: i for i, (a, _) in enumerate(piece.spans)}, {b: i + 1 for i, (_, b) in enumerate(piece.spans)}
            gold = {(first[a], last[b], label) for a, b, label in ranges}
            inside = {i for a, b, _ in gold for i in range(a, b)}
            pieces.append((piece, list(self._arcs(piece)), gold | {(i, i + 1, OUTSIDE) for i in range(len(piece.tokens)) if i not in inside}))
        for _ in range(epochs):
            for piece, arcs, gold in pieces:
                for key, slope in self._slopes(len(piece.tokens), arcs, gold).items():
                    square[key] += slope * slope
                    self.weights[key] += rate * slope / math.sqrt(square[key])

    def _slopes(self, n: int, arcs: list, gold: set) -> dict[tuple[str, str], float]:
        """Observed minus expected features."""
        jump = {(a, b): math.exp(self.weights.get((f"after {a}", b), 0.0)) for a in self.labels for b in self.labels}
        weight = [math.exp(self._score(features, label)) for _, _, label, features in arcs]
        ahead = [dict.fromkeys(self.labels, 0.0) for _ in range(n + 1)]
        ahead[0][OUTSIDE] = 1.0
        enter = {}
        for (begin, end, label, _), w in zip(arcs, weight):
            if (begin, label) not in enter:
                enter[begin, label] = sum(ahead[begin][a] * jump[a, label] for a in self.labels)
            ahead[end][label] += enter[begin, label] * w
        back = [dict.fromkeys(self.labels, 0.0) for _ in range(n + 1)]
        back[n] = dict.fromkeys(self.labels, 1.0)
        rest: dict[tuple[int, str], float] = defaultdict(float)  # of segments from here with this label
        for (begin, end, label, _), w in sorted(zip(arcs, weight), key=lambda x: -x[0][0]):
            if end < n and not back[end][OUTSIDE]:
                back[end] = {a: sum(jump[a, b] * rest[end, b] for b in self.labels) for a in self.labels}
            rest[begin, label] += w * back[end][label]
        total = sum(ahead[n].values())
        slopes: dict[tuple[str, str], float] = defaultdict(float)
        ends = {}
        for (begin, end, label, features), w in zip(arcs, weight):
            expected = enter[begin, label] * w * back[end][label] / total
            slope = ((begin, end, label) in gold) - expected
            if (begin, end, label) in gold:
                ends[end] = label
            for f in features:
                slopes[f, label] += slope
        for begin, end, label in gold:
            slopes[f"after {ends.get(begin, OUTSIDE)}", label] += 1
        for (begin, label), value in rest.items():
            for a in self.labels:
                slopes[f"after {a}", label] -= ahead[begin][a] * jump[a, label] * value / total
        return slopes
