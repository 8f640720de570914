"""Secrets in texts: known forms by pattern, others by a linear-chain conditional random field.

The field tags every token of a text as the begin of a secret, inside one or outside. It sees the shape of a
token, the words around it and whether the text looks like prose or like settings, and learns from the lines
in ``labelled_secrets``. A secret has no white space, so the tokens between two white spaces are a chain of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.labelled_secrets import labelled_texts

#: Kinds of spans, in the order in which those of one start are listed.
KINDS = ("assign", "access", "hex", "tagged")
OUTSIDE, BEGIN, INSIDE = range(3)
MANNERS = ("many", "some", "none")
_START = 3
TRAINING_TEXTS, STEPS, DECAY, LEAST_SEEN = 500, 100, 0.02, 4

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_PIECE = re.compile(rf"(?:{_TOKEN.pattern})\s*")
_CASES = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "A" * 26 + "a" * 26 + "9" * 10)
#: Characters of texts that are tagged together, and words remembered before they are forgotten.
_TOGETHER, _REMEMBERED = 100_000, 200_000


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assigned passwords and tokens, access keys and long hexadecimal numbers."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return found


def _manner(text: str) -> str:
    """Whether ``text`` looks like settings or code (``many`` signs of that), like prose, or like something between."""
    signs = sum(map(text.count, "={}<;"))
    return "many" if signs * 60 > len(text) else "some" if signs else "none"


def _kinds(token: str) -> str:
    return "".join(sorted(set(token.translate(_CASES)))) + f" {min(len(token), 40).bit_length()}"


def _shape(token: str) -> list[str]:
    cases = token.translate(_CASES)
    short = re.sub(r"(.)\1+", r"\1", cases) if len(cases) < 400 else cases[:400]
    kinds = "".join(sorted(set(cases))) if len(token) > 1 or token.isalnum() else token
    length = f"{min(len(token), 40).bit_length()}"
    return [f"kinds {kinds}", f"length {length}", f"kinds {kinds} {length}", f"changes {min(len(short), 9)}", f"hex {not token.strip('0123456789abcdef')} {length}"]


def features(text: str) -> tuple[list[tuple[int, int]], list[bool], list[list[str]]]:
    """Places of all tokens of ``text``, whether each is the first behind white space, and their features."""
    manner, places = _manner(text), [m.span() for m in _TOKEN.finditer(text)]
    words = [*"^^^^", *(text[a:b].lower() for a, b in places), "$"]
    firsts = [k == 0 or places[k - 1][1] < a for k, (a, _) in enumerate(places)]
    out = []
    for k, (a, b) in enumerate(places):
        own, last = _shape(text[a:b]), words[k:k + 4]
        out.append([*own, f"{manner} {own[2]}", f"last {last[3]}", f"last {last[2]} {last[3]}", f"after {_kinds(last[3])} {own[0]}", *(f"near {w}" for w in set(last)),
                    f"next {words[k + 5]}", f"first {firsts[k]}"])
    return places, firsts, out


@dataclass(frozen=True)
class Tagger:
    """Weights of features by tag, and of moves to a tag from the one before it or the start."""

    known: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def spans(self, text: str) -> list[tuple[int, int]]:
        """The most likely secrets of a text, by Viterbi decoding."""
        return self.spans_of([text], _Words(self))[0]

    def spans_of(self, texts: list[str], words: _Words) -> list[list[tuple[int, int]]]:
        """The most likely secrets of each text. ``words`` remembers what the tagger makes of a word."""
        before, behind = [words["^ "]] * 4, words["$ "]
        ids, begins = [], []
        for text in texts:
            ids += before
            begins.append(len(ids))
            ids += map(words.__getitem__, _PIECE.findall(text))
            ids.append(behind)
        ids, begins = np.array(ids), np.array(begins)
        ends = np.append(begins[1:] - 5, len(ids) - 1)
        length, width = words.places[ids, :2].T
        first = np.append(True, length[:-1] > width[:-1])
        first[ends] = True
        manners = np.repeat([MANNERS.index(_manner(text)) for text in texts], np.diff(np.append(begins - 4, len(ids))))
        tags = np.array(self._decode(words.emitted(ids, manners, first), np.flatnonzero(first)))
        tags[ends] = OUTSIDE
        for k in range(1, 5):
            tags[begins - k] = OUTSIDE
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        hits = np.flatnonzero(tags)
        if len(hits):
            starts = np.cumsum(length) - length
            of = np.searchsorted(begins, hits, "right") - 1
            for k, at, size, tag in zip(of.tolist(), (starts[hits] - starts[begins[of]]).tolist(), width[hits].tolist(), tags[hits].tolist(), strict=True):
                at += len(texts[k]) - len(texts[k].lstrip())
                found[k].append((at if tag == BEGIN else found[k].pop()[0], at + size))
        return found

    def _decode(self, emitted: np.ndarray, starts: np.ndarray = np.zeros(1, int)) -> list[int]:
        """The best tags of the chains that begin at ``starts``, all chains at once."""
        sizes = np.diff(np.append(starts, len(emitted)))
        order = np.argsort(-sizes, kind="stable")
        starts, open_ = starts[order], len(sizes) - np.cumsum(np.bincount(sizes))
        best, back = self.moves[_START] + emitted[starts], []
        for i, m in enumerate(open_[1:-1].tolist(), 1):
            paths = best[:m, :, None] + self.moves[:3]
            back.append(paths.argmax(axis=1))
            best[:m] = paths.max(axis=1) + emitted[starts[:m] + i]
        tags, last = np.zeros(len(emitted), int), best.argmax(axis=1)
        for i in range(len(back), 0, -1):
            step = back[i - 1]
            m = len(step)
            tags[starts[:m] + i] = last[:m]
            last[:m] = step[np.arange(m), last[:m]]
        tags[starts] = last
        return tags.tolist()


class _Words(dict):
    """Numbers of words, each with the white space behind it, and what a tagger's features say of them.

    The weights of a token are those of its own shape and of the words around it. Both are looked up by number, so
    a text costs a few array operations whatever its words are.
    """

    def __init__(self, tagger: Tagger):
        super().__init__()
        self.tagger, known = tagger, tagger.known
        self.shapes: dict[tuple[str, bool], int] = {}
        # Per word its length with and without white space, its number among the known ones and that of its shape.
        self.places, self.own, self.codes = np.zeros((1024, 4), int), np.zeros((1024, 3, 3)), np.zeros((1024, 2), int)
        split = {f: f.split(" ") for f in known if f.startswith(("last ", "near ", "next "))}
        self.word = {w: k for k, w in enumerate(sorted({w for parts in split.values() for w in parts[1:]}), 1)}
        after = {f: f.removeprefix("after ").split(" kinds ") for f in known if f.startswith("after ")}
        self.kinds_before = {c: k for k, c in enumerate(sorted({c for c, _ in after.values()}), 1)}
        self.kinds = {c: k for k, c in enumerate(sorted({c for _, c in after.values()}), 1)}
        n = len(self.word) + 1
        self.near, self.next, self.last = (np.zeros((n, 3)) for _ in range(3))
        self.after = np.zeros((len(self.kinds_before) + 1, len(self.kinds) + 1, 3))
        pairs = {-1: np.zeros(3)}
        for f, (kind, *words) in split.items():
            numbers = [self.word[w] for w in words]
            if len(words) == 2:
                pairs[numbers[0] * n + numbers[1]] = tagger.weights[known[f]]
            else:
                {"last": self.last, "near": self.near, "next": self.next}[kind][numbers[0]] = tagger.weights[known[f]]
        self.pairs, self.pair = np.array(sorted(pairs)), np.array([pairs[k] for k in sorted(pairs)])
        for f, (before, own) in after.items():
            self.after[self.kinds_before[before], self.kinds[own]] = tagger.weights[known[f]]
        self.first = np.array([self._weight([f"first {first}"]) for first in (False, True)])

    def _weight(self, names: list[str]) -> np.ndarray:
        return self.tagger.weights[[self.tagger.known[f] for f in names if f in self.tagger.known]].sum(axis=0)

    def __missing__(self, piece: str) -> int:
        number, token = len(self), piece.rstrip()
        if number == len(self.places):
            self.places = np.concatenate([self.places, np.zeros_like(self.places)])
        shape = token.translate(_CASES), not token.strip("0123456789abcdef")
        if shape not in self.shapes:
            self._add_shape(token, shape)
        self.places[number] = len(piece), len(token), self.word.get(token.lower(), 0), self.shapes[shape]
        self[piece] = number
        return number

    def _add_shape(self, token: str, shape: tuple[str, bool]) -> None:
        number, names = len(self.shapes), _shape(token)
        if number == len(self.own):
            self.own, self.codes = (np.concatenate([table, np.zeros_like(table)]) for table in (self.own, self.codes))
        self.codes[number] = self.kinds_before.get(_kinds(token.lower()), 0), self.kinds.get(names[0].removeprefix("kinds "), 0)
        self.own[number] = [self._weight([*names, f"{manner} {names[2]}"]) for manner in MANNERS]
        self.shapes[shape] = number

    def emitted(self, ids: np.ndarray, manners: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Weights of each tag for the tokens ``ids``, in the order of the text."""
        _, _, word, shape = self.places[ids].T
        before, kinds = self.codes[shape].T
        out = self.own.reshape(-1, 3).take(shape * 3 + manners, axis=0) + self.first.take(first.astype(int), axis=0)
        out += self.after.reshape(-1, 3).take(np.append(0, before[:-1]) * self.after.shape[1] + kinds, axis=0)
        # Only known words tell something about their neighbours, and few words are known.
        at = np.flatnonzero(word[1:])
        out[at] += self.next[word[at + 1]]
        a, b, c, d = (np.append(np.zeros(k, int), word[:-k]) for k in range(1, 5))
        for known, table in ((a, self.last), (a, self.near), (np.where(b == a, 0, b), self.near), (np.where((c == a) | (c == b), 0, c), self.near),
                             (np.where((d == a) | (d == b) | (d == c), 0, d), self.near)):
            at = np.flatnonzero(known)
            out[at] += table[known[at]]
        at = np.flatnonzero(a * b)
        both = b[at] * len(self.near) + a[at]
        place = np.searchsorted(self.pairs, both, "right") - 1
        out[at] += np.where((self.pairs[place] == both)[:, None], self.pair[place], 0)
        return out


def train(texts: list[tuple[str, list[tuple[int, int]]]]) -> Tagger:
    """Learn the weights that make the tags of labelled ``texts`` likeliest, with a small penalty on large ones.

    Features of fewer than ``LEAST_SEEN`` tokens, most of them random words, tell nothing and are left out.
    """
    chains, seen = [], Counter()
    for text, secrets in texts:
        for (a, _), first, own in zip(*features(text), strict=True):
            if first:
                chains.append(([], []))
            chains[-1][0].append(next((BEGIN if a == s else INSIDE for s, e in secrets if s <= a < e), OUTSIDE))
            chains[-1][1].append(own)
            seen.update(own)
    chains.sort(key=lambda chain: -len(chain[0]))
    known = {f: k for k, f in enumerate(sorted(f for f, n in seen.items() if n >= LEAST_SEEN), 1)}
    there = np.arange(max(len(t) for t, _ in chains)) < np.array([[len(t)] for t, _ in chains])
    tags = np.zeros(there.shape, int)
    tags[there] = [tag for own, _ in chains for tag in own]
    found = [[known[f] for f in fs if f in known] for _, own in chains for fs in own]
    width = max(map(len, found))
    ids = np.array([[*fs, *[0] * (width - len(fs))] for fs in found])
    barred = np.zeros((4, 3))
    barred[[OUTSIDE, _START], INSIDE] = -1e9
    theta = np.zeros((len(known) + 1 + 4, 3))
    speed, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        slope = _slope(theta[:-4], theta[-4:] + barred, ids, tags, there) - DECAY * theta
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        theta = theta + 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        theta[0] = 0
    return Tagger(known, theta[:-4], theta[-4:] + barred)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _slope(weights: np.ndarray, moves: np.ndarray, ids: np.ndarray, tags: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood of all chains: what the tags have of each feature and move, less what the model expects.

    ``ids`` has the features of each token that is ``there``, in order, filled up with 0. Longer chains come first.
    """
    n, length = tags.shape
    open_ = there.sum(axis=0)
    emitted = np.zeros((n, length, 3))
    emitted[there] = weights[ids].sum(axis=1)
    ahead, behind = np.zeros((n, length, 3)), np.zeros((n, length, 3))
    ahead[:, 0] = moves[_START] + emitted[:, 0]
    for i, m in enumerate(open_[1:], 1):
        ahead[:m, i] = _log_sum(ahead[:m, i - 1, :, None] + moves[:3], 1) + emitted[:m, i]
    for i in range(length - 2, -1, -1):
        m = open_[i + 1]
        behind[:m, i] = _log_sum(moves[:3] + (emitted[:m, i + 1] + behind[:m, i + 1])[:, None], 2)
    total = _log_sum(ahead[np.arange(n), there.sum(axis=1) - 1], 1)
    rest = (np.eye(3)[tags] - np.exp(np.minimum(ahead + behind - total[:, None, None], 0))) * there[:, :, None]
    out = np.zeros((len(weights) + 4, 3))
    for tag in range(3):
        out[:, tag] = np.bincount(ids.ravel(), np.repeat(rest[there][:, tag], ids.shape[1]), len(out))
    out[-1] = rest[:, 0].sum(axis=0)
    for i, m in enumerate(open_[1:], 1):
        pairs = ahead[:m, i - 1, :, None] + moves[:3] + (emitted[:m, i] + behind[:m, i])[:, None] - total[:m, None, None]
        np.add.at(out, (len(weights) + tags[:m, i - 1], tags[:m, i]), 1)
        out[-4:-1] -= np.exp(np.minimum(pairs, 0)).sum(axis=0)
    return out


def default_tagger() -> Tagger:
    """The tagger that the labelled lines of this package give."""
    return train(labelled_texts(TRAINING_TEXTS, seed=1))


def secret_spans(texts: list[str], tagger: Tagger, words: _Words) -> Iterator[list[tuple[int, int, int]]]:
    """(start, kind, end) of all secrets of each whole text, in order. What the tagger finds counts where no known form is."""
    for text, tagged in zip(texts, tagger.spans_of(texts, words), strict=True):
        found = known_forms(text)
        yield sorted(found + [(a, 3, b) for a, b in tagged if all(b <= start or end <= a for start, _, end in found)])


def _together(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, some of them at a time; null ones are empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= _TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_secrets(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for every row of ``docs``: an array of (kind, start, end) in code points, the end exclusive.

    Spans are ordered by start, then as ``KINDS`` lists them. Known forms may overlap each other. Null and empty
    texts have none. Ids pass through, null and repeated ones too, one output row per input row; other columns
    don't matter. An empty table gives an empty table. No shuffle.
    """
    lean = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(tagger)
        for part in parts:
            spans = []
            for texts in _together(part.column("text")):
                words = words if len(words) < _REMEMBERED else _Words(tagger)
                spans += [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found] for found in secret_spans(texts, tagger, words)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(spans, kind)], names=["id", "spans"])

    return lean.mapInArrow(run, f"id {lean.schema['id'].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int>>")
