"""Personal data in texts: patterns for what has a fixed form, and a learnt tagger for the rest.

E-mail addresses, IP addresses, card and phone numbers follow patterns with
checks.  Names, secrets, identity numbers and phone numbers without a country
code are found by a linear-chain conditional random field.  It sees every word
as its text with digits masked, its shape and a few counts, and the texts and
shapes of its neighbours, and it learns from a small table of marked sentences.

Texts are tagged in batches.  A word whose scores favour "nothing" by more than
its neighbours could ever change is settled at once; Viterbi's algorithm decodes
the short runs of words in between, all runs side by side, and finds the same
best labels as it would on whole texts.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.columns import append_columns
from panelcast.llm.words import mix, spaced_words, split_words, text_buffer

EXAMPLES = Path(__file__).with_name("examples") / "personal_data.txt"
KINDS = ["email", "ip", "card", "phone"]  # of the patterns
LEARNT = ["phone", "name", "secret", "id"]
BUCKETS = 1 << 17

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Starting only where no digit stands before finds the same matches, but reads long runs of digits once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses, from the left; the part before each @ is read backwards from it."""
    found, last = [], 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < match.start():
            found.append((start, match.end()))
            last = match.end()
    return found


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all e-mail and IP addresses, card and phone numbers, in this order of kinds."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Bytes as masked text (digits one, A-Z lower-cased) and as shape (letters of one case alike)."""
    masked, shape = np.arange(256, dtype=np.uint8), np.arange(256, dtype=np.uint8)
    masked[48:58] = shape[48:58] = 48
    masked[65:91] += 32
    shape[65:91], shape[97:123], shape[128:] = 65, 97, 97
    return masked, shape


MASKED, SHAPE = _tables()


@dataclass
class Tokens:
    """Words between white space: byte spans, where texts begin, and feature numbers of each word.

    ``own`` has a row of features for each word; ``beside`` those that its neighbours see.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    own: np.ndarray
    beside: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    data, offsets = text_buffer(column)
    words = split_words(MASKED[data], offsets, spaced_words())
    shape = SHAPE[data]
    kept = np.ones(len(shape), bool)  # one letter stands for a run of them; digits count
    kept[1:] = (shape[1:] != shape[:-1]) | (shape[1:] == 48)
    kept[offsets[:-1][offsets[:-1] < len(shape)]] = True
    places = np.concatenate([[0], np.cumsum(kept)])
    shapes = split_words(shape[kept], places[offsets], spaced_words()).hashes
    digits = np.concatenate([[0], np.cumsum(shape == 48)])
    n_digits = digits[words.ends] - digits[words.starts]
    length = words.ends - words.starts
    counts = np.minimum(length, 40) // 4 * 4 + (n_digits > 0) + (n_digits * 2 > length) + (n_digits == length)
    columns = [words.hashes, shapes, counts.astype(np.uint64)]
    numbered = np.stack([mix(c ^ salt) % np.uint64(BUCKETS) for c, salt in zip(columns, mix(np.arange(1, 4, dtype=np.uint64)))], axis=1)
    return Tokens(words.starts, words.ends, words.bounds, numbered.astype(np.int32), numbered[:, :2].astype(np.int32))


@dataclass
class Tagger:
    """Weights of the random field: by feature and label for a word and its neighbours, and by pair of labels.

    Label 0 is nothing; each kind has one label for the first word and one for the others.
    """

    kinds: list[str]
    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    steps: np.ndarray

    def scores(self, found: Tokens) -> np.ndarray:
        """Score of every label for every word."""
        out = self.own[found.own[:, 0]]
        for k in range(1, found.own.shape[1]):
            out += self.own[found.own[:, k]]
        inner = np.ones(len(out), bool)
        inner[found.bounds[:-1][found.bounds[:-1] < len(out)]] = False
        inner = np.flatnonzero(inner)  # words that follow another one of their text
        for k in range(found.beside.shape[1]):
            out[inner] += self.before[found.beside[inner - 1, k]]
            out[inner - 1] += self.after[found.beside[inner, k]]
        return out


def best_labels(scores: np.ndarray, steps: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The best labels of all texts.

    Changing one label to 0 changes the two steps around it only.  Where 0 leads
    by more than these can make up for, the best labels have a 0.
    """
    gain = np.maximum((steps - steps[:, :1]).max(axis=0), 0) + np.maximum((steps - steps[:1]).max(axis=1), 0)
    open_words = (scores[:, 1:] + gain[1:]).max(axis=1) >= scores[:, 0]
    labels = np.zeros(len(scores), np.int8)
    edge = np.zeros(len(scores) + 1, bool)
    edge[bounds] = True
    begins = open_words & (edge[:-1] | np.append(True, ~open_words[:-1]))
    first = np.flatnonzero(begins)
    if not first.size:
        return labels
    run = np.cumsum(begins) - 1
    length = np.bincount(run[open_words], minlength=len(first))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    # A run stands between zeros or the ends of its text; only a zero has a step to or from it.
    value = scores[first] + np.where(edge[first][:, None], 0.0, steps[0])
    back, finals = [], value.copy()
    for t in range(1, int(length[0])):
        n = int(np.searchsorted(-length, -t, "left"))  # runs longer than t
        ways = value[:n, :, None] + steps[None]
        back.append(ways.argmax(axis=1).astype(np.int8))
        value = ways.max(axis=1) + scores[first[:n] + t]
        finals[:n] = value
    finals = finals + np.where(edge[first + length][:, None], 0.0, steps[:, 0])
    now = finals.argmax(axis=1).astype(np.int8)
    for t in range(int(length[0]) - 1, -1, -1):
        n = int(np.searchsorted(-length, -t, "left"))
        labels[first[:n] + t] = now[:n]
        if t:
            now[:n] = back[t - 1][np.arange(n), now[:n]]
    return labels


def marked_sentences(path: Path = EXAMPLES) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Texts of a file of marked sentences, each with its (kind, start, end)."""
    found = []
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.startswith("#") or not line.strip():
            continue
        text, spans = "", []
        for k, piece in enumerate(re.split(r"\{(\w+\|[^}]*)\}", line)):
            if k % 2:
                kind, piece = piece.split("|", 1)
                spans.append((kind, len(text), len(text) + len(piece)))
            text += piece
        found.append((text, spans))
    return found


def _wanted(examples: list, found: Tokens, kinds: list[str]) -> np.ndarray:
    """The label of every word of the examples."""
    labels, offset = np.zeros(len(found.starts), int), 0
    for (text, spans), a, b in zip(examples, found.bounds, found.bounds[1:]):
        for kind, start, end in spans:
            low, high = (offset + len(text[:i].encode()) for i in (start, end))
            inside = a + np.flatnonzero((found.starts[a:b] < high) & (found.ends[a:b] > low))
            labels[inside] = 2 * kinds.index(kind) + 2
            labels[inside[:1]] -= 1
        offset += len(text.encode())
    return labels


def fit_tagger(examples: list[tuple[str, list[tuple[str, int, int]]]], kinds: list[str] = LEARNT, rounds: int = 150,
               rate: float = 0.3, decay: float = 2e-3) -> Tagger:
    """Fit the random field to marked texts by the gradient of their likelihood; a few hundred short texts fit at once."""
    found = tokens(pa.array([text for text, _ in examples], pa.string()))
    wanted, n_labels = _wanted(examples, found, kinds), 2 * len(kinds) + 1
    used, place = np.unique(found.own, return_inverse=True)  # only these features can get a weight
    found.own = place.reshape(found.own.shape)
    found.beside = found.own[:, :2]
    weights = [np.zeros((len(used), n_labels)) for _ in range(3)] + [np.zeros((n_labels, n_labels))]
    seen = [np.full_like(w, 1e-6) for w in weights]
    spans = [(a, b) for a, b in zip(found.bounds, found.bounds[1:]) if b > a]

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    for _ in range(rounds):
        tagger = Tagger(kinds, *weights)
        scores, steps = tagger.scores(found), weights[3]
        wrong, step_wrong = np.zeros_like(scores), np.zeros_like(steps)
        for a, b in spans:
            ahead, behind = [scores[a]], [np.zeros(n_labels)]
            for t in range(a + 1, b):
                ahead.append(total(ahead[-1][:, None] + steps, 0) + scores[t])
            for t in range(b - 1, a, -1):
                behind.append(total(steps + scores[t] + behind[-1], 1))
            ahead, behind = np.array(ahead), np.array(behind[::-1])
            whole = total(ahead[-1], 0)
            wrong[a:b] = np.exp(ahead + behind - whole)
            if b > a + 1:
                pair = ahead[:-1, :, None] + steps + (scores[a + 1:b] + behind[1:])[:, None, :] - whole
                step_wrong += np.exp(pair).sum(axis=0)
                np.subtract.at(step_wrong, (wanted[a:b - 1], wanted[a + 1:b]), 1.0)
        wrong[np.arange(len(wanted)), wanted] -= 1.0
        inner = np.setdiff1d(np.arange(len(wanted)), found.bounds)
        change = [np.zeros_like(w) for w in weights[:3]] + [step_wrong]
        for k in range(found.own.shape[1]):
            np.add.at(change[0], found.own[:, k], wrong)
        for k in range(found.beside.shape[1]):
            np.add.at(change[1], found.beside[inner - 1, k], wrong[inner])
            np.add.at(change[2], found.beside[inner, k], wrong[inner - 1])
        for w, g, s in zip(weights, change, seen):
            g += decay * w
            s += g * g
            w -= rate * g / np.sqrt(s)
    spread = [np.zeros((BUCKETS, n_labels), np.float32) for _ in range(3)]
    for whole, w in zip(spread, weights):
        whole[used] = w
    return Tagger(kinds, *spread, weights[3].astype(np.float32))


def _learnt_spans(column: pa.Array, tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Tagged spans of each text in code points, without punctuation around them."""
    found = tokens(column)
    spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(column))]
    labels = best_labels(tagger.scores(found), tagger.steps, found.bounds)
    hits = np.flatnonzero(labels)
    if not hits.size:
        return spans
    data, offsets = text_buffer(column)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    owner = np.searchsorted(found.bounds, hits, "right") - 1
    kind = (labels[hits] - 1) // 2
    follows = np.append(False, (np.diff(hits) == 1) & (np.diff(kind) == 0) & (np.diff(owner) == 0))
    opens = np.flatnonzero(~follows | (labels[hits] % 2 == 1))
    for a, b in zip(opens, np.append(opens[1:], len(hits))):
        low, high = found.starts[hits[a]], found.ends[hits[b - 1]]
        piece = data[low:high].tobytes().decode()
        start = points[low] - points[offsets[owner[a]]] + len(piece) - len(piece.lstrip("\"'[{<|*#%$&!,;:"))
        piece = piece.strip("\"'[{<|*#%$&!,;:]}>.?")
        if piece:
            spans[owner[a]].append((tagger.kinds[kind[a]], int(start), int(start) + len(piece)))
    return spans


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with the name of its kind in place of each span; of overlapping ones the first."""
    pieces, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            pieces += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def find_personal_data(documents: DataFrame, tagger: Tagger, text: str = "text", keep: list[str] | None = None, mask: bool = False) -> DataFrame:
    """``documents`` with n_email, n_ip, n_card, n_phone, base_sha256, spans and, with ``mask``, masked_text.

    The counts and the digest are those of the patterns.  ``spans`` lists these
    and what the tagger adds where no pattern matched, as ``kind:start:end`` by
    kind and start, comma-joined; positions count characters from 0, and the end
    is the first one after the span.  In ``masked_text`` the name of its kind
    stands for each span.

    Null texts count as empty and have no spans.  Input columns with the names of
    new ones are replaced; ``keep`` names those to return, all by default.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vars(tagger))
    order = {kind: i for i, kind in enumerate([*KINDS, *LEARNT[1:]])}

    def scan(part: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = [t or "" for t in part.column(text).to_pylist()]
        made: dict[str, list] = {name: [] for name in names}
        for own, learnt in zip(texts, _learnt_spans(part.column(text), Tagger(**sent.value))):
            base = pattern_spans(own)
            taken = sorted((start, end) for _, start, end in base)
            added = [s for s in learnt if not any(start < s[2] and s[1] < end for start, end in taken)] if learnt else []
            spans = sorted(base + added, key=lambda s: (order.get(s[0], len(order)), s[0], s[1]))
            for kind in KINDS:
                made[f"n_{kind}"].append(sum(s[0] == kind for s in base))
            made["base_sha256"].append(hashlib.sha256(_listed(base).encode()).hexdigest())
            made["spans"].append(_listed(spans))
            if mask:
                made["masked_text"].append(_masked(own, spans))
        return {name: pa.array(values, pa.int64() if name.startswith("n_") else pa.string()) for name, values in made.items()}

    names = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", *["masked_text"] * mask]
    added = ", ".join(f"{name} {'long' if name.startswith('n_') else 'string'}" for name in names)
    return append_columns(documents, scan, added, text, keep)
