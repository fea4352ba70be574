"""Find personal data: checked patterns, and a conditional random field for looser spellings.

The patterns find e-mail addresses, IP addresses, payment cards with a valid check digit and international phone
numbers.  A linear-chain conditional random field over word shapes, trained on a small labelled table, adds what
they miss, such as national phone numbers or cards written with dots.  Only words that hold a digit or an at
sign can be personal data, so every other word cuts the chain, and only the runs between them are decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
#: A word with a digit or an at sign.
CANDIDATE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
#: Punctuation that does not belong to a value at either end of a word.
LEADING, TRAILING = "\"'<[{,;:=#*&%$", "\"'>]},;:.!?#*&%$"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.match(text, start - 1, start):
            start -= 1
        domain = start < at and DOMAIN.match(text, at)
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) found by the patterns, by kind and start; matches that fail their check are dropped."""
    found = list(_emails(text))
    if not DIGITS.search(text):
        return found
    for match in ADDRESS.finditer(text):
        if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 13 and 13 <= len(digits := match[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= len(DIGITS.findall(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


TAGS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))


def _shape(word: str) -> str:
    """Digits as 9 and runs of letters as one a; long words keep their ends."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", word[:24]))
    return shape + ("+" if len(word) > 24 else "")


def run_features(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    """Features of each word of a run of candidate words: its own shape and its neighbours'."""
    words = [text[start:end].strip(TRAILING).lstrip(LEADING) for start, end in run]
    before = text[max(0, run[0][0] - 24) : run[0][0]].split()[-1:] or [""]
    shapes = ["^", *map(_shape, words), "$"]
    out = []
    for i, word in enumerate(words, 1):
        coarse = [re.sub("9+", "9", shape) for shape in shapes[i - 1 : i + 2]]
        own = [f"shape {shapes[i]}", f"coarse {coarse[1]}", f"before {coarse[0]} {coarse[1]}", f"after {coarse[1]} {coarse[2]}", f"digits {sum(map(str.isdigit, word))}"]
        out.append([*own, f"cue {before[0].lower().strip(':.')}" if i == 1 else "inside"])
    return out


def candidate_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring candidate words, as their places in the text."""
    run: list[tuple[int, int]] = []
    for match in CANDIDATE.finditer(text):
        if run and not text[run[-1][1] : match.start()].isspace():
            yield run
            run = []
        run.append(match.span())
    if run:
        yield run


@dataclass(frozen=True)
class PiiModel:
    """Weights of each known feature and of each pair of neighbouring tags."""

    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray


def _scores(runs: list[list[list[str]]], features: dict[str, int], weights: np.ndarray, length: int):
    """Tag scores of padded runs, and the feature numbers behind them."""
    width = max(len(word) for run in runs for word in run)
    at = np.full((len(runs), length, width), len(weights) - 1)
    for i, run in enumerate(runs):
        for j, word in enumerate(run):
            known = [features[x] for x in word if x in features]
            at[i, j, : len(known)] = known
    return weights[at].sum(axis=2), at


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - most).sum(axis=axis)) + most.squeeze(axis)


#: Spellings that the labelled table shows, with 9 for any digit, a for any letter and x for either.
SPELLINGS = {
    "phone": ("(999) 999-9999", "999-999-9999", "999.999.9999", "(099) 99999999", "099 9999 9999", "999 999 9999"),
    "card": ("9999.9999.9999.9999", "9999_9999_9999_9999", "9999/9999/9999/9999"),
    "email": ("aaaa@aaaaaa", "aaaa.aaaa@aaaaaaa", "aaa99@aaaaaa"),
    "ip": ("9999:aa9::9", "9a99:9aa:9::99", "aa99::9a9:9"),
}
#: Spellings with digits that are no personal data.
OTHERS = (
    *("9", "99", "999", "9999", "99999", "9.9", "9.9.9", "99%", "$99.99", "9,999.99", "99:99", "9999-99-99", "99/99/9999", "9999-9999", "#999999"),
    *("999.999.999.999", "999-9-99-999999-9", "9999 9999 9999 9999", "9999999999999999", "9999999999", "AAAA9AAA99AA9A", "v9.9", "a9", "99aa", "CC-9.9"),
    *("password=x9x99xx9x9x", 'token = "x9xx99x9xxx9x9xx9x9"', "id=999999", "@aaaaa", "99 999 99 9999 9", "9 9 9", "99 999"),
)
SETTINGS_AROUND = ("aaa aaaaa {} aaaa aa", "aaaaaa: {}", "aa {}, aaaa", "aaaa ({}) aa", "aaa aa {}.", "{} aaa aaaa")
CUES = {"phone": ("call", "phone", "tel"), "card": ("card", "visa"), "email": ("mail", "write to"), "ip": ("host", "address")}


def labelled_table(copies: int = 2, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """The small labelled table: every spelling in every setting, with made-up digits and letters."""
    random = np.random.default_rng(seed)
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    choices = {"a": letters, "9": digits, "x": digits + "abcdef", "A": letters.upper()}

    def filled(pattern: str) -> str:
        return "".join(str(random.choice(list(choices[c]))) if c in choices else c for c in pattern)

    rows = []
    for kind, pattern in [*((kind, x) for kind, some in SPELLINGS.items() for x in some), *((None, x) for x in OTHERS)]:
        for around in [*SETTINGS_AROUND, *(f"{cue} {{}} aaa" for cue in CUES.get(kind, ()))] * copies:
            value = filled(pattern) if "=" not in pattern else pattern.split("=")[0] + "=" + filled(pattern.split("=", 1)[1])
            left, right = around.split("{}")
            left = left if left.strip() in {cue for some in CUES.values() for cue in some} else filled(left)
            rows.append((left + value + filled(right), [(kind, len(left), len(left) + len(value))] if kind else []))
    return rows


def train_crf(table: Iterable[tuple[str, list[Span]]], steps: int = 200, rate: float = 0.1, decay: float = 0.01) -> PiiModel:
    """Maximise the likelihood of the labelled table's tags, with the forward-backward recursions and Adam."""
    runs, tags = [], []
    for text, spans in table:
        for run in candidate_runs(text):
            runs.append(run_features(text, run))
            row = []
            for start, end in run:
                kind = next((span for span in spans if span[1] < end and start < span[2]), None)
                row.append(0 if kind is None else TAGS.index(f"{'B' if kind[1] >= start else 'I'}-{kind[0]}"))
            tags.append(row)
    features = {name: i for i, name in enumerate(sorted({x for run in runs for word in run for x in word}))}
    length, count = max(map(len, runs)), len(TAGS)
    sizes = np.array([len(run) for run in runs])
    held = np.arange(length) < sizes[:, None]
    truth = np.zeros((len(runs), length), dtype=int)
    for i, row in enumerate(tags):
        truth[i, : len(row)] = row
    one = np.eye(count)
    values = np.zeros((len(features) + 1 + count, count))
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, moves = values[: len(features) + 1], values[len(features) + 1 :]
        scores, at = _scores(runs, features, weights, length)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = moves[0] + scores[:, 0]
        for t in range(1, length):
            grown = _log_sum(forward[:, t - 1, :, None] + moves, 1) + scores[:, t]
            forward[:, t] = np.where(held[:, t, None], grown, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            grown = _log_sum(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(held[:, t + 1, None], grown, 0)
        total = _log_sum(forward[:, -1], 1)
        wrong = (np.exp(forward + backward - total[:, None, None]) - one[truth]) * held[:, :, None]
        slope = np.zeros_like(values)
        np.add.at(slope, at, wrong[:, :, None, :])
        slope[len(features)] = 0
        slope[len(features) + 1] += wrong[:, 0].sum(axis=0)
        for t in range(1, length):
            pair = forward[:, t - 1, :, None] + moves + (scores[:, t] + backward[:, t])[:, None, :] - total[:, None, None]
            pair = np.exp(pair) - one[truth[:, t - 1], :, None] * one[truth[:, t], None, :]
            slope[len(features) + 1 :] += (pair * held[:, t, None, None]).sum(axis=0)
        slope = slope / len(runs) + decay * values / len(runs)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        values = values - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return PiiModel(features, values[: len(features) + 1], values[len(features) + 1 :])


def viterbi(runs: list[list[list[str]]], model: PiiModel, cells: int = 20_000) -> list[np.ndarray]:
    """Best tags of each run; runs of similar length are decoded together."""
    out: list[np.ndarray] = [np.empty(0, int)] * len(runs)
    order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
    while order:
        length = len(runs[order[-1]])
        take, order = order[-max(1, cells // length) :], order[: -max(1, cells // length)]
        scores, _ = _scores([runs[i] for i in take], model.features, model.weights, length)
        best, back = model.moves[0] + scores[:, 0], np.zeros(scores.shape, dtype=np.int8)
        held = np.array([len(runs[i]) for i in take])
        for t in range(1, length):
            ways = best[:, :, None] + model.moves
            more = (t < held)[:, None]
            back[:, t] = np.where(more, ways.argmax(axis=1), np.arange(len(TAGS)))
            best = np.where(more, ways.max(axis=1) + scores[:, t], best)
        tags = np.zeros((len(take), length), dtype=int)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = back[np.arange(len(take)), t, tags[:, t]]
        for row, i in enumerate(take):
            out[i] = tags[row, : held[row]]
    return out


def tagged_spans(text: str, run: list[tuple[int, int]], tags: np.ndarray) -> Iterator[Span]:
    """Spans of a decoded run, without the punctuation around them."""
    i = 0
    while i < len(run):
        first = i
        i += 1
        if tags[first]:
            kind = TAGS[tags[first]][2:]
            while i < len(run) and TAGS[tags[i]] == f"I-{kind}":
                i += 1
            value = text[run[first][0] : run[i - 1][1]]
            start = run[first][0] + len(value) - len(value.lstrip(LEADING))
            end = start + len(value.lstrip(LEADING).rstrip(TRAILING))
            if end > start:
                yield kind, start, end


def personal_data(text: Column, model: PiiModel) -> Column:
    """Spans of personal data in each whole text (null: none), by kind and start.

    An array of kind, start, end (code points, end exclusive) and ``checked``, which is true for spans found by
    the patterns.  The random field only adds spans that overlap none of these.
    """

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, checked: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        found, owners, places, runs = [], [], [], []
        for row, text in enumerate(texts):
            text = text.as_py() or ""
            found.append([(*span, True) for span in pattern_spans(text)])
            for run in candidate_runs(text):
                if not any(start <= run[0][0] and run[-1][1] <= end for _, start, end, _ in found[-1]):
                    owners.append((row, text))
                    places.append(run)
                    runs.append(run_features(text, run))
        for (row, text), run, tags in zip(owners, places, viterbi(runs, model), strict=True):
            known = [span for span in found[row] if span[3]]
            for kind, start, end in tagged_spans(text, run, tags):
                if all(end <= other[1] or other[2] <= start for other in known):
                    found[row].append((kind, start, end, False))
        names = ("kind", "start", "end", "checked")
        rows = [[dict(zip(names, span, strict=True)) for span in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1]))] for spans in found]
        return pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "checked": pa.bool_()})))

    return find(text)
