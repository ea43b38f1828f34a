"""Personal data: fixed patterns plus a linear-chain conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone numbers.
The random field reads word shapes (``(0) 0-0``) and their neighbours, so that it also
finds data in spellings that the patterns leave out, such as ``ann (at) example (dot) org``,
IPv6 addresses or a phone number without its plus sign, and access tokens.  It is trained
on the small labelled table in ``labelled_lines`` and decoded by Viterbi over all lines of
a batch at once.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from quarry.llm.text import SEPARATOR, SMALL_BLOCK_BYTES, Words, blocks, mix, ragged, span_hashes, utf8

KINDS = ("email", "ip", "card", "phone")
#: What the random field tells apart; no pattern looks for the last one.
TAGS = (*KINDS, "secret")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"
LABELS = 1 + len(TAGS)
SHAPES = 1 << 12
DIGITS = 24
WINDOW = 24
MANY_RUNS = 8

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A start inside a run of digits fails whenever the run's own start does, so it need not be tried.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

MARKS = np.zeros(256, dtype=bool)
MARKS[[*b"0123456789@"]] = True
DIGIT = np.zeros(256, dtype=bool)
DIGIT[48:58] = True
#: Marks that often touch a word without being part of it.
AROUND = np.zeros(256, dtype=bool)
AROUND[[*b"\"',;!?#*$%&|"]] = True
#: Spellings that a labelled run must hold to count, and where its spans lie.  No search starts inside a run of
#: characters whose start has failed, so that very long words cost no more than others.
LOOSE = tuple(re.compile(p, re.IGNORECASE | re.ASCII) for p in (
    r"(?<![\w.%+-])[\w.%+-]++\s?(?:@|[\[({]\s?at\s?[\])}])\s?[a-z0-9-]++(?:\s?(?:\.|[\[({]\s?dot\s?[\])}])\s?[a-z0-9-]++)+",
    r"(?<![\w:])(?=[0-9a-f]{0,4}:)[0-9a-f:]{3,39}(?![\w:])|(?<![0-9])[0-9]{1,3}(?:[\[(]\.[\])][0-9]{1,3}){3}",
    r"(?<![0-9])[0-9](?:[ ./-]?[0-9]){12,18}(?![0-9])",
    r"(?<![0-9])\(?(?<![0-9])[0-9]++(?:[ ()./-]{1,2}[0-9]++)+",
    r"(?<![\w-])[\w-]{20,}+"))
#: Lines whose marked parts, {kind|text}, are what the random field should find, and lines that look similar
#: but hold none.  # is any digit, ~ any hexadecimal one.
LABELLED = """
write to {email|word (at) word (dot) word} soon
mail {email|word.word [at] word [dot] word [dot] word}
{email|word(at)word.word} or call
{email|word[at]word[dot]word} word
{email|word## (at) word.word} word
{ip|~~~~:~~~::~~~~} is down
from {ip|~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~} to word
host {ip|word::~~~:~~~~:~~~~:~~~~} answers
{ip|###[.]##[.]#[.]##} word
{ip|##(.)##(.)#(.)###} word
card {card|####.####.####.####} word
{card|####/####/####/####} word
paid with {card|####-######-#####} today
{card|#### ###### #####} word
call {phone|(0##) ###-####} now
{phone|(###) ###-####} word
{phone|###-###-####} word
{phone|0## ### ####} or later
{phone|0##/#######} word
tel. {phone|00## ## ### ####} word
{phone|0#### ######} word
{phone|###.###.####} word
token = {secret|"~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"} word
key: {secret|~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~} word
{secret|word_~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~} word
secret={secret|'~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~'} word
on 20##-##-## at ##:## word
on ##.##.20## word
##/##/#### word
at ##:##:## word
version #.#.# of word
under word-word #.#. word
License, Version #.#. word
pages ###-### and ##-## word
$#,###.## or #.## word
### word and #### word
in 19## and 20## word
order ######## word
number ################ word
# # # ## ## ### word
## ## #### word
####-#### word
###-#-##-######-# word
word (word) word [word] word
word @ word
word (at word) word
word-## word#word ##word
word word, Word word. WORD word
"word" word = word
"""
#: Letters by case, digits and non-ASCII bytes become one class each; other characters stand for themselves.
CLASSES = np.arange(256, dtype=np.uint8)
CLASSES[65:91], CLASSES[97:123], CLASSES[48:58], CLASSES[128:] = 65, 97, 48, 97


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind index, start, end) of every valid match, in code points, each kind left to right without overlaps."""
    found = [(0, a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = _only_digits(m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found.extend((3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_only_digits(m[0])) <= 15)
    return found


def word_features(words: Words) -> np.ndarray:
    """Per word: shape of the word, of the one before and the one after on its line, and digit count."""
    classes = CLASSES[words.data]
    kept = np.ones(len(classes), dtype=bool)
    kept[1:] = (classes[1:] != classes[:-1]) | SEPARATOR[words.data[1:]]
    kept[words.starts] = True
    rank = np.concatenate([[0], np.cumsum(kept)])
    shape = (span_hashes(classes[kept], rank[words.starts], rank[words.ends]) % np.uint64(SHAPES - 1)).astype(np.int64)
    mixed = np.flatnonzero(rank[words.ends] - rank[words.starts] > MANY_RUNS)
    shape[mixed] = _coarse_shapes(classes, words.starts[mixed], words.ends[mixed])
    digits = np.concatenate([[0], np.cumsum(DIGIT[words.data])])
    out = np.full((4, len(shape)), SHAPES - 1, dtype=np.int64)
    out[0], out[1, 1:], out[2, :-1] = shape, shape[:-1], shape[1:]
    out[3] = np.minimum(digits[words.ends] - digits[words.starts], DIGITS - 1)
    out[3, mixed] = DIGITS - 1
    heads = line_heads(words)
    out[1, heads] = SHAPES - 1
    out[2, heads[1:] - 1] = SHAPES - 1
    return out


def _coarse_shapes(classes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Shapes that only tell which marks a word holds, quotes and the like aside, for words with many changes."""
    if not len(starts):
        return np.empty(0, dtype=np.int64)
    some = classes[ragged(starts, ends - starts)]
    some[(some == 48) | (some == 65)] = 97
    first = np.append(0, np.cumsum(ends - starts)[:-1])
    held = np.bitwise_or.reduceat(np.where(AROUND[some], np.uint64(0), np.uint64(1) << (some % 64).astype(np.uint64)), first)
    return (mix(held) % np.uint64(SHAPES - 1)).astype(np.int64)


def line_heads(words: Words) -> np.ndarray:
    """Index of the first word of each line that has a word; a line never crosses into the next text."""
    if not len(words.starts):
        return np.empty(0, dtype=np.int64)
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])[words.starts]
    new = np.ones(len(breaks), dtype=bool)
    new[1:] = breaks[1:] != breaks[:-1]
    new[words.first[:-1][words.counts() > 0]] = True
    return np.flatnonzero(new)


class Tagger:
    """Weights of the random field: one table for each feature, and label transitions."""

    def __init__(self) -> None:
        self.tables = [np.zeros((n, LABELS)) for n in (SHAPES, SHAPES, SHAPES, DIGITS)]
        self.steps = np.zeros((LABELS, LABELS))

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(t[f] for t, f in zip(self.tables, features, strict=True))

    def fit(self, features: np.ndarray, labels: np.ndarray, rounds: int = 80, penalty: float = 1e-3) -> Tagger:
        """Maximise the likelihood of equally long sequences: features (4, n, length), labels (n, length)."""
        n, length = labels.shape
        sums = [np.full_like(t, 1e-6) for t in (*self.tables, self.steps)]
        truth = np.eye(LABELS)[labels]
        for _ in range(rounds):
            e = self.emissions(features)
            ahead, back = np.empty_like(e), np.zeros_like(e)
            ahead[:, 0] = e[:, 0]
            for t in range(1, length):
                ahead[:, t] = e[:, t] + _log_sum(ahead[:, t - 1, :, None] + self.steps, 1)
            for t in range(length - 2, -1, -1):
                back[:, t] = _log_sum(self.steps + (e[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            total = _log_sum(ahead[:, -1], 1)[:, None, None]
            wrong = truth - np.exp(ahead + back - total)
            pairs = np.exp(ahead[:, :-1, :, None] + self.steps + (e + back)[:, 1:, None, :] - total[..., None])
            seen = truth[:, :-1, :, None] * truth[:, 1:, None, :]
            slopes = []
            for table, f in zip(self.tables, features, strict=True):
                slope = np.zeros_like(table)
                np.add.at(slope, f.ravel(), wrong.reshape(-1, LABELS))
                slopes.append(slope)
            slopes.append((seen - pairs).sum(axis=(0, 1)))
            for table, slope, past in zip((*self.tables, self.steps), slopes, sums, strict=True):
                slope -= penalty * n * table
                past += slope ** 2
                table += 0.3 * slope / np.sqrt(past)
        return self

    def decode(self, features: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """Most likely label of every word; ``heads`` are the first words of the sequences."""
        e = self.emissions(features)
        lengths = np.diff(np.append(heads, len(e)))
        order = np.argsort(-lengths, kind="stable")
        heads, lengths = heads[order], lengths[order]
        came = np.zeros((len(e), LABELS), dtype=np.int8)
        longest = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # sequences longer than t
        for t in range(1, longest):
            at = heads[:active[t]] + t
            scores = e[at - 1][:, :, None] + self.steps
            came[at] = scores.argmax(axis=1)
            e[at] += scores.max(axis=1)
        out = np.zeros(len(e), dtype=np.int64)
        last = heads + lengths - 1
        out[last] = e[last].argmax(axis=1)
        for t in range(longest - 1, 0, -1):
            at = heads[:active[t]] + t
            out[at - 1] = came[at, out[at]]
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _marked(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts that hold a digit or an @; no pattern can match in the others."""
    seen = np.concatenate([[0], np.cumsum(MARKS[data])])
    return np.flatnonzero(seen[offsets[1:]] > seen[offsets[:-1]])


def labelled_lines(copies: int = 12, seed: int = 5) -> tuple[list[str], np.ndarray]:
    """The labelled table as lines of WINDOW words, each with other digits and neighbours, and the words' labels."""
    rng = np.random.default_rng(seed)
    around = ["word", "word", "word", "Word", "word,", "word.", "WORD", "a-word", "word's", "##", '"word', 'word"', "(##)", "##."]
    marks = [("", ""), ("", ""), ("", ","), ("", "."), ('"', '"'), ("(", ")"), ("'", "'"), ("", "!!"), ("", "###")]
    lines, labels = [], []
    for line in LABELLED.strip().split("\n") * copies:
        words, tags, tag = [], [], 0
        left, right = marks[rng.integers(len(marks))]
        for part in re.split(r"(\{\w+\||\}(?= |$))", line):
            if part.startswith("{") and part[1:-1] in TAGS:
                tag = TAGS.index(part[1:-1]) + 1
            elif part.startswith("}"):
                tag = 0
            else:
                words += f"{left}{part}{right}".split() if tag else part.split()
                tags += [tag] * len(part.split())
        before = int(rng.integers(0, WINDOW - len(words) + 1))
        fill = [str(w) for w in rng.choice(around, WINDOW - len(words))]
        text = " ".join([*fill[:before], *words, *fill[before:]])
        lines.append(re.sub("[#~]", lambda m: "0123456789abcdef"[rng.integers(0, 10 if m[0] == "#" else 16)], text))
        labels.append([0] * before + tags + [0] * (WINDOW - before - len(tags)))
    return lines, np.array(labels)


def train_tagger() -> Tagger:
    """The random field, fitted on the labelled table; it takes a few seconds and is the same each time."""
    lines, labels = labelled_lines()
    features = word_features(Words(*utf8(pa.array(lines))))
    return Tagger().fit(features.reshape(4, -1, WINDOW), labels)


def _code_points(data: np.ndarray) -> np.ndarray:
    """Number of code points that begin before each byte."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def _plausible(kind: int, text: str) -> Iterator[tuple[int, int]]:
    """Where in a labelled run data stands that can be what the label says."""
    for match in LOOSE[kind].finditer(text):
        digits = _only_digits(match[0])
        if kind == 1 and ":" in match[0]:
            try:
                ipaddress.IPv6Address(match[0])
            except ValueError:
                continue
        if (True, True, 13 <= len(digits) <= 19 and _luhn(digits), 7 <= len(digits) <= 15, 4 <= len(digits) < len(match[0]))[kind]:
            yield match.span()


def _added(words: Words, tagger: Tagger) -> Iterator[tuple[int, int, int, int]]:
    """(text, kind, start, end) in bytes of labelled runs of words that can be what the label says."""
    features, heads = word_features(words), line_heads(words)
    labels = tagger.decode(features, heads)
    new = np.zeros(len(labels), dtype=bool)
    new[heads] = True
    if len(labels):
        new[1:] |= labels[1:] != labels[:-1]
    cuts = np.append(np.flatnonzero(new), len(labels))
    for k in np.flatnonzero(labels[cuts[:-1]] > 0) if len(labels) else ():
        a, b = words.starts[cuts[k]], words.ends[cuts[k + 1] - 1]
        kind = int(labels[cuts[k]]) - 1
        # Each byte as one character, so that places in the run are places in the text.
        for span in _plausible(kind, words.data[a:b].tobytes().decode("latin-1")):
            yield int(np.searchsorted(words.first, cuts[k], side="right")) - 1, kind, a + span[0], a + span[1]


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with ``spans`` and ``redacted`` added (existing columns of those names are replaced).

    Spans are in code points, sorted by kind and start; ``base`` tells pattern matches
    from those that the random field adds where no pattern matched.  ``redacted`` has
    each span replaced by its kind in angle brackets.  A null text has no spans and
    stays null.
    """
    docs = docs.drop("spans", "redacted")
    sent = docs.sparkSession.sparkContext.broadcast(tagger)  # fixed size

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=SMALL_BLOCK_BYTES):
            text = block.column("text")
            data, offsets = utf8(text)
            points = _code_points(data)
            spans: list[list] = [[] for _ in range(block.num_rows)]
            clean = text.to_pylist()
            for i in _marked(data, offsets):
                spans[i] = [(k, a, b, True) for k, a, b in pattern_spans(clean[i])]
            for i, kind, a, b in _added(Words(data, offsets), sent.value):
                a, b = int(points[a] - points[offsets[i]]), int(points[b] - points[offsets[i]])
                if all(b <= x or a >= y for _, x, y, _ in spans[i]):
                    spans[i].append((kind, a, b, False))
            for i in (i for i, found in enumerate(spans) if found):
                clean[i] = _redact(clean[i], spans[i])
                spans[i] = [{"kind": TAGS[k], "start": a, "end": b, "base": base} for k, a, b, base in sorted(spans[i])]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(spans, kind), pa.array(clean, pa.string())],
                                             names=[*block.schema.names, "spans", "redacted"])

    return docs.mapInArrow(find, StructType([*docs.schema.fields]).add("spans", DataType.fromDDL(SPANS)).add("redacted", "string"))


def _redact(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    out, at = [], 0
    for kind, a, b, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{TAGS[kind]}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])
