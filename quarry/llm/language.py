"""Language identification: averaged hashed subword embeddings under a linear softmax.

Every position of a text gives its byte 3-gram and 4-gram, folded to lower case and
hashed into a table of embeddings.  Their average goes through one linear layer.  The
model is fitted by stochastic gradient descent in numpy on a bounded sample of labelled
rows, and its temperature and rejection thresholds are set on a part of that sample that
the descent never saw.  A text is never cut: prediction covers all of its positions.

A softmax is often sure of a text in a language that it never saw.  So a text must also be
made of subwords that are usual in the training sample, as usual as in held-back texts of
its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.text import FOLD, blocks, utf8

UNKNOWN = "und"
BUCKETS = 1 << 15
GRAMS = (3, 4)
#: Rows drawn for a label, if it has as many, however small its share of all rows.
FEWEST = 200
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class LanguageModel:
    """``weights[f]`` holds the logits that subword f adds for each of ``labels``, ``usual[f]`` its log frequency.

    ``spread`` is (mean, variance between texts, variance of one subword) of the average log
    frequency in known languages, ``strangest`` the lowest accepted distance from that mean
    in standard deviations.
    """

    labels: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    scale: float
    threshold: float
    usual: np.ndarray
    spread: tuple[float, float, float] = (0.0, 1.0, 0.0)
    strangest: float = -np.inf

    def distance(self, average: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Standard deviations between texts' average log frequencies and what is normal for ``count`` subwords."""
        mean, between, one = self.spread
        return (average - mean) / np.sqrt(between + one / np.maximum(count, 1))


def subwords(data: np.ndarray) -> list[np.ndarray]:
    """Bucket of the n-gram that starts at each byte, one array for each length of GRAMS.

    Capital Latin-1 letters (lead byte C3) are folded like ASCII ones.
    """
    low = FOLD[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[:-1] == 0xC3)) + 1
    low[accented] += 0x20
    out, gram = [], np.zeros(len(data), dtype=np.uint32)
    for k in range(max(GRAMS)):
        n = max(0, len(data) - k)
        gram = gram[:n] * np.uint32(257) + low[k:]
        if k + 1 in GRAMS:
            out.append(((gram * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int32))
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        data, offsets = utf8(block.column("text"))
        ids, counts = [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            total = np.zeros(BUCKETS, dtype=np.int64)
            for grams in subwords(data[a:b]) if b > a else []:
                total += np.bincount(grams, minlength=BUCKETS)
            ids.append(np.flatnonzero(total).astype(np.int32))
            counts.append(total[ids[-1]].astype(np.float32))
        yield pa.RecordBatch.from_arrays([
            block.column("label"), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))],
            names=["label", "ids", "counts"])


def fit(labelled: DataFrame, max_rows: int = 3000, dim: int = 16, epochs: int = 4,
        rejected: float = 0.001) -> LanguageModel:
    """Fit on (id, text, label); rows with a null label or a text shorter than a subword are not used.

    Labels are counted over all rows.  Each gets its share of ``max_rows``, but at least
    FEWEST rows or all that it has, so no language is left out for being rare.  Rows are
    taken by a hash of id and text, and what reaches Spark's driver is each sampled text's
    subword counts, at most BUCKETS of them.  ``rejected`` is about the share of rightly
    predicted held-back texts that each threshold turns away.  With fewer than 50 rows none is
    held back, and no text is rejected for unusual subwords.  Without any usable row the
    model has no labels.
    """
    rows = labelled.filter(F.col("label").isNotNull() & (F.octet_length("text") >= min(GRAMS))) \
        .select("id", "text", F.col("label").cast("string").alias("label"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0, np.zeros(BUCKETS, np.float32))
    part = max_rows / sum(sizes.values())
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, max(part, FEWEST / n))])[F.col("label")]
    drawn = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 53)) < share * (1 << 53))
    got = []
    for batch in drawn.select("text", "label").mapInArrow(_features, "label string, ids array<int>, counts array<float>").toArrow().to_batches():
        ids, counts = batch.column("ids"), batch.column("counts").flatten().to_numpy()
        ends = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
        ids = ids.flatten().to_numpy()
        got += [(label, ids[a:b], counts[a:b]) for label, a, b in zip(batch.column("label").to_pylist(), ends[:-1], ends[1:], strict=True)]
    got.sort(key=lambda r: (r[0], len(r[1]), r[1].sum(), r[2].sum()))
    labels = tuple(sorted({r[0] for r in got}))
    rng = np.random.default_rng(7)
    got = [got[i] for i in rng.permutation(len(got))]
    y = np.array([labels.index(r[0]) for r in got])
    x = [(ids, counts / counts.sum()) for _, ids, counts in got]
    lengths = np.array([counts.sum() for _, _, counts in got])
    held = np.zeros(len(x), bool)
    for k in range(len(labels)) if len(x) >= 50 else ():
        held[np.flatnonzero(y == k)[4::5]] = True  # the first rows of every label are learned
    table = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (dim, len(labels))).astype(np.float32), np.zeros(len(labels), np.float32)
    train, steps, step = np.flatnonzero(~held), epochs * int((~held).sum()), 0
    for _ in range(epochs):
        for i in rng.permutation(train):
            rate = 1.0 - step / steps
            step += 1
            ids, part = x[i]
            rows_ = table[ids]
            hidden = part @ rows_
            wrong = _softmax((hidden @ layer + bias)[None, :])[0]
            wrong[y[i]] -= 1
            back = layer @ wrong
            layer -= rate * 0.5 * np.outer(hidden, wrong)
            bias -= rate * 0.05 * wrong
            # A subword's share of a text is tiny; the larger rate makes up for it.
            table[ids] = rows_ - np.outer(rate * 20 * part, back)
    weights = (table @ layer).astype(np.float32)
    test = np.flatnonzero(held) if held.any() else train
    logits = np.stack([x[i][1] @ weights[x[i][0]] + bias for i in test])
    scale = min((2.0 ** k for k in np.arange(-2, 3.5, 0.5)), key=lambda s: -np.log(
        _softmax(logits * s)[np.arange(len(test)), y[test]] + 1e-9).mean())
    p = _softmax(logits * scale)
    right = p.max(axis=1)[p.argmax(axis=1) == y[test]]
    threshold = float(np.quantile(right, rejected)) * 0.9 if len(right) else 0.0
    usual = _log_frequencies([x[i] for i in train])
    model = LanguageModel(labels, weights, bias, float(scale), threshold, usual)
    if not held.any():
        return model
    test = test[p.argmax(axis=1) == y[test]]
    return _with_limits(model, np.array([x[i][1] @ usual[x[i][0]] for i in test]), lengths[test], rejected)


def _log_frequencies(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Log of each subword's share, every text counting the same."""
    total = np.full(BUCKETS, 0.1 / BUCKETS * len(texts))
    for ids, part in texts:
        total[ids] += part
    return np.log(total / total.sum()).astype(np.float32)


def _with_limits(model: LanguageModel, average: np.ndarray, count: np.ndarray, rejected: float) -> LanguageModel:
    """``model`` with the limits that average log frequencies of held-back texts with ``count`` subwords set."""
    if len(average) < 10:
        return model
    weight = np.minimum(count, 1000)
    mean = float(np.average(average, weights=weight))
    long = count >= np.median(count)
    between = float(((average[long] - mean) ** 2).mean()) + 1e-6
    one = float(np.maximum(((average - mean) ** 2 - between) * count, 0)[~long].mean()) if (~long).any() else 0.0
    model = replace(model, spread=(mean, between, one))
    return replace(model, strangest=min(float(np.quantile(model.distance(average, count), rejected)) * 1.1, -3.0))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _has_letter(block: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ascii_letters = np.concatenate([[0], np.cumsum(LETTER[data])])
    found = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(c.isalpha() for c in block[int(i)].as_py() or "")
    return found


def averages(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the table's rows over each text's subwords, and their number; no subword crosses into the next text."""
    total, count = np.zeros((len(offsets) - 1, table.shape[1])), np.zeros(len(offsets) - 1)
    for width, grams in zip(GRAMS, subwords(data), strict=True):
        ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        count += ends - offsets[:-1]
        for j in range(table.shape[1]):
            sums = np.concatenate([[0.0], np.cumsum(table[:, j][grams], dtype=np.float64)])
            top = len(sums) - 1
            total[:, j] += sums[np.minimum(ends, top)] - sums[np.minimum(offsets[:-1], top)]
    return total / np.maximum(count, 1)[:, None], count


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score and accepted added (existing columns of those names are replaced).

    A null text and one without any letter give ``und``, score 0 and are not
    accepted; so does every text when the model has no labels.  A text shorter than
    one subword is scored by the bias alone.  Texts are accepted when their calibrated
    probability reaches the model's threshold and their subwords are not too unusual for
    the languages that it knows.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    sent = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: BUCKETS x labels
    labels = np.array([*model.labels, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for block in blocks(batches):
            text = block.column("text")
            data, offsets = utf8(text)
            n = block.num_rows
            best, score, familiar = np.full(n, len(m.labels)), np.zeros(n), np.zeros(n, bool)
            if m.labels:
                known = _has_letter(text, data, offsets)
                means, count = averages(np.column_stack([m.weights, m.usual]), data, offsets)
                p = _softmax((means[:, :-1] + m.bias) * m.scale)
                familiar = (count == 0) | (m.distance(means[:, -1], count) >= m.strangest)
                best[known], score[known] = p.argmax(axis=1)[known], p.max(axis=1)[known]
            accepted = (best < len(m.labels)) & (score >= m.threshold) & familiar
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(labels[best], pa.string()), pa.array(score), pa.array(accepted)],
                names=[*block.schema.names, "lang_pred", "score", "accepted"])

    schema = StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return docs.mapInArrow(predict, schema)
