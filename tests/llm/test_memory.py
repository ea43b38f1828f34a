"""Memory that one task's Python work takes at its peak, as numpy and Python report it."""

from __future__ import annotations

import os
import tracemalloc
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from quarry.llm import personal_data, pieces, repeated_bytes, shingle_join
from quarry.llm.exchange import KEY_BITS

MB = 1 << 20


def peak(work: Callable[[], object]) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / MB
    finally:
        tracemalloc.stop()


class InProcess:
    """Stands for a DataFrame and keeps the function that mapInArrow would run in a task."""

    def __init__(self) -> None:
        self.schema = SimpleNamespace(fields=[])
        self.sparkSession = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value)))

    def select(self, *_: str) -> InProcess:
        return self

    drop = select

    def mapInArrow(self, work: Callable, _: object) -> InProcess:
        self.work = work
        return self

    def checkpoint(self) -> InProcess:
        return self

    def run(self, batch: pa.RecordBatch) -> None:
        for _ in self.work(iter([batch])):
            pass


def made_up_words(n_texts: int, n_bytes: int) -> pa.RecordBatch:
    """Random letters and blanks, made up for the test."""
    letters = np.frombuffer(b"abcdefghij klmnop ", np.uint8)
    text = np.random.default_rng(1).choice(letters, (n_texts, n_bytes))
    return pa.record_batch({"doc_id": pa.array(range(n_texts), pa.int64()), "text": [t.tobytes().decode() for t in text]})


def test_repeated_bytes_of_a_bucket():
    rng = np.random.default_rng(2)
    text = np.repeat(rng.integers(97, 123, (300, 2000), dtype=np.uint8), 2, axis=0)
    text[np.arange(600)[:, None], rng.integers(0, 2000, (600, 20))] = 45  # near copies, made up for the test
    block = pa.record_batch({"doc_id": pa.array(range(600), pa.int64()), "row": pa.array(range(600), pa.int64()),
                             "text": [t.tobytes().decode() for t in text]})
    everything = np.unique(repeated_bytes._sampled(block)[2] & KEY_BITS)
    slices = repeated_bytes._slices(block, everything, 50, 1)
    assert peak(lambda: repeated_bytes._elsewhere(50, 1)(slices)) < 120


def test_strings_of_unique_pieces_are_sent_nowhere():
    block = made_up_words(100, 2000)
    block = block.append_column("row", block.column("doc_id"))
    assert not repeated_bytes._slices(block, np.empty(0, np.uint64), 50, 1).num_rows


def test_personal_data():
    docs, batch = InProcess(), made_up_words(1000, 2000)
    personal_data.find_personal_data(docs, personal_data.Tagger())
    assert peak(lambda: docs.run(batch)) < 50


def test_shingles():
    docs, batch = InProcess(), made_up_words(1000, 2000)
    shingle_join._summaries(docs, 5)
    assert peak(lambda: docs.run(batch)) < 30


def test_pieces(spark):
    docs, batch = InProcess(), made_up_words(1000, 2000)
    pieces.encode_pieces(docs, pieces.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert peak(lambda: docs.run(batch)) < 40
