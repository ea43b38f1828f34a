"""SentencePiece models run by the ``tokenizers`` library, on whole blocks of texts.

The model file is parsed once where the job starts; its normaliser, blank marker, scores
or merges and byte fallback become a fast tokenizer, which goes to the tasks as text.
Before use it is held against SentencePiece itself on given texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from quarry.llm.text import SMALL_BLOCK_BYTES, blocks, mix, ragged, span_hashes, utf8

MARK = "▁"
WORDS_AT_ONCE = 1 << 12
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
AWKWARD = ["", " ", "a", "  two  blanks ", "\ttab\nline\r\n", "\x00\x01", "<s> </s> <unk> <0x41>", MARK, "\U0001f469‍\U0001f680 漢字",
           "é ﬁ Ａ", *(f"a{' ' * n}b" for n in range(1, 70))]


def build_tokenizer(model: bytes) -> Tokenizer:
    """The fast twin of a unigram or BPE model; other model types raise ValueError."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    kind, spec = proto.trainer_spec.model_type, proto.normalizer_spec
    names, scores, types = ([getattr(p, f) for p in proto.pieces] for f in ("piece", "score", "type"))
    fallback = proto.trainer_spec.byte_fallback
    unknown = types.index(UNKNOWN)
    if kind == UNIGRAM:
        core = models.Unigram(list(zip(names, scores, strict=True)), unk_id=unknown, byte_fallback=fallback)
    elif kind == BPE:
        core = models.BPE(vocab={p: i for i, p in enumerate(names)}, merges=_merges(names, scores, types),
                          unk_token=names[unknown], fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError(f"model type {kind} is neither unigram nor BPE")
    fast = Tokenizer(core)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    fast.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    # A piece that has a blank marker or line break only at its start can't cross these cuts.
    if not any(MARK in p.lstrip(MARK) or "\n" in p for p in names):
        fast.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}\\n]+|{MARK}+|\\n"), "isolated")
    fast.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                      *([decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else [])])
    fast.encode_special_tokens = True
    return fast


def _merges(names: list[str], scores: list[float], types: list[int]) -> list[tuple[str, str]]:
    """Every pair of pieces that joins to a third, best score first."""
    known = {p for p, t in zip(names, types, strict=True) if t in (NORMAL, USER)}
    found = [(-s, i, p[:k], p[k:]) for i, (p, s) in enumerate(zip(names, scores, strict=True)) if p in known
             for k in range(1, len(p)) if p[:k] in known and p[k:] in known]
    return [(a, b) for *_, a, b in sorted(found, key=lambda m: m[:2])]


def differing_texts(fast: Tokenizer, model: bytes, texts: Iterable[str]) -> list[str]:
    """The texts that SentencePiece encodes to other ids."""
    import sentencepiece

    texts = list(texts)
    right = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    return [t for t, a, b in zip(texts, right, fast.encode_batch(texts, add_special_tokens=False), strict=True) if a != b.ids]


def load_tokenizer(path: str, check: Iterable[str] = ()) -> str:
    """The tokenizer for a model file as JSON text; ValueError if it differs on ``check`` or on awkward texts."""
    with open(path, "rb") as f:
        model = f.read()
    fast = build_tokenizer(model)
    wrong = differing_texts(fast, model, [*AWKWARD, *check])
    if wrong:
        raise ValueError(f"{len(wrong)} texts are encoded in another way than by SentencePiece, such as {wrong[0][:80]!r}")
    return fast.to_str()


class _Encoder:
    """Encodes blocks of texts; where the model allows it, each distinct word only once.

    Cuts that no piece can cross split a text into words whose ids don't depend on their
    neighbours, so ids are kept by word, until they take more than ``most_bytes``.
    """

    def __init__(self, tokenizer: str, most_bytes: int = 24 << 20):
        self.tokenizer, self.whole = tokenizer, None
        parts = json.loads(tokenizer)
        steps = [s["type"] for s in parts["normalizer"]["normalizers"]]
        self.by_word = parts["pre_tokenizer"] is not None and steps == ["Prepend", "Replace"]
        parts["normalizer"]["normalizers"] = parts["normalizer"]["normalizers"][-1:]
        parts["decoder"]["decoders"] = parts["decoder"]["decoders"][:3]
        self.words = Tokenizer.from_str(json.dumps(parts))
        self.words.encode_special_tokens = True
        self.line, *more = self.words.encode("\n", add_special_tokens=False).ids
        self.by_word &= not more
        self.most_bytes = most_bytes
        self.clear()

    def clear(self) -> None:
        self.keys, self.ids = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.at, self.sizes, self.exact = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, their number for each text, and whether decoding gives the text back."""
        data, offsets = utf8(column)
        if not self.by_word or MARK.encode() in data.tobytes():
            if self.whole is None:
                self.whole = Tokenizer.from_str(self.tokenizer)
                self.whole.encode_special_tokens = True
            texts = [x or "" for x in column.to_pylist()]
            ids = [e.ids for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
            back = self.whole.decode_batch(ids, skip_special_tokens=False)
            return (np.array([i for x in ids for i in x], np.int32), np.array([len(x) for x in ids], np.int64),
                    np.array([x == y for x, y in zip(texts, back, strict=True)], bool))
        new = np.zeros(len(data) + 1, dtype=bool)
        blank, line = data == 0x20, data == 0x0A
        new[:-1] = blank | line
        new[1:-1] &= ~(blank[1:] & blank[:-1])
        new[1:] |= line
        new[offsets] = True
        new[-1] = False
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys, leads = span_hashes(data, starts, ends), np.isin(starts, offsets[:-1], assume_unique=False)
        keys[leads] = mix(keys[leads])
        order = np.argsort(keys)
        fresh = np.ones(len(keys), dtype=bool)
        fresh[1:] = keys[order[1:]] != keys[order[:-1]]
        found = order[fresh]
        self._learn(data, starts[found], ends[found], leads[found], keys[found])
        word = np.empty(len(keys), dtype=np.int64)
        word[order] = np.searchsorted(self.keys, keys[found])[np.cumsum(fresh) - 1]
        first = np.searchsorted(starts, offsets)
        sizes = np.concatenate([[0], np.cumsum(self.sizes[word])])
        wrong = np.concatenate([[0], np.cumsum(~self.exact[word])])
        return self.ids[ragged(self.at[word], self.sizes[word])], np.diff(sizes[first]), np.diff(wrong[first]) == 0

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, leads: np.ndarray, keys: np.ndarray) -> None:
        if sum(x.nbytes for x in (self.keys, self.ids, self.at, self.sizes, self.exact)) > self.most_bytes:
            self.clear()
        new = ~np.isin(keys, self.keys, assume_unique=True, kind="sort") if len(self.keys) else np.ones(len(keys), bool)
        raw = data.tobytes()
        texts = [" " * lead + raw[a:b].decode() for a, b, lead in zip(*(x[new].tolist() for x in (starts, ends, leads)), strict=True)]
        # Words go through in one piece with line breaks between them, which saves the cost of a call for each.
        lines = [x for x in texts if "\n" not in x]
        # An encoding takes far more memory than its ids, so only some exist at a time.
        found, right = [np.empty(0, np.int32)], []
        for at in range(0, len(lines), WORDS_AT_ONCE):
            part = lines[at:at + WORDS_AT_ONCE]
            got = [e.ids for e in self.words.encode_batch_fast(["\n".join(part[k:k + 256]) + "\n" for k in range(0, len(part), 256)], add_special_tokens=False)]
            back = [x for line in self.words.decode_batch(got, skip_special_tokens=False) for x in line.split("\n")[:-1]]
            right += [x == y for x, y in zip(part, back, strict=True)]
            found += [np.array(ids, np.int32) for ids in got]
        flat = np.concatenate(found)
        ends = np.flatnonzero(flat == self.line)
        flat, sizes = flat[flat != self.line], np.diff(ends, prepend=-1) - 1
        exact = np.array(right, bool)
        # A line break itself, also one that begins a text, goes alone.
        single = [k for k, x in enumerate(texts) if "\n" in x]
        alone = [self.words.encode(texts[k], add_special_tokens=False).ids for k in single]
        flat = np.concatenate([flat, np.array([i for x in alone for i in x], np.int32)])
        sizes = np.concatenate([sizes, np.array([len(x) for x in alone], np.int64)])
        exact = np.concatenate([exact, np.array([self.words.decode(x, skip_special_tokens=False) == texts[k] for k, x in zip(single, alone, strict=True)], bool)])
        fresh = keys[new]
        fresh = np.concatenate([np.delete(fresh, single), fresh[single]])
        at = len(self.ids) + np.cumsum(sizes) - sizes
        all_keys = np.concatenate([self.keys, fresh])
        order = np.argsort(all_keys)
        self.keys, self.ids = all_keys[order], np.concatenate([self.ids, flat])
        self.at, self.sizes = np.concatenate([self.at, at])[order], np.concatenate([self.sizes, sizes])[order]
        self.exact = np.concatenate([self.exact, exact])[order]


_encoders: dict[str, _Encoder] = {}


def encode_pieces(docs: DataFrame, tokenizer: str, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``ids``, ``n_tokens`` and ``exact`` added (existing columns of those names are replaced).

    ``exact`` tells whether decoding the ids gives the text back.  A null text has null
    ids, no tokens and a null ``exact``; an empty one has an empty list.  Without
    ``keep_text`` the texts do not come back from the Python workers.
    """
    docs = docs.drop("ids", "n_tokens", "exact")
    fields = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    kept = [f.name for f in fields]
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)  # the vocabulary, whatever the input's size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks already use all cores, and each further thread would keep memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if sent.value not in _encoders:
            _encoders.clear()
            _encoders[sent.value] = _Encoder(sent.value)
        encoder = _encoders[sent.value]
        encoder.clear()  # what the last task has learned
        for block in blocks(batches, max_bytes=SMALL_BLOCK_BYTES):  # word digests and new words take many times a block's size
            missing = block.column("text").is_null()
            ids, counts, exact = encoder.encode(block.column("text"))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()), mask=missing)
            exact = pa.array(exact, mask=missing.to_numpy(zero_copy_only=False))
            rest = block.select(kept)
            yield pa.RecordBatch.from_arrays([*rest.columns, lists, pa.array(counts), exact],
                                             names=[*kept, "ids", "n_tokens", "exact"])

    schema = StructType(fields).add("ids", DataType.fromDDL("array<int>")).add("n_tokens", "long").add("exact", "boolean")
    return docs.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, tokenizer: str, column: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of each list of ids; null for a null list."""
    encoded = encoded.drop("decoded")
    sent = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fast = Tokenizer.from_str(sent.value)
        for batch in batches:
            ids = batch.column(column).to_pylist()
            texts = fast.decode_batch([i or [] for i in ids], skip_special_tokens=False)
            texts = pa.array([None if i is None else t for i, t in zip(ids, texts, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields]).add("decoded", "string"))
