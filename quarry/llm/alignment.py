"""Line up the tokens of two tokenizers on the same texts, and count which ids go together.

Both tokenizers spell out the same bytes.  With A and B as the incidence matrices of tokens
and bytes, A·Bᵀ holds the pairs of tokens that overlap; where tokens of both end at one
byte, the text falls into groups, and the product of the matrices of tokens and groups
holds the pairs that share one.

Neither tokenizer joins across a blank that follows a visible character, or across a letter
and a mark such as a comma, so a text is cut there, and each distinct piece of a bucket of
texts is encoded and lined up once.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.incidence import Rows, product, spans
from quarry.llm.text import SEPARATOR, blocks, ragged, utf8
from quarry.llm.token_files import ENDINGS, encode_texts, flatten, strings
from quarry.session import ensure_checkpoint_dir

BLANK_MARK = "▁"
#: Texts of one bucket, which a task lines up with one list of distinct pieces.
BUCKET_BYTES = 12 << 20
PIECES_AT_ONCE = 1 << 14
IS_ENDING, IS_LETTER = (np.isin(np.arange(256), [*marks.encode()]) for marks in (ENDINGS, string.ascii_letters))
PAIRS = "bucket int, a int, b int, links long"
ALIGNED = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                     ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups", pa.string())])


class Tokenizers(NamedTuple):
    """A byte-level model of the ``tokenizers`` library (JSON) and a SentencePiece model with byte fallback."""

    byte_level: str
    pieces: bytes


def load_tokenizers(byte_level_path: str, piece_path: str) -> Tokenizers:
    """Both models; ValueError if pieces of the second can reach over the places where texts are cut."""
    from sentencepiece import SentencePieceProcessor

    with open(byte_level_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        models = Tokenizers(a.read(), b.read())
    pieces = SentencePieceProcessor(model_proto=models.pieces)
    across = re.compile(f"[^{BLANK_MARK}]{BLANK_MARK}|[A-Za-z][{ENDINGS}]")
    if any(across.search(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())):
        raise ValueError("the model has pieces that go on behind a word")
    return models


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible Latin-1 stands for itself, the rest follow from 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes.fromhex(piece[3:5])
    return piece.replace(BLANK_MARK, " ").encode()


class _Encoders:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, models: Tokenizers):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(models.byte_level)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        self.b = SentencePieceProcessor(model_proto=models.pieces)
        self.blank = self.b.piece_to_id(BLANK_MARK)
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]

    def encode(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer all ids and their number for each of these distinct texts."""
        a = dict(zip(texts, self._plain(texts), strict=True))
        other = [t for t, ids in a.items() if ids is None]
        ids, sizes = encode_texts(self.a, other)
        ends, ids = np.cumsum(sizes).tolist(), ids.tolist()
        a.update((t, ids[j - n:j]) for t, j, n in zip(other, ends, sizes.tolist(), strict=True))
        # The model puts a blank before each text itself, but not before an empty one.
        # A text that begins without one gets a letter to stand behind, which is dropped again.
        found = self.b.encode([t[1:] if t[0] == " " else f"a{t}" for t in texts], num_threads=1)
        b = ((x or [self.blank]) if t[0] == " " else x[1:] for t, x in zip(texts, found, strict=True))
        return flatten(a.values()), flatten(b)

    def _plain(self, texts: list[str]) -> Iterator[list[int] | None]:
        """A's ids of each blank with letters behind it, which need no preparation; None for other texts."""
        model, blank = self.a.model, next(c for c, b in byte_alphabet().items() if b == 0x20)
        for t in texts:
            yield [x.id for x in model.tokenize(blank + t[1:])] if t[0] == " " and t.isascii() and t[1:].isalpha() else None


@lru_cache(maxsize=1)
def _encoders(models: Tokenizers) -> _Encoders:
    return _Encoders(models)


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces begin in texts that each begin with a blank, and the first piece of each text.

    A cut stands before a blank that follows a visible character, and before one of ENDINGS
    that follows a letter.  Some characters of two or three bytes are blank too, so none is
    made behind those that might be.
    """
    cut = data == 0x20
    cut[1:] &= ~SEPARATOR[data[:-1]] & (data[:-1] > 0x20)
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[1:] |= IS_ENDING[data[1:]] & IS_LETTER[data[:-1]]
    cut[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, offsets)


class Aligned:
    """Distinct pieces of text, lined up: groups, links and ids of each."""

    def __init__(self, encoders: _Encoders, texts: list[str]):
        (a, n_a), (b, n_b) = encoders.encode(texts)
        self.right = np.empty(len(texts), dtype=bool)
        ends = np.cumsum(n_a), np.cumsum(n_b)
        lists = a.tolist(), b.tolist()
        for k, (text, i, m, j, n) in enumerate(zip(texts, ends[0].tolist(), n_a.tolist(), ends[1].tolist(), n_b.tolist(), strict=True)):
            raw = text.encode()
            self.right[k] = raw == b"".join([encoders.a_bytes[t] for t in lists[0][i - m:i]]) \
                == b"".join([encoders.b_bytes[t] for t in lists[1][j - n:j]])
        # What spells out other bytes has no tokens.
        self.a, self.b = a[np.repeat(self.right, n_a)], b[np.repeat(self.right, n_b)]
        self.n_a, self.n_b = n_a * self.right, n_b * self.right
        a_sizes = np.fromiter(map(len, encoders.a_bytes), np.int64)[self.a]
        b_sizes = np.fromiter(map(len, encoders.b_bytes), np.int64)[self.b]
        self.by_byte = spans(a_sizes), spans(b_sizes)
        self.link_a, self.link_b, _ = product(self.by_byte[0], self.by_byte[1].transposed())
        self.piece_of_a = np.repeat(np.arange(len(texts)), self.n_a)
        self.link_piece = self.piece_of_a[self.link_a]
        # A group ends with a token of each side; bytes count over all pieces, which end with both.
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.group_a, self.group_b = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        self.n_groups = np.bincount(self.piece_of_a[np.searchsorted(a_ends, shared)], minlength=len(texts))

    def link_ids(self) -> np.ndarray:
        """The A id and the B id of each link, in the upper and the lower half of one number."""
        return self.a[self.link_a].astype(np.int64) << 32 | self.b[self.link_b]

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of tokens (places in ``a`` and ``b``) that share a group, overlapping or not."""
        count = int(self.n_groups.sum())
        a, b = (Rows(np.arange(len(g) + 1), g, count) for g in (self.group_a, self.group_b))
        return product(a, b.transposed())[:2]

    def group_texts(self) -> list[str]:
        """Each piece's groups as ``a1,a2|b1;a3|b2,b3``, ids in order."""
        sides = []
        for ids, group in ((self.a, self.group_a), (self.b, self.group_b)):
            last = np.append(np.diff(group), 1)[:len(ids)].astype(bool).tolist()
            sides.append("".join([f"{i};" if end else f"{i}," for i, end in zip(ids.tolist(), last, strict=True)]).split(";"))
        joined = [f"{x}|{y}" for x, y in zip(*sides, strict=True)]
        ends = np.cumsum(self.n_groups).tolist()
        return [";".join(joined[i - n:i]) for i, n in zip(ends, self.n_groups.tolist(), strict=True)]


def _pieces(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray]]:
    """Blocks of texts with their pieces, coded by distinct piece, and the first piece of each text."""
    for block in blocks(iter(table.combine_chunks().to_batches()), max_bytes=2 * BUCKET_BYTES):
        data, offsets = utf8(block.column("text"))
        starts, first = cut_pieces(data, offsets)
        edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        yield block, pa.StringArray.from_buffers(len(starts), edges, pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode(), first


def _aligned(encoders: _Encoders, pieces: pa.Array) -> Iterator[tuple[int, Aligned]]:
    """Distinct pieces, lined up some at a time, which bounds memory; and the place of the first of them."""
    for at in range(0, len(pieces), PIECES_AT_ONCE):
        yield at, Aligned(encoders, strings(pieces.slice(at, PIECES_AT_ONCE)))


def _sums(values: np.ndarray, piece: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Of each text, the sum of its pieces' values."""
    return np.diff(np.concatenate([[0], np.cumsum(values[piece])])[first])


def _usable(right: np.ndarray, piece: np.ndarray, first: np.ndarray) -> np.ndarray:
    return _sums(~right, piece, first) == 0


def in_buckets(docs: DataFrame) -> DataFrame:
    """``docs`` whose text is not null or empty, a blank put before it, dealt to buckets of about ``BUCKET_BYTES`` of text."""
    texts = docs.filter(F.length("text") > 0).withColumn("text", F.concat(F.lit(" "), F.col("text")))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return texts.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(total // BUCKET_BYTES + 1)).cast("int"))


def pair_links(bucketed: DataFrame, models: Tokenizers) -> DataFrame:
    """How many links each bucket has between each two ids, as (bucket, a, b, links)."""
    sent = bucketed.sparkSession.sparkContext.broadcast(models)  # the vocabularies, whatever the input's size

    def count(table: pa.Table) -> pa.Table:
        encoders, out = _encoders(sent.value), []
        for block, coded, first in _pieces(table):
            piece, right, cells, owners = coded.indices.to_numpy(), [], [], []
            for at, found in _aligned(encoders, coded.dictionary):
                right.append(found.right)
                cells.append(found.link_ids())
                owners.append((found.link_piece + at).astype(np.int32))
            # Texts with a piece that doesn't fit have no links at all.
            usable = np.repeat(_usable(np.concatenate(right), piece, first), np.diff(first))
            uses = np.bincount(piece[usable], minlength=len(coded.dictionary))[np.concatenate(owners)]
            keys, links = _summed(np.concatenate(cells)[uses > 0], uses[uses > 0])
            out.append(pa.table({"bucket": pa.array(np.full(len(keys), block.column("bucket")[0].as_py(), np.int32)),
                                 "a": pa.array((keys >> 32).astype(np.int32)), "b": pa.array((keys & 0xFFFFFFFF).astype(np.int32)), "links": pa.array(links)}))
        return pa.concat_tables(out)

    return bucketed.select("bucket", "doc_id", "text").groupBy("bucket").applyInArrow(count, PAIRS)


def count_pairs(pairs: DataFrame) -> DataFrame:
    """For each two ids the links between them in all texts, and whether no other A id has more with that B id."""
    counts = pairs.groupBy("a", "b").agg(F.sum("links").alias("count"))
    top = counts.groupBy("b").agg(F.max("count").alias("_top"))
    return counts.join(top, "b").select("a", "b", "count", (F.col("count") == F.col("_top")).alias("best"))


def align_tokens(docs: DataFrame, models: Tokenizers) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every document.

    A link is a pair of tokens of the two tokenizers whose bytes overlap.  ``count_sum`` adds
    up how often each link's ids are linked in all documents, and ``n_best`` counts the links
    whose A id is the most frequent partner of their B id, ties included.  ``groups`` lists
    the ids between common ends.  Null and empty texts, and texts that a tokenizer does not
    spell out byte for byte, have no tokens: zeros and an empty list.  Only ``doc_id`` and
    ``text`` are read; repeated rows are lined up one by one.
    """
    docs = docs.select("doc_id", "text")
    bucketed = in_buckets(docs)
    ensure_checkpoint_dir(docs.sparkSession)
    pairs = pair_links(bucketed, models).checkpoint()  # read three times below
    known = pairs.join(count_pairs(pairs), ["a", "b"]).select("bucket", "a", "b", "count", "best")
    sent = docs.sparkSession.sparkContext.broadcast(models)
    schema = pa.schema([pa.field("doc_id", bucketed.limit(0).toArrow().schema.field("doc_id").type), *ALIGNED])

    def align(texts: pa.Table, table: pa.Table) -> pa.Table:
        encoders, out = _encoders(sent.value), []
        keys = table["a"].to_numpy().astype(np.int64) << 32 | table["b"].to_numpy()
        order = np.argsort(keys)
        # Links of texts that don't fit as a whole may be unknown; these texts get zeros, whatever is looked up.
        keys = np.append(keys[order], np.iinfo(np.int64).max)
        counts, best = np.append(table["count"].to_numpy()[order], 0), np.append(table["best"].to_numpy()[order], False)
        for block, coded, first in _pieces(texts):
            piece, right, each, groups = coded.indices.to_numpy(), [], [], []
            for _, found in _aligned(encoders, coded.dictionary):
                at, size = np.searchsorted(keys, found.link_ids()), len(found.right)
                right.append(found.right)
                each.append([found.n_a, found.n_b, found.n_groups, np.bincount(found.link_piece, minlength=size),
                             np.bincount(found.link_piece[best[at]], minlength=size), _exact_sums(counts[at], found.link_piece, size)])
                groups += found.group_texts()
            usable = _usable(np.concatenate(right), piece, first)
            each = [np.concatenate(x) for x in zip(*each, strict=True)]
            lists = [";".join([groups[k] for k in piece[i:j].tolist()]) if ok else ""
                     for i, j, ok in zip(first[:-1].tolist(), first[1:].tolist(), usable.tolist(), strict=True)]
            out.append(pa.table([block.column("doc_id"), *(pa.array(_sums(x, piece, first) * usable) for x in each), pa.array(lists, pa.string())], schema=schema))
        return pa.concat_tables(out) if out else schema.empty_table()

    result = bucketed.select("bucket", "doc_id", "text").groupBy("bucket").cogroup(known.groupBy("bucket")) \
        .applyInArrow(align, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                             "n_links long, n_best long, count_sum long, groups string")
    empty = docs.filter(F.coalesce(F.length("text"), F.lit(0)) == 0) \
        .select("doc_id", *[F.lit(0).cast("long").alias(f.name) for f in ALIGNED if f.name != "groups"], F.lit("").alias("groups"))
    return result.unionByName(empty)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sum of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new], np.add.reduceat(values[order], new) if len(new) else values


def _exact_sums(values: np.ndarray, piece: np.ndarray, size: int) -> np.ndarray:
    """Sums by piece in whole numbers; ``piece`` is ascending."""
    ends = np.concatenate([[0], np.cumsum(values)])
    return np.diff(ends[np.searchsorted(piece, np.arange(size + 1))])
