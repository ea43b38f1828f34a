"""Infilling texts, token files and token alignment against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.llm import alignment, incidence, infill, token_files
from quarry.llm.text import span_hashes
from quarry.llm.wavelet import WaveletMatrix

TEXTS = ["héllo wörld 漢字", "", None, "holds <P> a marker", "x" * 3000 + "é" * 2000, "\n\n a\nb  c\n", "ab<", "𝒳𝒴" * 50, "  \t ", "é ́x",
         "don't  stop   now ", "a  b　 c", "▁ b", "<s> <|endoftext|> <0x41>", "\x00 \x1c a", "same text here", "same text here",
         *(f"Wörd {i} liné,\n next" for i in range(40))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*((100 - i, t) for i, t in enumerate(TEXTS)), (None, "no id"), (7, "one id"), (7, "two texts")]
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("_parts", F.lit(1)).withColumn("start", F.lit("clash")).repartition(3)


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_long_words_built_to_collide():
    """Two different words of 2048 letters on which every polynomial modulo 2**64 agrees."""
    one = "".join("ab"[i.bit_count() & 1] for i in range(2048))
    data = np.frombuffer((one + one.translate({97: "b", 98: "a"})).encode(), np.uint8)
    first, second = span_hashes(data, np.array([0, 2048]), np.array([2048, 4096]))
    assert first != second


def test_wavelet_ranks():
    rng = np.random.default_rng(5)
    for size in (0, 1, 64, 65, 700):
        classes = rng.integers(0, 8, size).astype(np.uint8)
        matrix, at = WaveletMatrix(classes, 3), np.arange(size + 1)
        for kind in range(8):
            assert matrix.rank(kind, at).tolist() == [int((classes[:i] == kind).sum()) for i in at]


def test_infilling_by_character(docs):
    found = infill.fill_in_middle(docs).withColumn("restored", infill.restore(F.col("form"), F.col("output"))).collect()
    assert len(found) == docs.count() and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text, key = r.text or "", "" if r.doc_id is None else str(r.doc_id)
        digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        plain = not text or "<P>" in text or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        want = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        assert (r.form, r.n_units, r.output, r.restored) == (form, len(text), want, text)
        assert (r.prefix_units, r.middle_units) == ((None, None) if plain else (a, b - a))


@pytest.mark.parametrize("unit", ["word", "line"])
def test_infilling_by_longer_units(docs, unit):
    for r in infill.fill_in_middle(docs, unit=unit, percent=100).withColumn("restored", infill.restore(F.col("form"), F.col("output"))).collect():
        text = r.text or ""
        assert r.restored == text
        assert r.n_units == (len(text.split()) if text.isascii() and "\x1c" not in text and unit == "word" else r.n_units)
        if unit == "line":
            lines = text.split("\n")
            lines = [x + "\n" for x in lines[:-1]] + ([lines[-1]] if lines[-1] else [])
            assert r.n_units == len(lines)
            if r.form == "psm":
                assert r.output.startswith(f"<P>{''.join(lines[:r.prefix_units])}<S>")


def test_infilling_of_an_empty_table(docs):
    assert infill.fill_in_middle(docs.limit(0)).collect() == []


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files(spark, docs, vocabularies, tmp_path, encoding):
    from tokenizers import Tokenizer
    model = open(f"{vocabularies}/word_bpe_49k.json", encoding="utf-8").read()
    path, fast = str(tmp_path / "tokens"), Tokenizer.from_str(model)
    token_files.write_token_table(docs, path, model, end_id=2, by_word=True, encoding=encoding)
    table = token_files.read_token_table(spark, path)
    found = token_files.id_checksums(token_files.with_starts(table, table)).orderBy("start").collect()
    start = 0
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1]))
    for r, (key, text) in zip(found, rows, strict=True):
        ids = [*fast.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    some = token_files.with_starts(table.filter("doc_id between 90 and 95"), table)
    assert some.select("doc_id", "start").orderBy("doc_id").collect() == [(r.doc_id, r.start) for r in found if r.doc_id and 90 <= r.doc_id <= 95]
    assert "ids" not in table.select("doc_id", "n_tokens").filter("doc_id > 90")._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]
    column = pq.ParquetFile(next(tmp_path.glob("tokens/*.parquet"))).metadata.row_group(0).column(4)
    assert column.path_in_schema.startswith("ids") and column.has_column_index and column.has_offset_index
    assert ("RLE_DICTIONARY" if encoding == "dictionary" else "DELTA_BINARY_PACKED") in column.encodings


def test_places_of_documents_take_no_shuffle_of_their_ids(spark, docs, vocabularies, tmp_path):
    model, path, threshold = open(f"{vocabularies}/word_bpe_49k.json", encoding="utf-8").read(), str(tmp_path / "tokens"), "spark.sql.autoBroadcastJoinThreshold"
    token_files.write_token_table(docs, path, model, by_word=True)
    table, before = token_files.read_token_table(spark, path), spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with a table too large for Spark to send it around by itself
    try:
        plan = token_files.with_starts(table, table)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_small_row_groups_and_empty_table(spark, docs, vocabularies, tmp_path):
    model = open(f"{vocabularies}/byte_bpe_50k.json", encoding="utf-8").read()
    token_files.write_token_table(docs.limit(0), str(tmp_path / "none"), model)
    none = token_files.read_token_table(spark, str(tmp_path / "none"))
    assert token_files.with_starts(none, none).count() == 0
    long = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.sequence("id", F.col("id") + 99)).alias("text")).coalesce(1)
    token_files.write_token_table(long, str(tmp_path / "long"), model, row_group_bytes=64 << 10, page_bytes=4 << 10)
    assert sum(pq.ParquetFile(f).metadata.num_row_groups for f in tmp_path.glob("long/*.parquet")) > len(list(tmp_path.glob("long/*.parquet")))


def test_alignment(docs, vocabularies):
    import sentencepiece
    from tokenizers import Tokenizer
    paths = f"{vocabularies}/byte_bpe_50k.json", f"{vocabularies}/piece_bpe_32k.model"
    a_model, b_model = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    alphabet, names = alignment.byte_alphabet(), {i: t for t, i in a_model.get_vocab().items()}

    def tokens(text: str | None) -> tuple[list, list] | None:
        """(id, first byte, last byte) of the tokens of both sides, or None where they don't spell out the text."""
        sides = []
        for ids, spell in ((a_model.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(alphabet[c] for c in names[i])),
                           (b_model.encode(text or ""), lambda i: alignment.piece_bytes(b_model.id_to_piece(i)))):
            at, side, spelled = 0, [], b""
            for i in ids:
                side.append((i, at, at + len(spell(i)) - 1))
                spelled, at = spelled + spell(i), at + len(spell(i))
            if not text or spelled != f" {text}".encode():
                return None
            sides.append(side)
        return sides[0], sides[1]

    rows = [(r.doc_id, r.text) for r in docs.collect()]
    both, counts = {r: tokens(r[1]) for r in rows}, Counter()
    links = {r: [(a[0], b[0]) for a in v[0] for b in v[1] if a[1] <= b[2] and b[1] <= a[2]] if v else [] for r, v in both.items()}
    for r in rows:
        counts.update(links[r])
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    want = []
    for r in rows:
        a, b = both[r] or ([], [])
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = ["|".join(",".join(str(i) for i, _, z in side if y < z <= x) for side in (a, b)) for y, x in zip([-1, *ends], ends)]
        want.append((r[0], len(a), len(b), len(ends), len(links[r]), sum(counts[x] == top[x[1]] for x in links[r]), sum(counts[x] for x in links[r]), ";".join(groups)))
    found = alignment.align_tokens(docs, alignment.load_tokenizers(*paths)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert sum(w[1] == 0 for w in want) == 3  # the empty text, the null, and the one with a blank mark inside
    assert alignment.align_tokens(docs.limit(0), alignment.load_tokenizers(*paths)).collect() == []


def test_products_against_dense_matrices(vocabularies):
    rng = np.random.default_rng(2)
    for _ in range(30):
        dense = [rng.random(shape) < 0.3 for shape in ((6, 9), (9, 5))]
        a, b = (incidence.Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1]) for m in dense)
        full = dense[0].astype(int) @ dense[1].astype(int)
        assert list(zip(*map(np.ndarray.tolist, incidence.product(a, b)))) == [(i, j, full[i, j]) for i, j in zip(*np.nonzero(full))]
        assert np.array_equal(a.transposed().columns, np.nonzero(dense[0].T)[1])
    models = alignment.load_tokenizers(f"{vocabularies}/byte_bpe_50k.json", f"{vocabularies}/piece_bpe_32k.model")
    found = alignment.Aligned(alignment._Encoders(models), [" naïvely", " 漢字", " walked"])
    shared = set(zip(*map(np.ndarray.tolist, found.group_links())))
    assert shared == {(i, j) for i, g in enumerate(found.group_a) for j, h in enumerate(found.group_b) if g == h}
    assert shared >= set(zip(found.link_a.tolist(), found.link_b.tolist()))
