"""Packed token files: exact round trips, random access and order."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlake.llm import token_files
from orderlake.llm.token_files import TokenFile, TokenReader, pack, read_token_files, unpack, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_numbers_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003, np.uint64).astype("<u4")
    data = pack(ids, bits)
    assert len(data) == -(-1003 * bits // 8)
    assert (unpack(data, bits, len(ids)) == ids).all()


def test_any_stretch_of_a_file_can_be_read(scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    rng = np.random.default_rng(1)
    documents = [rng.integers(0, 2**11, n).astype("<u4") for n in (0, 5, 500, 0, 59, 1, 64)]
    file = TokenFile(f"{scratch}/packed", 11)
    for k, ids in enumerate(documents):
        file.add(k, ids)
    path, count, total = file.close()
    reader, everything = TokenReader(path), np.concatenate(documents)
    assert (count, total, reader.bits) == (7, len(everything), 11)
    for start in range(0, total, 13):
        for length in (0, 1, 64, total - start):
            length = min(length, total - start)
            assert (reader.read(start, length) == everything[start : start + length]).all()
    directory = reader.directory().to_pydict()
    assert directory["length"] == [len(d) for d in documents] and directory["start"][2] == 5


def test_files_hold_what_the_library_encodes_in_order_of_ids(spark, monkeypatch):
    texts = ["Hello world", None, "", "tail <|endoftext|> 12,5", "naïve Ünïcode 漢字  ", "long text " * 20_000, "again", "again"]
    rows = [(i, t, "x") for i, t in zip([9, 3, None, -4, 12, 7, 5, 5], texts)]
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_TASK", 2)  # so that several tasks write
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    files = write_token_files(docs, VOCABULARY)
    found = {r["start"]: (r["doc_id"], r["n_tokens"], r["token_ids"]) for r in read_token_files(files).collect()}
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert found.pop(start) == (doc_id, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert not found
    assert read_token_files(write_token_files(docs.limit(0), VOCABULARY)).count() == 0


def test_odd_texts_are_encoded_as_the_library_does():
    texts = ["ΣΑΣ ΟΔΟΣ", "İstanbul I\u0301", "a\u0301 \u0301b", "x\x1cy\x85z\u2028", "it's I'LL <|ENDOFTEXT|>", "<|endoftext|>It", "½ ² ５", "\U0001f600‍👩\x00", " ", "ｆ<|startoftext|>Ｆ"]
    encoder = token_files.StretchEncoder(open(VOCABULARY, encoding="utf-8").read(), 1)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], text


def test_an_id_with_many_rows_is_dealt_out_in_order():
    ids, limits = pa.array([5] * 6 + [None, 4, 6, 9, 10]), np.array([5, 5, 9])
    part = token_files.deal_out(ids, limits)
    assert set(part[:6]) == {0, 1, 2} and part[6:].tolist() == [0, 0, 2, part[9], 3]
