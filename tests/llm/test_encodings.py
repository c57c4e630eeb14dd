"""Token files and SentencePiece ids against the libraries' own encoders, an undivided search and round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from tillwise.llm import corpus_reports, sentence_pieces
from tillwise.llm.token_files import token_file_index, write_token_files

# Texts invented for the test, with white space and symbols that tokenizers treat in special ways.
TEXTS = [None, "", " ", "a", "two  spaces\n\n and\tmore \r\n", "é à la carte  wide  spaces \nx", "don't <|endoftext|> 12,5%",
         "梦想 мир ①ﬁ", "the same", "the same", "word " * 9000, "x" * 40_000]

#: Parts of made-up texts.
PARTS = ["the ", " ", "in", "ation", "x", " of", "er", "  ", "\n", "é", "梦"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * k % 11 if k else None, t, k) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int")


def test_token_files_hold_the_library_ids(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    write_token_files(docs, str(tmp_path / "ids"), path, 2)
    rows = sorted(token_file_index(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    expected = []
    for row in docs.collect():
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        expected.append((-1 if row.doc_id is None else row.doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == sorted(expected)
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_round_trip_over_chunk_borders(spark, docs, model):
    encoded = sentence_pieces.sentence_piece_ids(docs, model)
    assert encoded.columns == [*docs.columns, "piece_ids"]
    rows = sentence_pieces.decoded_text(encoded, model).collect()
    assert len(rows) == len(TEXTS)
    assert all(r.decoded == (r.text or "") for r in rows)


def test_report_and_pipeline_decode_every_document(spark, docs, model, tmp_path):
    docs = docs.where("text is null or length(text) < 100")
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    expected = sorted((len(t or ""), zlib.crc32((t or "").encode())) for t in TEXTS if len(t or "") < 100)
    for found in (corpus_reports.sentence_piece_report(spark, str(tmp_path)), corpus_pipeline.encoded_documents(spark, docs, str(tmp_path))):
        assert sorted((r.decoded_chars, r.decoded_crc32) for r in found.collect()) == expected


def test_ids_are_those_of_the_models_own_encoder(spark, docs, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(5)
    # Made up for the test: texts of several chunks with few or no spaces, whose pieces lie over the borders.
    long = ["".join(rng.choice(PARTS) for _ in range(40_000)), "".join(rng.choice("ationgers") for _ in range(70_000)), " " * 33_000, "梦想世界" * 9_000]
    texts = docs.select("text").union(spark.createDataFrame([(t,) for t in long], "text string"))
    rows = sentence_pieces.sentence_piece_ids(texts, model).collect()
    assert len(rows) == len(TEXTS) + len(long)
    assert all(r.piece_ids == library.encode(r.text or "") for r in rows)


def test_every_document_gets_the_models_ids(spark, data_root, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = sentence_pieces.sentence_piece_ids(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text"), model).collect()
    assert rows and all(r.piece_ids == library.encode(r.text or "") for r in rows)


def test_chunks_are_cut_where_the_undivided_path_has_pieces(model):
    pieces, rng = sentence_pieces.Pieces(model), random.Random(2)
    for _ in range(150):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(10, 60))) + "x" * pieces.longest
        for size in (pieces.longest + 1, pieces.longest + 4):
            chunks = list(sentence_pieces.chunks_of(text, size, pieces.longest))
            assert "".join(c for _, c, _ in chunks) == text
            matrices, takes = zip(*(pieces.transfer(*c) for c in chunks))
            over = [t[k] for t, k in zip(takes, sentence_pieces.crossings(list(matrices)))]
            own = [(c + after[:take])[skip:] for (_, c, after), skip, take in zip(chunks, [0, *over], over)]
            assert "".join(own) == text
            assert [i for part in own for i in pieces.segment(part)] == pieces.segment(text)
        assert pieces.merged(text.replace(" ", sentence_pieces.SPACE)) == pieces.backtraced(text.replace(" ", sentence_pieces.SPACE))
