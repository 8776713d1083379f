"""Packing, sub-word round trips and token counts against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import packing, pieces, token_counts

WORDS, PIECES, BYTES = "word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_hold_the_library_ids_and_sequences_have_no_gaps(spark, texts, sf001):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer(WORDS))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(texts.select(F.col("doc_id") + 10**6, "text"))
    rows = docs.collect()
    expected = defaultdict(int)
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for k, at in enumerate(range(0, len(ids), 4096)):
            expected[doc_id, k, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())] += 1
    packed = packing.pack_documents(docs, tokenizer(WORDS)).collect()
    got = defaultdict(int)
    bins = defaultdict(list)
    for r in packed:
        got[tuple(r)[:5]] += 1
        bins[r.sequence_id].append((r.offset, r.length))
    assert got == expected
    for held in bins.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(bins) <= 1.02 * sum(r.length for r in packed) / 4096 + 8


def test_words_of_every_latin_letter_get_the_library_ids():
    from tokenizers import Tokenizer

    library, (_, cache) = Tokenizer.from_file(tokenizer(WORDS)), packing._cache(tokenizer(WORDS))
    for letter in filter(str.isalpha, map(chr, range(0x250))):
        for word in (letter + "stanbul", letter + "stanbul.", "a" + letter):
            ids = np.frombuffer(cache.encode(word.encode()), "<u4").tolist()
            assert ids == library.encode(word, add_special_tokens=False).ids, word


def test_special_tokens_count_as_written(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer(WORDS))
    rows = ["a <|endoftext|> b", "A<|endoftext|>B.", "<|ENDOFTEXT|> x", "<|startoftext|><|endoftext|><|endoftext|>", "<|endoftext", "İ<|endoftext|>\n<|EndOfText|>"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: (r.length, r.ids_crc32) for r in packing.token_pieces(docs, tokenizer(WORDS)).collect()}
    for k, text in enumerate(rows):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert got[k] == (len(ids), zlib.crc32(ids.tobytes())), text


def test_best_fit_takes_the_fullest_bin_that_fits_and_closes_the_fullest():
    packer = packing.BestFit(10, 2)
    assert [packer.place(n) for n in (6, 7, 3, 4, 9, 2)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0)]
    random.seed(3)
    packer, filled = packing.BestFit(100, 5), defaultdict(int)
    for n in random.choices(range(1, 101), k=2000):
        number, offset = packer.place(n)
        assert offset == filled[number] and offset + n <= 100
        filled[number] += n


def walk(library, text: str, ids: list[int]) -> list[tuple[int, int]]:
    """Byte spans of pieces, found by walking through the text character by character."""
    source, at, spans = (" " + text).encode(), 0, []
    for k in ids:
        start = at
        if library.is_byte(k):
            at += 1
        else:
            for letter in library.id_to_piece(k):
                at += 1 if letter == "▁" and source[at] == 32 else len(letter.encode())
        spans.append((max(start - 1, 0), at - 1))
    return spans


def test_round_trip_equals_the_library(spark, texts, sf001):
    library = pieces.codec(tokenizer(PIECES)).model
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(300).union(texts.select("doc_id", "text"))
    expected = []
    for doc_id, text in docs.collect():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        spans = hashlib.sha256(np.array(walk(library, text or "", ids[1:-1]), "<u4").tobytes()).hexdigest()
        expected.append((doc_id, len(ids), digest, hashlib.sha256(library.decode(ids).encode()).hexdigest(), spans))
    got = [tuple(r) for r in pieces.round_trip(docs, tokenizer(PIECES)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_spans_cover_the_text(texts):
    codec = pieces.codec(tokenizer(PIECES))
    for text in ["a  b ", "déjà\n\nvu ☃ 漢字", " ▁x▁ y", ""]:
        source = text.encode()
        spans = [source[a:b] for _, a, b in codec.spans(text)]
        assert b"".join(spans) == source
    row = texts.where("doc_id = 7").select(pieces.encode_spans(F.col("text"), tokenizer(PIECES)).alias("s")).first()
    assert row.s[-1].end == len("Ünïcode Straße, déjà vu; don't stop | 12.5% ▁ end  ".encode())


def test_character_map_equals_the_library_normaliser():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library = SentencePieceNormalizer(rule_name="nfkc")
    model = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    text = "ﬁne ① ｶﾞ Å é x²"
    normal, places = pieces.CharacterMap(model.normalizer_spec.precompiled_charsmap).normalise(text.encode())
    assert normal.decode().replace(" ", "▁") == library.normalize(text).lstrip("▁")
    assert places[0] == 0 and places[-1] == len(text.encode()) and (np.diff(places) >= 0).all()


def test_section_counts_add_up_to_the_whole_text(texts, nothing):
    encoding, _ = token_counts._encoding(tokenizer(BYTES))
    texts = texts.select("doc_id", "text").union(texts.where("doc_id = 7").select(F.lit(-1), "text"))
    rows = token_counts.count_tokens(texts, token_counts.lines(F.col("text")), tokenizer(BYTES)).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n"), F.sum("length").alias("c")
    ).collect()
    whole, size = defaultdict(int), defaultdict(int)
    for r in texts.collect():
        whole[r.doc_id] += len(encoding.encode_ordinary(r.text or ""))
        size[r.doc_id] += len(r.text or "")
    assert {r.doc_id: r.n for r in rows} == whole and {r.doc_id: r.c for r in rows} == size
    assert token_counts.count_tokens(nothing, token_counts.lines(F.col("text")), tokenizer(BYTES)).count() == 0


@pytest.mark.parametrize(("rule", "expected"), [("first", [2, 1, 0]), ("last", [1, 1, 1]), ("most", [1, 1, 1])])
def test_crossing_tokens_follow_the_rule(rule, expected):
    # Tokens of 2, 5 and 3 units over sections of 3, 5 and 2: two tokens cross.
    counts, crossing = token_counts.attribute(np.array([3, 5, 2]), np.array([2, 5, 3]), rule)
    assert counts.tolist() == expected and crossing.sum() == 2


def test_empty_tables_give_empty_results(nothing):
    assert packing.pack_documents(nothing, tokenizer(WORDS)).count() == 0
    assert pieces.round_trip(nothing, tokenizer(PIECES)).count() == 0
