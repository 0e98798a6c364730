"""Packing: every piece has a place, none overlap, and few sequences are used."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm.encoding import WordEncoder, tokenizer_file
from eventide.llm.packing import pack_documents, plan
from eventide.llm.texts import pieces

ODD = ["", " ", "a  b", "a \n b", "\n\n x", "Ünïcode\u00a0space", "tab\tend \u3000 ", "it's  we'll\r\n", "\x1c\x1d x", "e\u0301 \u0301a", "x" * 5000, "12 345,67 <|endoftext|>", "<|endoftext|><|endoftext|> a<|startoftext|>B", "<|endoftext", "ΣΑΣ Σ"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice(["a", "B", " ", "  ", "\n", "é", "'s", ".", "\u00a0", "\u2003", "7", "\x1f", "漢", "\t", "?!", "»", "\u0301", "don't"]) for _ in range(60)) for _ in range(2000)]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encode = WordEncoder(tokenizer_file(name)).encode
    ((_, flat, text_starts),) = pieces([pa.RecordBatch.from_pydict({"text": texts})])
    for _ in range(2):  # the second time from kept words
        ids, starts = encode(flat, text_starts)
        for i, text in enumerate(texts):
            assert ids[starts[i] : starts[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_are_encoded_once_in_any_case_and_before_any_mark():
    texts = ["River RIVER river. river%%% river' Été, été. été$$ ÉTÉ Река река#", "J\u030cT\u0308 J\u030c! \u0130! i\u0307. \u00d7! t\u0308"]
    content = tokenizer_file("word_bpe_49k.json")
    encoder, plain, merged = WordEncoder(content), Tokenizer.from_str(content), []
    merges = encoder._merges
    encoder._merges = lambda word: merged.append(word) or merges(word)
    for text in texts:
        ((_, flat, text_starts),) = pieces([pa.RecordBatch.from_pydict({"text": [text]})])
        assert encoder.encode(flat, text_starts)[0].tolist() == plain.encode(text, add_special_tokens=False).ids
    # Upper case stays only in letters of two bytes: Été and été, ÉTÉ, Река and река.
    assert merged.count("river") == 1 and len(merged) <= 6


def fewest(lengths, capacity):
    """The least number of sequences, by exhaustive search."""

    @lru_cache(None)
    def least(left, room):
        if not left:
            return 0
        return min(
            (least(left[:i] + left[i + 1 :], room - n) if n <= room else 1 + least(left[:i] + left[i + 1 :], capacity - n))
            for i, n in enumerate(left)
            if i == 0 or left[i - 1] != n
        )

    return least(tuple(sorted(lengths, reverse=True)), 0)


def test_plans_fill_sequences_without_overlap():
    rng = random.Random(7)
    for trial in range(300):
        capacity = rng.choice([5, 10, 23])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 9 if trial < 120 else 80))]
        counts = np.bincount(lengths, minlength=capacity + 1)
        filled = {}
        for length, first, end, sequence, offset in plan(counts).tolist():
            for i in range(end - first):
                filled.setdefault(sequence + i, []).append((offset, length))
        assert sorted(n for own in filled.values() for _, n in own) == sorted(lengths)
        for own in filled.values():
            own.sort()
            assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
            assert sum(n for _, n in own) <= capacity
        if trial < 120:
            assert len(filled) <= fewest(lengths, capacity) + 1
        assert len(filled) <= 11 / 9 * -(-sum(lengths) // capacity) + len(lengths) / 3 + 1


def test_packed_documents(spark):
    rng = random.Random(9)
    rows = [(0, None, 1), (1, "", 2), (None, "no id", 0), (2, "word " * 200, 0)]
    rows += [(i, " ".join(rng.choice(["the", "of", "Zürich", "x1"]) for _ in range(rng.randint(0, 60))), 0) for i in range(3, 90)]
    rows.append(rows[5])
    content = tokenizer_file("byte_bpe_50k.json")
    df = spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(5)
    got = pack_documents(df, content, end_id=0, capacity=64).collect()
    plain, pieces, total = Tokenizer.from_str(content), [], 0
    for doc, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        first = len(ids) % 64 or 64
        edges = [0, *range(first, len(ids) + 1, 64)]
        pieces += [(doc, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(pieces, key=str)
    filled = {}
    for r in got:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in filled.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(own[-1]) <= 64
    assert len(filled) <= -(-total // 64) + 2
    assert pack_documents(df.where("false"), content).count() == 0
