"""Token files: exact round trips."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from eventide.llm.encoding import tokenizer_file
from eventide.llm.token_files import Shard, compress, read_tokens, token_digests, write_tokens


def test_grammar_round_trip():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 4000):
        ids = rng.choice([0, 1, 2, 3, 7], n).astype(np.uint32)
        ends = np.sort(np.append(rng.integers(0, n + 1, 30), n))
        rules, symbols, symbols_end = compress(ids, ends, first_rule=8, least=2)
        lengths = [1] * 8
        for a, b in rules.tolist():
            lengths.append(lengths[a] + lengths[b])
        row = {"first_rule": 8, "symbols": symbols.tobytes(), "symbols_end": symbols_end.tolist(), "rules": rules.tobytes(), "expands": np.array(lengths[8:], "<u4").tobytes()}
        shard = Shard(row)
        for i, (a, b) in enumerate(zip([0, *ends], ends)):
            assert shard.document(i).tolist() == ids[a:b].tolist()
        assert n < 4000 or len(symbols) < 0.6 * n
        # No pair within a document is left that occurs twice without overlap.
        left = {}
        for a, b in zip([0, *symbols_end.tolist()], symbols_end.tolist()):
            own = symbols[a:b].tolist()
            for i in range(len(own) - 1):
                left.setdefault((own[i], own[i + 1]), []).append(a + i)
        assert all(max(at) - min(at) < 2 for at in left.values())


def test_runs_of_one_id_are_compressed():
    rules, symbols, _ = compress(np.full(4096, 3, dtype=np.uint32), np.array([4096]), first_rule=8)
    assert len(symbols) <= 16 and len(rules) >= 8


def test_documents_read_back(spark, scratch):
    rng = random.Random(3)
    rows = [(None, "no id", 0), (7, None, 0), (8, "", 0), (9, "long " * 4000, 0)]
    rows += [(i, " ".join(rng.choice(["The", "river", "été", "42", "!"]) for _ in range(rng.randint(0, 80))), 0) for i in range(10, 200)]
    content = tokenizer_file("word_bpe_49k.json")
    path = os.path.join(scratch, "tokens")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(6), path, content)
    plain, start, expected = Tokenizer.from_str(content), 0, []
    for doc, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc, start, ids))
        start += len(ids)
    by_start = lambda df: sorted((tuple(r) for r in df.collect()), key=lambda r: r[1])
    assert by_start(read_tokens(spark, path)) == expected
    assert by_start(token_digests(spark, path)) == [(d, s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, s, i in expected]
    empty = os.path.join(scratch, "none")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), empty, content)
    assert token_digests(spark, empty).count() == 0
