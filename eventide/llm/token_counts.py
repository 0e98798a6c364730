"""Count the tokens of documents under a unigram tokenizer, without making the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventide.llm.texts import pieces
from eventide.llm.trie import MOST_CHARS, Vocabulary

_MOST_WORDS = 400_000


def vocabulary_pieces(name: str = "piece_bpe_32k.model", folder: str | None = None) -> list[str]:
    """The text pieces of a public vocabulary in ``folder`` (by default ``$TOKENIZER_DIR``), most frequent first."""
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [model.id_to_piece(i) for i in range(len(model)) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]


def rank_scores(n: int) -> np.ndarray:
    """Log probabilities of ``n`` pieces that fall as one over their rank; the last is any other character."""
    p = 1 / np.arange(2.0, n + 3)
    return np.log(p / p.sum())


def count_tokens(docs: DataFrame, vocabulary: list[str], scores: np.ndarray | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``n_tokens`` of every row.

    Each word, with a mark for the space before it, is cut into the pieces whose
    scores (log probabilities) add up highest; characters in no piece count as
    one token each.  The distinct words of a batch share one trie, long ones
    excepted, and a task keeps the counts of words it has seen.  A null or empty text has no
    token.
    """
    pieces_of = Vocabulary(vocabulary)
    scores = rank_scores(len(vocabulary)) if scores is None else scores

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for rows, flat, starts in pieces(batches):
            whole = flat.tobytes()
            split = [whole[a:b].split() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
            if len(known) > _MOST_WORDS:
                known.clear()
            new = list({w for own in split for w in own if w not in known})
            marked = ["▁" + w.decode() for w in new]
            short = [i for i, w in enumerate(marked) if len(w) <= MOST_CHARS]
            known.update(zip((new[i] for i in short), pieces_of.trie([marked[i] for i in short]).best_counts(scores).tolist(), strict=True))
            known.update((w, pieces_of.best_count(m, scores)) for w, m in zip(new, marked, strict=True) if len(m) > MOST_CHARS)
            total = [sum(map(known.__getitem__, own)) for own in split]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(own) for own in split], pa.int64()), pa.array(total, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
