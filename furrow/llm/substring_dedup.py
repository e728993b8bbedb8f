"""Remove passages that earlier documents already hold, word by word."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from furrow.llm.repeats import Rule, Spans, mixed, remove_repeats

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def word_numbers(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word between ASCII white space, and the words of each text."""
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _IS_SPACE[joined]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends, "right"), prepend=0)
    lengths = ends - starts
    hashes = Spans(mixed(joined.astype(np.uint64) + np.uint64(1))).of(starts, lengths)
    return mixed(hashes ^ (lengths.astype(np.uint64) << np.uint64(40))), counts


def _kept_words(text: bytes, stays: np.ndarray) -> bytes:
    words = text.split()
    return b" ".join(words if stays.all() else [w for w, stay in zip(words, stays.tolist()) if stay])


def drop_repeated_passages(docs: DataFrame, window: int = 13, seed: int = 6) -> DataFrame:
    """Remove each word covered by ``window`` words that a smaller doc_id holds in the same order.

    Returns (``doc_id``, ``n_elements``, ``n_removed``, ``n_spans``, ``kept``)
    for every row: its words, those removed, the runs they form, and the other
    words joined by single blanks as UTF-8 bytes. A NULL text has no words.
    Rows that share a doc_id count as one document; a row without doc_id keeps
    all words and removes none elsewhere. Other columns are ignored.
    """
    return remove_repeats(docs, Rule(word_numbers, window, seed, earlier_only=True), _kept_words)
