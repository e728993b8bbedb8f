"""Remove byte strings that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from furrow.llm.repeats import Rule, mixed, remove_repeats

_NUMBERS = mixed(np.arange(1, 257, dtype=np.uint64))


def byte_numbers(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return _NUMBERS[np.frombuffer(b"".join(texts), np.uint8)], np.array([len(t) for t in texts], np.int64)


def _kept_bytes(text: bytes, stays: np.ndarray) -> bytes:
    return text if stays.all() else np.frombuffer(text, np.uint8)[stays].tobytes()


def drop_repeated_bytes(docs: DataFrame, window: int = 200, seed: int = 96) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes, NULL as none, and strings lie within one
    document; the other place may be in the same document and may overlap.
    Returns (``doc_id``, ``n_elements``, ``n_removed``, ``n_spans``, ``kept``)
    for every row, also for rows without doc_id: its bytes, those removed, the
    runs they form, and the other bytes put together. Other columns are ignored.
    """
    return remove_repeats(docs, Rule(byte_numbers, window, seed, earlier_only=False), _kept_bytes)
