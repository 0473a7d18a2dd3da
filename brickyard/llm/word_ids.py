"""Token ids of words, worked out once per distinct word and kept in flat arrays of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_BYTES = 64 << 20  # words and ids that a worker process remembers
CALL_WORDS = 50_000


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs values[start:start + length], one after another."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return values[shift + np.arange(len(shift))]


def per_text(split: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Sums of the words' sizes over each text's list of words."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return np.diff(ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])])


def slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Rows in slices of about `size` bytes of text, so that memory does not depend on the batch."""
    piece = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(batch)]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


class WordIds:
    """Ids of words by `tokenize`, which takes a list of words and gives all their ids and the number for each word."""

    def __init__(self, tokenize: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.tokenize = tokenize
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.ends = np.empty(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def trim(self) -> None:
        """Start anew if the known words take up too much; places found before are void then."""
        if self.words.nbytes + self.ids.nbytes + self.ends.nbytes > MEMO_BYTES:
            self.forget()

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each word stands among the known ones, after new ones were tokenized."""
        at = pc.index_in(words, value_set=self.words)
        if at.null_count:
            new = pc.unique(words.filter(pc.is_null(at)))
            found = [self.tokenize(new[i:i + CALL_WORDS].to_pylist()) for i in range(0, len(new), CALL_WORDS)]
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([n for _, n in found]))])
            at = pc.index_in(words, value_set=self.words)
        return at.to_numpy()

    def runs(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the ids of the words at some places."""
        return self.ends[at], self.ends[at + 1] - self.ends[at]
