"""Splits the texts of an Arrow column into words without a Python object for each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# True for every byte but ASCII white space.
IN_WORD = ~np.isin(np.arange(256), list(b"\t\n\v\f\r "))


def text_slices(texts: pa.StringArray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most_bytes`` of text each; a longer text is a range of its own or ends one."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    part = sizes // most_bytes
    edges = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(texts))
    return zip(edges[:-1].tolist(), edges[1:].tolist()) if len(texts) else iter(())


def split_runs(texts: pa.StringArray, inside: np.ndarray, values: np.ndarray | None = None) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All runs of the bytes marked ``inside``, in order, and the row that each is from.

    ``values`` maps every byte to the one that stands for it. The texts hold no nulls.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    kept = inside[raw]
    starts = kept.copy()
    starts[1:] &= ~kept[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = kept[first]
    owner = np.searchsorted(offsets[1:], np.flatnonzero(starts), "right")
    letters = raw[kept] if values is None else values[raw[kept]]
    edges = np.append(np.flatnonzero(starts[kept]), len(letters)).astype(np.int32)
    runs = pa.BinaryArray.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(letters)])
    return runs.dictionary_encode(), owner
