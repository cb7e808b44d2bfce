"""A file format for grammar-compressed token ids that supports random access to any range.

All numbers are little-endian. Symbols are 16 bits wide if they all fit, otherwise 32.

====================  ==========================================================================================
magic, counts         ``RePair01``, then the numbers of terminals, rules, symbols and documents, 64 bits each
rules                 two symbols per rule
expansion lengths     32 bits per rule
seek points           the starting token offset of every 256th symbol, 64 bits each
document ends         the exclusive end offset of each document's tokens, 64 bits each
document ids          64 bits each, then a null mask of one byte each (1 where the id is null)
sequence              the symbols
====================  ==========================================================================================
"""

from __future__ import annotations

import math
import struct

import numpy as np
import pyarrow as pa

from muster.llm.arrays import lengths_to_offsets
from muster.llm.grammar import Grammar, compress, symbol_dtype

_MAGIC, _HEADER = b"RePair01", "<8s4Q"
_SEEK_POINT_INTERVAL = 256


def serialize_shard(
    doc_ids: pa.Array, doc_ends: np.ndarray, token_ids: np.ndarray, n_terminals: int
) -> bytes:
    """Compress the documents' concatenated token ids and return the contents of the shard file."""
    grammar, symbols = compress(token_ids, n_terminals)
    dtype = symbol_dtype(n_terminals + len(grammar.rules))
    sections = (
        grammar.rules.astype(dtype),
        grammar.lengths.astype("<u4"),
        lengths_to_offsets(grammar.widths()[symbols])[:-1:_SEEK_POINT_INTERVAL].astype(
            "<i8"
        ),
        doc_ends.astype("<i8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        symbols.astype(dtype),
    )
    header = struct.pack(
        _HEADER, _MAGIC, n_terminals, len(grammar.rules), len(symbols), len(doc_ids)
    )
    return b"".join((header, *(section.tobytes() for section in sections)))


class ShardReader:
    """Reader for an open shard file. Loads the grammar and metadata eagerly and the symbol sequence on demand.

    Document ``doc_ids[d]`` spans the token offsets ``bounds[d]:bounds[d + 1]``.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        def read_section(dtype: np.dtype | str, count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(np.dtype(dtype).itemsize * count), dtype, count
            )

        magic, n_terminals, n_rules, n_symbols, n_docs = struct.unpack(
            _HEADER, file.read(struct.calcsize(_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError("the file is not a token shard")
        self._file = file
        self._symbol = symbol_dtype(n_terminals + n_rules)
        self._grammar = Grammar(
            n_terminals,
            read_section(self._symbol, 2 * n_rules).reshape(-1, 2),
            read_section("<u4", n_rules),
        )
        self._marks = read_section("<i8", math.ceil(n_symbols / _SEEK_POINT_INTERVAL))
        self.bounds = np.append(0, read_section("<i8", n_docs))
        self.doc_ids = pa.array(
            read_section("<i8", n_docs), mask=read_section("?", n_docs)
        )
        self._sequence_at = file.tell()
        if file.size() != self._sequence_at + n_symbols * self._symbol.itemsize:
            raise ValueError("the token shard is cut off")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the symbols between the enclosing seek points."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"the shard has no positions {start} to {end}")
        first = np.searchsorted(self._marks, start, "right") - 1
        last = np.searchsorted(self._marks, end, "right")
        stride = _SEEK_POINT_INTERVAL * self._symbol.itemsize
        data = self._file.read_at(
            (last - first) * stride, self._sequence_at + first * stride
        )
        offset = self._marks[first]
        return self._grammar.expand(np.frombuffer(data, self._symbol).astype(np.int64))[
            start - offset : end - offset
        ]
