"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc that determines it. Words with a common suffix then have
the same remaining outputs and share their suffix states.
"""

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from airtally.llm.batches import lengths_to_offsets, concat_ranges

# End-of-word sentinel; this byte never occurs in UTF-8.
END = 0xFF


class Transducer(NamedTuple):
    """A transducer stored as flat arrays, so a memory-mapped file needs no deserialization.

    Arc n goes from state ``keys[n] // 256`` to state ``targets[n]`` on byte ``keys[n] % 256``
    and emits ``outputs[offsets[n] : offsets[n + 1]]``. Keys are sorted; the last state is the root.
    """

    keys: np.ndarray
    targets: np.ndarray
    offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, tuple[int, ...]]) -> "Transducer":
        """Build the transducer bottom-up, deduplicating states with identical arcs."""
        states = {(): 0}

        def build_state(
            words: list[tuple[bytes, tuple]], depth: int, num_emitted: int
        ) -> int:
            arcs = []
            for byte, group in groupby(words, key=lambda entry: entry[0][depth]):
                group = list(group)
                prefix = (
                    commonprefix([ids for _, ids in group])
                    if group[1:]
                    else group[0][1]
                )
                target = (
                    0 if byte == END else build_state(group, depth + 1, len(prefix))
                )
                arcs.append((byte, target, prefix[num_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted((word + bytes([END]), ids) for word, ids in entries.items()), 0, 0
        )
        arcs = [
            (256 * i + byte, dst, ids)
            for state, i in states.items()
            for byte, dst, ids in state
        ]
        columns = (
            [key for key, _, _ in arcs],
            [target for _, target, _ in arcs],
            lengths_to_offsets([len(ids) for _, _, ids in arcs]),
            [token for _, _, ids in arcs for token in ids],
        )
        return cls(*(np.asarray(values, np.int32) for values in columns))

    def to_bytes(self) -> bytes:
        """Serialize to the lexicon file format: the array lengths followed by the arrays."""
        return np.concatenate([list(map(len, self)), *self]).astype("<i4").tobytes()

    @classmethod
    def mapped(cls, path: str) -> "Transducer":
        """Memory-map a lexicon file so that all workers on a host share one copy."""
        content = np.asarray(np.memmap(path, "<i4", "r"))
        lengths, arrays = np.split(content, [len(cls._fields)])
        return cls(*np.split(arrays, np.cumsum(lengths)[:-1]))

    def look_up(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up a batch of words, one byte per step. Word n is ``data[bounds[n] : bounds[n + 1]]``.

        Return the concatenated token ids of known words and each word's token count (0 if unknown).
        """
        num_words = len(bounds) - 1
        data = np.insert(data, bounds[1:], END)
        words = np.arange(num_words if len(self.keys) else 0)
        pos = bounds[words] + words
        states = np.full(len(words), self.keys.max(initial=0) // 256, np.int32)
        is_known = np.zeros(num_words, bool)
        output_words = [words[:0]]
        output_arcs = [words[:0]]
        while len(words):
            lookup_keys = states * 256 + data[pos]
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == lookup_keys
            is_word_end = data[pos] == END
            has_output = has_arc & (self.offsets[arcs + 1] > self.offsets[arcs])
            output_words.append(words[has_output])
            output_arcs.append(arcs[has_output])
            is_known[words[has_arc & is_word_end]] = True
            is_active = has_arc & ~is_word_end
            words = words[is_active]
            pos = pos[is_active] + 1
            states = self.targets[arcs[is_active]]

        words = np.concatenate(output_words)
        arcs = np.concatenate(output_arcs)
        order = np.argsort(words, kind="stable")
        order = order[is_known[words[order]]]
        starts = self.offsets[arcs[order]]
        lengths = self.offsets[arcs[order] + 1] - starts
        token_counts = np.bincount(words[order], lengths, num_words).astype(np.int64)
        return self.outputs[concat_ranges(starts, lengths)], token_counts
