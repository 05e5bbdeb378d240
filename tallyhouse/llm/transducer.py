"""A memory-mapped, minimal acyclic finite-state transducer (FST) from words to token ids.

Token ids are emitted as soon as the input prefix determines them. Equivalent states are then
identical and can be deduplicated, so words share suffixes as well as prefixes
(Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001).
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tallyhouse.llm.ragged import lengths_to_bounds, flatten_bytes

Entry = tuple[bytes, tuple[int, ...]]

_NO_IDS, _NOT_FINAL = 0, -1


def compile_transducer(entries: Iterable[Entry]) -> bytes:
    """Compile ``(word, token ids)`` entries into an FST in Arrow IPC file format. Words must be short and distinct."""
    outputs: dict[tuple[int, ...], int] = {(): _NO_IDS}
    states: dict[tuple, int] = {}

    def intern_output(ids: tuple[int, ...]) -> int:
        return outputs.setdefault(ids, len(outputs))

    def build_state(subtree: list[Entry], depth: int, emitted_count: int) -> int:
        final_output, arcs = _NOT_FINAL, []
        if subtree and len(subtree[0][0]) == depth:
            final_output = intern_output(subtree[0][1][emitted_count:])
            subtree = subtree[1:]
        for label, group in groupby(subtree, lambda entry: entry[0][depth]):
            branch = list(group)
            prefix_ids = (
                branch[0][1]
                if len(branch) == 1
                else commonprefix([ids for _, ids in branch])
            )
            arcs.append(
                (
                    label,
                    intern_output(prefix_ids[emitted_count:]),
                    build_state(branch, depth + 1, len(prefix_ids)),
                )
            )
        return states.setdefault((final_output, *arcs), len(states))

    build_state(sorted(entries), 0, 0)
    arcs = np.fromiter(
        ((source, *arc) for source, key in enumerate(states) for arc in key[1:]),
        (np.int32, 4),
    )
    sources, labels, arc_outputs, arc_targets = arcs.T
    # Each state has a 256-bit bitmap, in four blocks, marking which bytes have an arc. Arcs are stored in bit order.
    label_bits = np.zeros(4 * len(states), np.uint64)
    np.bitwise_or.at(label_bits, *_block_and_bit(sources, labels))
    columns = {
        "label_bits": pa.array(label_bits),
        "arcs_before": pa.array(
            lengths_to_bounds(np.bitwise_count(label_bits)), pa.int32()
        ),
        "arc_outputs": pa.array(arc_outputs),
        "arc_targets": pa.array(arc_targets),
        "final_outputs": pa.array([key[0] for key in states], pa.int32()),
        "outputs": pa.array(list(outputs), pa.list_(pa.int32())),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in columns.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._label_bits = batch["label_bits"].values.to_numpy()
        self._arcs_before = batch["arcs_before"].values.to_numpy()
        self._arc_outputs = batch["arc_outputs"].values.to_numpy()
        self._arc_targets = batch["arc_targets"].values.to_numpy()
        self._final_outputs = batch["final_outputs"].values.to_numpy()
        self._outputs = batch["outputs"].values

    @property
    def state_count(self) -> int:
        return len(self._final_outputs)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found and the token ids of those words. Traversal is vectorized across words."""
        data, bounds = flatten_bytes(words)
        lengths = np.diff(bounds)
        found = np.zeros(len(words), bool)
        active = np.arange(len(words))
        states = np.full(len(words), self.state_count - 1)
        step_outputs = []
        while len(active):
            depth = len(step_outputs)
            emitted = np.full(len(words), _NO_IDS, np.int32)
            at_end = lengths[active] == depth
            final_outputs = self._final_outputs[states[at_end]]
            emitted[active[at_end]], found[active[at_end]] = (
                final_outputs,
                final_outputs != _NOT_FINAL,
            )

            active = active[~at_end]
            blocks, bits = _block_and_bit(states[~at_end], data[bounds[active] + depth])
            bitmaps = self._label_bits[blocks]
            has_arc = bitmaps & bits != 0
            arcs = (self._arcs_before[blocks] + np.bitwise_count(bitmaps & (bits - 1)))[
                has_arc
            ]
            active = active[has_arc]
            states = self._arc_targets[arcs]
            emitted[active] = self._arc_outputs[arcs]
            step_outputs.append(emitted)

        paths = (
            np.array(step_outputs, np.int32)
            .reshape(len(step_outputs), len(words))
            .T[found]
        )
        outputs = self._outputs.take(paths[paths != _NO_IDS])
        output_bounds = lengths_to_bounds(np.count_nonzero(paths, axis=1))
        return found, pa.ListArray.from_arrays(
            outputs.offsets.take(output_bounds), outputs.values
        )


def _block_and_bit(
    states: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return 4 * states + (labels >> 6), np.uint64(1) << (labels & 63).astype(np.uint64)
