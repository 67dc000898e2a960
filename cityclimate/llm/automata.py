"""Find words at edit distance one by composing a minimal acceptor, a one-edit transducer and the same acceptor.

Each composed state combines an input acceptor state, a transducer state and an output acceptor state.
Composition is lazy, so only reachable states are created. Paths are expanded in batches, stored as the
columns of a matrix whose rows are the ``READER`` and ``WRITER`` states and the two partial word indices.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np

from cityclimate.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

READER, WRITER, WORD_READ, WORD_WRITTEN = range(4)

_LETTER_BITS = 21

# Approximate limit on the number of outgoing arcs expanded per batch of paths.
_ARCS_PER_STEP = 1 << 18


def _build_minimal_acceptor(words: Sequence[str]) -> list[tuple]:
    """Return the minimal acceptor's states as ``(is_final, (letter, target), ...)``, with the start state last.

    The words are sorted, so any state off the current word's path is complete and can be merged with an
    equivalent state immediately (Daciuk, Mihov, Watson and Watson, 2000).
    """
    state_ids, path, prev_word = {}, [[False]], ""

    def minimize_suffix(depth: int) -> None:
        for letter in reversed(prev_word[depth:]):
            target = state_ids.setdefault(tuple(path.pop()), len(state_ids))
            path[-1].append((ord(letter), target))

    for word in words:
        minimize_suffix(prefix_len := len(commonprefix([prev_word, word])))
        path.extend([False] for _ in word[prefix_len:])
        path[-1][0], prev_word = True, word
    minimize_suffix(0)
    return [*state_ids, tuple(path[0])]


@dataclass(frozen=True)
class Acceptor:
    """A finite-state acceptor in which state ``s`` has the arcs from ``first_arcs[s]`` to ``first_arcs[s + 1]``.

    The last state is the start state. ``labels`` packs each arc's source state and letter, in ascending order.
    Summing ``skipped`` along a word's path gives its index in the word list, even though suffixes are shared.
    """

    is_final: np.ndarray
    first_arcs: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> "Acceptor":
        """Build the minimal acceptor from distinct words sorted by code point."""
        states = _build_minimal_acceptor(words)
        word_counts = []
        arc_table = []
        for state, (word_count, *arcs) in enumerate(states):
            for letter, target in arcs:
                arc_table.append((state << _LETTER_BITS | letter, target, word_count))
                word_count += word_counts[target]
            word_counts.append(word_count)
        is_final = np.array([state[0] for state in states])
        degrees = np.array([len(state) - 1 for state in states])
        return cls(
            is_final,
            lengths_to_offsets(degrees),
            *np.array(arc_table, np.int64).reshape(-1, 3).T.copy(),
        )

    def degrees(self, states: np.ndarray) -> np.ndarray:
        """Return the out-degree of each state."""
        return self.first_arcs[states + 1] - self.first_arcs[states]

    def take(self, paths: np.ndarray, side: int, arcs: np.ndarray) -> np.ndarray:
        """Advance one side of each path along its arc, in place."""
        paths[side] = self.targets[arcs]
        paths[WORD_READ + side] += self.skipped[arcs]
        return paths

    def branch(self, paths: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Expand each path along every outgoing arc on ``side``; return the new paths and their arc letters."""
        degrees = self.degrees(paths[side])
        arcs = concat_ranges(self.first_arcs[paths[side]], degrees)
        return self.take(
            paths[:, parent_indices(lengths_to_offsets(degrees))], side, arcs
        ), self.labels[arcs] % (1 << _LETTER_BITS)


def _copy_letter(acceptor: Acceptor, paths: np.ndarray) -> np.ndarray:
    """Consume a letter and emit it unchanged."""
    paths, letters = acceptor.branch(paths, READER)
    output_labels = paths[WRITER] << _LETTER_BITS | letters
    arcs = np.searchsorted(acceptor.labels, output_labels)
    has_arc = acceptor.labels.take(arcs, mode="clip") == output_labels
    return acceptor.take(paths[:, has_arc], WRITER, arcs[has_arc])


def _delete_letter(acceptor: Acceptor, paths: np.ndarray) -> np.ndarray:
    """Consume a letter without emitting output."""
    return acceptor.branch(paths, READER)[0]


def _insert_greater_letter(acceptor: Acceptor, paths: np.ndarray) -> np.ndarray:
    """Emit a letter greater than the last one consumed, without consuming input."""
    paths, _ = acceptor.branch(paths, WRITER)
    return paths[:, paths[WORD_WRITTEN] > paths[WORD_READ]]


# Outgoing arcs for each transducer state; ``edited`` is final. Only deletion and substitution with a
# greater letter are included. The other edits are their inverses and would produce duplicate pairs.
ONE_EDIT_TRANSDUCER = {
    "anywhere": (
        (_copy_letter, "anywhere"),
        (_delete_letter, "edited"),
        (_delete_letter, "replacing"),
    ),
    "at once": ((_delete_letter, "edited"), (_delete_letter, "replacing")),
    "replacing": ((_insert_greater_letter, "edited"),),
    "edited": ((_copy_letter, "edited"),),
}


def find_accepted_pairs(
    acceptor: Acceptor, initial_state: str = "anywhere"
) -> Iterator[np.ndarray]:
    """Yield the word index pairs accepted by the composition, starting the transducer in ``initial_state``.

    Each yielded matrix has one pair per column. A pair is repeated for each deletion position that produces it.
    """
    start = len(acceptor.is_final) - 1
    stack = [(initial_state, np.array([[start], [start], [0], [0]]))]
    while stack:
        state, paths = stack.pop()
        if (
            paths.shape[1] > 1
            and acceptor.degrees(paths[:WORD_READ]).sum() > _ARCS_PER_STEP
        ):
            stack += [(state, half) for half in np.array_split(paths, 2, axis=1)]
            continue
        if (
            state == "edited"
            and (accepted := acceptor.is_final[paths[:WORD_READ]].all(axis=0)).any()
        ):
            yield paths[WORD_READ:, accepted]
        successors = (
            (target, transition(acceptor, paths))
            for transition, target in ONE_EDIT_TRANSDUCER[state]
        )
        stack += [(target, paths) for target, paths in successors if paths.size]
