"""Detection of license texts and notices using templates compiled to word-level automata.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores
case, punctuation, line breaks and comment markers. Templates use the following syntax::

    [ ... ]          optional group
    { ... | ... }    alternatives
    <holder:1-12>    placeholder matching any 1 to 12 words

The first two may be nested. All other words are required and must match exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorlake.llm.arrays import lengths_to_offsets, parent_indices, count_by_key
from sensorlake.llm.frames import with_text_results
from sensorlake.llm.words import NOT_ALPHANUMERIC, word_hashes
from sensorlake.operators.blocks import to_list_array

_MARKUP = re.compile(r"(<[^<>]*>|[\[\]{|}])")
_PLACEHOLDER = re.compile(r"<[\w ]+:(\d+)-(\d+)>")
_MATCH_SCHEMA = (
    "n_words bigint, n_matched bigint,"
    " matches array<struct<label string, first_word bigint, n_words bigint>>"
)
# A candidate match is one integer: start position in the high bits, current position in the low.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class Template(NamedTuple):
    label: str
    wording: str


def scan_licenses(
    docs: DataFrame, templates: Iterable[Template], *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words, n_matched, matches`` to ``docs``, replacing any columns with those names.

    ``matches`` lists every template match in the text as ``label, first_word, n_words``, sorted by
    zero-based start position and then by template order. A match contained in a longer match of the
    same template is dropped. ``n_matched`` counts the words covered by at least one match. A null
    text is treated as empty and has no matches.
    """
    templates = list(templates)
    automata = [Automaton(template.wording) for template in templates]
    labels = pa.array([template.label for template in templates], pa.string())
    start_words = pa.array(
        [word for automaton in automata for word in automaton.openers], pa.uint64()
    )

    def scan_batch(texts: pa.Array) -> dict:
        words, n_words = word_hashes(texts, NOT_ALPHANUMERIC)
        offsets = lengths_to_offsets(n_words)
        candidate_starts = np.flatnonzero(
            pc.is_in(words, start_words).to_numpy(zero_copy_only=False)
        )
        spans_by_template = [
            automaton.matches(words, candidate_starts, offsets)
            for automaton in automata
        ]
        template_idx = parent_indices(
            np.array([len(spans) for spans in spans_by_template], int)
        )
        starts, ends = np.concatenate(
            [np.empty((0, 2), np.int64), *spans_by_template]
        ).T
        order = np.argsort(starts, kind="stable")
        template_idx = template_idx[order]
        starts = starts[order]
        ends = ends[order]

        text_idx = np.searchsorted(offsets, starts, "right") - 1
        newly_covered = (ends - np.maximum(starts, _max_preceding_end(ends))).clip(0)
        span_columns = {
            "first_word": starts - offsets[text_idx],
            "n_words": ends - starts,
        }
        matches = pa.record_batch({"label": labels.take(template_idx)} | span_columns)
        return {
            "n_words": n_words,
            "n_matched": np.bincount(text_idx, newly_covered, len(texts)).astype(
                np.int64
            ),
            "matches": to_list_array(
                matches.to_struct_array(), np.bincount(text_idx, minlength=len(texts))
            ),
        }

    return with_text_results(docs, col(text_column), scan_batch, _MATCH_SCHEMA)


class _Transition(NamedTuple):
    """A transition to ``target`` that consumes ``word``, or any n words for n in ``skips``."""

    target: int
    word: int | None = None
    skips: range = range(1)


class Automaton:
    """An acyclic nondeterministic finite automaton (NFA) with states numbered in topological order.

    Matching processes one state at a time, vectorized over all start positions in a block.
    """

    def __init__(self, pattern: str) -> None:
        self.moves: list[list[_Transition]] = [[]]
        self.accepting, terminator = self._add_sequence(iter(_MARKUP.split(pattern)), 0)
        if terminator:
            raise ValueError(f"A template has a stray {terminator}: {pattern}")
        self.openers = self._first_words(0)

    def matches(
        self, words: np.ndarray, candidate_starts: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return (start, end) spans of the longest matches within texts delimited by ``offsets``."""
        candidate_starts = candidate_starts[
            np.isin(words[candidate_starts], np.array(self.openers, np.uint64))
        ]
        pending_by_state = defaultdict(
            list, {0: [candidate_starts << _POSITION_BITS | candidate_starts]}
        )
        while pending_by_state and (state := min(pending_by_state)) != self.accepting:
            candidates = count_by_key(np.concatenate(pending_by_state.pop(state)))[0]
            for transition in self.moves[state]:
                if transition.word is None:
                    advanced = (candidates[:, None] + transition.skips).ravel()
                else:
                    advanced = (
                        candidates[
                            words.take(candidates & _POSITION_MASK, mode="clip")
                            == transition.word
                        ]
                        + 1
                    )
                if len(advanced):
                    pending_by_state[transition.target].append(advanced)

        accepted = np.concatenate(
            [candidate_starts[:0], *pending_by_state[self.accepting]]
        )
        # Invert the low bits so that the longest match from each start position sorts first.
        accepted = np.sort(accepted ^ _POSITION_MASK) ^ _POSITION_MASK
        starts = accepted >> _POSITION_BITS
        ends = accepted & _POSITION_MASK
        is_within_text = ends <= offsets[np.searchsorted(offsets, starts, "right")]
        starts = starts[is_within_text]
        ends = ends[is_within_text]
        return np.column_stack([starts, ends])[ends > _max_preceding_end(ends)]

    def _add_state(self, *sources: int, **condition: int | range) -> int:
        for source in sources:
            self.moves[source].append(_Transition(len(self.moves), **condition))
        self.moves.append([])
        return len(self.moves) - 1

    def _add_sequence(self, tokens: Iterator[str], state: int) -> tuple[int, str]:
        """Compile tokens from ``state`` up to a terminator; return the end state and terminator."""
        for token in tokens:
            if token in ("]", "|", "}"):
                return state, token
            if token in ("[", "{"):
                state = self._add_region(tokens, state, token)
            elif bounds := _PLACEHOLDER.fullmatch(token):
                state = self._add_state(
                    state, skips=range(int(bounds[1]), int(bounds[2]) + 1)
                )
            elif "<" in token or ">" in token:
                raise ValueError(
                    f"A replaceable region must look like <name:1-5>, unlike {token}"
                )
            else:
                for word in word_hashes(pa.array([token]), NOT_ALPHANUMERIC)[
                    0
                ].tolist():
                    state = self._add_state(state, word=word)
        return state, ""

    def _add_region(self, tokens: Iterator[str], state: int, open_bracket: str) -> int:
        end_states = [state] if open_bracket == "[" else []
        terminator = "|"
        while terminator == "|":
            end_state, terminator = self._add_sequence(tokens, state)
            end_states.append(end_state)
        if open_bracket + terminator not in ("[]", "{}"):
            raise ValueError(f"A template has a {open_bracket} that isn't closed.")
        return self._add_state(*end_states)

    def _first_words(self, state: int) -> list[int]:
        if state == self.accepting or any(
            transition.skips != range(1) for transition in self.moves[state]
        ):
            raise ValueError(
                "A template must begin with wording, and some must be mandatory."
            )
        return [
            word
            for transition in self.moves[state]
            for word in (
                self._first_words(transition.target)
                if transition.word is None
                else [transition.word]
            )
        ]


def _max_preceding_end(ends: np.ndarray) -> np.ndarray:
    """Return, for each match, the maximum end position of all preceding matches."""
    return np.maximum.accumulate(np.append(0, ends))[:-1]
