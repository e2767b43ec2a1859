"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers.

The input is one token class per word or punctuation mark. Each transducer adds flags to the tokens,
and composition feeds one transducer's output to the next and multiplies their weights. The final
arc of a clause therefore carries its total weight and its flags: insult or threat, and whether it
is targeted, negated or reported speech.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass
from enum import IntEnum, IntFlag, auto
from functools import reduce
from itertools import accumulate

import numpy as np


class Token(IntEnum):
    OTHER = 0
    INSULT = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    SAYING = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()


class ClauseFlag(IntFlag):
    INSULT = auto()
    THREAT = auto()
    IDLE = auto()
    TARGETED = auto()
    NEGATED = auto()
    REPORTED = auto()


NO_FLAGS = ClauseFlag(0)
ABUSE_FLAGS = ClauseFlag.INSULT | ClauseFlag.THREAT
NUM_FLAG_COMBINATIONS = 1 << len(ClauseFlag)
# Default clause weight multiplier for each flag, used until weights are fitted from labels.
# IDLE indicates violent language with no stated intent.
PRIOR_WEIGHTS = {
    ClauseFlag.INSULT: 1.0,
    ClauseFlag.THREAT: 1.5,
    ClauseFlag.IDLE: 0.3,
    ClauseFlag.TARGETED: 2.0,
    ClauseFlag.NEGATED: 0.1,
    ClauseFlag.REPORTED: 0.15,
}
_NEGATION_WINDOW = 3
_VICTIM_WINDOW = 2

Step = Callable[[Hashable, Token, ClauseFlag], tuple[Hashable, ClauseFlag]]


def _insult_step(seen: bool, token: Token, _: ClauseFlag) -> tuple[bool, ClauseFlag]:
    if token >= Token.PAUSE:
        return False, ClauseFlag.INSULT if seen else NO_FLAGS
    return (True, ClauseFlag.INSULT) if token == Token.INSULT else (seen, NO_FLAGS)


def _threat_step(state: tuple, token: Token, _: ClauseFlag) -> tuple[tuple, ClauseFlag]:
    """Flag a violent verb closely followed by a target, with or without a preceding intent."""
    has_intent, window, clause_flags = state
    if token >= Token.PAUSE:
        return (False, 0, NO_FLAGS), clause_flags
    if token == Token.VIOLENCE:
        return (has_intent, _VICTIM_WINDOW, clause_flags), ClauseFlag.THREAT
    if token == Token.TARGET and window:
        clause_flags = (
            ClauseFlag.THREAT if has_intent else ClauseFlag.THREAT | ClauseFlag.IDLE
        )
    return (
        has_intent or token == Token.INTENT,
        max(window - 1, 0),
        clause_flags,
    ), NO_FLAGS


def _target_step(
    seen: bool, token: Token, flags: ClauseFlag
) -> tuple[bool, ClauseFlag]:
    if token >= Token.PAUSE:
        return False, ClauseFlag.TARGETED if seen and flags & ABUSE_FLAGS else NO_FLAGS
    return seen or token == Token.TARGET, NO_FLAGS


def _negation_step(
    state: tuple, token: Token, flags: ClauseFlag
) -> tuple[tuple, ClauseFlag]:
    """Flag a clause as negated if each of its abusive words closely follows a negation."""
    window, asserted = state
    if token >= Token.PAUSE:
        return (0, False), (
            ClauseFlag.NEGATED if flags & ABUSE_FLAGS and not asserted else NO_FLAGS
        )
    asserted = asserted or bool(flags & ABUSE_FLAGS and not window)
    return (
        _NEGATION_WINDOW if token == Token.NEGATION else max(window - 1, 0),
        asserted,
    ), NO_FLAGS


def _reported_speech_step(
    state: tuple, token: Token, flags: ClauseFlag
) -> tuple[tuple, ClauseFlag]:
    """Flag a clause as reported if each abusive word is quoted or follows a reporting verb."""
    quoted, attributed, has_direct_abuse = state
    if token >= Token.PAUSE:
        in_sentence = token == Token.PAUSE
        flag = (
            ClauseFlag.REPORTED
            if flags & ABUSE_FLAGS and not has_direct_abuse
            else NO_FLAGS
        )
        return (quoted and in_sentence, attributed and in_sentence, False), flag
    has_direct_abuse = has_direct_abuse or bool(
        flags & ABUSE_FLAGS and not (quoted or attributed)
    )
    return (
        quoted != (token == Token.QUOTE),
        attributed or token == Token.SAYING,
        has_direct_abuse,
    ), NO_FLAGS


@dataclass(frozen=True)
class Transducer:
    """A weighted FST. ``arc(state, token, flags)`` returns (next state, output flags, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Token, ClauseFlag], tuple[Hashable, ClauseFlag, float]]

    @classmethod
    def marking(
        cls, start: Hashable, step: Step, weights: Mapping[ClauseFlag, float]
    ) -> Transducer:
        """Build a transducer that adds the flags from ``step`` and weights them at clause end."""

        def arc(
            state: Hashable, token: Token, flags: ClauseFlag
        ) -> tuple[Hashable, ClauseFlag, float]:
            state, new_flags = step(state, token, flags)
            return (
                state,
                flags | new_flags,
                (
                    combine_flag_weights(new_flags, weights)
                    if token >= Token.PAUSE
                    else 1.0
                ),
            )

        return cls(start, arc)

    def compose(self, other: Transducer) -> Transducer:
        def arc(
            states: tuple, token: Token, flags: ClauseFlag
        ) -> tuple[tuple, ClauseFlag, float]:
            first_state, flags, first_weight = self.arc(states[0], token, flags)
            second_state, flags, second_weight = other.arc(states[1], token, flags)
            return (first_state, second_state), flags, first_weight * second_weight

        return Transducer((self.start, other.start), arc)


def combine_flag_weights(flags: int, weights: Mapping[ClauseFlag, float]) -> float:
    return math.prod(
        weight for flag, weight in weights.items() if int(flags) & flag.value
    )


class Grammar:
    """The composed transducer, compiled into transition tables over its reachable states."""

    def __init__(self, weights: Mapping[ClauseFlag, float] = PRIOR_WEIGHTS):
        stages = (
            (False, _insult_step),
            ((False, 0, NO_FLAGS), _threat_step),
            (False, _target_step),
            ((0, False), _negation_step),
            ((False, False, False), _reported_speech_step),
        )
        composed = reduce(
            Transducer.compose,
            (Transducer.marking(*stage, weights) for stage in stages),
        )
        states = [composed.start]
        state_ids = {composed.start: 0}
        arcs = []
        for state in states:
            for token in Token:
                next_state, flags, weight = composed.arc(state, token, NO_FLAGS)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs.append(
                    (
                        state_ids[next_state],
                        flags.value,
                        weight if flags & ABUSE_FLAGS else 0.0,
                    )
                )
        tables = (
            np.reshape(values, (len(states), len(Token))) for values in zip(*arcs)
        )
        next_state, self._marks, self._weights = tables
        self._following = next_state.tolist()

    def clauses(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flags and weight of each clause in ``tokens``, or 0 if it has no match."""
        transitions = self._following
        states = accumulate(
            tokens.tolist(), lambda state, token: transitions[state][token], initial=0
        )
        clause_ends = np.flatnonzero(tokens >= Token.PAUSE)
        arcs = np.fromiter(states, np.int64)[clause_ends], tokens[clause_ends]
        return self._marks[arcs], self._weights[arcs]
