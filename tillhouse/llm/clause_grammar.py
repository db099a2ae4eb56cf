"""Clause-level abuse scoring using a composition of five weighted finite-state transducers.

A clause is a sequence of word classes. Each transducer rewrites it for the next and adds weights:
an arc weight applies to its input word, and a final weight to the whole clause. Each word that
the cascade outputs as ``ABUSE`` is one match, scored as the product of those weights.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import reduce

(
    OTHER,
    INSULT,
    INTENSIFIER,
    INTENT,
    VIOLENCE,
    TARGET,
    NEGATION,
    SPEAKER,
    REPORT,
    ABUSE,
) = range(10)

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """Deterministic weighted FST. ``arcs`` maps (state, symbol) to (next state, output, weight)."""

    start: Hashable
    arcs: dict[tuple[Hashable, int], Arc]
    finals: dict[Hashable, float]

    @classmethod
    def of(
        cls,
        start: Hashable,
        transition: Callable[[Hashable, int], Arc],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer by evaluating ``transition`` on all reachable states."""
        arcs, finals, stack = {}, {}, [start]
        while stack:
            if (state := stack.pop()) not in finals:
                finals[state] = final_weight(state)
                for symbol in range(ABUSE + 1):
                    arcs[state, symbol] = transition(state, symbol)
                    stack.append(arcs[state, symbol][0])
        return cls(start, arcs, finals)

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, feeding it this transducer's output and multiplying weights."""

        def transition(state: tuple, symbol: int) -> Arc:
            left_state, intermediate, left_weight = self.arcs[state[0], symbol]
            right_state, output, right_weight = other.arcs[state[1], intermediate]
            return (left_state, right_state), output, left_weight * right_weight

        def final_weight(state: tuple) -> float:
            return self.finals[state[0]] * other.finals[state[1]]

        return Transducer.of((self.start, other.start), transition, final_weight)

    def match(self, clause: Sequence[int]) -> list[float]:
        """Return the match weight of each word in the clause, with 0 for unmatched words."""
        state, weights = self.start, []
        for symbol in clause:
            state, output, weight = self.arcs[state, symbol]
            weights.append(weight if output == ABUSE else 0.0)
        return [weight * self.finals[state] for weight in weights]


def insults(intensified: float = 2.0) -> Transducer:
    """Tag insults as abuse, upweighting those that follow an intensifier such as "utter"."""

    def transition(after_intensifier: bool, symbol: int) -> Arc:
        if symbol == INSULT:
            return False, ABUSE, intensified if after_intensifier else 1.0
        return symbol == INTENSIFIER, symbol, 1.0

    return Transducer.of(False, transition)


def threats(reach: int = 4) -> Transducer:
    """Tag violence as abuse shortly after an intent word: "will kill", not "kill the process"."""

    def transition(remaining: int, symbol: int) -> Arc:
        output = ABUSE if symbol == VIOLENCE and remaining else symbol
        return reach if symbol == INTENT else max(remaining - 1, 0), output, 1.0

    return Transducer.of(0, transition)


def targets(aimed: float = 4.0, reach: int = 5) -> Transducer:
    """Upweight clauses that mention a person within ``reach`` words before or after the abuse."""

    def transition(state: Hashable, symbol: int) -> Arc:
        if state == "aimed" or state and {state[0], symbol} == {TARGET, ABUSE}:
            return "aimed", symbol, 1.0
        if symbol in (TARGET, ABUSE):
            return (symbol, reach), symbol, 1.0
        return (state[0], state[1] - 1) if state and state[1] > 1 else None, symbol, 1.0

    return Transducer.of(
        None, transition, lambda state: aimed if state == "aimed" else 1.0
    )


def negations(denied: float = 0.02, reach: int = 3) -> Transducer:
    """Downweight abuse shortly after a negation, unless it is a double negation."""

    def transition(remaining: int, symbol: int) -> Arc:
        if symbol == NEGATION:
            return 0 if remaining else reach, symbol, 1.0
        if symbol == ABUSE and remaining:
            return remaining, symbol, denied
        return max(remaining - 1, 0), symbol, 1.0

    return Transducer.of(0, transition)


def reported_speech(quoted: float = 0.04) -> Transducer:
    """Downweight abuse attributed to others: after or just before "she said", but not "I said"."""

    def transition(state: str, symbol: int) -> Arc:
        if symbol == REPORT and state != "speaker":
            return "verb", symbol, 1.0
        if state in ("verb", "quoting"):
            return "quoting", symbol, quoted if symbol == ABUSE else 1.0
        return "speaker" if symbol == SPEAKER else "own", symbol, 1.0

    return Transducer.of(
        "own", transition, lambda state: quoted if state == "verb" else 1.0
    )


def clause_grammar() -> Transducer:
    cascade = (insults(), threats(), targets(), negations(), reported_speech())
    return reduce(Transducer.then, cascade)
