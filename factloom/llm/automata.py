"""Grammar inference: learn a probabilistic automaton from example strings by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994). The examples are loaded into a prefix tree with counts. Two states are
merged if a Hoeffding test cannot distinguish their suffix distributions, so a fixed prefix remains a chain of states
and a random body collapses into a loop.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

END = ""
_ALPHABET_SIZE = 128


class State(NamedTuple):
    """An automaton state: bit cost per observed symbol (including `END`), transitions, and cost of unseen symbols."""

    bits: dict[str, float]
    targets: dict[str, int]
    unseen_bits: float


@dataclass(eq=False)
class _Node:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_Node"] = field(default_factory=dict)
    total: int = 0

    def bits(self, symbol: str | None) -> float:
        return math.log2((self.total + 1) / (self.counts[symbol] + 1 / _ALPHABET_SIZE))


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> list[State]:
    """Learn an automaton and return its states, initial state first. A lower `significance` merges more aggressively.

    Uses red-blue state merging. Each step takes the most frequent blue state (a non-red child of a red state) and
    merges it into the compatible red state that best predicts its symbols, or promotes it to red if there is none.
    """
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    red_states = {_build_prefix_tree(examples): 0}
    while edges := [
        (node, *edge)
        for node in red_states
        for edge in node.children.items()
        if edge[1] not in red_states
    ]:
        parent, symbol, node = max(edges, key=lambda edge: edge[2].total)
        if candidates := [
            target
            for target in red_states
            if _are_compatible(target, node, bound_factor)
        ]:
            target = min(
                candidates,
                key=lambda target: sum(
                    n * target.bits(sym) for sym, n in node.counts.items()
                ),
            )
            parent.children[symbol] = target
            _merge_states(target, node)
        else:
            red_states[node] = len(red_states)
    return [
        State(
            {symbol: node.bits(symbol) for symbol in node.counts},
            {symbol: red_states[child] for symbol, child in node.children.items()},
            node.bits(None),
        )
        for node in red_states
    ]


def compute_code_length(
    states: list[State], text: str, limit: float = math.inf
) -> float:
    """Return the negative log-likelihood of `text` in bits, or infinity as soon as it exceeds `limit`.

    A symbol not observed in the current state costs `unseen_bits` and does not trigger a transition.
    """
    state_index, total_bits = 0, 0.0
    for symbol in text:
        bits, targets, unseen_bits = states[state_index]
        total_bits += bits.get(symbol, unseen_bits)
        state_index = targets.get(symbol, state_index)
        if total_bits > limit:
            return math.inf
    total_bits += states[state_index].bits.get(END, states[state_index].unseen_bits)
    return total_bits if total_bits <= limit else math.inf


def _build_prefix_tree(examples: Iterable[str]) -> _Node:
    root = _Node()
    for example in examples:
        node = root
        for symbol in (*example, END):
            node.counts[symbol] += 1
            node.total += 1
            if symbol != END:
                node = node.children.setdefault(symbol, _Node())
    return root


def _are_compatible(target: _Node, source: _Node, bound_factor: float) -> bool:
    stack = [(target, source)]
    while stack:
        dst, src = stack.pop()
        bound = bound_factor * (dst.total**-0.5 + src.total**-0.5)
        if bound >= 1:
            continue
        for symbol in dst.counts.keys() | src.counts.keys():
            if (
                abs(dst.counts[symbol] / dst.total - src.counts[symbol] / src.total)
                > bound
            ):
                return False
        stack += [
            (dst.children[symbol], child)
            for symbol, child in src.children.items()
            if symbol in dst.children
        ]
    return True


def _merge_states(target: _Node, source: _Node) -> None:
    """Merge the `source` subtree into `target`, recursively merging children that share a symbol."""
    stack = [(target, source)]
    while stack:
        dst, src = stack.pop()
        dst.counts.update(src.counts)
        dst.total += src.total
        for symbol, child in src.children.items():
            if dst.children.setdefault(symbol, child) is not child:
                stack.append((dst.children[symbol], child))
