"""Secret scan: all rules in one pass over the bytes.

The shortest telling form of every rule is compiled into one minimal
deterministic automaton.  A line in which it finds a rule is then matched by
that rule's full pattern, which gives the exact span.  No rule spans lines.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from idweave.llm.automaton import compile_patterns
from idweave.llm.texts import GroupWork, add_text_columns


@dataclass(frozen=True)
class Rule:
    """``telling`` is what the automaton looks for; of a match of ``full``, its last group must have ``least`` characters."""
    kind: str
    telling: str
    full: str
    least: int


def any_case(words: str) -> str:
    """A pattern's letters, each as a class of both cases."""
    return re.sub("[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", words)


_NAMES = any_case("(password|passwd|secret|token|api_?key)")
_SET = r"""["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    Rule("assign", _NAMES + _SET + "[A-Za-z0-9+/_.=-]{8}", _NAMES + _SET + "([A-Za-z0-9+/_.=-]+)", 8),
    Rule("access", "AKIA[A-Z0-9]{12}", "(AKIA[A-Z0-9]+)", 16),
    Rule("hex", "[0-9a-f]{32}", "([0-9a-f]+)", 32),
)
MORE_RULES = (
    Rule("github", "gh[opsu]_[A-Za-z0-9]{4}", "(gh[opsu]_[A-Za-z0-9]+)", 40),
    Rule("slack", "xox[abp]-[A-Za-z0-9-]{4}", "(xox[abp]-[A-Za-z0-9-]+)", 20),
    Rule("google", "AIza[A-Za-z0-9_-]{4}", "(AIza[A-Za-z0-9_-]+)", 39),
    Rule("private_key", "-----BEGIN\\x20[A-Z\\x20]*PRIVATE\\x20KEY-----", "(-----BEGIN\\x20[A-Z\\x20]*PRIVATE\\x20KEY-----)", 1),
)


class Scanner:
    """The compiled rules; made once by the caller and sent to the tasks as arrays."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.moves, self.found = compile_patterns([rule.telling for rule in rules])
        self.rules = [(rule.kind, re.compile(rule.full), rule.least) for rule in rules]

    @cached_property
    def start(self) -> list:
        """The start state.  A state lists the states after each byte, then the mask of rules found in it."""
        states: list[list] = [[] for _ in self.moves]
        for state, targets, mask in zip(states, self.moves.tolist(), self.found.tolist(), strict=True):
            state += [states[t] for t in targets]
            state.append(mask)
        return states[0]

    def hits(self, text: bytes) -> dict[int, int]:
        """Rules found, as a bit mask, by the offset of the line they are in."""
        state, lines = self.start, {}
        for at, byte in enumerate(text):
            state = state[byte]
            if state[256]:
                line = text.rfind(b"\n", 0, at) + 1
                lines[line] = lines.get(line, 0) | state[256]
        return lines

    def spans(self, text: bytes | None) -> list[tuple[int, int, int]]:
        """Start, rule number and end of every secret, in code points, by start and then rule."""
        spans, points, done = [], 0, 0
        for line, mask in self.hits(text or b"").items():
            points += len(text[done:line].decode())
            done, end = line, text.find(b"\n", line)
            shown = text[line:end if end >= 0 else len(text)].decode()
            for k, (_, full, least) in enumerate(self.rules):
                if mask >> k & 1:
                    spans += [(points + m.start(), k, points + m.end()) for m in full.finditer(shown)
                              if len(m[m.lastindex]) >= least]
        return sorted(spans)


def secret_work(scanner: Scanner, base: int) -> GroupWork:
    def one(text: bytes | None) -> tuple:
        spans = scanner.spans(text)
        shown = [f"{scanner.rules[k][0]}:{start}:{end}" for start, k, end in spans]
        first = ",".join(s for s, (_, k, _) in zip(shown, spans, strict=True) if k < base)
        counts = [sum(k == own for _, k, _ in spans) for own in range(base)]
        return (*counts, hashlib.sha256(first.encode()).hexdigest(), ",".join(shown))

    return lambda texts: list(zip(*map(one, texts), strict=True))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus counts of assigned secrets, access keys and long hex strings, a digest of these, and all spans.

    Spans are written ``kind:start:end`` in code points, end exclusive.  A null
    text counts as empty: no spans, and the digest of an empty string.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(BASE_RULES + MORE_RULES))
    return add_text_columns(docs, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
                            lambda: secret_work(shared.value, len(BASE_RULES)), text)
