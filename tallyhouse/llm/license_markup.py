"""Compile license templates in SPDX markup into word-level automata.

``<<beginOptional>> ... <<endOptional>>``
    An optional region, which must be matched in full or omitted. Optional regions may be nested.
``<<var;name="...";original="...";match="...">>``
    A replaceable region. ``match`` is either a list of alternatives, such as ``software|materials``, or any
    other regular expression, which is treated as a wildcard. A wildcard matches as many words as could fit in
    a character limit such as ``.{0,80}``, or up to 40 words otherwise.

All other text is mandatory and must match word for word. Only ASCII case, punctuation and whitespace are ignored,
since text is tokenized into runs of letters, digits and non-ASCII characters.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MAX_REPLACED_WORDS = 40
_ANY_WORD = b""
_START_STATE = 0

_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_TAG = re.compile(
    r'<<(beginOptional|endOptional|var)((?:;\s*\w+="(?:[^"\\]|\\.)*")*)\s*>>', re.DOTALL
)
_MATCH_RULE = re.compile(r';\s*match="((?:[^"\\]|\\.)*)"')
_PHRASES = re.compile(r"\(?((?:[\w ,'/|-]|\\\.)*)\)?")
_CHARACTER_LIMIT = re.compile(r"\.\{\d+,(\d+)\}")


def tokenize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class LicenseMatch(NamedTuple):
    """A text span that matches a template. ``n_exact`` counts the words matched literally, not by a wildcard."""

    label: str
    template: str
    first_word: int
    n_words: int
    n_exact: int


class LicenseTemplate:
    """A nondeterministic finite automaton (NFA) with one state per template word and no epsilon transitions."""

    def __init__(self, label: str, markup: str, name: str | None = None) -> None:
        self.label = label
        self.name = name or label
        self.mandatory: set[bytes] = set()
        self._moves: list[dict[bytes, list[int]]] = [defaultdict(list)]

        # ``end_states`` holds the accepting states for the markup parsed so far.
        end_states = {_START_STATE}
        optional_stack = []
        position = 0
        for tag in [*_TAG.finditer(markup), None]:
            literal_text = markup[position : tag.start() if tag else None]
            if "<<" in literal_text:
                raise ValueError(f"template {self.name} has a malformed tag")
            words = tokenize_words(literal_text.encode())
            end_states = self._append(end_states, words)
            self.mandatory.update(() if optional_stack else words)
            if tag is None:
                break
            position = tag.end()
            if tag[1] == "var":
                end_states = self._append_replaceable(
                    end_states, next(iter(_MATCH_RULE.findall(tag[2])), ".*")
                )
            elif tag[1] == "beginOptional":
                optional_stack.append(end_states)
            elif optional_stack:
                end_states = end_states | optional_stack.pop()
            else:
                raise ValueError(
                    f"template {self.name} closes an optional region that it did not open"
                )
        if optional_stack or not self.mandatory:
            raise ValueError(
                f"template {self.name} leaves an optional region open or has no mandatory word"
            )
        self._accepting = end_states

    def matches(self, words: Sequence[bytes]) -> Iterator[LicenseMatch]:
        """Yield the best match at each start position, skipping matches contained in an earlier one."""
        start_transitions = self._moves[_START_STATE]
        last_end = 0
        for start in [
            position for position, word in enumerate(words) if word in start_transitions
        ]:
            match = self._match_from(words, start)
            if match and start + match.n_words > last_end:
                last_end = start + match.n_words
                yield match

    def _match_from(self, words: Sequence[bytes], start: int) -> LicenseMatch | None:
        """Simulate the NFA and return the match with the most literal words, preferring the shortest on ties."""
        exact_by_state = {_START_STATE: 0}
        best_match = None
        for position in range(start, len(words)):
            next_states: dict[int, int] = {}
            for state, n_exact in exact_by_state.items():
                for word, increment in ((words[position], 1), (_ANY_WORD, 0)):
                    for target in self._moves[state].get(word, ()):
                        next_states[target] = max(
                            next_states.get(target, 0), n_exact + increment
                        )
            if not next_states:
                break
            exact_by_state = next_states
            n_exact = max(
                (next_states[state] for state in self._accepting & next_states.keys()),
                default=0,
            )
            if n_exact > (best_match.n_exact if best_match else 0):
                best_match = LicenseMatch(
                    self.label, self.name, start, position + 1 - start, n_exact
                )
        return best_match

    def _append(self, end_states: set[int], words: Sequence[bytes]) -> set[int]:
        for word in words:
            for state in end_states:
                self._moves[state][word].append(len(self._moves))
            end_states = {len(self._moves)}
            self._moves.append(defaultdict(list))
        return end_states

    def _append_replaceable(self, states: set[int], regex: str) -> set[int]:
        if phrases := _PHRASES.fullmatch(regex):
            return set().union(
                *(
                    self._append(states, tokenize_words(phrase.encode()))
                    for phrase in phrases[1].split("|")
                )
            )
        char_limit = _CHARACTER_LIMIT.fullmatch(regex)
        # Matching is unanchored, so leading wildcards are skipped and a match starts at the first literal word.
        exit_states, states = (
            set(states) if re.fullmatch(regex, "") else states & {_START_STATE}
        ), states - {_START_STATE}
        for _ in range(
            (int(char_limit[1]) + 1) // 2 if char_limit else _MAX_REPLACED_WORDS
        ):
            states = self._append(states, [_ANY_WORD])
            exit_states |= states
        return exit_states
