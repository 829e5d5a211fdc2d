"""Word-level finite automata compiled from templates with optional and replaceable regions."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_WORD = re.compile(b"[^%s]+" % re.escape(SEPARATORS))
_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_REPLACEABLE = re.compile(r'var;.*?match="(?:words\{(\d+),(\d+)\}|([^"]*))"', re.DOTALL)
_ANY_WORD = None


def extract_words(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().lower())


class TemplateAutomaton:
    """An NFA that accepts word sequences containing a template's mandatory words, exactly and in order.

    There is one state per template word, and state 0 is the start state. ``anchor`` is the longest run of
    mandatory words, which every match contains. No match is longer than ``max_words`` words.
    """

    def __init__(self, template: str):
        self._edges = [defaultdict(list)]
        end_states = {0}
        optional_stack = []
        mandatory_runs = []
        for index, part in enumerate(_TAG.split(template)):
            if index % 2 == 0:
                end_states = self._chain(end_states, extract_words(part))
                mandatory_runs.append([] if optional_stack else extract_words(part))
            elif part == "beginOptional":
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif region := _REPLACEABLE.fullmatch(part):
                end_states = self._replaceable(end_states, *region.groups())
            else:
                raise ValueError(f"Unexpected <<{part}>> in a template")
        self.anchor = max(mandatory_runs, key=len)
        if optional_stack or not self.anchor:
            raise ValueError(
                "A template must close its optional regions and have a mandatory word"
            )
        self.max_words = len(self._edges) - 1
        self._accepting = end_states

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the ``start:end`` ranges of the longest matches, found in a single pass over ``words``."""
        start_by_state, end_by_start = {}, {}
        for position, word in enumerate(words):
            start_by_state[0], next_states = position, {}
            for state, start in start_by_state.items():
                transitions = self._edges[state]
                for target in (
                    *transitions.get(word, ()),
                    *transitions.get(_ANY_WORD, ()),
                ):
                    next_states[target] = min(start, next_states.get(target, start))
            start_by_state = next_states
            if accepting_states := self._accepting.intersection(next_states):
                end_by_start[min(next_states[state] for state in accepting_states)] = (
                    position + 1
                )
        yield from end_by_start.items()

    def _replaceable(
        self,
        end_states: set[int],
        min_words: str | None,
        max_words: str | None,
        alternatives: str | None,
    ) -> set[int]:
        if alternatives is not None:
            return set().union(
                *(
                    self._chain(end_states, extract_words(phrase))
                    for phrase in alternatives.split("|")
                )
            )
        end_states = last_states = self._chain(end_states, [_ANY_WORD] * int(min_words))
        for _ in range(int(min_words), int(max_words)):
            last_states = self._chain(last_states, [_ANY_WORD])
            end_states = end_states | last_states
        return end_states

    def _chain(self, end_states: set[int], words: Sequence[bytes | None]) -> set[int]:
        """Add states that consume ``words`` starting from any of ``end_states``, and return the new end states."""
        for word in words:
            for state in end_states:
                self._edges[state][word].append(len(self._edges))
            end_states = {len(self._edges)}
            self._edges.append(defaultdict(list))
        return end_states
