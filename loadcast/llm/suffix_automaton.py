"""A word-level suffix automaton that tracks the smallest document id containing each word sequence."""

from collections.abc import Iterable

# Parallel lists indexed by state: transitions, suffix link, longest sequence length and smallest document id. Plain
# lists let executors deserialise a broadcast automaton without this package installed.
Automaton = tuple[list[dict[bytes, int]], list[int], list[int], list[int]]

# Words never contain a space, so matches cannot cross passage boundaries.
_SEPARATOR = b" "


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> Automaton:
    """Build the automaton of all word sequences in the given ``(doc_id, passage)`` pairs."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    min_doc_ids = [0]
    last = 0
    for doc_id, passage in sorted(passages):
        for word in (*passage.split(), _SEPARATOR):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            min_doc_ids.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            min_doc_ids.append(min_doc_ids[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
    return transitions, suffix_links, lengths, min_doc_ids


def matching_statistics(
    automaton: Automaton, words: Iterable[bytes], doc_id: int
) -> list[int]:
    """Return the length of the longest match ending at each word, among documents with an id below ``doc_id``."""
    transitions, suffix_links, lengths, min_doc_ids = automaton
    state, match_length, match_lengths = 0, 0, []
    for word in words:
        while (target := transitions[state].get(word)) is None or min_doc_ids[
            target
        ] >= doc_id:
            if not state:
                break
            state = suffix_links[state]
            match_length = lengths[state]
        else:
            state, match_length = target, match_length + 1
        match_lengths.append(match_length)
    return match_lengths
