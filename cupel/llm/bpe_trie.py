"""Batch byte-pair encoding of words in a single trie traversal.

Removing the last token of an encoding leaves the encoding of the remaining bytes, so it is enough to store the last
token of each prefix. Of all tokens that are a suffix of a prefix, exactly one is compatible with the last token of
the preceding bytes (Berglund and van der Merwe 2023, "Formalizing BPE tokenization"). A depth-first traversal keeps
these states on a stack, so each prefix is computed once for all the words that share it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from cupel.errors import ConfigError

# Internal end-of-word marker in token strings. A space is safe because byte-level vocabularies never use it as a symbol.
_END_OF_WORD = " "


class BpeMerges:
    """A BPE ``vocabulary`` and its ``merges``, where the last symbol of a word carries ``end_of_word_suffix``."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        self._end = _END_OF_WORD if end_of_word_suffix else ""
        self._ids = {
            (
                token.removesuffix(end_of_word_suffix) + _END_OF_WORD
                if end_of_word_suffix and token.endswith(end_of_word_suffix)
                else token
            ): token_id
            for token, token_id in vocabulary.items()
        }
        vocab_size = max(vocabulary.values()) + 1
        self._lengths = [0] * vocab_size
        for token, token_id in self._ids.items():
            self._lengths[token_id] = len(token.removesuffix(_END_OF_WORD))
        self._endings = {
            token[start:] for token in self._ids for start in range(len(token))
        }

        self._ranks = [-1] * vocab_size
        self._parts: list[tuple[int, int]] = [(-1, -1)] * vocab_size
        self._pair_ranks: dict[tuple[int, int], int] = {}
        merged_ids = {vocabulary[left + right] for left, right in merges}
        reachable_ids = set(vocabulary.values()) - merged_ids
        for rank, (left, right) in enumerate(merges):
            token, pair = vocabulary[left + right], (
                vocabulary[left],
                vocabulary[right],
            )
            # A merge is unreachable if earlier merges always segment its bytes differently.
            if (
                token not in reachable_ids
                and reachable_ids.issuperset(pair)
                and self._may_follow(*pair)
            ):
                reachable_ids.add(token)
                self._ranks[token], self._parts[token], self._pair_ranks[pair] = (
                    rank,
                    pair,
                    rank,
                )
        self._ids = {
            token: token_id
            for token, token_id in self._ids.items()
            if self._ranks[token_id] >= 0 or self._lengths[token_id] == 1
        }

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids of each word. Words must be non-empty and use the vocabulary's alphabet."""
        encodings, last_tokens = {}, [-1]
        for branch_depth, word in _iter_trie_branches(words):
            del last_tokens[branch_depth + 1 :]
            for depth in range(branch_depth + 1, len(word)):
                last_tokens.append(self._last_token(word, depth, last_tokens))
            final_token = self._last_token(word + self._end, len(word) + 1, last_tokens)
            encodings[word] = self._unwound(last_tokens, final_token)
        return encodings

    def _last_token(self, word: str, end: int, last_tokens: list[int]) -> int:
        """Return the last token of ``word[:end]``, given the last token of each shorter prefix."""
        ids, suffixes = self._ids, self._endings
        start = last = len(last_tokens) - 1
        while start and word[start - 1 : end] in suffixes:
            start -= 1
        while start < last:
            token = ids.get(word[start:end])
            if token is not None and (
                start == 0 or self._may_follow(last_tokens[start], token)
            ):
                return token
            start += 1
        if word[last:end] not in ids:
            raise ConfigError(f"the vocabulary lacks the symbol {word[last:end]!r}")
        return ids[word[last:end]]

    def _may_follow(self, left: int, right: int) -> bool:
        """Check whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Their merges are undone in reverse rank order. The check fails if the pair at the token boundary ever has a
        merge that would be applied before the one just undone. Ties in rank go to the leftmost merge.
        """
        ranks = self._ranks
        pair_ranks = self._pair_ranks
        rank_limit = 1 << 60
        while pair_ranks.get((left, right), rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._parts[left][1]
            elif ranks[right] >= 0:
                rank_limit = ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _unwound(self, last_tokens: list[int], final_token: int) -> list[int]:
        """Backtrack from ``final_token`` to build a word's encoding. ``last_tokens`` covers its proper prefixes."""
        tokens, end = [final_token], len(last_tokens)
        while end := end - self._lengths[tokens[-1]]:
            tokens.append(last_tokens[end])
        return tokens[::-1]


def _iter_trie_branches(words: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Traverse the trie of ``words`` depth-first, yielding each word's branch depth and the word itself.

    In sorted order, each word branches off the path of the previous word. Its last symbol is always a separate edge,
    because it is marked as the end of a word. Each branch is stored as its word, so the trie needs no extra memory.
    """
    previous_word = ""
    for word in sorted(words):
        branch_depth = 0
        max_depth = min(len(previous_word), len(word)) - 1
        while (
            branch_depth < max_depth
            and word[branch_depth] == previous_word[branch_depth]
        ):
            branch_depth += 1
        yield branch_depth, word
        previous_word = word
