"""Byte-pair encoding of many words in a single trie traversal.

Dropping the last token of an encoding leaves the encoding of the remaining prefix, and a token
sequence is a valid encoding if and only if every adjacent pair is (Berglund and van der Merwe,
2023). The state of a prefix is therefore just its last token: the unique token that ends there and
can follow the last token of the preceding prefix. A depth-first traversal keeps these states on a
stack, so shared prefixes are encoded only once.
"""

from collections.abc import Iterator, Sequence

# A node maps a symbol to a child node, or to a word index if only one word continues with it.
Trie = dict[str, "Trie | int"]

_NO_MERGE_RANK = 2**31
_MAX_CACHE_SIZE = 2**18


def build_trie(words: Sequence[str]) -> Trie:
    """Build a trie of distinct words. The empty symbol ends a word that is a prefix of another."""
    root: Trie = {}
    for word_index, word in enumerate(words):
        node, depth = root, 0
        while (child := node.get(symbol := word[depth : depth + 1])) is not None:
            depth += 1
            if isinstance(child, int):
                child = node[symbol] = {words[child][depth : depth + 1]: child}
            node = child
        node[symbol] = word_index
    return root


def traverse_depth_first(root: Trie) -> Iterator[tuple[int, int]]:
    """Yield each word's index and the length of its common prefix with the previous word."""
    stack, shared_depth = [iter(root.values())], 0
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            shared_depth = len(stack) - 1
        elif isinstance(child, int):
            yield child, shared_depth
            shared_depth = len(stack) - 1
        else:
            stack.append(iter(child.values()))


class TrieEncoder:
    """BPE encoder over ``alphabet``, with ``merges`` as (left, right, result) in rank order."""

    def __init__(self, alphabet: dict[str, int], merges: Sequence[Sequence[int]]):
        self._size = vocab_size = 1 + max(
            [*alphabet.values(), *(merge[2] for merge in merges)]
        )
        self._rank: dict[int, int] = {}
        self._born = [-1] * vocab_size
        self._parts = [(0, 0)] * vocab_size
        token_to_text = {token: symbol for symbol, token in alphabet.items()}
        for rank, (left, right, token) in enumerate(merges):
            # Skip unreachable merges, whose inputs can never be adjacent at this rank.
            if (
                left in token_to_text
                and right in token_to_text
                and self._can_follow(left, right)
            ):
                token_to_text[token] = token_to_text[left] + token_to_text[right]
                self._rank[left * vocab_size + right] = self._born[token] = rank
                self._parts[token] = (left, right)
        self._tokens = {
            text: (token, len(text)) for token, text in token_to_text.items()
        }
        self._beginnings = {
            text[:end] for text in self._tokens for end in range(len(text))
        }
        self._steps: dict[str, tuple[str, tuple[tuple[int, int], ...]]] = {}
        self._follows: dict[int, bool] = {}

    def encode(self, words: Sequence[str]) -> list[tuple[int, ...]]:
        """Return each word's token ids. Words must be distinct; sorted input inserts faster."""
        encodings: list[tuple[int, ...]] = [()] * len(words)
        transitions = self._steps
        pair_cache = self._follows
        vocab_size = self._size
        # One state per prefix: (last token, its start offset, suffix that may start a token).
        states = [(-1, 0, "")]
        for word_index, depth in traverse_depth_first(build_trie(words)):
            del states[depth + 1 :]
            pending = states[depth][2]
            for symbol in words[word_index][depth:]:
                depth += 1
                pending, candidates = transitions.get(
                    tail := pending + symbol
                ) or self._step(tail)
                for token, length in candidates:
                    if length == depth:
                        break
                    is_valid = pair_cache.get(
                        key := states[depth - length][0] * vocab_size + token
                    )
                    if is_valid or (is_valid is None and self._check(key)):
                        break
                states.append((token, depth - length, pending))
            tokens = []
            while depth:
                token, depth, _ = states[depth]
                tokens.append(token)
            encodings[word_index] = tuple(tokens[::-1])
        return encodings

    def _step(self, tail: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Return the longest suffix that is a proper token prefix, and tokens ending ``tail``."""
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        pending = next(suffix for suffix in suffixes if suffix in self._beginnings)
        transition = pending, tuple(
            self._tokens[s] for s in suffixes if s in self._tokens
        )
        return _cache_put(self._steps, tail, transition)

    def _check(self, pair_key: int) -> bool:
        return _cache_put(
            self._follows, pair_key, self._can_follow(*divmod(pair_key, self._size))
        )

    def _can_follow(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, checking no cross-boundary merge has priority."""
        token_ranks = self._born
        rank_limit = _NO_MERGE_RANK
        while self._rank.get(left * self._size + right, _NO_MERGE_RANK) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = self._parts[left][1]
            elif token_ranks[right] >= 0:
                # On a rank tie the leftmost merge applies first, which is the cross-boundary one.
                rank_limit = token_ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


def _cache_put(cache: dict, key, value):
    if len(cache) >= _MAX_CACHE_SIZE:
        cache.clear()
    cache[key] = value
    return value
