"""The skeleton of a range-partitioned trie, and the traversal of a single sorted shard.

A path is the concatenation of a conversation's turn digests. Shards hold contiguous ranges of (path, id). A node with
conversations on both sides of a splitter (range boundary) is a prefix of it, so every other node lies within one shard.
"""

import bisect
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

TURN_DIGEST_BYTES = 16


def _split_turn_digests(path: bytes) -> list[bytes]:
    return [
        path[start : start + TURN_DIGEST_BYTES]
        for start in range(0, len(path), TURN_DIGEST_BYTES)
    ]


class SkeletonTrie:
    """A trie of the splitter paths. Nodes are numbered in topological order, starting with 0 for the root."""

    def __init__(self, splitters: Iterable[tuple[bytes, int]]):
        self.splitters = sorted(splitters)
        self.children: dict[tuple[int, bytes], int] = {}
        for path, _ in self.splitters:
            node = 0
            for turn in _split_turn_digests(path):
                node = self.children.setdefault((node, turn), len(self.children) + 1)

    def shard_of(self, path: bytes, conv_id: int) -> int:
        """Return a conversation's shard index. The id breaks ties, so a heavily duplicated path spans several shards."""
        return bisect.bisect(self.splitters, (path, conv_id))


@dataclass(slots=True)
class Node:
    """Aggregates for a trie node. If ``skeleton_no`` is set, they are partial and cover a single shard."""

    conv_id: int
    depth: int
    n_words: int
    skeleton_no: int | None
    parent_no: int | None
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)

    def finish(self) -> None:
        """Add this node's contribution to its subtree totals. Call after all conversations and children are counted."""
        self.n_leaves += not self.n_children
        self.saved_tokens += (self.n_convs - 1) * self.n_words

    def adopt(self, child: "Node") -> None:
        """Merge a finished child's aggregates into this node."""
        self.conv_id = min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_tokens += child.saved_tokens


def traverse_shard(
    rows: Iterable[tuple[bytes, int, Sequence[int], bool]], skeleton: SkeletonTrie
) -> Iterator[Node]:
    """Yield trie nodes from sorted rows of (path, id, words per turn, whether unshared turns follow the path).

    Only the open nodes on the current path and their finished children are kept in memory. Skeleton nodes are yielded
    with partial aggregates, covering their conversations and children in this shard that are not under a deeper
    skeleton node.
    """
    stack: list[tuple[Node, list[Node]]] = []

    def unwind_stack(depth: int) -> Iterator[Node]:
        while len(stack) > depth:
            node, children = stack.pop()
            for child in children:
                child.parent_conv_id = node.conv_id
            yield from children
            if node.skeleton_no is None:
                node.finish()
                stack[-1][0].adopt(node)
            if node.skeleton_no is None and node.parent_no is None:
                stack[-1][1].append(node)
            else:
                yield node

    prev_turns = []
    for path, conv_id, word_counts, has_unique_suffix in rows:
        turns, prefix_len = _split_turn_digests(path), 0
        while (
            prefix_len < min(len(turns), len(prev_turns))
            and turns[prefix_len] == prev_turns[prefix_len]
        ):
            prefix_len += 1
        yield from unwind_stack(prefix_len + 1)
        if not stack:
            stack.append((Node(conv_id, 0, 0, 0, None), []))
        for depth in range(prefix_len, len(turns)):
            parent_no = stack[-1][0].skeleton_no
            skeleton_no = skeleton.children.get((parent_no, turns[depth]))
            stack.append(
                (
                    Node(
                        conv_id, depth + 1, word_counts[depth], skeleton_no, parent_no
                    ),
                    [],
                )
            )
        last_node, prev_turns = stack[-1][0], turns
        last_node.n_convs += 1
        if has_unique_suffix:
            last_node.n_children += 1
            last_node.n_leaves += 1
        else:
            last_node.ends.append(conv_id)
    yield from unwind_stack(0)


def finalise_skeleton(nodes: Iterable[Node]) -> list[Node]:
    """Finalise the skeleton nodes bottom-up, given their partial aggregates already summed across shards."""
    nodes_by_no = {node.skeleton_no: node for node in nodes}
    sorted_nodes = [nodes_by_no[skeleton_no] for skeleton_no in sorted(nodes_by_no)]
    for node in reversed(sorted_nodes):
        node.finish()
        if node.depth:
            nodes_by_no[node.parent_no].adopt(node)
    for node in sorted_nodes[1:]:
        node.parent_conv_id = nodes_by_no[node.parent_no].conv_id
    return sorted_nodes
