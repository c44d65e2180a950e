"""Brute-force reference implementation of the prefix trie."""

import hashlib
from collections import defaultdict

from tests.llm.corpus import split_words


def group_dialogues(rows) -> dict[int, list[tuple[str, str]]]:
    dialogues = defaultdict(list)
    normalised_rows = [
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(normalised_rows):
        dialogues[conv_id].append((role, text))
    return dict(dialogues)


def build_trie_rows(dialogues: dict[int, list[tuple[str, str]]]) -> list[dict]:
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(dialogues.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, conv_ids_by_node):
        children[node[:-1]].add(node)
    rows = {}
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        num_words, child_rows = len(split_words(node[-1][1])) if node else 0, [
            rows[child] for child in children[node]
        ]
        terminal_conv_ids = ",".join(
            str(c) for c in conv_ids_by_node[node] if len(dialogues[c]) == len(node)
        )
        rows[node] = {
            "conv_id": conv_ids_by_node[node][0],
            "depth": len(node),
            "parent_conv_id": conv_ids_by_node[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids_by_node[node]),
            "n_children": len(child_rows),
            "n_leaves": sum(row["n_leaves"] for row in child_rows) or 1,
            "saved_tokens": sum(row["saved_tokens"] for row in child_rows)
            + (len(conv_ids_by_node[node]) - 1) * num_words,
            "n_words": num_words,
            "ends_sha256": hashlib.sha256(terminal_conv_ids.encode()).hexdigest(),
        }
    return list(rows.values())
