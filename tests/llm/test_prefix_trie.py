"""The prefix trie against one built from all prefixes, on made-up conversations."""

import hashlib
import random
from collections import Counter, defaultdict

from payscope.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def paths_of(rows):
    """The (role, text) turns of every conversation, in order."""
    conversations = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            conversations[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    return {c: tuple((role, text) for _, role, text in sorted(turns)) for c, turns in conversations.items()}


def all_prefixes(paths):
    """Every node as (conv_id, depth): the other columns."""
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, m in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(m) - 1) * len(path[-1][1].encode()) if path else 0
    return {(min(m), len(p)): (
        min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
        hashlib.sha256(",".join(str(c) for c in sorted(m) if len(paths[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items()}


def made_up(n=300):
    """Made-up chat turns: few texts, so that conversations share many prefixes."""
    rng, rows = random.Random(5), []
    for conv in range(n):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv * 7 if conv % 3 else -conv, turn, rng.choice(["user", None]), rng.choice(["hi", "yes", "né", "", None]), "x"))
    rows += [(9000 + i, t, "user", "the same", "x") for i in range(100) for t in range(3)]  # one conversation, many times
    rows += [(5, None, "user", "no number", "x"), (5, None, "bot", "no number", "x"), (5, 1, "user", "hi", "x"), (5, 1, "user", "hi", "x")]
    rows += [(9999, t, "user", "long", "x") for t in range(120)] + [(None, 0, "user", "no id", "x")]
    rng.shuffle(rows)
    return rows


def test_nodes_equal_all_prefixes(spark):
    rows = made_up()
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    got = prefix_trie.prefix_trie(prefix_trie.conversation_turns(turns)).collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == all_prefixes(paths_of(rows))


def test_conversations_without_turns_and_empty_tables(spark):
    turns = prefix_trie.conversation_turns(spark.createDataFrame([(4, 0, "user", "hi", "")], TURNS))
    silent = spark.createDataFrame([(2, []), (3, [])], turns.schema)
    root, child = sorted(prefix_trie.prefix_trie(turns.union(silent)).collect(), key=lambda r: r.depth)
    assert tuple(root)[:7] == (2, 0, None, 3, 1, 1, 0) and root.ends_sha256 == hashlib.sha256(b"2,3").hexdigest()
    assert tuple(child)[:7] == (4, 1, 2, 1, 0, 1, 0)
    assert prefix_trie.prefix_trie(turns.limit(0)).isEmpty()
