import random
from collections import defaultdict

from ledgerloom.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def walked(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """The nodes as a plain walk over all prefixes gives them."""
    members, nodes = defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        above = min(members[prefix[:-1]]) if prefix else None
        nodes[len(prefix), min(convs)] = (above, len(convs), sum(len(p) == len(prefix) + 1 for p in below), len(leaves), saved)
    return nodes


def found(nodes) -> dict:
    return {(r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in nodes.collect()}


def test_nodes_equal_a_walk_over_all_prefixes(spark):
    # chat turns made up for this test; some conversations fill several blocks of columns
    draw = random.Random(3)
    conversations = {0: []}
    for conv in range(1, 60):
        start = conversations[draw.randrange(conv)]
        conversations[conv] = start[: draw.randrange(len(start) + 1)] + [(draw.choice("ua"), draw.choice(["", "é", "yes", "no"])) for _ in range(draw.randrange(12))]
    rows = [(conv, n, *turn) for conv, turns in conversations.items() for n, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert max(map(len, conversations.values())) > 16
    assert found(nodes) == walked(conversations)
    node_of = {r.node: r for r in nodes.collect()}
    reached = {r.conv_id: node_of[tuple(r.node)] for r in ends.collect()}
    assert {c: n.depth for c, n in reached.items()} == {c: len(t) for c, t in conversations.items()}


def test_odd_rows(spark):
    # made up: nulls in every column, a repeated row, a clashing extra column
    rows = [(1, None, None, "a"), (1, 0, "u", None), (1, 0, "u", None), (2, 5, "", "a"), (None, 0, "u", "lost")]
    nodes, _ = conversation_trie(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS node", "1 AS depth", "2 AS conv"))
    assert found(nodes) == walked({1: [("", "a"), ("u", ""), ("u", "")], 2: [("", "a")]})
    nodes, ends = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0
