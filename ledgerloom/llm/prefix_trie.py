"""Which conversations begin alike: a prefix trie of whole turns, by SQL ROLLUP.

A node stands for one sequence of first turns; the conversations that begin with
it are its members.  The trie shows what a cache of prompt prefixes would save
and which openings are repeated over and over.

Turns are laid out in blocks of ``BLOCK`` columns, one turn id each.  ROLLUP over
these columns groups the conversations by all prefixes at once, and grouping_id
tells the length of each.  A longer conversation goes on in further blocks, whose
rows are also keyed by the node that the block before ended in.

What is summed over subtrees needs no walk: every node belongs to its smallest
member, who is a member of all nodes above too.  So a second ROLLUP adds up what
the members own; a node then takes off what its own smallest member holds above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.ordered import in_order, totals_before
from ledgerloom.llm.tables import stored

#: Turns that one ROLLUP looks at.
BLOCK = 8

PREFIXES = """
WITH grouped AS (
  SELECT block, {size} - bit_count(grouping_id()) AS length, get(array({turns}), {size} - 1 - bit_count(grouping_id())) AS last, min(conv) AS conv_id, {sums}
  FROM {{blocks}}
  GROUP BY block, node1, node2, ROLLUP ({turns})
)
SELECT block * {size} + length AS depth, * EXCEPT (block, length, last) FROM grouped WHERE last IS NOT NULL OR block = 0 AND length = 0
"""


def prefixes(blocks: DataFrame, **sums: str) -> DataFrame:
    """``depth``, smallest member and the given sums over the members of every prefix in ``blocks``."""
    turns = ", ".join(f"turn{i}" for i in range(BLOCK))
    query = PREFIXES.format(size=BLOCK, turns=turns, sums=", ".join(f"{what} AS {name}" for name, what in sums.items()))
    return blocks.sparkSession.sql(query, blocks=blocks)


def conversation_trie(
    turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    Nodes: ``node`` (key), ``depth`` (turns from the root, which has 0),
    ``conv_id`` (smallest member), ``parent_conv_id`` (that of the node above),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or
    below this one) and ``saved_bytes`` (at or below this one: the UTF-8 bytes
    of each node's last text, for every member but one).
    Ends: ``conv_id`` and ``node``, one row per conversation.

    Turns are ordered by number, those without one first; turns with the same
    number by role and text.  A null role or text is empty.  Repeated rows are
    repeated turns.  ``ids`` may name conversations without turns, which end at
    the root.  Rows without a conversation id are left out.  Without any
    conversation there are no nodes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    said = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("number"), F.octet_length(text).cast("long").alias("bytes"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("turn"),
    )
    rows = in_order(said, "conv", "number", "turn")
    rows = totals_before(rows, "conv", place=F.lit(1).cast("long"))
    # a node is known by two sums of hashes over the turns that lead to it
    marks = {f"node{i}": F.xxhash64(F.lit(i), "place", "turn").cast("decimal(20,0)") for i in (1, 2)}
    rows = totals_before(rows, "conv", **marks)
    rows = stored(rows.select("conv", "place", "turn", "bytes", "node1", "node2", *[(F.col(n) + mark).alias(f"{n}_after") for n, mark in marks.items()]), "turns")

    slot = F.col("place") % BLOCK
    first = [F.max(F.when(slot == 0, F.col(n))).alias(n) for n in marks]
    columns = [F.max(F.when(slot == i, F.col("turn"))).alias(f"turn{i}") for i in range(BLOCK)]
    blocks = rows.groupBy("conv", F.floor(F.col("place") / BLOCK).alias("block")).agg(*first, *columns)
    if ids is not None:
        named = ids.select(F.col(id_col).alias("conv")).where("conv IS NOT NULL").distinct()
        silent = named.join(rows.where("place = 0").select("conv"), "conv", "left_anti").withColumn("block", F.lit(0).cast("long"))
        blocks = blocks.unionByName(silent.withColumns({n: F.lit(0).cast("decimal(38,0)") for n in marks}), allowMissingColumns=True)
    blocks = stored(blocks, "turn-blocks")

    # every node is found again at the turn where its smallest member reaches it
    last = rows.select(F.col("conv").alias("conv_id"), (F.col("place") + 1).alias("depth"), "bytes",
                       F.struct("node1_after", "node2_after").alias("node"), F.struct("node1", "node2").alias("above"))
    root = F.struct(*[F.lit(0).cast(last.schema["node"].dataType[i].dataType).alias(f"{n}_after") for i, n in enumerate(marks)])
    nodes = prefixes(blocks, n_convs="count(*)").join(last, ["conv_id", "depth"], "left")
    nodes = stored(nodes.withColumn("node", F.coalesce("node", root)), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("above").alias("of")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, F.col("node") == F.col("of"), "left").drop("of").fillna(0, ["n_children"])

    own = in_order(nodes.withColumn("saved", F.coalesce((F.col("n_convs") - 1) * F.col("bytes"), F.lit(0))), "conv_id", "depth")
    owners = own.groupBy(F.col("conv_id").alias("conv")).agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = prefixes(blocks.join(owners, "conv"), saved_below="sum(saved)", n_leaves="sum(leaves)")
    own = totals_before(own, "conv_id", saved_above=F.col("saved")).join(below, ["conv_id", "depth"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = own.join(parents, F.col("above") == F.col("parent"), "left").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved_below") - F.col("saved_above")).alias("saved_bytes"),
    )

    length = rows.groupBy(F.col("conv").alias("conv_id")).agg(F.max("place").alias("place"), F.max_by(F.struct("node1_after", "node2_after"), "place").alias("node"))
    ends = length.select("conv_id", "node")
    if ids is not None:
        ends = ends.union(silent.select("conv", root))
    return trie, ends
