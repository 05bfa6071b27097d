"""Build conversations from reply trees by ranking root-to-leaf paths and formatting the best.

Paths are found by pointer jumping. Each self-join doubles the distance to the known ancestor, so a
tree of depth d takes log2(d) joins. These joins never shuffle message text or collect a whole tree
into one partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.llm.chat_template import format_turns
from ledgerwing.llm.frames import checkpoint
from ledgerwing.operators.joins import union_all


def format_reply_trees(
    messages: DataFrame, branches_per_tree: int | None = 1
) -> DataFrame:
    """Format each tree's top ``branches_per_tree`` branches (all if ``None``) as conversations.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Branches are ranked by mean message score, then by length, then by the smaller leaf id.
    The result has ``tree_id``, ``rank``, ``leaf_id``, ``score`` and the columns of
    :func:`~ledgerwing.llm.chat_template.format_turns`.

    A message with a null or missing parent is a root, and replies descending from a cycle belong
    to no branch. Null scores are treated as 0, and rows with a null ``tree_id`` form one tree.
    Rows with a null ``message_id`` are dropped. Duplicate ids within a tree are resolved by keeping
    the first row by parent, score, role and text.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    content = F.struct("parent_id", score.alias("score"), "role", "text")
    deduplicated = checkpoint(
        messages.filter(F.col("message_id").isNotNull())
        .groupBy(_node_key("message_id").alias("node"))
        .agg(F.min(content).alias("content"))
        .select("node", "content.*"),
        "messages",
    )
    edges = deduplicated.select(
        "node",
        _node_key("parent_id", "node.tree_id").alias("above"),
        F.lit(1).cast("long").alias("length"),
        "score",
    )
    jump_tables, root_paths = _build_jump_tables(edges)
    leaves = root_paths.join(
        edges.select(F.col("above").alias("node")).distinct(), "node", "anti"
    )
    branches = _rank_branches(leaves)
    if branches_per_tree is not None:
        branches = branches.filter(F.col("rank") <= branches_per_tree)
    turns = _expand_branch_paths(branches, jump_tables).join(
        deduplicated.select("node", "role", "text"), "node"
    )
    return format_turns(turns, ["tree_id", "rank", "leaf_id", "score"])


def turns_to_reply_trees(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to single-branch trees.

    Each row's parent is the previous row when ordered by turn (nulls last), role and text.
    Duplicate rows are kept.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    row_number = F.row_number().over(turn_window)
    return conversations.select(
        F.col("conv_id").alias("tree_id"),
        row_number.alias("message_id"),
        F.nullif(row_number - 1, F.lit(0)).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def _node_key(message_id_col: str, tree_id_col: str = "tree_id") -> Column:
    """Build a struct join key. Struct fields compare null-safely, so null tree ids still match."""
    return F.struct(
        F.col(tree_id_col).alias("tree_id"), F.col(message_id_col).alias("message_id")
    )


def _build_jump_tables(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return jump tables for distances 1, 2, 4, ... and each message's root path length and score.

    Each row aggregates ``length`` messages from ``node`` towards the root, and ``above`` points to
    the next ancestor. A path is resolved (``above`` is null) once the join finds that ancestor to
    be missing or already resolved.
    """
    jump_tables, resolved, n_unresolved = [], [], None
    while True:
        unresolved = edges.filter(F.col("above").isNotNull())
        jump_tables.append(unresolved.select("node", "above"))
        ancestors = union_all([unresolved, *resolved]).toDF(
            "above", "next", "more", "more_score"
        )
        edges = checkpoint(
            unresolved.join(ancestors, "above", "left").select(
                "node",
                F.col("next").alias("above"),
                (F.col("length") + F.zeroifnull("more")).alias("length"),
                (F.col("score") + F.zeroifnull("more_score")).alias("score"),
            ),
            "reply-jumps",
        )
        resolved.append(edges.filter(F.col("above").isNull()))
        n_previous = n_unresolved
        n_unresolved = edges.filter(F.col("above").isNotNull()).count()
        # If an iteration resolves no paths, all remaining paths lead into cycles.
        if n_unresolved in (0, n_previous):
            return jump_tables, union_all(resolved)


def _rank_branches(leaves: DataFrame) -> DataFrame:
    branches = leaves.select(
        "node.tree_id",
        F.col("node.message_id").alias("leaf_id"),
        (F.col("score") / F.col("length")).alias("score"),
        "length",
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("score"), F.desc("length"), "leaf_id"
    )
    return branches.withColumn("rank", F.row_number().over(rank_window))


def _expand_branch_paths(
    branches: DataFrame, jump_tables: list[DataFrame]
) -> DataFrame:
    """Expand each branch into one row per message, with its ``position`` in the branch.

    Starts at the leaf and applies the jump tables from the longest distance to the shortest.
    """
    branch_cols = ["tree_id", "rank", "leaf_id", "score"]
    path_nodes = branches.select(
        *branch_cols,
        _node_key("leaf_id").alias("node"),
        (F.col("length") - 1).alias("position")
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            F.col("above").alias("node"),
            (F.col("position") - 2**level).alias("position"),
        )
        path_nodes = (
            path_nodes.join(jump_table, "node", "left")
            .select(
                *branch_cols, F.inline(F.array(F.struct("node", "position"), ancestor))
            )
            .filter(F.col("position") >= 0)
        )
    return path_nodes
