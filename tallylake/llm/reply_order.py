"""Order reply trees depth-first without collecting a conversation into a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.numbering import with_running_total
from tallylake.operators.reshape import named, union_all
from tallylake.runtime import materialise

_STEP = ("at", "answered")
_STEP_BEFORE = ("from_at", "from_answered")
_JUMP_POINTER_COLUMNS = ("far_at", "far_answered")


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build the Euler tour of each tree as a linked list of steps.

    A step is keyed by its message (`at`) and the number of child subtrees completed (`answered`).
    Each message yields two steps: one down from its parent, counted in `entered`, and one back up.
    """
    reply_counts = tree.groupBy("thread", *named(number="parent")).agg(
        *named(n_replies="count(*)")
    )
    ranked_siblings = with_running_total(tree, ["thread", "parent"], ["number"])
    down_step = "number, 0L, nullif(parent, -1), before, 1L"
    up_step = "parent, before + 1, number, coalesce(n_replies, 0), 0L"
    steps_expr = f"stack(2, {down_step}, {up_step}) AS ({', '.join(_STEP + _STEP_BEFORE)}, entered)"
    with_counts = ranked_siblings.join(reply_counts, ["thread", "number"], "left")
    return with_counts.selectExpr("thread", "n_messages", steps_expr).filter("at >= 0")


def depth_first_positions(tree: DataFrame) -> DataFrame:
    """Return each message's zero-based preorder `position` in its reply tree.

    `tree` should be materialised and contain `thread`, the thread's `n_messages`, each message's
    chronological `number` and its `parent` number (-1 for the thread's single root). A message is
    followed by its replies in chronological order, each with its whole subtree.

    The Euler tour is ranked by pointer jumping. A conversation of n messages takes part in
    O(log n) iterations, and each step is looked up by at most one other step.
    """
    steps = materialise(_build_euler_tour(tree))
    finished = []
    jump_size = 1
    max_messages = tree.agg(F.max("n_messages")).first()[0] or 0
    while jump_size < 2 * max_messages - 2:
        lookup = union_all([steps, *finished]).filter(f"2 * n_messages > {jump_size}")
        lookup = lookup.drop("n_messages").toDF(
            "thread", *_STEP_BEFORE, *_JUMP_POINTER_COLUMNS, "more"
        )
        finished.append(steps.filter("from_at IS NULL"))
        joined = steps.filter("from_at IS NOT NULL").join(
            lookup, ["thread", *_STEP_BEFORE]
        )
        jump_cols = named(
            from_at="far_at", from_answered="far_answered", entered="entered + more"
        )
        steps = materialise(joined.select("thread", "n_messages", *_STEP, *jump_cols))
        jump_size *= 2
    first_visits = union_all([steps, *finished]).filter("answered = 0")
    return first_visits.select("thread", *named(number="at", position="entered - 1"))
