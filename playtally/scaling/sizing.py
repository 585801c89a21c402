"""Row-count-based task sizing for stages that hold a whole partition in memory."""

ROWS_PER_TASK = 1_000_000


def estimate_task_count(row_count: int, min_tasks: int = 1) -> int:
    """Return the number of tasks needed to average at most ``ROWS_PER_TASK`` rows each.

    Adaptive query execution coalesces an aggregate's partitions but never splits them, and it
    uses their compressed size before any join or explode has multiplied the rows.
    """
    return max(min_tasks, -(-row_count // ROWS_PER_TASK))
