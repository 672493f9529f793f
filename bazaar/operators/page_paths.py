"""Page paths that many sessions follow.

A session follows a path if it views the path's pages in this order, whatever lies between.
Paths grow page by page: a path can only be frequent if it is without its last and without
its first page, so only such ones are counted. Each count is one pass over the stored,
sorted views. A task reads a session view by view and remembers the paths met so far, so its
memory follows the number of paths, not the length of the session.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.sessions import event_order

LEAST_SHARE = 0.005
LONGEST = 5


def session_views(sessionized: DataFrame) -> DataFrame:
    """Views of each session in order, as ``session, place, page``; a page viewed again at once counts as one view.

    A page is the url before its first ``?``.
    """
    views = sessionized.filter("enhanced_session_id is not null and page_url is not null")
    line = Window.partitionBy("enhanced_session_id").orderBy(*event_order())
    placed = views.select(F.col("enhanced_session_id").alias("session"), F.row_number().over(line).alias("place"), F.substring_index("page_url", "?", 1).alias("page"))
    before = F.lag("page").over(Window.partitionBy("session").orderBy("place"))
    return placed.withColumn("before", before).filter(~F.col("page").eqNullSafe(F.col("before"))).drop("before")


def _follower_counts(paths: list[tuple[str, ...]]) -> Callable:
    """Count, within a task, the sessions that follow each path. Views arrive sorted by session and place."""
    parts = {path[:size] for path in paths for size in range(1, len(path) + 1)}
    by_last = defaultdict(list)
    for part in sorted(parts, key=len, reverse=True):  # longest first, so that one view serves a path once
        by_last[part[-1]].append(part)
    wanted = {path: number for number, path in enumerate(paths)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sessions, current, met = Counter(), None, set()
        for batch in batches:
            for session, page in zip(batch["session"].to_pylist(), batch["page"].to_pylist()):
                if session != current:
                    sessions.update(wanted[path] for path in met if path in wanted)
                    current, met = session, {()}
                for part in by_last.get(page, ()):
                    if part[:-1] in met:
                        met.add(part)
        sessions.update(wanted[path] for path in met if path in wanted)
        yield pa.RecordBatch.from_arrays([pa.array(sessions.keys(), pa.int64()), pa.array(sessions.values(), pa.int64())], ["path", "sessions"])

    return count


def frequent_page_paths(views: DataFrame, least_share: float = LEAST_SHARE, longest: int = LONGEST) -> DataFrame:
    """Paths of 2 to ``longest`` pages that at least ``least_share`` of all sessions follow: ``page_1`` and so on, ``sessions``.

    ``views`` come from :func:`session_views`, stored so that each pass only reads them.
    """
    spark = views.sparkSession
    columns = [f"page_{i + 1}" for i in range(longest)]
    total = views.select("session").distinct().count()
    least = least_share * total
    per_page = views.select("session", "page").distinct().groupBy("page").agg(F.count("*").alias("sessions"))
    pages = [row["page"] for row in per_page.filter((F.col("sessions") >= least) & (F.col("sessions") > 0)).collect()]  # few: each is in many sessions
    known = views.filter(F.col("page").isin(pages)) if pages else views.limit(0)
    in_order = known.repartition("session").sortWithinPartitions("session", "place").select("session", "page").checkpoint()
    last, found = {(page,) for page in pages}, []
    for _ in range(longest - 1):
        longer = sorted(path + (page,) for path in last for page in pages if path[1:] + (page,) in last)
        if not longer:
            break
        counts = in_order.mapInArrow(_follower_counts(longer), "path long, sessions long").groupBy("path").agg(F.sum("sessions").alias("sessions"))
        frequent = [(longer[row["path"]], row["sessions"]) for row in counts.filter(F.col("sessions") >= least).collect()]
        last = {path for path, _ in frequent}
        found += [(*path, *[None] * (longest - len(path)), sessions) for path, sessions in frequent]
    return spark.createDataFrame(found, ", ".join(f"{name} string" for name in columns) + ", sessions long")
