"""Keep a stream alive when some rows of a micro-batch can't be put out.

``isolate_failing_rows`` wraps a ``foreachBatch`` function.  By default a
failure fails the query, so nothing is lost silently.  With
``on_error="quarantine"`` a failing micro-batch is halved again and again, by
the value of one column, until the values at fault stand alone.  Their rows go
to ``<quarantine_root>/epoch=<n>`` with the error, all others are put out.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.streaming import snapshots

log = logging.getLogger(__name__)

# Trials per micro-batch; what is still in doubt after them is quarantined together.
MOST_TRIALS = 500


def isolate_failing_rows(fn: Callable[[DataFrame, int], None], quarantine_root: str, by: str,
                         on_error: str = "quarantine") -> Callable[[DataFrame, int], None]:
    """``fn`` for the rows that it can take; rows with equal ``by`` stay together.

    ``fn`` is called several times for a failing micro-batch, at last with all
    good rows, and must replace what it wrote for the same number before.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")

    def failure(rows: DataFrame, epoch: int) -> str | None:
        try:
            fn(rows.drop("_key"), epoch)
        except Exception as error:
            if on_error == "fail":
                raise
            return f"{type(error).__name__}: {error}"
        return None

    def guarded(df: DataFrame, epoch: int) -> None:
        if (message := failure(df, epoch)) is None:
            return
        keyed = df.withColumn("_key", F.xxhash64(by)).persist()
        doubtful, guilty, trials = [(keyed, message)], [], 0
        while doubtful:
            part, message = doubtful.pop()
            low, high = part.agg(F.min("_key"), F.max("_key")).first()
            if low == high or trials >= MOST_TRIALS:
                guilty.append(part.withColumn("error", F.lit(message)))
                continue
            middle = (low + high) // 2
            for half in (part.where(F.col("_key") <= middle), part.where(F.col("_key") > middle)):
                trials += 1
                if (message := failure(half, epoch)) is not None:
                    doubtful.append((half, message))
        bad = guilty[0]
        for more in guilty[1:]:
            bad = bad.unionByName(more)
        snapshots.write(bad.drop("_key").withColumn("epoch", F.lit(epoch).cast("bigint")), quarantine_root, epoch)
        good = keyed.join(bad.select("_key").distinct(), "_key", "left_anti")
        log.warning("micro-batch %s: %s values of %s quarantined", epoch, len(guilty), by)
        fn(good.drop("_key"), epoch)
        keyed.unpersist()

    return guarded
