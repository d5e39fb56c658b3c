"""How re-deliveries of a yearly file differ from the delivery before.

A later delivery of a file (a full-year file replacing a part-year one, say)
repeats most lines and revises a few.  Comparing the two deliveries as
multisets of lines shows exactly what changed, before a re-delivery is
applied to the observation table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def redelivery_line_changes(lines: DataFrame) -> DataFrame:
    """Lines added or removed by each re-delivery, against the delivery before.

    Returns (file_name, delivered_at, previous_delivered_at, line, change,
    n_lines): ``change`` is 'added' or 'removed' and ``n_lines`` how many
    copies of the line were added or removed (lines are compared as exact
    text and as multisets, so a repeated line counts each time).

    One pass: each line counts for its own delivery and against the next one
    of its file, and what does not cancel out has changed.  The list of
    deliveries, one row each, is broadcast; lines are only ever shuffled by
    file, delivery and text together.
    """
    w = Window.partitionBy("file_name").orderBy("delivered_at")
    known = (lines.select("file_name", "delivered_at").distinct()
             .withColumn("before", F.lag("delivered_at").over(w))
             .withColumn("after", F.lead("delivered_at").over(w))
             .where("before IS NOT NULL OR after IS NOT NULL"))
    side = lambda at, previous, n: F.struct(
        F.col(at).alias("delivered_at"), F.col(previous).alias("previous_delivered_at"),
        F.lit(n).alias("n"))
    keys = ["file_name", "delivered_at", "previous_delivered_at", "line"]
    return (lines.join(F.broadcast(known), ["file_name", "delivered_at"])
            .select("file_name", "line", F.inline(F.array(
                side("delivered_at", "before", 1), side("after", "delivered_at", -1))))
            .where("delivered_at IS NOT NULL AND previous_delivered_at IS NOT NULL")
            .groupBy(*keys).agg(F.sum("n").alias("delta")).where("delta <> 0")
            .select(*keys, F.when(F.col("delta") > 0, "added").otherwise("removed").alias("change"),
                    F.abs("delta").alias("n_lines")))


# ---------------------------------------------------------------- SQL forms
# The same queries as SQL over an ``obs_lines`` view, used to cross-check the operator.

REDELIVERY_LINE_CHANGES_SQL = """
WITH deliveries AS (SELECT DISTINCT file_name, delivered_at FROM obs_lines),
pairs AS (
  SELECT * FROM (
    SELECT file_name, delivered_at,
           lag(delivered_at) OVER (PARTITION BY file_name ORDER BY delivered_at)
             AS previous_delivered_at
    FROM deliveries)
  WHERE previous_delivered_at IS NOT NULL),
counts AS (
  SELECT file_name, delivered_at, line, count(*) AS n FROM obs_lines
  GROUP BY file_name, delivered_at, line),
new AS (
  SELECT p.file_name, p.delivered_at, p.previous_delivered_at, c.line, c.n
  FROM pairs p JOIN counts c
    ON c.file_name = p.file_name AND c.delivered_at = p.delivered_at),
old AS (
  SELECT p.file_name, p.delivered_at, p.previous_delivered_at, c.line, c.n
  FROM pairs p JOIN counts c
    ON c.file_name = p.file_name AND c.delivered_at = p.previous_delivered_at),
diff AS (
  SELECT coalesce(new.file_name, old.file_name) AS file_name,
         coalesce(new.delivered_at, old.delivered_at) AS delivered_at,
         coalesce(new.previous_delivered_at, old.previous_delivered_at)
           AS previous_delivered_at,
         coalesce(new.line, old.line) AS line,
         coalesce(new.n, 0) - coalesce(old.n, 0) AS delta
  FROM new FULL OUTER JOIN old
    ON new.file_name = old.file_name AND new.delivered_at = old.delivered_at
   AND new.line = old.line)
SELECT file_name, delivered_at, previous_delivered_at, line,
       CASE WHEN delta > 0 THEN 'added' ELSE 'removed' END AS change,
       CAST(abs(delta) AS BIGINT) AS n_lines
FROM diff WHERE delta <> 0
"""
