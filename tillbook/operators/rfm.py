"""RFM scoring and segmentation of customers.

Scores are global quintiles computed with exact ranks (see
``tillbook.functions.ranking``), so the work is spread over range partitions
rather than an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.ranking import global_row_number, tile_of_rank
from tillbook.operators.marts import CUSTOMER_SUMMARY_SQL


def rfm_scores(customer_summary: DataFrame, tiles: int = 5, best_is_high: bool = False) -> DataFrame:
    """Recency, frequency and monetary values with a global tile for each.

    Tile 1 holds the most recent (lowest recency, NULL last), the most
    frequent and the highest-spending customers; ties break by ``user_id``
    ascending with the NULL user last, so the scores are reproducible. With
    ``best_is_high`` the scores are mirrored (tiles + 1 - tile), so that the
    best customers score highest and the segment labels read the right way.
    """
    base = customer_summary.select(
        "user_id",
        F.col("recency_days").cast("int").alias("recency"),
        F.col("orders_count").cast("int").alias("frequency"),
        F.col("total_spend").alias("monetary"),
    )
    user = F.col("user_id").asc_nulls_last()
    ranked = global_row_number(base, [F.col("recency").asc_nulls_last(), user], "_r", total_col="_n")
    ranked = global_row_number(ranked, [F.col("frequency").desc_nulls_last(), user], "_f")
    ranked = global_row_number(ranked, [F.col("monetary").desc_nulls_last(), user], "_m")
    n = F.col("_n")

    def score(rank_col: str):
        tile = tile_of_rank(F.col(rank_col), n, tiles)
        return (F.lit(tiles + 1) - tile).cast("int") if best_is_high else tile

    return ranked.select(
        "user_id",
        "recency",
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Add ``rfm_total`` and the first-matching ``rfm_segment`` label.

    The rules treat high scores as good while tile 1 is the best tile, so the
    labels come out inverted ("Champions" are the least active customers).
    They are kept that way for continuity with the existing dashboard.
    """
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    label = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 4) & (f >= 3), "Loyal")
        .when((r >= 3) & (m >= 4), "Big Spenders")
        .when((r >= 3) & (f >= 3), "Potential Loyalist")
        .when((r <= 2) & (f <= 2) & (m <= 2), "At Risk")
        .otherwise("Regular")
    )
    return scores.select(
        "*", (r + f + m).cast("int").alias("rfm_total"), label.alias("rfm_segment")
    )


# DuckDB statements over the raw tables that state the scores and segments.
RFM_SCORES_SQL = f"""WITH cs AS ({CUSTOMER_SUMMARY_SQL})
SELECT user_id, recency_days AS recency, CAST(orders_count AS INTEGER) AS frequency, total_spend AS monetary,
  CAST(ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST, user_id ASC NULLS LAST) AS INTEGER) AS r_score,
  CAST(ntile(5) OVER (ORDER BY orders_count DESC, user_id ASC NULLS LAST) AS INTEGER) AS f_score,
  CAST(ntile(5) OVER (ORDER BY total_spend DESC, user_id ASC NULLS LAST) AS INTEGER) AS m_score
FROM cs"""

RFM_SEGMENTS_SQL = f"""WITH s AS ({RFM_SCORES_SQL})
SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
  CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
       WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal'
       WHEN r_score >= 3 AND m_score >= 4 THEN 'Big Spenders'
       WHEN r_score >= 3 AND f_score >= 3 THEN 'Potential Loyalist'
       WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'At Risk'
       ELSE 'Regular' END AS rfm_segment
FROM s"""
